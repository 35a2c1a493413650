"""Exact, linearly interpolated percentiles without a global sort or shuffle of the rows.

Spark's `percentile` holds every distinct value in one task. Here each pass over the data builds a
histogram with the count, min and max of each bin, and the next pass refines the bins that contain
a target rank. Each pass narrows the search about a thousandfold, and a bin of identical values
resolves its ranks immediately. Only the bounded-size histograms are collected to the driver.
"""

import math
import sys
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from payrank.operators.chunks import Chunk, map_chunks

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_INITIAL_BINS_PER_DOUBLING = 16
_REFINEMENT_BINS = 2048
_WEIGHT = "_weight"
_HISTOGRAM_TYPES = {
    "series": "bigint",
    "bin": "bigint",
    "low": "double",
    "high": "double",
    "n_rows": "bigint",
}


class _Bin(NamedTuple):
    low: float
    high: float
    n_rows: int


class _Range(NamedTuple):
    column: str
    low: float
    high: float


def compute_order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    get_ranks: Callable[[int], Iterable[int]],
    weight: str = "1",
) -> dict[str, tuple[int, list[float]]]:
    """Return each column's finite value count n and its values at the 0-based ranks `get_ranks(n)`.

    `weight` is a SQL expression for each row's frequency weight. Columns with no finite values are omitted.
    """
    weighted_df = df.withColumn(_WEIGHT, expr(weight))
    coarse_histograms = _compute_histograms(
        weighted_df, [_Range(column, -math.inf, math.inf) for column in columns]
    )
    histograms = {
        column: bins
        for column, bins in zip(columns, coarse_histograms, strict=True)
        if bins
    }
    counts = {
        column: sum(b.n_rows for b in bins) for column, bins in histograms.items()
    }
    searches = {
        (column, rank): (histograms[column], rank)
        for column, n in counts.items()
        for rank in get_ranks(n)
    }
    rank_values = _find_values_at_ranks(weighted_df, searches)
    return {
        column: (n, [rank_values[column, rank] for rank in get_ranks(n)])
        for column, n in counts.items()
    }


def compute_percentiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[float], weight: str = "1"
) -> dict[str, list[float | None]]:
    """Compute each column's percentiles, interpolated at `percent * (n - 1) / 100` over its n finite values.

    Positions are 0-based and computed exactly. A column with no finite values yields None for every percentile.
    """
    if not all(0 <= percent <= 100 for percent in percents):
        raise ValueError(f"percents must lie between 0 and 100, got {list(percents)}")

    def get_positions(n: int) -> list[Fraction]:
        return [Fraction(str(percent)) * (n - 1) / 100 for percent in percents]

    def get_bounding_ranks(n: int) -> list[int]:
        return [
            rank
            for position in get_positions(n)
            for rank in (math.floor(position), math.ceil(position))
        ]

    def interpolate(n: int, values: list[float]) -> list[float]:
        intervals = zip(
            get_positions(n), batched(map(Fraction, values), 2), strict=True
        )
        return [
            float(low + (position % 1) * (high - low))
            for position, (low, high) in intervals
        ]

    stats = compute_order_statistics(df, columns, get_bounding_ranks, weight)
    return {
        column: (
            interpolate(*stats[column]) if column in stats else [None] * len(percents)
        )
        for column in columns
    }


def compute_percentile(df: DataFrame, column: str, percent: float) -> float | None:
    """Compute a single exact percentile of a column."""
    return compute_percentiles(df, [column], [percent])[column][0]


def _find_values_at_ranks(
    df: DataFrame, searches: dict[tuple[str, int], tuple[list[_Bin], int]]
) -> dict[tuple[str, int], float]:
    """Find the value at each (column, rank), given a histogram containing it and its offset in that histogram."""
    resolved = {}
    while True:
        pending = {}
        for (column, rank), (bins, offset) in searches.items():
            bin_starts = list(accumulate((b.n_rows for b in bins), initial=0))
            index = bisect_right(bin_starts, offset) - 1
            target_bin, offset = bins[index], offset - bin_starts[index]
            if offset == 0 or target_bin.low == target_bin.high:
                resolved[column, rank] = target_bin.low
            elif offset == target_bin.n_rows - 1:
                resolved[column, rank] = target_bin.high
            else:
                pending[column, rank] = (
                    _Range(column, target_bin.low, target_bin.high),
                    offset,
                )
        if not pending:
            return resolved
        value_ranges = sorted({value_range for value_range, _ in pending.values()})
        refined_bins = dict(
            zip(value_ranges, _compute_histograms(df, value_ranges), strict=True)
        )
        searches = {
            target: (refined_bins[value_range], offset)
            for target, (value_range, offset) in pending.items()
        }


def _compute_histograms(
    df: DataFrame, value_ranges: Sequence[_Range]
) -> list[list[_Bin]]:
    """Compute the sorted, non-empty bins of every range in a single pass, reading each column only once."""
    columns = list(dict.fromkeys(value_range.column for value_range in value_ranges))
    ranges = [
        [
            (series, r.low, r.high)
            for series, r in enumerate(value_ranges)
            if r.column == name
        ]
        for name in columns
    ]
    weight = f"coalesce(bigint({_WEIGHT}), 0) AS weight"
    schema = ", ".join(map(" ".join, _HISTOGRAM_TYPES.items()))
    partial_df = map_chunks(df, columns, [weight], partial(_count_bins, ranges), schema)
    merged = (
        partial_df.groupBy("series", "bin")
        .agg(F.min("low"), F.max("high"), F.sum("n_rows"))
        .toArrow()
    )
    bins = defaultdict(list)
    for series, _, low, high, n_rows in zip(
        *(np.asarray(column).tolist() for column in merged.columns), strict=True
    ):
        bins[series].append(_Bin(low, high, n_rows))
    return [sorted(bins[series]) for series in range(len(value_ranges))]


def _count_bins(
    ranges: list[list[tuple]], chunks: Iterable[Chunk]
) -> Iterator[pa.RecordBatch]:
    """Yield one task's partial histograms. `ranges` holds a list of (series, low, high) tuples per column."""
    histograms = {}
    for column_arrays, extra_columns in chunks:
        weights = np.asarray(extra_columns["weight"])
        weights = None if (weights == 1).all() else weights
        for column_array, column_ranges in zip(column_arrays, ranges, strict=True):
            values, counts = _sort_finite_values(column_array, weights)
            for series, low, high in column_ranges:
                range_slice = slice(
                    values.searchsorted(low, "left"), values.searchsorted(high, "right")
                )
                if len(subset := values[range_slice]):
                    bins = _merge_bins(
                        _assign_bins(subset, low, high),
                        subset,
                        subset,
                        counts[range_slice],
                    )
                    if series in histograms:
                        bins = _merge_bins(
                            *map(
                                np.concatenate,
                                zip(histograms[series], bins, strict=True),
                            )
                        )
                    histograms[series] = bins
    for series, bins in histograms.items():
        yield pa.record_batch(
            [np.full(len(bins[0]), series), *bins], names=list(_HISTOGRAM_TYPES)
        )


def _sort_finite_values(
    values: np.ndarray, weights: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted finite values and their frequency weights."""
    finite_mask = np.isfinite(values)
    if weights is None:
        return np.unique(values[finite_mask], return_counts=True)
    order = np.flatnonzero(finite_mask)[values[finite_mask].argsort()]
    return values[order], weights[order]


def _assign_bins(values: np.ndarray, low: float, high: float) -> np.ndarray:
    """Assign equal-width bins for a finite range, otherwise log-scale bins, whose count is bounded for doubles."""
    if math.isfinite(low):
        return ((values - low) / (high - low) * _REFINEMENT_BINS).astype(np.int64)
    biased_exponents = np.log2(np.where(values == 0, 1, np.abs(values))) + 1100
    return (
        np.sign(values) * np.floor(_INITIAL_BINS_PER_DOUBLING * biased_exponents)
    ).astype(np.int64)


def _merge_bins(
    bin_ids: np.ndarray, lows: np.ndarray, highs: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Aggregate by bin ID, returning each bin's ID, min, max and total count."""
    order = bin_ids.argsort(kind="stable")
    bin_starts = np.flatnonzero(np.append(True, np.diff(bin_ids[order]) != 0))
    reductions = (
        (np.minimum, bin_ids),
        (np.minimum, lows),
        (np.maximum, highs),
        (np.add, counts),
    )
    return [ufunc.reduceat(values[order], bin_starts) for ufunc, values in reductions]
