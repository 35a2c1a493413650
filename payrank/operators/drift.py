"""Measure feature drift from the training months using the population stability index (PSI)."""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, isnotnull, isnull

from payrank.functions.sql import quoted
from payrank.operators.chunks import Chunk, map_chunks
from payrank.operators.quantiles import compute_order_statistics
from payrank.operators.splitting import TRAIN, filter_split
from payrank.schema import MONTH, SPLIT
from payrank.session import materialize, create_small_df

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Added to every bin count to keep the PSI finite when a bin is empty.
_PSEUDOCOUNT = 0.5


def psi_by_month(
    matrix: DataFrame,
    columns: Sequence[str],
    features: Sequence[str],
    n_quantiles: int = 10,
) -> DataFrame:
    """Return n_rows, n_bins and psi per feature and post-training month. PSI is 0 for an unchanged distribution.

    Bin edges are the feature's distinct training quantiles, and each bin includes its upper edge.
    Bin counts are pre-aggregated before the shuffle, so the shuffle size does not grow with the row count.
    """

    def get_quantile_ranks(n_rows: int) -> list[int]:
        return [(k * n_rows - 1) // n_quantiles for k in range(1, n_quantiles)]

    quantiles = compute_order_statistics(
        filter_split(matrix, TRAIN), columns, get_quantile_ranks
    )
    edge_rows = [
        (feature_index, feature, sorted(set(quantiles[column][1])))
        for feature_index, (column, feature) in enumerate(
            zip(columns, features, strict=True)
        )
        if column in quantiles
    ]
    edges = create_small_df(
        matrix.sparkSession,
        edge_rows,
        "number int, feature string, edges array<double>",
    )

    count_bins = partial(
        _count_bins,
        {feature_index: bin_edges for feature_index, _, bin_edges in edge_rows},
        n_quantiles,
    )
    bin_sums_sql = ", ".join(f"sum(counts[{k}])" for k in range(n_quantiles))
    shares_sql = f"transform(slice(counts, 1, n_bins), n -> (n + {_PSEUDOCOUNT}D) / (n_rows + {_PSEUDOCOUNT}D * n_bins))"
    month_sql = f"if({SPLIT} = '{TRAIN}', NULL, {MONTH}) AS {MONTH}"
    filled_df = matrix.withColumns(
        {
            name: expr(f"coalesce({quoted(name)}, double('-Infinity'))")
            for name in columns
        }
    )
    histograms_df = materialize(
        map_chunks(
            filled_df,
            columns,
            [month_sql],
            count_bins,
            f"{MONTH} date, number int, n_rows bigint, counts array<bigint>",
        )
        .join(broadcast(edges), "number")
        .groupBy("feature", MONTH, expr("size(edges) + 1 AS n_bins"))
        .agg(expr("sum(n_rows) AS n_rows"), expr(f"array({bin_sums_sql}) AS counts"))
        .withColumn("shares", expr(shares_sql))
    )

    expected_df = histograms_df.where(isnull(MONTH)).selectExpr(
        "feature", "shares AS expected"
    )
    psi_terms_sql = (
        "zip_with(shares, expected, (now, before) -> (now - before) * ln(now / before))"
    )
    actual_df = histograms_df.where(isnotnull(MONTH)).join(
        broadcast(expected_df), "feature"
    )
    return actual_df.selectExpr(
        "feature",
        MONTH,
        "n_rows",
        "n_bins",
        f"aggregate({psi_terms_sql}, 0D, (a, b) -> a + b) AS psi",
    )


def _count_bins(
    edges: dict[int, list[float]], n_bins: int, chunks: Iterable[Chunk]
) -> Iterator[pa.RecordBatch]:
    """Count one partition's rows by month, feature index and bin."""
    totals = defaultdict(int)
    for feature_values, other_columns in chunks:
        encoded_months = (
            other_columns[MONTH]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        months = encoded_months.dictionary.to_pylist()
        month_offsets = np.asarray(encoded_months.indices) * n_bins
        for feature_index, bin_edges in edges.items():
            bin_indices = len(bin_edges) - (
                feature_values[feature_index] <= np.array(bin_edges)[:, None]
            ).sum(axis=0, dtype=np.min_scalar_type(n_bins))
            counts_by_month = np.bincount(
                month_offsets + bin_indices, minlength=len(months) * n_bins
            ).reshape(-1, n_bins)
            for month, counts in zip(months, counts_by_month, strict=True):
                totals[month, feature_index] += counts
    arrow_types = {
        MONTH: pa.date32(),
        "number": pa.int32(),
        "n_rows": pa.int64(),
        "counts": pa.list_(pa.int64()),
    }
    rows = [
        dict(zip(arrow_types, (*key, counts.sum(), counts), strict=True))
        for key, counts in totals.items()
    ]
    yield pa.RecordBatch.from_pylist(rows, pa.schema(arrow_types))
