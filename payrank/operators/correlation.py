"""Single-pass Pearson correlations for many column pairs, using pairwise-complete observations.

SQL would need several aggregates per pair, which exceeds codegen limits at about a dozen columns, and
MLlib's correlation matrix cannot skip missing values. Instead, each task aggregates its partition to a
few moments per pair with NumPy, and Spark merges the partial results.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, expr, max_by

from payrank.functions.sql import quoted
from payrank.operators.reshaping import rank_summary_rows
from payrank.session import create_small_df

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MOMENTS = ("n", "mean_a", "mean_b", "squares_a", "squares_b", "products")
_PAIR_COLUMNS = ("column_a", "column_b")


def compute_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return the complete row count and Pearson correlation for each column pair.

    The correlation is null if there are fewer than two complete rows or either column is constant on them.
    """
    names = sorted({name for pair in pairs for name in pair})
    left, right = (
        np.array([names.index(pair[side]) for pair in pairs]) for side in (0, 1)
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((len(_MOMENTS), len(pairs)))
        with np.errstate(all="ignore"):
            for batch in batches:
                values = np.stack(
                    [column.to_numpy(zero_copy_only=False) for column in batch.columns]
                )
                moments = _merge_moments(moments, _compute_moments(values, left, right))
        yield pa.record_batch(
            [*map(pa.array, zip(*pairs, strict=True)), *moments],
            names=[*_PAIR_COLUMNS, *_MOMENTS],
        )

    schema = ", ".join(
        [
            *(f"{name} string" for name in _PAIR_COLUMNS),
            *(f"{name} double" for name in _MOMENTS),
        ]
    )
    numeric_df = df.selectExpr(
        *(f"double({quoted(name)}) AS c{index}" for index, name in enumerate(names))
    )
    all_pairs_df = create_small_df(
        df.sparkSession, pairs, "column_a string, column_b string"
    )
    moments_df = (
        numeric_df.mapInArrow(aggregate_partition, schema)
        .where("n > 0")
        .unionByName(all_pairs_df, allowMissingColumns=True)
    )

    # Shift the means by the largest partition's mean, so that a constant column has exactly zero variance.
    pair_window = Window.partitionBy(*_PAIR_COLUMNS)
    shifts = {
        f"shift_{s}": col(f"mean_{s}") - max_by(f"mean_{s}", "n").over(pair_window)
        for s in "ab"
    }

    def pooled_moment_sql(moment: str, x: str, y: str) -> str:
        return f"(sum({moment} + n * shift_{x} * shift_{y}) - sum(n * shift_{x}) * sum(n * shift_{y}) / sum(n))"

    denominator = f"sqrt({pooled_moment_sql('squares_a', 'a', 'a')}) * sqrt({pooled_moment_sql('squares_b', 'b', 'b')})"
    return (
        moments_df.withColumns(shifts)
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            expr("bigint(coalesce(sum(n), 0)) AS n_pairs"),
            expr(
                f"nanvl(try_divide({pooled_moment_sql('products', 'a', 'b')}, {denominator}), NULL) AS r"
            ),
        )
        .selectExpr(
            *_PAIR_COLUMNS,
            "n_pairs",
            "if(abs(r) > 1 OR column_a = column_b, signum(r), r) AS correlation",
        )
    )


def _centre(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean of each row of `values` and the deviations from it, which are exactly 0 for a constant row."""
    shifted = values - values[:, :1]
    offset = shifted.mean(axis=1, keepdims=True)
    return (values[:, :1] + offset)[:, 0], shifted - offset


def _compute_moments(
    values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the _MOMENTS of each column pair for one batch. `values` has shape (n_columns, n_rows)."""
    finite_mask = np.isfinite(values)
    if finite_mask.size and finite_mask.all():
        means, deviations = _centre(values)
        sums = np.einsum("ik,jk->ij", deviations, deviations)
        count = np.full(len(left), values.shape[1])
        return np.stack(
            [
                count,
                means[left],
                means[right],
                sums[left, left],
                sums[right, right],
                sums[left, right],
            ]
        )

    moments = np.zeros((len(_MOMENTS), len(left)))
    for index, (a, b) in enumerate(zip(left, right, strict=True)):
        both_finite = finite_mask[a] & finite_mask[b]
        if both_finite.any():
            means, (x, y) = _centre(
                np.stack([values[a][both_finite], values[b][both_finite]])
            )
            moments[:, index] = (
                len(x),
                *means,
                (x * x).sum(),
                (y * y).sum(),
                (x * y).sum(),
            )
    return moments


def _merge_moments(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    count = first[0] + second[0]
    second_weight = second[0] / np.maximum(count, 1)
    delta_a, delta_b = deltas = second[1:3] - first[1:3]
    correction = (
        first[0]
        * second_weight
        * np.stack([delta_a, delta_b, delta_a])
        * np.stack([delta_a, delta_b, delta_b])
    )
    return np.vstack(
        [
            count,
            first[1:3] + deltas * second_weight,
            first[3:] + second[3:] + correction,
        ]
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the full correlation matrix in long format. The upper triangle and diagonal are computed and mirrored."""
    upper_triangle_df = compute_correlations(
        df, list(combinations_with_replacement(columns, 2))
    )
    symmetric_pairs = "array(struct(column_a, column_b), struct(column_b AS column_a, column_a AS column_b))"
    return upper_triangle_df.selectExpr(
        f"inline(array_distinct({symmetric_pairs}))", "n_pairs", "correlation"
    )


def target_correlations(
    df: DataFrame, columns: Sequence[str], target_col: str
) -> DataFrame:
    """Rank `columns` by their signed correlation with `target_col`, highest first."""
    correlations_df = compute_correlations(df, [(name, target_col) for name in columns])
    renamed_df = correlations_df.selectExpr(
        "column_a AS column_name", "n_pairs", "correlation"
    )
    return rank_summary_rows(
        renamed_df, [desc_nulls_last("correlation"), "column_name"], "correlation_rank"
    )


def find_collinear_pairs(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.8
) -> DataFrame:
    """Return the unique feature pairs whose absolute correlation is at least `threshold`."""
    correlations_df = compute_correlations(df, list(combinations(sorted(columns), 2)))
    collinear_df = correlations_df.where(F.abs("correlation") >= threshold)
    return collinear_df.selectExpr(
        "column_a AS feature_a", "column_b AS feature_b", "correlation"
    )
