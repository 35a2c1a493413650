"""Column profiling. Each profile takes a fixed number of passes, regardless of the number of columns.

Strings are compared exactly, and NaN and infinite values are treated as missing.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, desc, expr

from payrank.functions.sql import double_literal, quoted, sql_string_literal
from payrank.operators.cleaning import nullify_non_finite
from payrank.operators.quantiles import compute_percentiles
from payrank.operators.reshaping import (
    get_top_n_per_key,
    melt,
    aggregate_per_column,
    rank_summary_rows,
    with_placeholder_rows,
)
from payrank.schema import ROW_ID, classify_type

QUARTILES = {"q1": 25, "median": 50, "q3": 75}
Quartiles = Mapping[str, Sequence[float | None]]

# Sketch sizes: ranks within 0.05%, distinct counts within about 0.4%, frequencies within 0.03%.
_RANK_ACCURACY = 2_000
_DISTINCT_PRECISION = 16
_MAX_TRACKED_VALUES = 10_000


def shape(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and kind, with the table's row and column counts."""

    def build_aggs(name: str) -> dict[str, str]:
        data_type = df.schema[name].dataType
        return {
            "position": str(df.columns.index(name) + 1),
            "data_type": sql_string_literal(data_type.simpleString()),
            "kind": sql_string_literal(classify_type(data_type)),
            "n_rows": "count(*)",
            "n_columns": str(len(df.columns)),
        }

    return aggregate_per_column(df, df.columns, build_aggs)


def nulls(df: DataFrame) -> DataFrame:
    """Count missing values per column and rank columns by descending count."""
    counts_df = aggregate_per_column(
        nullify_non_finite(df),
        df.columns,
        lambda name: {
            "kind": sql_string_literal(classify_type(df.schema[name].dataType)),
            "n_rows": "count(*)",
            "null_count": f"count(*) - count({quoted(name)})",
        },
    )
    return rank_summary_rows(
        counts_df, [desc("null_count"), "column_name"], "null_rank"
    )


def duplicates(df: DataFrame) -> DataFrame:
    """Compute exact distinct and duplicate counts per column, ranked by most duplicates. Null counts as a value."""
    cleaned_df = nullify_non_finite(df)
    columns_by_type = {}
    for name, dtype in df.dtypes:
        columns_by_type.setdefault(dtype, []).append(name)
    # Count columns of the same type together to avoid casting every number to a string.
    count_dfs = [
        melt(cleaned_df, names)
        .groupBy("column_name", "category")
        .count()
        .drop("category")
        for names in columns_by_type.values()
    ]
    summary_df = (
        with_placeholder_rows(
            reduce(DataFrame.unionByName, count_dfs), "column_name", df.columns
        )
        .groupBy("column_name")
        .agg(
            expr("count(count) AS n_distinct"),
            expr("coalesce(sum(count - 1), 0) AS duplicates"),
        )
    )
    return rank_summary_rows(
        summary_df, [desc("duplicates"), "column_name"], "duplicate_rank"
    )


def approx_duplicates(df: DataFrame) -> DataFrame:
    """Estimate `duplicates` with one HyperLogLog sketch per column, without shuffling values."""
    dtypes = dict(df.dtypes)

    def build_aggs(name: str) -> dict[str, str]:
        # Hash so that null and the empty string each count as a value; adding 0 normalizes -0.0 to 0.0.
        value_sql = f"{quoted(name)} + 0" if dtypes[name] == "double" else quoted(name)
        sketch_sql = f"hll_sketch_agg(xxhash64({value_sql}), {_DISTINCT_PRECISION})"
        return {
            "n_rows": "count(*)",
            "n_distinct": f"least(hll_sketch_estimate({sketch_sql}), count(*))",
        }

    estimates_df = aggregate_per_column(nullify_non_finite(df), df.columns, build_aggs)
    return estimates_df.withColumn("duplicates", expr("n_rows - n_distinct"))


def quartiles(df: DataFrame, columns: Sequence[str]) -> Quartiles:
    """Compute the exact q1, median and q3 of each numeric column."""
    return compute_percentiles(df, columns, list(QUARTILES.values()))


def _build_summary_aggregates(
    name: str, quartile_exprs: Sequence[str]
) -> dict[str, str]:
    value_sql = f"double({quoted(name)})"
    return {
        "n_values": f"count({value_sql})",
        "mean": f"avg({value_sql})",
        "stddev": f"stddev_samp({value_sql})",
        "min_value": f"min({value_sql})",
        **dict(zip(QUARTILES, quartile_exprs, strict=True)),
        "max_value": f"max({value_sql})",
    }


def describe_numbers(df: DataFrame, column_quartiles: Quartiles) -> DataFrame:
    """Return count, mean, sample standard deviation, min, max and quartiles for columns in `column_quartiles`."""
    return aggregate_per_column(
        nullify_non_finite(df),
        list(column_quartiles),
        lambda name: _build_summary_aggregates(
            name, [*map(double_literal, column_quartiles[name])]
        ),
    )


def approx_describe_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `describe_numbers` in a single pass, approximating quartiles with a quantile sketch."""

    def build_aggs(name: str) -> dict[str, str]:
        sketch_sql = f"percentile_approx(double({quoted(name)}), array(0.25, 0.5, 0.75), {_RANK_ACCURACY})"
        return _build_summary_aggregates(
            name, [f"{sketch_sql}[{index}]" for index in range(len(QUARTILES))]
        )

    return aggregate_per_column(nullify_non_finite(df), columns, build_aggs)


def describe_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return count, mean, min, max and quartiles for date columns, rounding dates down to the day."""
    epoch_days_df = df.selectExpr(
        *(f"unix_date({quoted(name)}) AS {quoted(name)}" for name in columns)
    )
    stat_cols = ("mean", "min_value", *QUARTILES, "max_value")
    return describe_numbers(
        epoch_days_df, quartiles(epoch_days_df, columns)
    ).selectExpr(
        "column_name",
        "n_values",
        *(f"date_from_unix_date(int(floor({name}))) AS {name}" for name in stat_cols),
    )


def outliers(
    df: DataFrame,
    column_quartiles: Quartiles,
    iqr_multiplier: float = 1.5,
    weight: str = "1",
) -> DataFrame:
    """Count values more than `iqr_multiplier` IQRs below q1 or above q3, weighting each row by `weight`."""

    def build_aggs(name: str) -> dict[str, str]:
        q1, _, q3 = map(double_literal, column_quartiles[name])
        margin = f"{double_literal(iqr_multiplier)} * ({q3} - {q1})"
        low, high = f"{q1} - {margin}", f"{q3} + {margin}"
        outlier_count_sql = f"coalesce(sum(if({quoted(name)} < {low} OR {quoted(name)} > {high}, {weight}, 0)), 0)"
        return {
            "q1": q1,
            "q3": q3,
            "low_fence": low,
            "high_fence": high,
            "outliers": outlier_count_sql,
        }

    return aggregate_per_column(
        nullify_non_finite(df), list(column_quartiles), build_aggs
    )


def value_counts(df: DataFrame) -> DataFrame:
    """Count occurrences of each non-null value per column. All columns must be strings."""
    melted_df = melt(df, df.columns).where("category IS NOT NULL")
    return melted_df.groupBy("column_name", "category").agg(count("*").alias("n_rows"))


def compute_value_shares(df: DataFrame) -> DataFrame:
    """Return `value_counts` with each value's relative frequency within its column."""
    totals_df = aggregate_per_column(
        df, df.columns, lambda name: {"total": f"count({quoted(name)})"}
    )
    joined_df = value_counts(df).join(broadcast(totals_df), "column_name")
    return joined_df.selectExpr(
        "column_name", "category", "n_rows", "n_rows / total AS share"
    )


def top_values(counts_df: DataFrame, n: int = 8) -> DataFrame:
    """Return the `n` most frequent values per column from `value_counts` output, breaking ties lexicographically."""
    top_df = get_top_n_per_key(
        counts_df, ["column_name"], [desc("n_rows"), "category"], n, "value_rank"
    )
    return top_df.select("column_name", "value_rank", "category", "n_rows")


def describe_text(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count, distinct count and mode from `value_counts` output."""
    mode_sql = "min(if(n_rows IS NULL, NULL, struct(-n_rows, category)))"
    return (
        with_placeholder_rows(counts_df, "column_name", columns)
        .groupBy("column_name")
        .agg(
            expr("coalesce(sum(n_rows), 0) AS n_values"),
            expr("count(n_rows) AS n_distinct"),
            expr(f"{mode_sql}.category AS top_value"),
            expr("max(n_rows) AS top_count"),
        )
    )


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find values with a relative frequency of at least `min_share`, using one frequency sketch per column.

    The threshold is lowered to 75% of `min_share` so that sketch error causes no false negatives.
    """
    threshold = 0.75 * min_share
    n_candidates = int(1 / threshold) + 2
    max_tracked = max(_MAX_TRACKED_VALUES, 50 * n_candidates)

    def build_aggs(name: str) -> dict[str, str]:
        top_k_sql = f"approx_top_k({quoted(name)}, {n_candidates}, {max_tracked}) FILTER (WHERE {quoted(name)} IS NOT NULL)"
        return {
            "n_values": f"count({quoted(name)})",
            "top": f"CAST({top_k_sql} AS array<struct<category: string, n_rows: bigint>>)",
        }

    return (
        aggregate_per_column(df, columns, build_aggs)
        .selectExpr("column_name", "n_values", "inline(top)")
        .where(f"n_rows >= {double_literal(threshold)} * n_values")
        .select("column_name", "category", "n_values", "n_rows")
    )


def preview(df: DataFrame, head: int = 10, tail: int = 5) -> DataFrame:
    """Return the first `head` and last `tail` rows by `row_id`, tagged with a `side` column."""
    head_df = df.orderBy(ROW_ID).limit(head).selectExpr("'head' AS side", "*")
    tail_df = df.orderBy(desc(ROW_ID)).limit(tail).selectExpr("'tail' AS side", "*")
    return head_df.unionByName(tail_df)
