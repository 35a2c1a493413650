"""Reshaping, aggregation and ranking helpers shared across operators."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from payrank.functions.sql import quoted, sql_string_literal
from payrank.session import create_small_df


def melt(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot `columns` into `column_name` and `category` (the value), retaining the `keep` columns."""
    return df.unpivot(
        list(keep), [quoted(name) for name in columns], "column_name", "category"
    )


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, str]],
) -> DataFrame:
    """Compute one summary row per column in a single pass. `build_aggs` returns a column's named SQL aggregates."""
    return aggregate_to_rows(
        df,
        [
            {"column_name": sql_string_literal(name), **build_aggs(name)}
            for name in columns
        ],
    )


def aggregate_to_rows(
    df: DataFrame,
    row_exprs: Sequence[Mapping[str, str]],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute one row per group for each mapping of named SQL aggregates in `row_exprs`, in a single pass.

    Without `group_cols`, every output row is returned even if `df` is empty.
    """
    aggregated_df = df.groupBy(*group_cols).agg(
        expr(f"{_build_struct_array_sql(row_exprs)} AS lines")
    )
    return aggregated_df.selectExpr(*group_cols, "inline(lines)")


def explode_to_rows(
    df: DataFrame, row_exprs: Sequence[Mapping[str, str]], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each input row into one row per mapping of named SQL expressions in `row_exprs`."""
    return df.selectExpr(*keep, f"inline({_build_struct_array_sql(row_exprs)})")


def _build_struct_array_sql(row_exprs: Sequence[Mapping[str, str]]) -> str:
    structs = (
        ", ".join(f"{sql} AS {quoted(name)}" for name, sql in exprs.items())
        for exprs in row_exprs
    )
    return f"array({', '.join(f'struct({fields})' for fields in structs)})"


def with_placeholder_rows(
    df: DataFrame, key_col: str, key_values: Sequence[str]
) -> DataFrame:
    """Add an otherwise null row per key value, so that grouping by `key_col` includes keys with no data."""
    placeholders_df = create_small_df(
        df.sparkSession, [(value,) for value in key_values], f"{key_col} string"
    )
    return df.unionByName(placeholders_df, allowMissingColumns=True)


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, with their row number in `rank_col`.

    Spark also applies the limit before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(f"{rank_col} <= {n}")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `version_cols` values."""
    return get_top_n_per_key(
        df, keys, [desc(name) for name in version_cols], 1, "_rank"
    ).drop("_rank")


def rank_summary_rows(
    summary_df: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a global row number to a summary whose size does not depend on the data, such as one row per column."""
    return summary_df.withColumn(
        rank_col, F.row_number().over(Window.orderBy(*order_by))
    )
