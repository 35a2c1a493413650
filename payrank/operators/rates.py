"""Payment rates by month, segment and category value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from payrank.functions.outcomes import is_labelled, outcome_count_aggs, pay_rate
from payrank.operators.ordering import with_row_number
from payrank.operators.reshaping import melt
from payrank.schema import LABEL
from payrank.session import materialize


def compute_payment_rates(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the row count, labelled count, payer count and payment rate per group."""
    return (
        df.groupBy(*group_cols)
        .agg(*outcome_count_aggs())
        .withColumn("pay_rate", pay_rate())
    )


def roll_up_rates(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Roll up finer-grained `n_rows`, `labelled` and `payers` counts and recompute the payment rate."""
    sums = (F.sum(name).alias(name) for name in ("n_rows", "labelled", "payers"))
    return counts_df.groupBy(*group_cols).agg(*sums).withColumn("pay_rate", pay_rate())


def compute_category_rates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the payment rate for each non-null value of the string or date columns, ranked per column."""
    string_casts = {name: col(name).cast("string") for name in columns}
    melted_df = melt(
        df.where(is_labelled()).withColumns(string_casts), columns, keep=[LABEL]
    )
    return rank_rates(
        compute_payment_rates(
            melted_df.where("category IS NOT NULL"), ["column_name", "category"]
        )
    )


def rank_rates(rates_df: DataFrame) -> DataFrame:
    """Rank each column's categories by descending payment rate."""
    materialized_df = materialize(rates_df.drop("labelled"))
    return with_row_number(
        materialized_df, ["column_name"], [-col("pay_rate"), "category"], "rate_rank"
    )
