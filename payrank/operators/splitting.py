"""Split rows into train, validation and test sets by month to prevent temporal leakage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from payrank.functions.dates import first_day_of_next_month, month_key, parse_month_key
from payrank.functions.outcomes import outcome_count_aggs, pay_rate
from payrank.operators.reshaping import aggregate_to_rows
from payrank.schema import CUSTOMER, MONTH, SPLIT, get_columns_by_type
from payrank.settings import SplitCutoffs

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")


def _get_split_bounds(cutoffs: SplitCutoffs) -> tuple[str, str]:
    return (
        f"DATE'{first_day_of_next_month(cutoffs.train_end)}'",
        f"DATE'{first_day_of_next_month(cutoffs.validation_end)}'",
    )


def in_split(split: str, cutoffs: SplitCutoffs = SplitCutoffs()) -> Column:
    """Return a predicate for whether `mes` is in the split. A plain date range allows predicate pushdown."""
    validation_start, test_start = _get_split_bounds(cutoffs)
    predicates = {
        TRAIN: f"{MONTH} < {validation_start}",
        VALIDATION: f"{MONTH} >= {validation_start} AND {MONTH} < {test_start}",
        TEST: f"{MONTH} >= {test_start}",
    }
    return F.expr(predicates[split])


def with_split(df: DataFrame, cutoffs: SplitCutoffs = SplitCutoffs()) -> DataFrame:
    """Add the split column, dropping rows with a null month."""
    validation_start, test_start = _get_split_bounds(cutoffs)
    split_sql = f"""CASE
        WHEN {MONTH} < {validation_start} THEN '{TRAIN}'
        WHEN {MONTH} < {test_start} THEN '{VALIDATION}'
        ELSE '{TEST}'
    END"""
    return df.where(isnotnull(MONTH)).withColumn(SPLIT, F.expr(split_sql))


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows that `with_split` assigned to the given split."""
    return df.where(f"{SPLIT} = '{split}'")


def with_period_keys(df: DataFrame) -> DataFrame:
    """Add integer and string YYYYMM keys from a date or string month column, dropping rows without a month."""
    period_key = (
        parse_month_key(MONTH)
        if MONTH in get_columns_by_type(df, "text")
        else month_key(MONTH)
    )
    keyed_df = df.withColumn("mes_int", period_key).where("mes_int IS NOT NULL")
    return keyed_df.withColumn("mes_str", F.expr("lpad(string(mes_int), 6, '0')"))


def summarize_splits(df: DataFrame) -> DataFrame:
    """Return the row count, customer count and payment rate per split. Empty splits have zero counts."""
    per_customer_df = df.groupBy(SPLIT, CUSTOMER).agg(*outcome_count_aggs())
    count_exprs = {
        "n_rows": "n_rows",
        "customers": f"int({CUSTOMER} IS NOT NULL)",
        "labelled": "labelled",
        "payers": "payers",
    }
    row_exprs = [
        {SPLIT: f"'{split}'"}
        | {
            name: f"coalesce(sum(if({SPLIT} = '{split}', {expr}, 0)), 0)"
            for name, expr in count_exprs.items()
        }
        for split in SPLITS
    ]
    return aggregate_to_rows(per_customer_df, row_exprs).withColumn(
        "pay_rate", pay_rate()
    )
