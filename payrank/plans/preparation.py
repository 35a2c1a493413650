"""Write the cleaned panel, its features and its time-based splits."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from payrank.operators.cleaning import clean, with_month
from payrank.operators.debt_dates import infer_debt_date_formats
from payrank.operators.features import build_features
from payrank.operators.splitting import with_period_keys, with_split
from payrank.schema import CUSTOMER, MONTH, ROW_ID, SPLIT, TABLE_TYPES, require_columns
from payrank.settings import AS_OF, SplitCutoffs
from payrank.sources.outputs import Output


def store_cleaned(
    panel: DataFrame, out: Output, as_of: date = AS_OF, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Publish `cleaned`, globally sorted by customer, month and row id when its files are read in name order.

    Range partitioning is used instead of partitioning by customer, so a skewed customer spans several tasks.
    If `date_formats` is given, debt dates are parsed with them and stored with their raw text and format.
    """
    require_columns(panel, TABLE_TYPES["debt_panel"], "the panel")
    if date_formats:
        panel = infer_debt_date_formats(panel, date_formats)
    # Parse only the month before sorting, because range partitioning reads its input twice.
    sorted_df = with_month(panel).orderBy(CUSTOMER, asc_nulls_last(MONTH), ROW_ID)
    return (out / "cleaned").write(clean(sorted_df, as_of))


def store_features(panel: DataFrame, out: Output, as_of: date = AS_OF) -> DataFrame:
    """Publish `feature_table`, partitioned by month."""
    require_columns(panel, TABLE_TYPES["debt_panel"], "the panel")
    return (out / "feature_table").write(
        build_features(panel, as_of), partition_by=[MONTH]
    )


def store_splits(
    panel: DataFrame, out: Output, cutoffs: SplitCutoffs = SplitCutoffs()
) -> DataFrame:
    """Publish `splits`, partitioned into train, validation and test."""
    require_columns(panel, TABLE_TYPES["debt_panel"], "the panel")
    splits_df = with_split(with_period_keys(with_month(panel)), cutoffs)
    return (out / "splits").write(splits_df, partition_by=[SPLIT])
