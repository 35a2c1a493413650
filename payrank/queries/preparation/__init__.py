"""Data preparation queries: cleaning, feature engineering and temporal splits of the raw panel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from payrank.operators import features, history
from payrank.operators.cleaning import nullify_non_finite, with_debt_age, with_month
from payrank.operators.ordering import with_row_number
from payrank.operators.splitting import summarize_splits, with_split
from payrank.plans.preparation import store_cleaned, store_features, store_splits
from payrank.queries.inputs import create_temp_output, panel
from payrank.schema import (
    CATEGORIES,
    CUSTOMER,
    DEBT_AGE,
    DEBT_START,
    LABEL,
    MEASURES,
    MONTH,
    MONTHS_SINCE_PAYMENT,
    ROW_ID,
    SPLIT,
)


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every panel row: parse dates, normalise gender, fill missing categories and add debt age."""
    cleaned_df = store_cleaned(panel(spark, data_dir), create_temp_output(spark))
    return cleaned_df.selectExpr(
        ROW_ID, CUSTOMER, MONTH, *CATEGORIES, DEBT_START, DEBT_AGE, *MEASURES, LABEL
    )


def panel_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a global row number ordered by customer and month, with nulls last."""
    df = with_month(panel(spark, data_dir)).select(ROW_ID, CUSTOMER, MONTH)
    return with_row_number(
        df,
        [],
        [isnull(CUSTOMER), CUSTOMER, isnull(MONTH), MONTH, ROW_ID],
        "panel_position",
    )


def missing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing payment history and debt start dates, and impute months since the last payment."""
    flagged_df = features.with_missing_flags(
        with_debt_age(nullify_non_finite(panel(spark, data_dir)))
    )
    return flagged_df.select(ROW_ID, *features.MISSING_FLAGS, MONTHS_SINCE_PAYMENT)


def business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's arrears ratio and interaction term, contact total and recent-payment flag."""
    df = features.with_business_features(nullify_non_finite(panel(spark, data_dir)))
    return df.select(ROW_ID, *features.BUSINESS_FEATURES)


def band_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each row's balance, arrears and debt age into bands."""
    return features.with_bands(with_debt_age(panel(spark, data_dir))).select(
        ROW_ID, *features.BAND_COLUMNS
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each row's month number, quarter and season flags."""
    return features.with_calendar(with_month(panel(spark, data_dir))).select(
        ROW_ID, *features.CALENDAR_FEATURES
    )


def _load_history_features(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    df = with_month(nullify_non_finite(panel(spark, data_dir))).where(
        isnotnull(CUSTOMER)
    )
    return history.with_history(features.with_contact_total(df)).selectExpr(
        ROW_ID, CUSTOMER, *columns
    )


def history_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags 1 to 3 of payment, balance and arrears, and lag 1 of the contact total, per customer."""
    return _load_history_features(spark, data_dir, history.LAG_COLUMNS)


def history_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing means and row-over-row changes of balance and arrears, per customer."""
    return _load_history_features(spark, data_dir, history.TREND_COLUMNS)


def payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer's prior payments, tenure, payment success ratio and unpaid streak as of each row."""
    return _load_history_features(spark, data_dir, history.PAYMENT_COLUMNS)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of all row-level and history features used for training and scoring."""
    return store_features(panel(spark, data_dir), create_temp_output(spark))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a month key and split to each row with a valid month."""
    return store_splits(panel(spark, data_dir), create_temp_output(spark)).select(
        ROW_ID, "mes_int", "mes_str", SPLIT
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and payment rate of the training, validation and test splits."""
    return summarize_splits(with_split(with_month(panel(spark, data_dir))))
