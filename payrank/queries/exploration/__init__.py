"""Exploratory queries on the raw panel: column profiles, payment rates and correlations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrank.functions.bands import ARREARS_BANDS
from payrank.operators import correlation, profiling
from payrank.operators.cleaning import with_debt_age, with_month
from payrank.operators.features import with_contact_total
from payrank.operators.history import with_history
from payrank.operators.rates import compute_payment_rates
from payrank.operators.splitting import with_split
from payrank.plans import exploration
from payrank.queries.inputs import create_temp_output, panel
from payrank.schema import (
    CUSTOMER,
    DEBT_AGE,
    DEBT_START,
    LABEL,
    MEASURES,
    MONTH,
    ROW_ID,
    SPLIT,
    TEXT_COLUMNS,
    UNKNOWN,
    get_columns_by_type,
)


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full exploratory analysis as one job and return one summary row per column."""
    return exploration.explore(panel(spark, data_dir), create_temp_output(spark))


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's row and column counts, and each column's data type and type category."""
    return profiling.shape(panel(spark, data_dir).drop(ROW_ID))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column, in descending order."""
    return profiling.nulls(panel(spark, data_dir).drop(ROW_ID))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct and duplicate values per column, ordered by descending duplicate count."""
    return profiling.duplicates(panel(spark, data_dir).drop(ROW_ID))


def approx_profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct and duplicate value counts per column."""
    return profiling.approx_duplicates(panel(spark, data_dir).drop(ROW_ID))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of the measures and the label."""
    df = panel(spark, data_dir)
    return profiling.describe_numbers(df, profiling.quartiles(df, [*MEASURES, LABEL]))


def approx_profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the numeric profile in a single pass, using approximate quartiles."""
    return profiling.approx_describe_numbers(panel(spark, data_dir), [*MEASURES, LABEL])


def profile_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, min, max and quartiles of the parsed months and debt start dates."""
    return profiling.describe_dates(
        with_debt_age(with_month(panel(spark, data_dir))), [MONTH, DEBT_START]
    )


def _load_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    df = panel(spark, data_dir)
    return df.select(get_columns_by_type(df, "text"))


def profile_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and mode of each text column."""
    text_df = _load_text_columns(spark, data_dir)
    return profiling.describe_text(profiling.value_counts(text_df), text_df.columns)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full frequency table of each text column, to help identify spellings to normalise."""
    return profiling.compute_value_shares(
        exploration.label_unknown_gender(_load_text_columns(spark, data_dir))
    )


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight most frequent values of each text column."""
    return profiling.top_values(
        profiling.value_counts(_load_text_columns(spark, data_dir))
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer IDs and text values with a frequency of at least 1%, such as placeholder IDs."""
    return profiling.approx_frequent_values(
        panel(spark, data_dir), [CUSTOMER, *TEXT_COLUMNS]
    )


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in the amount columns and debt age using the interquartile range (IQR) rule."""
    df = with_debt_age(panel(spark, data_dir))
    return profiling.outliers(df, profiling.quartiles(df, exploration.OUTLIER_COLUMNS))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed debt start date and debt age of the first ten and last five rows, to spot-check a load."""
    return with_debt_age(
        profiling.preview(panel(spark, data_dir).select(ROW_ID, DEBT_START))
    )


def rate_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payment rate per month."""
    return exploration.compute_monthly_rates(panel(spark, data_dir))


def rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payment rate for each value of every non-numeric column, in descending order."""
    return exploration.compute_rates_by_category(panel(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric columns, using pairwise-complete observations."""
    return correlation.correlation_matrix(
        with_debt_age(panel(spark, data_dir)), exploration.NUMERIC_COLUMNS
    )


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric columns by their correlation with the payment label."""
    return correlation.target_correlations(
        with_debt_age(panel(spark, data_dir)), [*MEASURES, DEBT_AGE], LABEL
    )
