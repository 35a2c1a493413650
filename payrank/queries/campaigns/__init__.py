"""Collection campaign queries: worklists, top-scoring segments and effort allocation."""

from pyspark.sql import DataFrame, SparkSession

from payrank.functions.bands import ARREARS_BANDS, BALANCE_BANDS
from payrank.operators import ranking
from payrank.operators.cleaning import fill_missing_categories, with_month
from payrank.operators.curves import filter_evaluable_rows
from payrank.operators.lookup import bloom_prefilter
from payrank.operators.splitting import TEST
from payrank.queries.inputs import (
    MAIN_SCORE,
    SCORES,
    create_temp_output,
    panel,
    load_saved_model,
    score_log,
)
from payrank.schema import (
    ARREARS,
    BALANCE,
    CUSTOMER,
    LABEL,
    MONTH,
    PREDICTION,
    PROBABILITY,
    ROW_ID,
)

CAMPAIGN_MONTH = 202512


def top_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top decile of test rows by score, joined with the account details collectors need."""
    top_df = ranking.top_rows(score_log(spark, data_dir, TEST), MAIN_SCORE)
    segment_df = top_df.select(ROW_ID, CUSTOMER, MONTH, LABEL, MAIN_SCORE, "cutoff")
    accounts_df = bloom_prefilter(panel(spark, data_dir), top_df, ROW_ID)
    return ranking.with_account_details(
        segment_df, accounts_df, ["banco", "departamento", BALANCE, ARREARS]
    )


def approx_top_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top decile by score, using approximate cutoffs."""
    top_df = ranking.get_approx_top_rows(
        with_month(score_log(spark, data_dir)), MAIN_SCORE, MONTH
    )
    return top_df.select(ROW_ID, MONTH, CUSTOMER, MAIN_SCORE, "cutoff")


def top_segment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cutoff, payment rate, lift and payers captured at increasing top percentages of test scores."""
    return ranking.compute_lift_table(score_log(spark, data_dir, TEST), SCORES)


def risk_segment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores with actual payments for each arrears and balance segment of the test split."""
    flagged_df = ranking.flag_top(
        filter_evaluable_rows(score_log(spark, data_dir, TEST), MAIN_SCORE), MAIN_SCORE
    )
    segments = {bands.name: bands.column() for bands in (ARREARS_BANDS, BALANCE_BANDS)}
    banded_df = ranking.with_account_details(
        flagged_df, panel(spark, data_dir), [BALANCE, ARREARS]
    ).withColumns(segments)
    return ranking.compute_segment_lift(
        fill_missing_categories(banded_df, list(segments)), MAIN_SCORE, list(segments)
    )
