"""Streaming queries. Each runs a job over all available data in a table and returns the result."""

from pyspark.sql import DataFrame, SparkSession
from payrank.queries.inputs import MAIN_SCORE, create_temp_output, load_saved_model
from payrank.schema import ARREARS, BALANCE, LABEL
from payrank.sources.tables import read_stream, table_path
from payrank.streaming.customers import CustomerHistoryJob
from payrank.streaming.delivery import run
from payrank.streaming.feed import (
    DailyQualityJob,
    PanelUpsertJob,
    PaymentRatesJob,
    ScoringJob,
)
from payrank.streaming.landing import WorkbookIngestionJob
from payrank.streaming.monitoring import ThresholdSweepJob


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, table), table)


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest workbooks as they arrive and return the ingestion result for each."""
    return run(
        WorkbookIngestionJob(create_temp_output(spark)),
        _read_table_stream(spark, data_dir, "panel_workbooks"),
    )


def stream_rate_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment rates per month and lender from the latest version of each feed record."""
    return run(
        PaymentRatesJob(create_temp_output(spark)),
        _read_table_stream(spark, data_dir, "panel_feed"),
    )


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's payment history incrementally from panel rows, which may arrive out of order."""
    return run(
        CustomerHistoryJob(create_temp_output(spark)),
        _read_table_stream(spark, data_dir, "debt_panel"),
    )


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feed message once with the saved `basic` model."""
    job = ScoringJob(
        create_temp_output(spark), load_saved_model(spark, data_dir, "basic")
    )
    return run(job, _read_table_stream(spark, data_dir, "panel_feed"))


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's duplicate deliveries and data quality issues by send date."""
    return run(
        DailyQualityJob(create_temp_output(spark)),
        _read_table_stream(spark, data_dir, "panel_feed"),
    )


def stream_threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the main model's confusion counts and metrics per month and threshold as labels arrive."""
    return run(
        ThresholdSweepJob(create_temp_output(spark), MAIN_SCORE),
        _read_table_stream(spark, data_dir, "score_log"),
    )
