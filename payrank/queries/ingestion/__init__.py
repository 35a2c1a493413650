"""Ingestion queries that load workbooks, text exports and the corrections feed into a panel."""

from pyspark.sql import DataFrame, SparkSession

from payrank.operators import cleaning
from payrank.operators.splitting import with_period_keys
from payrank.plans.ingestion import ingest_text_export, ingest_workbooks
from payrank.queries.inputs import create_temp_output, panel
from payrank.schema import ARREARS, BALANCE, FLAGS, LABEL, MEASURES, ROW_ID
from payrank.sources import workbooks
from payrank.sources.tables import load


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all accepted workbooks and return their typed rows, keyed by file and sheet row."""
    return ingest_workbooks(
        load(spark, data_dir, "panel_workbooks"), create_temp_output(spark)
    )


def workbook_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each workbook, reporting whether it can be loaded, what is missing and whether it is a duplicate."""
    return workbooks.validate(load(spark, data_dir, "panel_workbooks")).drop("reason")


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map workbook headers to column names and report header collisions within each file."""
    return workbooks.summarize_headers(load(spark, data_dir, "panel_workbooks"))


def text_panel_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the text export to the panel schema, listing the fields that failed to parse on each line."""
    return ingest_text_export(
        load(spark, data_dir, "panel_text"), create_temp_output(spark)
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the export's measures to numeric model inputs, filling missing or unparseable values with 0."""
    return cleaning.coerce_numeric(
        load(spark, data_dir, "panel_text").select("line_id", *MEASURES), MEASURES
    )


def narrow_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast the export's seven flags to 8-bit integers and count the values that are not 0 or 1."""
    return cleaning.downcast_flags(
        load(spark, data_dir, "panel_text").select("line_id", *FLAGS), FLAGS
    )


def period_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive sortable month keys for the export lines whose month is in a supported format."""
    return with_period_keys(load(spark, data_dir, "panel_text")).selectExpr(
        "line_id",
        "mes_int",
        "mes_str",
        "mes_int % 100 AS mes_numero",
        "int((mes_numero + 2) DIV 3) AS trimestre",
    )
