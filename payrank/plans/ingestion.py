"""Ingest source data into typed panel tables and quarantine invalid input."""

from pyspark.sql import DataFrame

from payrank.schema import TABLE_TYPES, require_columns
from payrank.session import run_concurrently, materialize
from payrank.sources import text_export, workbooks
from payrank.sources.outputs import Output


def ingest_workbooks(files_df: DataFrame, out: Output, **metadata) -> DataFrame:
    """Publish the rows of all accepted workbooks as `landed`, and the rejected files as `quarantine`."""
    require_columns(files_df, TABLE_TYPES["panel_workbooks"], "the workbook table")
    unpacked_df = materialize(workbooks.unpack(files_df))
    statuses_df = materialize(workbooks.get_file_statuses(unpacked_df))
    (out / "quarantine").write(
        workbooks.get_rejected_files(files_df, statuses_df), **metadata
    )
    return (out / "landed").write(
        workbooks.extract_panel_rows(unpacked_df, statuses_df), **metadata
    )


def ingest_text_export(lines_df: DataFrame, out: Output) -> DataFrame:
    """Publish all parsed lines as `typed`, raw invalid lines as `quarantine` and invalid cell counts as `bad_cells`."""
    require_columns(lines_df, TABLE_TYPES["panel_text"], "the text export")
    parsed_df = materialize(text_export.parse_lines(lines_df))
    typed_df, *_ = run_concurrently(
        out.spark,
        lambda: (out / "typed").write(parsed_df.drop("received")),
        lambda: (out / "quarantine").write(text_export.get_invalid_lines(parsed_df)),
        lambda: (out / "bad_cells").write(text_export.count_invalid_cells(parsed_df)),
    )
    return typed_df
