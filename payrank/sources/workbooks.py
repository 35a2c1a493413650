"""Read panel rows from XLSX workbooks.

The input is a DataFrame of `file_id`, `file_name`, `received_at` and `payload`. Workbooks are parsed
on the executors, with large ones split into parallel slices. Invalid files are reported and never
fail the job.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr
from pyspark.sql.pandas.types import from_arrow_schema

from payrank.functions.numbers import parse_number
from payrank.operators.lookup import fits_broadcast, join_lookup_tables
from payrank.schema import DEBT_START, PANEL_COLUMNS, PANEL_TYPES
from payrank.session import materialize, option, get_parallelism
from payrank.sources import xlsx

ROW_KEY = ("file_id", "sheet_row")

# Cap the slice count, since each slice decompresses the whole file and a sheet has at most 2^20 rows.
_MAX_SLICES = 8

_EXPECTED_HEADERS_SQL = f"array({', '.join(map(repr, sorted(PANEL_COLUMNS)))})"


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read .xlsx files into a workbook DataFrame. `file_id` is a hash of the file path."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.[xX][lL][sS][xX]", recursiveFileLookup=True
    )
    return reader.load(folder).selectExpr(
        "xxhash64(path) AS file_id",
        "_metadata.file_name AS file_name",
        "CAST(modificationTime AS timestamp_ntz) AS received_at",
        "content AS payload",
    )


def unpack(
    workbooks_df: DataFrame, columns: Sequence[str] = PANEL_COLUMNS
) -> DataFrame:
    """Parse workbooks into the raw sheet rows and per-slice reports used by the rest of this module.

    A file is split into slices only if it exceeds the average number of bytes per task.
    """
    spark = workbooks_df.sparkSession
    bytes_per_task = workbooks_df.selectExpr(
        "coalesce(sum(octet_length(payload)), 0)"
    ).first()[0] // get_parallelism(spark)
    slice_bytes = max(bytes_per_task, option(spark, "workbookSliceBytes"))
    slice_count_sql = (
        f"int(least(octet_length(payload) DIV {slice_bytes} + 1, {_MAX_SLICES}))"
    )
    # Parsing compressed data costs far more than shuffling it, so repartition to balance the load.
    return (
        workbooks_df.selectExpr("file_id", "payload", f"{slice_count_sql} AS slices")
        .selectExpr(
            "file_id",
            "payload",
            "explode(sequence(0, slices - 1)) AS slice_no",
            "slices",
        )
        .repartition(get_parallelism(spark), "file_id", "slice_no")
        .mapInArrow(
            partial(xlsx.unpack, tuple(columns)),
            from_arrow_schema(xlsx.UNPACKED_SCHEMA),
        )
    )


def _aggregate_file_reports(unpacked_df: DataFrame) -> DataFrame:
    reports_by_file = unpacked_df.where("sheet_row IS NULL").groupBy("file_id")
    return reports_by_file.agg(
        *map(
            expr,
            (
                "max(error) AS error",
                "max(headers) AS headers",
                "sum(data_rows) AS data_rows",
            ),
        )
    )


def get_file_statuses(unpacked_df: DataFrame) -> DataFrame:
    """Return each file's status, missing columns, extra column count, row count and any rejection reason."""
    return (
        _aggregate_file_reports(unpacked_df)
        .selectExpr("file_id", "error", "data_rows", "headers.column_name AS names")
        .selectExpr(
            "*",
            f"array_join(array_except({_EXPECTED_HEADERS_SQL}, names), ',') AS missing",
            "array_distinct(filter(names, (name, i) -> array_position(names, name) <= i)) AS repeated",
        )
        .selectExpr(
            "file_id",
            """CASE
                WHEN error IS NOT NULL THEN 'unreadable'
                WHEN size(repeated) > 0 THEN 'duplicate_header'
                WHEN missing != '' THEN 'missing_column'
                ELSE 'ok'
            END AS status""",
            "if(error IS NULL, missing, NULL) AS missing_columns",
            f"if(error IS NULL, size(filter(names, name -> NOT array_contains({_EXPECTED_HEADERS_SQL}, name))), NULL)"
            " AS extra_columns",
            "if(error IS NULL, data_rows, NULL) AS data_rows",
            """CASE
                WHEN error IS NOT NULL THEN error
                WHEN size(repeated) > 0 THEN 'repeated headers: ' || array_join(repeated, ',')
                WHEN missing != '' THEN 'missing columns: ' || missing
            END AS reason""",
        )
    )


def get_rejected_files(workbooks_df: DataFrame, statuses_df: DataFrame) -> DataFrame:
    """Return the metadata, status and rejection reason of each rejected file."""
    rejected_df = statuses_df.where("status != 'ok'").select(
        "file_id", "status", "reason"
    )
    return workbooks_df.drop("payload").join(rejected_df, "file_id").hint("rebalance")


def extract_panel_rows(unpacked_df: DataFrame, statuses_df: DataFrame) -> DataFrame:
    """Return the rows of accepted files, cast to the panel schema. Cells that cannot be cast become null."""
    rejected_df = statuses_df.where("status != 'ok'").select("file_id", "status")
    rows_df = unpacked_df.where("sheet_row IS NOT NULL")
    accepted_df = join_lookup_tables(
        rows_df, {"file_id": rejected_df}, "sheet_row", fits_broadcast(rejected_df)
    ).where("status IS NULL")
    text_df = accepted_df.select(
        *ROW_KEY, *(_cell_text(name, index) for index, name in enumerate(PANEL_COLUMNS))
    )
    return text_df.withColumns(
        {
            name: parse_number(name, data_type)
            for name, data_type in PANEL_TYPES.items()
            if data_type != "string"
        }
    )


def _cell_text(name: str, index: int) -> Column:
    """Return a cell as text, formatting Excel date serials and nulling numeric text that is not a plain decimal."""
    cell = f"cells[{index}]"
    is_number = f"getbit(numbers, {index}) = 1"
    if name == DEBT_START:
        # Excel serials count days from 1899-12-30; the bounds correspond to the years 1 and 9999.
        serial = f"try_cast({cell} AS double)"
        date_sql = f"string(date_add(DATE'1899-12-30', int(floor({serial}))))"
        cell = f"if({is_number}, if({serial} >= -693593 AND {serial} < 2958466, {date_sql}, NULL), {cell})"
    elif PANEL_TYPES[name] != "string":
        cell = f"if({is_number} OR {cell} NOT RLIKE '[^0-9.+-]', {cell}, NULL)"
    return expr(f"{cell} AS {name}")


def validate(workbooks_df: DataFrame) -> DataFrame:
    """Run `get_file_statuses` without loading rows. For duplicates, `copy_of` is the first byte-identical file."""
    digests_df = materialize(
        workbooks_df.selectExpr("file_id", "sha2(payload, 256) AS digest")
    )
    originals_df = (
        digests_df.groupBy("digest")
        .agg(F.min("file_id").alias("first_id"), count("*").alias("copies"))
        .where("copies > 1")
    )
    joined_df = join_lookup_tables(
        digests_df, {"digest": originals_df}, "file_id", fits_broadcast(originals_df)
    )
    duplicates_df = joined_df.where("first_id < file_id").selectExpr(
        "file_id", "first_id AS copy_of"
    )
    return get_file_statuses(unpack(workbooks_df, columns=())).join(
        duplicates_df, "file_id", "left"
    )


def summarize_headers(workbooks_df: DataFrame) -> DataFrame:
    """Return each raw header with its normalized name, file count and count of files where that name is duplicated."""
    is_duplicate_sql = (
        "size(filter(headers, other -> other.column_name = header.column_name)) > 1"
    )
    return (
        _aggregate_file_reports(unpack(workbooks_df, columns=()))
        .where("error IS NULL")
        .selectExpr("headers", "explode(array_distinct(headers)) AS header")
        .selectExpr(
            "header.raw_header", "header.column_name", f"{is_duplicate_sql} AS clashes"
        )
        .groupBy("raw_header", "column_name")
        .agg(count("*").alias("n_files"), count_if("clashes").alias("clash_files"))
    )
