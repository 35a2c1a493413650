"""Batch and streaming readers for input tables with declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from payrank.functions.sql import quoted
from payrank.schema import TABLE_TYPES, to_ddl, require_columns
from payrank.session import apply_session_tuning
from payrank.sources import files

_MAX_BYTES_PER_TRIGGER = 64 * 1024**3


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table from the data directory and validate it against its declared schema."""
    return read_validated(spark, table_path(data_dir, table_name), table_name)


def read_validated(
    spark: SparkSession, path: str, table_name: str, wide: bool = False
) -> DataFrame:
    """Read Parquet data, failing fast if it lacks the columns declared for `table_name`.

    Extra columns are dropped unless `wide` is set, in which case they follow the declared columns.
    """
    df = apply_session_tuning(spark).read.parquet(path)
    require_columns(df, TABLE_TYPES[table_name], path)
    extra_columns = [
        quoted(name)
        for name in df.columns
        if wide and name not in TABLE_TYPES[table_name]
    ]
    return df.selectExpr(*TABLE_TYPES[table_name], *extra_columns)


def read_stream(
    spark: SparkSession, path: str, table_name: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from `path` in micro-batches of bounded size."""
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    rate_limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": _MAX_BYTES_PER_TRIGGER}
    )
    return (
        apply_session_tuning(spark)
        .readStream.schema(to_ddl(TABLE_TYPES[table_name]))
        .options(**rate_limit)
        .parquet(path)
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file under `path` is added, removed or rewritten."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    file_count, digest = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{file_count}:{digest}"
