"""Table loading, join and sampling helpers shared by the corpus operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, create_map, lit, pmod, xxhash64

from payrank.operators.lookup import fits_broadcast
from payrank.session import new_scratch_path
from payrank.sources import files
from payrank.sources.tables import table_path

SAMPLE_KEY = "draw"

_ROW_GROUP_BYTES = 128 * 1024 * 1024
_SAMPLE_KEY_RANGE = 1 << 53


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from `data_dir`. A single file that may have only one row group is repartitioned across all cores."""
    path = table_path(data_dir, table)
    df = spark.read.parquet(path)
    if files.is_file(spark, path) and files.size(spark, path) <= _ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
    return df


def as_table(df: DataFrame) -> DataFrame:
    """Write `df` to the shared scratch directory and read it back, so that Spark has accurate size statistics.

    A checkpoint inherits its plan's size estimate, which is the product of all join input sizes. In an iterative
    job the estimate's digit count grows exponentially, until computing it takes longer than the job itself.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_with_auto_broadcast(
    df: DataFrame, lookup_df: DataFrame, on, how: str
) -> DataFrame:
    """Join `df` to a materialized lookup table, broadcasting the lookup if its measured size is small enough."""
    return df.join(
        broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df, on, how
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def balanced_sample(
    df: DataFrame, label_col: str, key_col: str, max_rows: int
) -> DataFrame:
    """Return a stratified sample of up to about `max_rows` labelled rows, with an equal quota per label.

    Rows are selected by a hash of `key_col`, so the sample is deterministic. The added `draw` column is
    uniform from 0 to 1 within each label; take the rows with the lowest values to enforce a strict limit.
    """
    labelled = df.where(col(label_col).isNotNull())
    counts = labelled.groupBy(label_col).count().collect()
    if not counts:
        return labelled.withColumn(SAMPLE_KEY, lit(0.0))
    fraction_entries = [
        lit(item)
        for label, n in counts
        for item in (label, min(1.0, max_rows / len(counts) / n))
    ]
    uniform = pmod(xxhash64(key_col), lit(_SAMPLE_KEY_RANGE)) / _SAMPLE_KEY_RANGE
    return labelled.withColumn(
        SAMPLE_KEY, uniform / create_map(*fraction_entries)[col(label_col)]
    ).where(col(SAMPLE_KEY) < 1)
