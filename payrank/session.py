"""Spark session setup, shared scratch directory and tuning options."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import RDD, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

# Defaults for the `spark.payrank.*` options. They affect how work is distributed but never change exact results.
OPTIONS = {
    "minBlockRows": 20_000,
    "broadcastBytes": 32 * 1024 * 1024,
    "neighbourTaskPoints": 100_000,
    "treeTaskRows": 50_000,
    "workbookSliceBytes": 256 * 1024,
}
_MAX_CONCURRENT_JOBS = 8
_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


def start_session() -> SparkSession:
    """Get or create a Spark session. The master and resources are configured through spark-submit."""
    config = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    return apply_session_tuning(
        SparkSession.builder.appName("payrank").config(map=config).getOrCreate()
    )


def apply_session_tuning(spark: SparkSession) -> SparkSession:
    """Lower the codegen method size limit for wide tables, unless the session already sets it.

    The JVM does not JIT-compile methods over 8,000 bytes, and the 5,000-byte method that whole-stage
    codegen produces for seventy features already runs slowly. With this limit, Spark falls back to
    per-operator codegen for such stages, which runs several times faster.
    """
    if spark.conf.get(_METHOD_LIMIT, None) is None:
        spark.conf.set(_METHOD_LIMIT, "3000")
    return spark


def create_case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration but case-sensitive column names."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.payrank.") or session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


def option(spark: SparkSession, name: str) -> int:
    """The session's value of `spark.payrank.<name>`."""
    return int(spark.conf.get(f"spark.payrank.{name}", str(OPTIONS[name])))


def get_parallelism(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_task_count(spark: SparkSession, n_rows: int, min_task_rows: int) -> int:
    """Return the number of tasks that can each get `min_task_rows` rows, clamped between 1 and `get_parallelism`."""
    return max(1, min(get_parallelism(spark), n_rows // min_task_rows))


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`, which all executors can access."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="payrank-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/payrank-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached[Rows: (DataFrame, RDD)](rows: Rows) -> Iterator[Rows]:
    """Persist `rows` for the duration of a `with` block. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    finally:
        rows.unpersist()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows, using Arrow to avoid a Python worker task."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
