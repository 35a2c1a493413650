"""Shared helpers for starting streaming jobs and writing each micro-batch exactly once.

Each job stores its checkpoint alongside its output and resumes from it. Spark may replay the last
micro-batch after a restart, so each table records the batch ID that produced its current version
and skips a batch it has already committed. No job sets a watermark, so late-arriving rows are
never dropped.
"""

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from payrank.sources.keyed_table import KeyedTable
from payrank.sources.outputs import Output

_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(Protocol):
    """A streaming job with a stored result."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None, /
    ) -> list[StreamingQuery]:
        """Start or resume the job's queries."""

    def result(self) -> DataFrame:
        """Return the current stored result."""


def run(
    job: StreamingJob, stream_df: DataFrame, trigger_interval: str | None = None
) -> DataFrame:
    """Run a job on all available data, or until stopped if `trigger_interval` is set, and return its result."""
    queries = job.start(stream_df, trigger_interval)
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
    return job.result()


def create_stream_writer(
    stream_df: DataFrame, checkpoint: Output, trigger_interval: str | None
) -> DataStreamWriter:
    """Create a writer that triggers at an interval such as '1 minute', or uses `availableNow` if none is given."""
    _configure_state_store(stream_df.sparkSession)
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint.folder
    ).trigger(**trigger)


def _configure_state_store(spark: SparkSession) -> None:
    """Default to RocksDB, since state is unbounded without a watermark. Existing session settings take precedence."""
    for key, value in _STATE_STORE_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output: Output,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows and batch ID to `process_batch`.

    As its final step, `process_batch` must publish `output` with the batch ID as its `batch` metadata.
    """

    def process_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if output.was_published_with(batch=batch_id):
            # Spark commits a batch's state only as its rows are consumed, so a replay must still consume them.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, batch_id)

    return (
        create_stream_writer(stream_df, output / "_checkpoint", trigger_interval)
        .outputMode("update")
        .foreachBatch(process_idempotently)
        .start()
    )


def start_upserts(
    stream_df: DataFrame, table: KeyedTable, trigger_interval: str | None
) -> StreamingQuery:
    """Start upserting a streaming aggregation into `table`. The stream must be grouped by the table's keys."""
    return start_foreach_batch(
        stream_df,
        lambda batch_df, batch_id: table.upsert(batch_df, batch=batch_id),
        table.output,
        trigger_interval,
    )


def write_batch_idempotently(
    table: KeyedTable, batch_id: int, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Upsert a batch unless a previous attempt already committed it, and return the batch's stored rows."""
    return (
        table.last_change()
        if table.output.was_published_with(batch=batch_id)
        else table.upsert(build_df(), batch=batch_id)
    )


def merge_running_aggregates(
    output: Output,
    batch_id: int,
    increments_df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
) -> None:
    """Merge `increments_df` into a small table of running aggregates and publish the new version."""
    combined_df = (
        increments_df.unionByName(output.read()) if output.latest() else increments_df
    )
    output.write(combined_df.groupBy(*keys).agg(*agg_exprs), batch=batch_id)


def with_batch_timestamp(stream_df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp as `_arrived`. It is checkpointed, so a replay gets the same value."""
    return stream_df.withColumn("_arrived", current_timestamp())


def is_first_seen() -> Column:
    """Return an aggregate over `with_batch_timestamp` rows that is true only in a group's first micro-batch.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a frequently
    redelivered message does not cause skew.
    """
    return F.min("_arrived") == F.max("_arrived")
