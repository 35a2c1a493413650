"""Read and write a corpus as Simple-8b encoded token ids, ordered by document.

A token folder holds two Parquet tables. Parquet is used only as a container, so that writes go through
Spark's commit protocol and a lost executor never leaves a partial file.

    segments/   one file per shard; file names sort in doc_id order. Each row holds about 1 MB of whole documents:
                shard, start (token offset within the shard), doc_ids, lengths, and the `simple8b` segment
    shards/     shard, start (global token offset), n_tokens. Written last to mark the folder as complete
"""

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from payrank.llm import simple8b
from payrank.llm.batches import (
    Ragged,
    limit_arrow_batch_size,
    lengths_to_offsets,
    iter_text_chunks,
)
from payrank.llm.tables import join_with_auto_broadcast
from payrank.llm.tokenization import END_ID, Encoder
from payrank.session import get_parallelism, create_small_df

_SEGMENTS_SCHEMA = "shard int, start bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, coded binary"
_SHARDS_SCHEMA = "shard int, start bigint, n_tokens bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

# Rows are large and already encoded, so check the page size after every row and skip Parquet's own compression.
_WRITER_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 * 1024 * 1024),
}


def write_tokens(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    end_id: int = END_ID,
    escape_bits: int = simple8b.ESCAPE_BITS,
) -> None:
    """Tokenize each `text`, append `end_id`, and write the ids to a new folder in ascending doc_id order.

    A null or empty text produces only the end id. Null doc_ids sort first; rows with duplicate doc_ids are all
    written, ordered by text hash. Other columns are ignored, and empty input produces empty tables.
    """
    spark = docs.sparkSession
    get_encoder = encoder.per_worker()

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            row_offset = 0
            for texts in iter_text_chunks(batch["text"]):
                ids = get_encoder().encode(texts, end_id)
                list_offsets = pa.array([0, len(texts)], pa.int32())
                yield pa.record_batch(
                    {
                        "shard": pa.array([shard], pa.int32()),
                        "start": [start],
                        "n_tokens": [len(ids.values)],
                        "doc_ids": pa.ListArray.from_arrays(
                            list_offsets,
                            batch["doc_id"][row_offset : row_offset + len(texts)],
                        ),
                        "lengths": pa.ListArray.from_arrays(list_offsets, ids.lengths),
                        "coded": [simple8b.encode(ids.values, escape_bits=escape_bits)],
                    }
                )
                row_offset = row_offset + len(texts)
                start = start + len(ids.values)

    limit_arrow_batch_size(spark)
    sort_keys = ["doc_id", xxhash64("text")]
    text_df = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    sorted_df = text_df.repartitionByRange(
        get_parallelism(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    sorted_df.mapInArrow(encode_segments, _SEGMENTS_SCHEMA).write.options(
        **_WRITER_OPTIONS
    ).parquet(f"{folder}/segments")

    # Safe to collect: there is one shard per shuffle partition, regardless of the row count.
    shard_sizes = sorted(
        _read_segments(spark, folder).groupBy("shard").sum("n_tokens").collect()
    )
    end_offsets = accumulate(size for _, size in shard_sizes)
    shards = [
        (shard, end - size, size)
        for (shard, size), end in zip(shard_sizes, end_offsets, strict=True)
    ]
    create_small_df(spark, shards, _SHARDS_SCHEMA).write.parquet(f"{folder}/shards")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder as one row per document: doc_id, start (global token offset), n_tokens and ids."""
    shards = (
        spark.read.schema(_SHARDS_SCHEMA)
        .parquet(f"{folder}/shards")
        .selectExpr("shard", "start AS shard_start")
    )
    joined_df = join_with_auto_broadcast(
        _read_segments(spark, folder), shards, "shard", "inner"
    )
    segments = joined_df.selectExpr(
        "shard_start + start AS start", "doc_ids", "lengths", "coded"
    )
    return segments.mapInArrow(_decode_documents, _DOCUMENTS_SCHEMA)


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{folder}/segments")


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, encoded in zip(*batch.columns, strict=True):
            ids = Ragged(
                simple8b.decode(encoded.as_py()),
                lengths_to_offsets(lengths.values.to_numpy()),
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + ids.offsets[:-1],
                    "n_tokens": ids.lengths,
                    "ids": ids.to_binary(),
                }
            )
