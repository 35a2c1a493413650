"""A global, rarest-first ordering of a corpus's shingles, computed without shuffling them.

A shingle's frequency is estimated as the product of its word frequencies, which are tracked in a fixed number
of hashed counters. The estimate is stored in the high bits of the shingle's hash, so shingles sort numerically.
The ordering does not affect the result of a similarity join, but rarest-first reduces the candidate pairs.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from payrank.llm.batches import Ragged, limit_arrow_batch_size, iter_text_chunks
from payrank.llm.words import to_sorted_sets, fold_shingles, hash_shingles, hash_words

WORD_COUNTERS = 1 << 20

_N_SLICES = 256
_COUNTS_SCHEMA = "slice bigint, counts binary"
_LEVEL_BITS = 8
_HASH_BITS = 55


@dataclass(frozen=True)
class ShingleOrder:
    """A rarest-first shingle ordering. `levels` holds the scaled log frequency of each word counter."""

    width: int
    levels: np.ndarray

    def sets(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct shingles as 63-bit tokens in ascending order."""
        word_hashes = hash_words(texts)
        word_levels = Ragged(
            self.levels[_counter_indices(word_hashes, len(self.levels))],
            word_hashes.offsets,
        )
        shingle_levels = fold_shingles(word_levels, self.width, np.add).values.astype(
            np.uint64
        )
        shingle_hashes = hash_shingles(word_hashes, self.width)
        tokens = shingle_levels << np.uint64(
            _HASH_BITS
        ) | shingle_hashes.values >> np.uint64(64 - _HASH_BITS)
        return to_sorted_sets(Ragged(tokens.view(np.int64), shingle_hashes.offsets))


def fit_shingle_order(
    docs: DataFrame, width: int, n_counters: int = WORD_COUNTERS
) -> ShingleOrder:
    """Fit the ordering from word counts in `text`. Executors sum the counts by slice; only totals are collected."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_counters, np.int64)
        for batch in batches:
            for texts in iter_text_chunks(batch["text"]):
                counts += np.bincount(
                    _counter_indices(hash_words(texts), n_counters),
                    minlength=n_counters,
                )
        yield from _to_record_batches(
            (slice_id, counts[slice_id::_N_SLICES]) for slice_id in range(_N_SLICES)
        )

    limit_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.selectExpr("string(text) AS text").mapInArrow(
        count_words, _COUNTS_SCHEMA
    )
    totals = np.zeros(n_counters, np.int64)
    for slice_id, counts in (
        partial_counts.repartition("slice")
        .mapInArrow(_sum_slices, _COUNTS_SCHEMA)
        .collect()
    ):
        totals[slice_id::_N_SLICES] = np.frombuffer(counts, np.int64)
    log_counts = np.log1p(totals)
    max_level = ((1 << _LEVEL_BITS) - 1) // width
    return ShingleOrder(
        width, (log_counts * max_level / max(log_counts.max(), 1)).astype(np.uint8)
    )


def _counter_indices(word_hashes: Ragged, n_counters: int) -> np.ndarray:
    return (word_hashes.values % np.uint64(n_counters)).view(np.int64)


def _sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for slice_id, counts in zip(
            batch["slice"].to_pylist(), batch["counts"], strict=True
        ):
            totals[slice_id] = totals.get(slice_id, 0) + np.frombuffer(
                counts.as_buffer(), np.int64
            )
    yield from _to_record_batches(totals.items())


def _to_record_batches(
    slices: Iterable[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    nonzero_slices = {
        slice_id: counts.tobytes() for slice_id, counts in slices if counts.any()
    }
    if nonzero_slices:
        yield pa.record_batch(
            {"slice": list(nonzero_slices), "counts": list(nonzero_slices.values())}
        )
