"""Helpers for applying NumPy kernels to size-bounded chunks of whole texts."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col

CHUNK_BYTES = 1024 * 1024

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class Ragged(NamedTuple):
    """Variable-length rows stored in a flat array: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_rows(cls, rows: list[np.ndarray], dtype: type) -> "Ragged":
        """Build a ragged array from a possibly empty list of rows."""
        return cls(
            np.concatenate([np.empty(0, dtype), *rows]),
            lengths_to_offsets([len(row) for row in rows]),
        )

    @classmethod
    def of_lists(cls, list_array: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from an Arrow list column, which must not contain nulls."""
        return cls(
            pc.list_flatten(list_array).to_numpy(),
            lengths_to_offsets(pc.list_value_length(list_array).to_numpy()),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def row_numbers(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def rows(self) -> list[np.ndarray]:
        """Return a view of each row."""
        return [
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        ]

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select rows by index. Indices may repeat."""
        lengths = self.lengths[rows]
        return Ragged(
            self.values[concat_ranges(self.offsets[rows], lengths)],
            lengths_to_offsets(lengths),
        )

    def where(self, keep: np.ndarray) -> "Ragged":
        """Filter values by the boolean mask `keep`, preserving the number of rows."""
        indices = np.flatnonzero(keep)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array containing the raw bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        buffers = [None, offsets.buffers()[1], pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few chunks unless a limit is already set, since the JVM and Python both copy each batch."""
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 4 * CHUNK_BYTES)


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about CHUNK_BYTES without splitting any text. Nulls become empty strings."""
    if len(texts) == 0:
        return
    texts = texts.fill_null("") if texts.null_count else texts
    chunk_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // CHUNK_BYTES
    )
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    ):
        yield texts[start:stop]


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    shared_worker: bool = False,
) -> Column:
    """Apply `kernel` to chunks of `text` in an Arrow UDF, producing one value per text.

    By default an iterator UDF yields results per chunk, which requires one Python worker per column. With
    `shared_worker`, results are returned per batch and all such columns in a projection share one worker.
    """

    def iterator_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(kernel, iter_text_chunks(texts))
        # The Python worker is reused and would otherwise retain this task's buffers during the next job.
        pa.default_memory_pool().release_unused()

    def batch_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(chunk) for chunk in iter_text_chunks(texts)])

    limit_arrow_batch_size(SparkSession.active())
    column = col(text) if isinstance(text, str) else text
    return arrow_udf(batch_udf if shared_worker else iterator_udf, return_type)(
        column.cast("string")
    )
