"""Feature binning for tree training: each feature value is converted to a bin index once, up front.

The bin indices of several features are bit-packed into a 16-bit word. A packed row is about a tenth the size
of the original doubles, and a single histogram per word covers all the features in it.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame, Row

from payrank.functions.outcomes import is_labelled
from payrank.functions.sql import to_double_array, quoted
from payrank.operators.chunks import Chunk, map_chunks
from payrank.operators.oversampling import SAMPLE_NO
from payrank.schema import LABEL, ROW_ID
from payrank.session import materialize, option

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Arrays with rows on the last axis: `words`, `paid`, `log_odds`, and `keys` (row hashes used for sampling).
Block = dict[str, np.ndarray]

N_KEYS = 1 << 32
MAX_BINS = 32

_WORD_BITS = 12
_EDGE_SAMPLE_ROWS = 50_000
_BLOCK_ROWS = 20_000
# Every pass waits for its largest task, so repartition in pieces much smaller than a block to limit skew.
_PIECE_ROWS = 1_000
_MAX_TASK_ROWS = 2_500_000
_STORAGE_DTYPES = {"words": np.uint16, "keys": np.uint32, "paid": np.bool_}


class Bins(NamedTuple):
    """Ascending upper bin edges per feature, and each word's layout as (feature, bits) pairs, lowest bits first."""

    edges: list[np.ndarray]
    words: list[list[tuple[int, int]]]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str], n_rows: int) -> "Bins":
        """Compute bin edges from a bounded, hash-based sample that is independent of row order and partitioning."""
        sample_df = train_df.where(is_labelled()).where(
            f"{_row_hash_sql(train_df, columns)} < {N_KEYS * _EDGE_SAMPLE_ROWS // n_rows}"
        )
        sample = np.asarray(
            pc.list_flatten(sample_df.select(to_double_array(columns)).toArrow()[0])
        )
        edges = [
            _compute_bin_edges(values) for values in sample.reshape(-1, len(columns)).T
        ]
        words = []
        for feature in sorted(
            range(len(edges)), key=lambda feature: -len(edges[feature])
        ):
            bits = len(edges[feature]).bit_length()
            word = next(
                (
                    word
                    for word in words
                    if sum(b for _, b in word) + bits <= _WORD_BITS
                ),
                None,
            )
            if word is None:
                words.append(word := [])
            word.append((feature, bits))
        return cls(edges, words)

    def apply(self, df: DataFrame, columns: Sequence[str], n_rows: int) -> RDD[Block]:
        """Bin and materialize all `n_rows` labelled rows as blocks, partitioned evenly across full waves of tasks."""
        spark = df.sparkSession
        n_partitions = min(
            spark.sparkContext.defaultParallelism,
            math.ceil(n_rows / option(spark, "treeTaskRows")),
        )
        n_partitions *= math.ceil(n_rows / (n_partitions * _MAX_TASK_ROWS))
        extra_exprs = [f"{_row_hash_sql(df, columns)} AS key", f"{LABEL} = 1 AS paid"]
        pack = partial(_bin_and_pack, self.edges, self.words)
        schema = ", ".join(f"{name} binary" for name in _STORAGE_DTYPES)
        packed_df = map_chunks(
            df.where(is_labelled()), columns, extra_exprs, pack, schema
        )
        return materialize(packed_df.repartition(n_partitions)).rdd.mapPartitions(
            partial(_unpack_blocks, len(self.words))
        )

    def above(self, feature: int, edge_idx: int) -> tuple[int, int, int]:
        """Return (word index, mask, threshold) such that `word & mask > threshold` selects rows above the bin edge."""
        for word_idx, word in enumerate(self.words):
            shift = 0
            for packed_feature, bits in word:
                if packed_feature == feature:
                    return word_idx, ((1 << bits) - 1) << shift, edge_idx << shift
                shift += bits
        raise IndexError(f"there is no feature {feature}")


def concat_blocks(blocks: Sequence[Block]) -> Block:
    """Concatenate the rows of several blocks into a single block."""
    if len(blocks) == 1:
        return blocks[0]
    return {
        name: np.concatenate([block[name] for block in blocks], axis=-1)
        for name in blocks[0]
    }


def regrouped(blocks: Iterable[Block], n_rows: int) -> Iterator[Block]:
    """Coalesce adjacent blocks so that every block except the last has at least `n_rows` rows."""
    buffer = []
    for block in blocks:
        buffer.append(block)
        if sum(len(part["paid"]) for part in buffer) >= n_rows:
            yield concat_blocks(buffer)
            buffer = []
    if buffer:
        yield concat_blocks(buffer)


def _row_hash_sql(df: DataFrame, columns: Sequence[str]) -> str:
    """Build a SQL expression that hashes a row's id, or its features if it has no id, into [0, N_KEYS)."""
    id_columns = [name for name in (ROW_ID, SAMPLE_NO) if name in df.columns]
    id_hashes = [
        f"if({name} IS NULL, NULL, xxhash64('{name}', {name}))" for name in id_columns
    ]
    content_hash = (
        f"xxhash64(array({', '.join(f'double({quoted(name)})' for name in columns)}))"
    )
    return f"shiftrightunsigned(coalesce({', '.join([*id_hashes, content_hash])}), 32)"


def _compute_bin_edges(sample: np.ndarray) -> np.ndarray:
    """Compute approximately equal-frequency bin edges, placed midway between adjacent values."""
    values, counts = np.unique(sample[np.isfinite(sample)], return_counts=True)
    if len(values) < 2:
        return values
    split_indices = np.arange(len(values) - 1)
    if len(values) > MAX_BINS:
        # Use twice as many quantiles as needed, so that fewer edges are lost when one value is very frequent.
        ranks = np.arange(1, 2 * MAX_BINS) * counts.sum() / (2 * MAX_BINS)
        split_indices = np.unique(
            np.minimum(np.searchsorted(counts.cumsum(), ranks), split_indices[-1])
        )
        split_indices = np.unique(
            split_indices[np.arange(1, MAX_BINS) * len(split_indices) // MAX_BINS]
        )
    low = values[split_indices]
    high = values[split_indices + 1]
    midpoints = low / 2 + high / 2
    return np.where((low <= midpoints) & (midpoints < high), midpoints, low)


def _bin_and_pack(
    edges: list[np.ndarray], layout: list[list], chunks: Iterator[Chunk]
) -> Iterator[pa.RecordBatch]:
    for features, extra_columns in chunks:
        words = np.zeros((len(layout), len(extra_columns)), dtype=np.uint16)
        for word, bit_fields in zip(words, layout, strict=True):
            for feature, bits in reversed(bit_fields):
                word <<= bits
                word += len(edges[feature]) - (
                    features[feature] <= edges[feature][:, None]
                ).sum(0, dtype=np.uint8)
        arrays = (
            words,
            np.asarray(extra_columns["key"]).astype(np.uint32),
            np.asarray(extra_columns["paid"]),
        )
        offsets = range(_PIECE_ROWS, len(extra_columns), _PIECE_ROWS)
        pieces = [
            pa.array([piece.tobytes() for piece in np.split(array, offsets, axis=-1)])
            for array in arrays
        ]
        yield pa.record_batch(pieces, names=list(_STORAGE_DTYPES))


def _unpack_blocks(n_words: int, pieces: Iterable[Row]) -> Iterator[Block]:
    def unpack(piece: Row) -> Block:
        block = {
            name: np.frombuffer(piece[name], dtype)
            for name, dtype in _STORAGE_DTYPES.items()
        }
        return block | {
            "words": block["words"].reshape(n_words, -1),
            "log_odds": np.zeros(len(block["keys"])),
        }

    return regrouped(map(unpack, pieces), _BLOCK_ROWS)
