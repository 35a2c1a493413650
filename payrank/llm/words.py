"""Split chunks of text into words, and compute 64-bit hashes of words and shingles.

A word is a run of characters other than ASCII whitespace (space, and tab through carriage return).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from payrank.llm.batches import Ragged, lengths_to_offsets, concat_ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return a chunk's vocabulary of distinct words, and each text as indices into that vocabulary."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    words = Ragged(
        encoded.indices.to_numpy(),
        lengths_to_offsets(word_lists.value_lengths().to_numpy()),
    )
    empty_idx = encoded.dictionary.index("").as_py()
    return encoded.dictionary, (
        words if empty_idx < 0 else words.where(words.values != empty_idx)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the XXH3 hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def hash_words(texts: pa.Array) -> Ragged:
    """Hash each text's words in order, after lowercasing ASCII letters."""
    vocabulary, words = split_words(pc.ascii_lower(texts))
    return Ragged(hash_strings(vocabulary)[words.values], words.offsets)


def fold_shingles(words: Ragged, width: int, reducer) -> Ragged:
    """Reduce each sliding window of `width` values in a row with `reducer(state, value)`, starting from 0.

    Rows shorter than `width` are zero-padded to a single window; empty rows produce no windows.
    """
    lengths = words.lengths
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width - 1), 0)
    state = np.zeros(max(len(padded) - width + 1, 0), padded.dtype)
    for shift in range(width):
        state = reducer(state, padded[shift : shift + len(state)])
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(lengths))
    return Ragged(state[concat_ranges(starts, counts)], lengths_to_offsets(counts))


def hash_shingles(word_hashes: Ragged, width: int) -> Ragged:
    """Return a uniformly distributed hash for each shingle of `width` word hashes, including duplicates."""
    return fold_shingles(word_hashes, width, _absorb)


def _absorb(state: np.ndarray, word: np.ndarray) -> np.ndarray:
    state ^= word
    state *= _MULTIPLIER
    state ^= state >> np.uint64(29)
    return state


def to_sorted_sets(rows: Ragged) -> Ragged:
    """Deduplicate the values in each row and sort them in ascending order."""
    sorted_rows = Ragged(rows.values.copy(), rows.offsets)
    for row in sorted_rows.rows():
        row.sort()
    is_first = np.ones(len(sorted_rows.values) + 1, bool)
    is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
    is_first[sorted_rows.offsets] = True
    return sorted_rows.where(is_first[:-1])
