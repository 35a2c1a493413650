"""Simple-8b encoding of token ids (Anh and Moffat, 2010), vectorised across blocks.

The top 4 bits of a 64-bit word select how the other 60 are split into equal slots, with the first id in the low
bits. An id of `escape` or more is replaced by `escape` and stored in a separate list, so that one large id
does not widen the neighbouring slots. Words never cross a block boundary, and each block's word and escape
offsets are stored, so any range can be decoded without reading the preceding blocks.

Encoded segment layout, all little-endian:

    header          magic "S8B1"; 64-bit id count; 32-bit ids per block, escape value and bytes per escape
    word offsets    32 bits per block, plus an end offset
    escape offsets  32 bits per block, plus an end offset
    words           64 bits each
    escapes         16 or 32 bits each
"""

import struct

import numpy as np

from payrank.llm.batches import lengths_to_offsets
from payrank.llm.tokenization import ID_TYPE

# Slots per word and bits per slot, indexed by selector. The first two selectors encode runs of zeros.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

BLOCK_IDS = 512
ESCAPE_BITS = 15

_MAGIC = b"S8B1"
_HEADER = "<4sQIII"
_HEADER_BYTES = struct.calcsize(_HEADER)
_SELECTOR_SHIFT = np.uint64(60)


def encode(
    ids: np.ndarray, ids_per_block: int = BLOCK_IDS, escape_bits: int = ESCAPE_BITS
) -> bytes:
    """Encode unsigned 32-bit ids as one segment. Slot values use at most `escape_bits` bits (1 to 32)."""
    escape = (1 << escape_bits) - 1
    escape_indices = np.flatnonzero(ids >= escape)
    escaped_ids = ids[escape_indices].astype(
        "<u2" if ids.max(initial=0) < 1 << 16 else "<u4"
    )
    values = np.minimum(ids, escape)

    selectors = _find_densest_selectors(values, ids_per_block)
    block_bounds = np.append(np.arange(0, len(ids), ids_per_block), len(ids))
    starts = _find_word_starts(selectors, block_bounds)
    words = _pack(values, starts, selectors[starts])

    offsets = np.array(
        [
            np.searchsorted(starts, block_bounds),
            np.searchsorted(escape_indices, block_bounds),
        ],
        "<u4",
    )
    header = struct.pack(
        _HEADER, _MAGIC, len(ids), ids_per_block, escape, escaped_ids.itemsize
    )
    return b"".join([header, offsets.tobytes(), words.tobytes(), escaped_ids.tobytes()])


def decode(segment: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the ids in the range [start, stop), reading only the blocks that contain them."""
    magic, n_ids, ids_per_block, escape, escape_bytes = struct.unpack_from(
        _HEADER, segment
    )
    if magic != _MAGIC:
        raise ValueError("not a Simple-8b segment")
    start, stop, _ = slice(start, stop).indices(n_ids)
    if start >= stop:
        return np.empty(0, ID_TYPE)

    offsets = np.frombuffer(
        segment, "<u4", 2 * (-(-n_ids // ids_per_block) + 1), _HEADER_BYTES
    )
    word_offsets, escape_offsets = offsets.reshape(2, -1)
    words = np.frombuffer(
        segment, "<u8", word_offsets[-1], _HEADER_BYTES + offsets.nbytes
    )
    escapes_start = _HEADER_BYTES + offsets.nbytes + words.nbytes
    escaped_ids = np.frombuffer(
        segment, f"<u{escape_bytes}", escape_offsets[-1], escapes_start
    )

    start_block = start // ids_per_block
    stop_block = -(-stop // ids_per_block)
    ids = _unpack(words[word_offsets[start_block] : word_offsets[stop_block]])
    ids[ids == escape] = escaped_ids[
        escape_offsets[start_block] : escape_offsets[stop_block]
    ]
    return ids[start - start_block * ids_per_block : stop - start_block * ids_per_block]


def _find_densest_selectors(values: np.ndarray, ids_per_block: int) -> np.ndarray:
    """For each position, return the selector with the most slots that a word starting there could fill."""
    n_blocks = -(-len(values) // ids_per_block)
    sentinel_width = np.uint8(255)
    bit_widths = np.full(n_blocks * ids_per_block, sentinel_width)
    bit_widths[: len(values)] = np.frexp(values.astype(np.float64))[1]

    # `max_widths` is a sliding-window maximum over a selector's slot count. Two overlapping windows give the next size.
    max_widths = bit_widths.reshape(n_blocks, ids_per_block)
    selectors = np.full(max_widths.shape, len(SLOTS) - 1, np.uint8)
    for selector in reversed(range(len(SLOTS) - 1)):
        extra_slots = SLOTS[selector] - SLOTS[selector + 1]
        max_widths = np.maximum(
            max_widths[:, :-extra_slots], max_widths[:, extra_slots:]
        )
        fits = max_widths <= np.uint8(BITS[selector])
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors.ravel()


def _find_word_starts(selectors: np.ndarray, block_bounds: np.ndarray) -> np.ndarray:
    """Return each word's start position under greedy packing. Every block advances one word per iteration."""
    is_start = np.zeros(block_bounds[-1], bool)
    positions = block_bounds[:-1]
    ends = block_bounds[1:]
    while len(positions):
        is_start[positions] = True
        positions = positions + SLOTS[selectors[positions]]
        unfinished = positions < ends
        positions = positions[unfinished]
        ends = ends[unfinished]
    return np.flatnonzero(is_start)


def _pack(values: np.ndarray, starts: np.ndarray, selectors: np.ndarray) -> np.ndarray:
    words = selectors.astype("<u8") << _SELECTOR_SHIFT
    for selector in np.flatnonzero(np.bincount(selectors, minlength=len(BITS)) * BITS):
        word_indices = np.flatnonzero(selectors == selector)
        word_starts = starts[word_indices]
        payload = words[word_indices]
        for slot in range(SLOTS[selector]):
            payload |= values[slot:][word_starts].astype(np.uint64) << np.uint64(
                slot * BITS[selector]
            )
        words[word_indices] = payload
    return words


def _unpack(words: np.ndarray) -> np.ndarray:
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    starts = lengths_to_offsets(SLOTS[selectors])
    values = np.zeros(starts[-1], ID_TYPE)
    for selector in np.flatnonzero(np.bincount(selectors, minlength=len(BITS)) * BITS):
        word_indices = np.flatnonzero(selectors == selector)
        word_starts = starts[word_indices]
        payload = words[word_indices]
        mask = np.uint64((1 << int(BITS[selector])) - 1)
        for slot in range(SLOTS[selector]):
            values[slot:][word_starts] = (
                payload >> np.uint64(slot * BITS[selector])
            ) & mask
    return values
