"""Executor-side code for the Jaccard join: pack sets into tiles, then probe each tile's prefix tree with other tiles."""

from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from payrank.llm.batches import CHUNK_BYTES, Ragged, lengths_to_offsets
from payrank.llm.prefix_tree import PrefixTree

TILES_SCHEMA = "tile bigint, set_ids array<bigint>, copies array<bigint>, sizes array<bigint>, tokens binary"
LINKS_SCHEMA = "set_id bigint, anchor bigint, links bigint"

_PROBE_CELLS = 1 << 24
_ROWS_PER_BATCH = 10_000

Link = tuple[int, int, int]


class _Tile(NamedTuple):
    set_ids: np.ndarray
    copies: np.ndarray
    sets: Ragged

    @classmethod
    def unpack(cls, row: dict) -> "_Tile":
        offsets = lengths_to_offsets(row["sizes"])
        tokens = np.frombuffer(
            pa.decompress(row["tokens"], 8 * offsets[-1], "zstd"), np.int64
        )
        return cls(
            np.array(row["set_ids"]), np.array(row["copies"]), Ragged(tokens, offsets)
        )

    def take(self, indices: np.ndarray) -> "_Tile":
        return _Tile(
            self.set_ids[indices], self.copies[indices], self.sets.take(indices)
        )


def pack_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack sets into one row per tile, deduplicating by set_id. Input must be sorted by tile and set_id.

    Each tile is compressed as a whole, so near-duplicates take little more space than their differences.
    This matters because tiles of near-duplicates are the ones replicated to many tasks.
    """
    buffered_rows, n_bytes = [], 0
    for tile, rows in groupby(_iter_rows(batches), key=itemgetter("tile")):
        unique_rows = [
            next(duplicates)
            for _, duplicates in groupby(rows, key=itemgetter("set_id"))
        ]
        set_ids, copies, sets = zip(
            *map(itemgetter("set_id", "copies", "tokens"), unique_rows), strict=True
        )
        tokens = pa.compress(b"".join(sets), "zstd", asbytes=True)
        sizes = [len(set_bytes) // 8 for set_bytes in sets]
        buffered_rows.append(
            {
                "tile": tile,
                "set_ids": set_ids,
                "copies": copies,
                "sizes": sizes,
                "tokens": tokens,
            }
        )
        n_bytes += len(tokens)
        if n_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffered_rows)
            buffered_rows, n_bytes = [], 0
    if buffered_rows:
        yield pa.RecordBatch.from_pylist(buffered_rows)


def probe_prefix_trees(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield each matched set's id, component anchor and link count. Expects tiles sorted by host and lane, host tile first."""
    lanes = groupby(_iter_rows(batches), key=itemgetter("host", "lane"))
    links = (
        link
        for (_, lane), rows in lanes
        for link in _probe_lane(map(_Tile.unpack, rows), lane == 0, percent)
    )
    for link_batch in batched(links, _ROWS_PER_BATCH):
        yield pa.record_batch(
            list(np.array(link_batch, np.int64).T), names=["set_id", "anchor", "links"]
        )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _probe_lane(
    tiles: Iterator[_Tile], is_first_lane: bool, percent: int
) -> Iterator[Link]:
    """Probe the host tile with the lane's other tiles. The host's self-join runs only in its first lane."""
    host = _HostTile(next(tiles), percent)
    if is_first_lane:
        yield from host.meet(host.tile, np.arange(len(host.tile.set_ids)))
    for probe_tile in tiles:
        yield from host.meet(probe_tile, np.full(len(probe_tile.set_ids), -1))
    yield from host.own_links()


class _HostTile:
    """The build side of the join: a tile's prefix tree, plus each set's link count and anchor (component representative)."""

    def __init__(self, tile: _Tile, percent: int):
        self._tree = PrefixTree(tile.sets)
        self._percent = percent
        self.tile = tile.take(np.array(self._tree.leaves))
        self._anchors = self.tile.set_ids.copy()
        self._links = np.zeros_like(self._anchors)

    def meet(self, probe_tile: _Tile, after_leaf: np.ndarray) -> Iterator[Link]:
        """Yield (set id, connected host set id, linked document count) for each matched set in `probe_tile`."""
        batch_size = max(1, _PROBE_CELLS // len(self._tree.vocabulary))
        for indices in map(np.array, batched(range(len(after_leaf)), batch_size)):
            yield from self._probe(probe_tile.take(indices), after_leaf[indices])

    def own_links(self) -> Iterator[Link]:
        """Return (set id, anchor, linked document count) for each matched host set. Call after all probing is done."""
        matched = np.flatnonzero(self._links)
        return zip(
            self.tile.set_ids[matched],
            self._anchors[matched],
            self._links[matched],
            strict=True,
        )

    def _probe(self, probes: _Tile, after_leaf: np.ndarray) -> Iterator[Link]:
        link_counts = np.zeros_like(probes.set_ids)
        last_matched_leaf = after_leaf.copy()
        for leaf, matched in self._tree.matches(probes.sets, self._percent, after_leaf):
            link_counts[matched] += self.tile.copies[leaf]
            self._links[leaf] += probes.copies[matched].sum()
            previous_leaves = last_matched_leaf[matched]
            anchors_to_merge = self._anchors[
                np.append(previous_leaves[previous_leaves >= 0], leaf)
            ]
            if anchors_to_merge.min() != anchors_to_merge.max():
                self._anchors[np.isin(self._anchors, anchors_to_merge)] = (
                    anchors_to_merge.min()
                )
            last_matched_leaf[matched] = leaf
        matched = np.flatnonzero(link_counts)
        return zip(
            probes.set_ids[matched],
            self._anchors[last_matched_leaf[matched]],
            link_counts[matched],
            strict=True,
        )
