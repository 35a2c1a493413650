"""Pack documents into fixed-length training sequences with hierarchical best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed best-fit-decreasing in its
own task. Nearly full bins are final. Underfilled bins become the items of the next level, which merges
`fan_in` groups at a time and repacks them, until one group remains. Pieces are never split to fit a bin.
"""

from bisect import bisect_left, insort
from dataclasses import asdict, dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from payrank.llm.tables import unique_column_name
from payrank.llm.tokenization import END_ID, ID_TYPE, Encoder
from payrank.session import materialize

SEQUENCE_TOKENS = 4096

_PLACEMENT_SCHEMA = (
    "item bigint, bin bigint, offset bigint, parent bigint, open_length bigint"
)


def tokenize_and_split(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each row's `text`, append `end_id`, and split the result into pieces of at most `capacity` tokens.

    Returns doc_id, piece (zero-based), start (token offset in the document), length and ids. A null or empty
    text yields one piece containing `end_id`. Duplicate rows yield duplicate pieces; other columns are ignored.
    """
    bytes_per_id = ID_TYPE.itemsize
    encoded = docs.select("doc_id", encoder.ids("text", end_id).alias("ids"))
    indices_expr = (
        f"sequence(0, cast((length(ids) - 1) div {capacity * bytes_per_id} AS int))"
    )
    pieces_expr = f"transform({indices_expr}, n -> substring(ids, n * {capacity * bytes_per_id} + 1, {capacity * bytes_per_id}))"
    return encoded.selectExpr(
        "doc_id", f"posexplode({pieces_expr}) AS (piece, ids)"
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"length(ids) div {bytes_per_id} AS length",
        "ids",
    )


@dataclass(frozen=True)
class SequencePacker:
    """Hierarchical bin packer. A task packs about `group_items` items; bins are final at fill ratio `nearly_full`."""

    capacity: int = SEQUENCE_TOKENS
    group_items: int = 32_768
    fan_in: int = 16
    nearly_full: float = 0.99

    def __post_init__(self):
        if self.capacity < 1 or not 2 <= self.fan_in <= self.group_items:
            raise ValueError(
                "capacity must be positive, and fan_in between 2 and group_items"
            )

    def pack(self, pieces: DataFrame) -> DataFrame:
        """Assign each row a sequence_id and an offset, overwriting those columns and preserving the rest.

        Rows in a sequence are contiguous from offset 0. Placement uses only `length`, so ties and duplicate
        rows are separate items, and a null length counts as 0. Empty input returns no rows.
        Raises ValueError if a length is negative or exceeds the capacity.
        """
        join_key = unique_column_name(pieces, "item")
        keyed_pieces = materialize(
            pieces.drop("sequence_id", "offset").withColumn(
                join_key, monotonically_increasing_id()
            )
        )
        items = keyed_pieces.select(
            col(join_key).alias("item"),
            expr("bigint(coalesce(length, 0))").alias("length"),
        )
        n_items, n_invalid = items.selectExpr(
            "count(*)", f"count_if(length NOT BETWEEN 0 AND {self.capacity})"
        ).first()
        if n_invalid:
            raise ValueError(
                f"{n_invalid} lengths are not between 0 and {self.capacity}"
            )

        n_groups = max(1, ceil(n_items / self.group_items))
        placements = self._place(
            items.withColumn("group", pmod(xxhash64("item"), lit(n_groups))), n_groups
        )
        assignments = placements.select(
            col("item").alias(join_key), col("bin").alias("sequence_id"), "offset"
        )
        return keyed_pieces.join(assignments, join_key).drop(join_key)

    def _place(self, items: DataFrame, n_groups: int) -> DataFrame:
        """Recursively pack this level and the levels above it, returning each item's final bin and offset."""
        settings = asdict(self)
        placements = items.groupBy("group").applyInArrow(
            lambda group: _pack_group(group, **settings), _PLACEMENT_SCHEMA
        )
        if n_groups == 1:
            return placements.select("item", "bin", "offset")

        placements = materialize(placements)
        open_bins = placements.where("open_length IS NOT NULL").selectExpr(
            "bin AS item", "open_length AS length", "parent AS group"
        )
        parent_placements = self._place(open_bins, ceil(n_groups / self.fan_in)).toDF(
            "bin", "outer_bin", "outer_offset"
        )
        return placements.join(parent_placements, "bin", "left").selectExpr(
            "item",
            "coalesce(outer_bin, bin) AS bin",
            "offset + coalesce(outer_offset, 0) AS offset",
        )


def _pack_group(
    group: pa.Table, capacity: int, group_items: int, fan_in: int, nearly_full: float
) -> pa.Table:
    """Pack one group. A bin takes the id of its first item, whose `open_length` is set if the bin will be repacked."""
    group = group.sort_by([("length", "descending"), ("item", "ascending")])
    items = group["item"].to_numpy()
    lengths = group["length"].to_numpy()
    bins, offsets = pack_best_fit(lengths.tolist(), capacity)
    first_item_indices = np.unique(bins, return_index=True)[1]
    bin_loads = np.bincount(bins, lengths).astype(np.int64)

    # Best fit leaves at most one bin half empty, and a merge requires such a bin, so only the least-filled
    # bins benefit from repacking. Capping them also keeps the next level's groups no larger than this one.
    least_filled = np.argsort(bin_loads, kind="stable")[: group_items // fan_in]
    null_mask = np.ones(len(items), bool)
    null_mask[
        first_item_indices[
            least_filled[bin_loads[least_filled] < nearly_full * capacity]
        ]
    ] = False
    return pa.table(
        {
            "item": items,
            "bin": items[first_item_indices[bins]],
            "offset": offsets,
            "parent": group["group"].to_numpy() // fan_in,
            "open_length": pa.array(bin_loads[bins], mask=null_mask),
        }
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each length, in input order, to the tightest bin that fits it. Return the bin indices and offsets."""
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = {}
    bins, offsets, n_bins = [], [], 0
    for length in lengths:
        best_fit_index = bisect_left(free_sizes, length)
        if best_fit_index == len(free_sizes):
            bin_index = n_bins
            free_size = capacity
            n_bins = n_bins + 1
        else:
            free_size = free_sizes[best_fit_index]
            bin_index = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del bins_by_free_size[free_size], free_sizes[best_fit_index]
        bins.append(bin_index)
        offsets.append(capacity - free_size)
        if free_size - length not in bins_by_free_size:
            insort(free_sizes, free_size - length)
        bins_by_free_size.setdefault(free_size - length, []).append(bin_index)
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated token ids and the doc_id and offset of each piece."""
    grouped_pieces = packed_pieces.groupBy("sequence_id").agg(
        expr("array_sort(collect_list(struct(offset, doc_id, ids))) AS parts")
    )
    return grouped_pieces.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )
