"""Exact Jaccard similarity self-join of documents on their word shingles, using prefix trees.

1. Convert each text to a set of shingles sorted in a global order, and deduplicate identical sets.
2. Apply a prefix filter: two sets can only link if their prefixes (the rarest few shingles) overlap, and
   each extra token added to the prefixes requires one more shared token. This prunes most sets.
3. Bucket the remaining sets by size and most frequent prefix shingle, and split each bucket into tiles of
   bounded weight, so a huge group of near-duplicates becomes many tiles. Pair tiles whose prefixes overlap.
4. In each task, build a prefix tree from one tile and probe it with the paired tiles. Emit each set's link
   count and a spanning forest of the links, never the full list of pairs.
5. Merge the forests into connected components.

Counting links requires finding them all. Deduplication needs only the components, so it first compares each
multi-tile bucket against one of its tiles, the hub. Sets connected this way form a cluster and are not compared
with each other again, which makes the cost linear for a large group of near-duplicates. Sets outside a cluster
are still compared against all of its members.

In the intermediate DataFrames, `home` is the bucket key, `clan` is the cluster id, `host` is the build-side
tile, and `lane` identifies a batch of its probe-side tiles.

Shingles are compared by 55-bit hashes, and whole sets by 128-bit digests.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, expr, floor, lit, xxhash64

from payrank.llm.batches import (
    Ragged,
    lengths_to_offsets,
    apply_text_kernel,
    concat_ranges,
)
from payrank.llm.components import find_connected_components
from payrank.llm.shingle_order import WORD_COUNTERS, ShingleOrder, fit_shingle_order
from payrank.llm.tables import join_with_auto_broadcast, unique_column_name
from payrank.llm.tiles import LINKS_SCHEMA, TILES_SCHEMA, pack_tiles, probe_prefix_trees
from payrank.session import materialize, get_parallelism

# A set's weight is its shingle count plus this overhead, which also bounds the number of sets per tile.
_SET_WEIGHT = 256
_TILES_PER_TASK = 4
_MIN_CLASS_RATIO = 1.1

# Takes the set-to-tile assignments and the tile pairs, and returns the links between their sets.
Compare = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class JaccardJoin:
    """Link documents whose sets of `width`-word shingles satisfy 100 * intersection >= `percent` * union."""

    width: int = 5
    percent: int = 80
    tile_weight: int = 1 << 18
    word_counters: int = WORD_COUNTERS

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_shingles, component_id (the component's smallest doc_id) and n_links for each row.

        Full texts are compared after ASCII lowercasing. A text with fewer than `width` words is a single
        shingle; a null text, or one without words, has no shingles and no links. Every row counts as a
        document, so duplicate rows link to each other. Null ids sort last.
        Other columns are ignored, and empty input produces empty output.
        """
        return self._classify(docs, self._all_links).select(
            "doc_id", "n_shingles", "component_id", "n_links"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row per component, the one with the smallest doc_id, with all its columns unchanged."""
        id_col = unique_column_name(docs, "listed_id")
        hash_col = unique_column_name(docs, "listed_hash")
        join_condition = col("doc_id").eqNullSafe(col(id_col)) & (
            xxhash64("text") == col(hash_col)
        )
        linked_docs = self._classify(docs, self._connecting_links).where("n_links > 0")
        key_counts = materialize(
            linked_docs.groupBy("doc_id", "text_hash", "is_first").count()
        )

        def filter_by_keys(condition: str, how: str) -> DataFrame:
            keys = (
                key_counts.where(condition)
                .select("doc_id", "text_hash")
                .toDF(id_col, hash_col)
            )
            return join_with_auto_broadcast(docs, keys, join_condition, how)

        deduplicated = filter_by_keys(
            "is_first AND count > 1", "left_semi"
        ).dropDuplicates(["doc_id", "text"])
        return filter_by_keys("NOT is_first OR count > 1", "left_anti").union(
            deduplicated
        )

    def _classify(
        self, docs: DataFrame, find_links: Callable[[DataFrame, Compare], DataFrame]
    ) -> DataFrame:
        docs = docs.select("doc_id", "text")
        percent = self.percent
        order = fit_shingle_order(docs, self.width, self.word_counters)
        summary = apply_text_kernel(
            lambda texts: _summarize_sets(order.sets(texts), percent),
            "text",
            "n_shingles bigint, digest binary, prefix array<bigint>",
        )
        summarized = docs.select(
            "doc_id", xxhash64("text").alias("text_hash"), summary.alias("summary")
        )
        doc_summaries = materialize(
            summarized.selectExpr(
                "doc_id",
                "text_hash",
                "summary.*",
                "monotonically_increasing_id() AS row",
            )
        )

        doc_key = expr("struct(doc_id IS NULL AS has_no_id, doc_id, text_hash)")
        by_digest = doc_summaries.where("n_shingles > 0").groupBy(
            "digest", "n_shingles"
        )
        sets = materialize(
            by_digest.agg(
                F.min("row").alias("set_id"),
                F.min(doc_key).alias("first"),
                count("*").alias("copies"),
            )
        )
        links = find_links(
            self._shared_prefixes(doc_summaries, sets),
            partial(self._compare, docs, order, sets),
        )

        roots = find_connected_components(links.select("set_id", "anchor")).toDF(
            "set_id", "root"
        )
        link_counts = (
            links.groupBy("set_id")
            .agg(F.sum("links").alias("links"))
            .join(roots, "set_id", "left")
        )
        linked_sets = materialize(
            sets.join(link_counts, "set_id").withColumn(
                "root", coalesce("root", "set_id")
            )
        )
        canonical_keys = materialize(
            linked_sets.groupBy("root").agg(F.min("first").alias("leader"))
        )
        with_canonical_key = linked_sets.join(canonical_keys, "root").select(
            "digest", "links", "leader"
        )
        set_components = sets.join(with_canonical_key, "digest", "left").selectExpr(
            "digest",
            "coalesce(leader, first) AS leader",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )

        canonical_key = coalesce("leader", doc_key)
        return doc_summaries.join(materialize(set_components), "digest", "left").select(
            "doc_id",
            "text_hash",
            "n_shingles",
            canonical_key["doc_id"].alias("component_id"),
            canonical_key.eqNullSafe(doc_key).alias("is_first"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )

    def _shared_prefixes(self, doc_summaries: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the prefix tokens shared with other sets, for sets that have enough of them to link.

        Rows are range-partitioned by token and set_id, so a hot token is spread across many tasks.
        """
        distinct_sets = join_with_auto_broadcast(
            doc_summaries.withColumnRenamed("row", "set_id"),
            sets.select("set_id"),
            "set_id",
            "left_semi",
        )
        tokens = distinct_sets.selectExpr("explode(prefix) AS token", "set_id")
        sorted_tokens = tokens.repartitionByRange(
            "token", "set_id"
        ).sortWithinPartitions("token")
        shared_tokens = sorted_tokens.mapInArrow(_drop_singleton_tokens, tokens.schema)
        with_sizes = shared_tokens.join(sets.select("set_id", "n_shingles"), "set_id")
        min_match_size = expr(f"n_shingles * {self.percent} div 100")
        has_min_overlap = count("*").over(
            Window.partitionBy("set_id")
        ) > self._spare_tokens(min_match_size)
        return materialize(
            with_sizes.withColumn("has_enough", has_min_overlap)
            .where("has_enough")
            .drop("has_enough")
        )

    def _spare_tokens(self, size: Column) -> Column:
        return floor(size / _shingles_per_extra_token(self.percent))

    def _all_links(self, prefixes: DataFrame, compare: Compare) -> DataFrame:
        tiles = self._tiles(self._homes(prefixes))
        return compare(tiles, self._paired_tiles(_build_tile_index(prefixes, tiles)))

    def _connecting_links(self, prefixes: DataFrame, compare: Compare) -> DataFrame:
        """Find a subset of the links that preserves the connected components."""
        buckets = self._homes(prefixes)
        tiles = self._tiles(buckets)
        split_buckets = tiles.where("n_tiles > 1")
        if split_buckets.isEmpty():
            return compare(
                tiles, self._paired_tiles(_build_tile_index(prefixes, tiles))
            )

        hub_links = compare(split_buckets, self._hub_pairs(prefixes, split_buckets))
        clusters = find_connected_components(hub_links.select("set_id", "anchor")).toDF(
            "set_id", "clan"
        )
        members = clusters.union(
            clusters.selectExpr("clan AS set_id", "clan").distinct()
        )
        bucket_key = expr(
            f"if(clan IS NULL, home, xxhash64('clan', clan, {self._size_class}))"
        )
        tiles = self._tiles(
            materialize(
                buckets.drop("clan")
                .join(members, "set_id", "left")
                .withColumn("home", bucket_key)
            )
        )
        index = _mark_largest_tile_groups(_build_tile_index(prefixes, tiles))
        return hub_links.union(compare(tiles, self._paired_tiles(index)))

    def _hub_pairs(self, prefixes: DataFrame, split_buckets: DataFrame) -> DataFrame:
        """Pair each tile with its bucket's hub, and hubs with each other, since near-duplicates may span buckets."""
        hubs = materialize(
            split_buckets.groupBy("home").agg(F.min("tile").alias("host"))
        )
        tile_hub_pairs = (
            split_buckets.select("home", "tile", "weight")
            .distinct()
            .join(hubs, "home")
            .drop("home")
        )
        hub_members = split_buckets.join(hubs.selectExpr("host AS tile"), "tile")
        return tile_hub_pairs.unionByName(
            self._paired_tiles(_build_tile_index(prefixes, hub_members))
        ).distinct()

    @property
    def _size_class(self) -> str:
        """SQL expression for a set's logarithmic size class.

        Sets that share a passage but differ too much in size to link would only add candidate pairs if tiled together.
        """
        return f"floor(log({max(100 / self.percent, _MIN_CLASS_RATIO)}D, n_shingles))"

    def _homes(self, prefixes: DataFrame) -> DataFrame:
        """Assign each set to a bucket with its likely matches. The cluster id is initially null."""
        token_counts = materialize(
            prefixes.groupBy("token")
            .agg(count("*").alias("holders"))
            .where("holders > 1")
        )
        return materialize(
            prefixes.join(token_counts, "token")
            .groupBy("set_id", "n_shingles")
            .agg(
                expr(
                    f"xxhash64(max(struct(holders, token)).token, {self._size_class}) AS home"
                )
            )
            .withColumn("clan", lit(None).cast("bigint"))
        )

    def _tiles(self, buckets: DataFrame) -> DataFrame:
        """Assign each set to a tile, and add the tile's estimated weight and the bucket's tile count."""
        bucket_weights = materialize(
            buckets.groupBy("home").agg(
                expr(f"sum(n_shingles + {_SET_WEIGHT}) AS load")
            )
        )
        with_tile_counts = buckets.join(bucket_weights, "home").withColumn(
            "n_tiles", ceil(col("load") / self.tile_weight)
        )
        tile_expr = "xxhash64(home, pmod(xxhash64(set_id), n_tiles)) AS tile"
        return materialize(
            with_tile_counts.selectExpr(
                "set_id",
                "clan",
                "home",
                "n_tiles",
                tile_expr,
                "load div n_tiles AS weight",
            )
        )

    def _lanes(self, pairs: DataFrame) -> DataFrame:
        """Split each build tile's probe tiles into batches of bounded weight, replicating the build tile to each."""
        probe_window = Window.partitionBy("host").orderBy(expr("tile <> host"), "tile")
        batch_id = floor(
            (F.sum("weight").over(probe_window) - col("weight"))
            / (_TILES_PER_TASK * self.tile_weight)
        )
        assignments = pairs.select("host", batch_id.alias("lane"), "tile")
        return assignments.selectExpr(
            "host", "lane", "explode(array(host, tile)) AS tile"
        ).distinct()

    def _paired_tiles(self, index: DataFrame) -> DataFrame:
        """Return the distinct tile pairs in which similarly sized sets share enough prefix tokens.

        The heavier tile of each pair is the build side.
        """
        tile_structs = "struct(a.weight, a.tile), struct(b.weight, b.tile)"
        token_matches = (
            index.where("NOT waits")
            .alias("a")
            .join(index.alias("b"), "token")
            .where(
                "b.waits OR a.tile > b.tile OR (a.tile = b.tile AND least(a.n_sets, b.n_sets) > 1)"
            )
            .where("(a.clan = b.clan) IS NOT TRUE")
            .where(
                f"100 * least(a.most, b.most) >= {self.percent} * greatest(a.least, b.least)"
            )
            .selectExpr(
                f"greatest({tile_structs}).tile AS host",
                f"least({tile_structs}) AS guest",
                "least(a.least, b.least) AS size",
            )
        )
        has_min_overlap = (count("*") > self._spare_tokens(F.min("size"))).alias(
            "has_enough"
        )
        pairs = (
            token_matches.select("host", "guest.*", "size")
            .groupBy("host", "tile", "weight")
            .agg(has_min_overlap)
        )
        return pairs.where("has_enough").drop("has_enough")

    def _compare(
        self,
        docs: DataFrame,
        order: ShingleOrder,
        sets: DataFrame,
        tiles: DataFrame,
        pairs: DataFrame,
    ) -> DataFrame:
        """Recompute shingles for paired tiles only, then probe the prefix trees. Full sets are never persisted."""
        assignments = materialize(self._lanes(pairs))
        percent = self.percent
        members = tiles.join(assignments.select("tile").distinct(), "tile").join(
            sets, "set_id"
        )
        candidates = materialize(
            members.selectExpr(
                "first.doc_id AS id", "first.text_hash", "set_id", "copies", "tile"
            )
        )

        texts = join_with_auto_broadcast(
            docs,
            candidates,
            expr("doc_id <=> id AND xxhash64(text) = text_hash"),
            "inner",
        )
        tokens = apply_text_kernel(
            lambda chunk: order.sets(chunk).to_binary(), "text", "binary"
        )
        shingled = texts.select("tile", "set_id", "copies", tokens.alias("tokens"))
        packed_tiles = (
            shingled.repartition("tile")
            .sortWithinPartitions("tile", "set_id")
            .mapInArrow(pack_tiles, TILES_SCHEMA)
        )

        partitioned_tiles = packed_tiles.join(assignments, "tile").repartition(
            get_parallelism(docs.sparkSession), "host", "lane"
        )
        sorted_tiles = partitioned_tiles.sortWithinPartitions(
            "host", "lane", expr("tile <> host"), "tile"
        )
        return materialize(
            sorted_tiles.mapInArrow(
                lambda batches: probe_prefix_trees(batches, percent), LINKS_SCHEMA
            )
        )


def _build_tile_index(prefixes: DataFrame, tiles: DataFrame) -> DataFrame:
    """Build an inverted index with the set count and the min and max set size per prefix token and tile."""
    grouped = prefixes.join(tiles, "set_id").groupBy("token", "tile", "weight", "clan")
    size_bounds = F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most")
    return grouped.agg(count("*").alias("n_sets"), *size_bounds).withColumn(
        "waits", lit(False)
    )


def _mark_largest_tile_groups(index: DataFrame) -> DataFrame:
    """Set `waits` on the cluster with the most tiles for each token.

    Flagged rows appear only on the right side of the self-join, so pairs within that cluster are never generated.
    """
    index = materialize(index)
    tile_counts = index.where("clan IS NOT NULL").groupBy("token", "clan").count()
    largest_clusters = materialize(
        tile_counts.groupBy("token").agg(
            expr("max(struct(count, clan)).clan AS largest")
        )
    )
    is_largest = expr("(clan = largest) IS TRUE")
    return materialize(
        index.join(largest_clusters, "token", "left")
        .withColumn("waits", is_largest)
        .drop("largest")
    )


def _shingles_per_extra_token(percent: int) -> int:
    """Return the number of shingles per extra prefix token.

    Prefixes are 25% longer than required, to filter out overlaps caused by chance or a shared passage.
    """
    return 400 // max(1, min(percent, 100 - percent))


def _drop_singleton_tokens(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop tokens that occur once in a sorted batch. Keep the first and last, which may repeat in adjacent batches."""
    for batch in batches:
        tokens = batch["token"].to_numpy()
        equals_previous = np.ones(len(tokens) + 1, bool)
        equals_previous[1:-1] = tokens[1:] == tokens[:-1]
        yield batch.filter(equals_previous[:-1] | equals_previous[1:])


def _summarize_sets(sets: Ragged, percent: int) -> pa.Array:
    """Compute each set's size, digest and prefix.

    The prefix length is the maximum number of shingles a matching set can lack, plus one, plus the extra tokens.
    """
    sizes = sets.lengths
    lengths = np.minimum(
        sizes * (100 - percent) // 100
        + 1
        + sizes // _shingles_per_extra_token(percent),
        sizes,
    )
    prefixes = Ragged(
        sets.values[concat_ranges(sets.offsets[:-1], lengths)],
        lengths_to_offsets(lengths),
    )
    digests = pa.array(
        [xxhash.xxh3_128_digest(row) for row in sets.rows()], pa.binary()
    )
    return pa.StructArray.from_arrays(
        [sizes, digests, prefixes.to_lists()], ["n_shingles", "digest", "prefix"]
    )
