"""FracMinHash document sketches (Irber et al., 2022).

A sketch contains every shingle hash in the lowest `1 / scale` of the hash range. Unlike a fixed-size
sketch, it grows with the text, and all sketches sample the same hashes. This allows estimating the
containment of a short text in a much longer one, and the sketch of a union is the union of the sketches.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    explode_outer,
    get,
    lit,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from payrank.llm.batches import Ragged, apply_text_kernel
from payrank.llm.words import to_sorted_sets, hash_shingles, hash_words
from payrank.session import materialize


@dataclass(frozen=True)
class Sketcher:
    """Builds and compares sketches: sorted arrays of 63-bit hashes of `width`-word shingles."""

    scale: int = 8
    width: int = 5

    @property
    def highest_hash(self) -> int:
        """The inclusive upper bound of the sampled hash range."""
        return (1 << 63) // self.scale - 1

    def sketch(self, text: Column | str) -> Column:
        """Compute the sketch of a full text, ignoring differences in whitespace and ASCII case.

        Null texts and texts without words produce an empty sketch. A text with fewer than `width` words
        is a single shingle. If no hash is in the sampled range, the minimum hash is kept so that short
        texts remain distinguishable; containment estimates exclude this fallback hash.
        """
        width, max_hash = self.width, self.highest_hash
        return apply_text_kernel(
            lambda texts: _compute_sketches(texts, width, max_hash),
            text,
            "array<bigint>",
            shared_worker=True,
        )

    def sampled(self, sketch: Column) -> Column:
        """Return the sketch's hashes that are in the sampled range."""
        return when(
            get(sketch, 0) > self.highest_hash, F.slice(sketch, 1, 0)
        ).otherwise(sketch)

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into the sketch of the union of their shingles."""
        union = sort_array(array_union(left, right))
        return F.filter(
            union, lambda value, index: (value <= self.highest_hash) | (index == 0)
        )

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of `query` shingles contained in `reference`; null if none were sampled."""
        sampled = self.sampled(query)
        return try_divide(size(array_intersect(sampled, reference)), size(sampled))

    def pool(self, docs: DataFrame) -> DataFrame:
        """Merge the sketches of all `text` values. Returns one row per hash, since the result grows with the corpus."""
        sketches = docs.select(self.sketch("text").alias("sketch"))
        return materialize(
            sketches.select(
                explode(self.sampled(col("sketch"))).alias("hash")
            ).distinct()
        )

    def containment_in_pool(
        self, docs: DataFrame, corpus_hashes: DataFrame
    ) -> DataFrame:
        """Estimate the fraction of each doc_id's shingles contained in a pooled corpus; null if none were sampled.

        Rows with the same id count as one document. Other columns are ignored, and empty input gives empty output.
        """
        sketches = docs.select("doc_id", self.sketch("text").alias("sketch"))
        doc_hashes = sketches.select(
            "doc_id", explode_outer(self.sampled(col("sketch"))).alias("hash")
        )
        joined = doc_hashes.join(
            corpus_hashes.withColumn("found", lit(True)), "hash", "left"
        )
        return joined.groupBy("doc_id").agg(
            try_divide(count("found"), count("hash")).alias("containment")
        )


def resemblance(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches; 1 if both are empty."""
    intersection_size = size(array_intersect(left, right))
    return coalesce(
        try_divide(intersection_size, size(left) + size(right) - intersection_size),
        lit(1.0),
    )


def sketch_to_string(sketch: Column) -> Column:
    """Serialize a sketch as its size, a colon and its dot-separated hexadecimal hashes."""
    return concat_ws(
        ":",
        size(sketch),
        array_join(transform(sketch, lambda value: F.hex(value)), "."),
    )


def _compute_sketches(texts: pa.Array, width: int, max_hash: int) -> pa.Array:
    shingles = hash_shingles(hash_words(texts), width)
    hashes = to_sorted_sets(
        Ragged((shingles.values >> np.uint64(1)).view(np.int64), shingles.offsets)
    )
    keep_mask = hashes.values <= max_hash
    keep_mask[hashes.offsets[:-1][hashes.lengths > 0]] = True
    return hashes.where(keep_mask).to_lists()
