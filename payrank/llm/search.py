"""Exact top-k inner product search, pruned by vector norms and partial inner products in a rotated basis.

Candidates are split into blocks by descending norm. Each query first searches the highest-norm block to get
a score threshold, then searches only the blocks whose maximum norm could reach that threshold. Within a
block, vectors are rotated into the block's SVD basis. The inner product over the leading coordinates, plus
the product of the residual norms, is an upper bound on the score (Cauchy-Schwarz). Only pairs whose bound
reaches the query's current k-th best score are scored exactly, using integer arithmetic.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from payrank.llm.batches import Ragged
from payrank.operators.ordering import split_into_blocks
from payrank.session import materialize

_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
# Fraction of a block's total squared norm captured by the leading coordinates.
_LEADING_ENERGY = 0.9
# Relative tolerance added to the bounds to cover floating-point rounding error.
_BOUND_TOLERANCE = 1e-9
_STRIP_VECTORS = 1024
_NORM_STEPS = 1024
_MAX_NORM = 2.0**31
_SORT_BLOCK_ROWS = 1000


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Quantize each component x of `embedding` to floor(scale * x), returning vec_id and vector.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    valid_embeddings = embeddings.where(
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    return valid_embeddings.selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_vectors: int = 8192,
    block_queries: int = 2048,
) -> DataFrame:
    """Return the top `k` candidates by inner product for each query, as query_id, rank, vec_id and score.

    Both inputs need a vec_id and an integer vector; other columns are ignored. Candidates with the query's id
    are excluded, ties go to the smaller vec_id, and all candidates are returned if there are fewer than `k`.
    Rows with a null id, vector or component are dropped, and shorter vectors are zero-padded. Duplicate candidates
    count separately; queries are deduplicated by id, keeping the minimum vector. Empty input returns no rows.
    Raises OverflowError if a norm is so large that a score might exceed 64 bits. A task holds one block of each input.
    """
    candidates = materialize(_with_norms(candidates))
    queries = (
        _with_norms(queries)
        .groupBy("vec_id")
        .agg(F.min(struct("vector", "length")).alias("least"))
    )
    queries = materialize(queries.selectExpr("vec_id AS query_id", "least.*"))
    n_blocks = ceil(_validate_and_count(candidates) / block_vectors)
    n_query_buckets = max(1, ceil(_validate_and_count(queries) / block_queries))

    sorted_by_norm = split_into_blocks(
        candidates, [], [-col("length"), "vec_id"], _SORT_BLOCK_ROWS
    )
    block_id = expr(f"(place - 1) div {block_vectors}")
    blocks = materialize(
        sorted_by_norm.accumulate({"place": lit(1)}).withColumn("block", block_id)
    )
    queries = queries.withColumn(
        "lane", pmod(xxhash64("query_id"), lit(n_query_buckets))
    )

    def search_blocks(query_df: DataFrame, candidate_df: DataFrame) -> DataFrame:
        aliased_candidates = candidate_df.selectExpr(
            "block AS own_block", "lane AS own_lane", "vec_id", "vector AS candidate"
        )
        cogrouped = query_df.groupBy("block", "lane").cogroup(
            aliased_candidates.groupBy("own_block", "own_lane")
        )
        return cogrouped.applyInArrow(
            lambda left, right: _search_cell(left, right, k), _RESULT_SCHEMA
        )

    first_block = blocks.where("block = 0").selectExpr(
        "*", f"explode(sequence(0L, {n_query_buckets - 1}L)) AS lane"
    )
    results = search_blocks(
        queries.selectExpr("*", "0L AS block", "double('-inf') AS to_beat"), first_block
    )
    if n_blocks > 1:
        results = materialize(results)
        kth_best = expr(f"if(count(*) = {k}, double(min(score)), NULL) AS to_beat")
        bounded_queries = queries.join(
            results.groupBy("query_id").agg(kth_best), "query_id", "left"
        ).fillna(-np.inf, "to_beat")
        bounded_queries = materialize(
            bounded_queries.withColumn(
                "reach", _last_candidate_block(blocks, n_blocks)
            ).where("reach > 0")
        )
        later_blocks = explode(sequence(lit(1), "reach")).alias("block")
        bucket_blocks = (
            bounded_queries.groupBy("lane")
            .agg(F.max("reach").alias("reach"))
            .select(later_blocks, "lane")
        )
        results = results.union(
            search_blocks(
                bounded_queries.select("*", later_blocks),
                blocks.join(bucket_blocks, "block"),
            )
        )

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = results.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.where(col("rank") <= k)


def _with_norms(df: DataFrame) -> DataFrame:
    return df.where(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    ).selectExpr(
        "bigint(vec_id) AS vec_id",
        "cast(vector AS array<bigint>) AS vector",
        "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x)) AS length",
    )


def _validate_and_count(df: DataFrame) -> int:
    n_rows, n_oversized = df.selectExpr(
        "count(*)", f"count_if(length >= {_MAX_NORM}D)"
    ).first()
    if n_oversized:
        raise OverflowError(
            f"{n_oversized} vectors are too long for 64-bit scores; quantize them more coarsely"
        )
    return n_rows


def _last_candidate_block(blocks: DataFrame, n_blocks: int) -> Column:
    """Return the index of the last block that could reach a query's threshold, using at most _NORM_STEPS norms."""
    stride = ceil(n_blocks / _NORM_STEPS)
    max_norm_rows = (
        blocks.groupBy(expr(f"block div {stride}")).agg(F.max("length")).collect()
    )
    max_norms = lit([norm * (1 + _BOUND_TOLERANCE) for _, norm in max_norm_rows])
    qualifying_norms = F.filter(
        max_norms, lambda max_norm: max_norm * col("length") >= col("to_beat")
    )
    return least(size(qualifying_norms).cast("bigint") * stride, lit(n_blocks)) - 1


def _search_cell(query_table: pa.Table, candidate_table: pa.Table, k: int) -> pa.Table:
    query_ids = query_table["query_id"].to_numpy()
    vec_ids = candidate_table["vec_id"].to_numpy()
    results = np.empty((3, 0), np.int64)
    if len(query_ids) and len(vec_ids):
        queries, candidates = _to_padded_matrices(
            Ragged.of_lists(query_table["vector"]),
            Ragged.of_lists(candidate_table["candidate"]),
        )
        thresholds = query_table["to_beat"].to_numpy().copy()
        for rows, columns in iter_candidate_pairs(
            queries, candidates, thresholds, first_strip=2 * k
        ):
            not_self_match = query_ids[rows] != vec_ids[columns]
            rows = rows[not_self_match]
            columns = columns[not_self_match]
            scored = np.stack(
                [
                    rows,
                    vec_ids[columns],
                    _compute_exact_scores(queries, candidates, rows, columns),
                ]
            )
            results = _keep_top_k(
                np.hstack([results, scored[:, scored[2] >= thresholds[rows]]]),
                k,
                thresholds,
            )
    return pa.table(
        {"query_id": query_ids[results[0]], "vec_id": results[1], "score": results[2]}
    )


def _to_padded_matrices(*vectors: Ragged) -> Iterator[np.ndarray]:
    width = max(1, *(rows.lengths.max() for rows in vectors))
    for rows in vectors:
        matrix = np.zeros((len(rows.lengths), width), np.int64)
        matrix[np.arange(width) < rows.lengths[:, None]] = rows.values
        yield matrix


def iter_candidate_pairs(
    queries: np.ndarray,
    candidates: np.ndarray,
    thresholds: np.ndarray,
    first_strip: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query, candidate) indices whose upper bound reaches `thresholds`, in strips of descending candidate norm.

    The caller increases `thresholds` in place between strips. Strips start small, while the thresholds are still low.
    """
    queries = queries.astype(np.float64)
    candidates = candidates.astype(np.float64)
    query_norms = np.linalg.norm(queries, axis=1)
    candidate_norms = np.linalg.norm(candidates, axis=1)
    norm_order = np.argsort(-candidate_norms, kind="stable")
    _, energies, rotation = np.linalg.svd(candidates.T @ candidates)
    n_leading = (
        np.searchsorted(np.cumsum(energies), _LEADING_ENERGY * energies.sum()) + 1
    )

    def project_with_residual(vectors: np.ndarray) -> np.ndarray:
        rotated = vectors @ rotation.T
        return np.column_stack(
            [rotated[:, :n_leading], np.linalg.norm(rotated[:, n_leading:], axis=1)]
        )

    projected_queries = project_with_residual(queries)
    projected_candidates = project_with_residual(candidates)
    start = 0
    while start < len(candidates):
        strip = norm_order[start : start + min(max(start, first_strip), _STRIP_VECTORS)]
        upper_bounds = query_norms * candidate_norms[strip[0]]
        cutoffs = thresholds - _BOUND_TOLERANCE * upper_bounds
        active = np.flatnonzero(upper_bounds >= cutoffs)
        if not len(active):
            return
        rows, columns = np.nonzero(
            projected_queries[active] @ projected_candidates[strip].T
            >= cutoffs[active, None]
        )
        yield active[rows], strip[columns]
        start += len(strip)


def _compute_exact_scores(
    queries: np.ndarray, candidates: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows), np.int64)
    for start in range(0, len(rows), _STRIP_VECTORS):
        chunk = slice(start, start + _STRIP_VECTORS)
        scores[chunk] = np.einsum(
            "ij,ij->i", queries[rows[chunk]], candidates[columns[chunk]]
        )
    return scores


def _keep_top_k(results: np.ndarray, k: int, thresholds: np.ndarray) -> np.ndarray:
    """Keep the top `k` (query, vec_id, score) columns per query, and set `thresholds` in place to the k-th score."""
    results = results[:, np.lexsort((results[1], -results[2], results[0]))]
    ranks = np.arange(results.shape[1]) - np.searchsorted(results[0], results[0])
    rows, _, scores = results[:, ranks == k - 1]
    thresholds[rows] = scores
    return results[:, ranks < k]
