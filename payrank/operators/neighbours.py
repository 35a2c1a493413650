"""Exact k-nearest-neighbour search without an all-pairs comparison.

1. Build a k-d tree from a sample to partition the space into cells, and shuffle the points by cell.
2. Search each point's local shard. The k-th distance gives a radius that bounds its true neighbours.
3. Search only the other shards whose cells intersect that radius, and keep the k nearest candidates.

Duplicate vectors cannot be split across cells, so at most k + 1 copies of each are included in the search.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from payrank.operators.lookup import fits_broadcast, join_lookup_tables
from payrank.operators.reshaping import get_top_n_per_key
from payrank.operators.space import KDTree, PointIndex
from payrank.session import materialize, option, choose_task_count

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# These limit the sample collected to the driver. Beyond the maximum cell count, cells are split into shards.
_MAX_CELLS = 8_192
_SAMPLES_PER_CELL = 32
_MIN_CELL_POINTS = 64

_NEIGHBOURS_SCHEMA = "id bigint, neighbour_ids array<bigint>, distances array<double>"


def find_nearest_neighbours(
    points_df: DataFrame, k: int, slack: float = 0.0
) -> DataFrame:
    """For points (id bigint, vector array<double>): id, neighbour_rank, neighbour_id and distance.

    Distance is Euclidean and ties go to the lower id, so the result does not depend on how the input
    is stored. With `slack`, a point visits fewer cells, and a neighbour may be up to `1 + slack`
    times as far as the true one of its rank. `points` is read repeatedly, so it should be stored.
    """
    search_df = materialize(
        get_top_n_per_key(points_df, ["vector"], ["id"], k + 1, "copy_no")
    )
    n_points, max_copies = search_df.selectExpr(
        "count(*)", "coalesce(max(copy_no), 0)"
    ).first()
    neighbours_df = _search_neighbours(search_df.drop("copy_no"), n_points, k, slack)
    if max_copies > k:
        neighbours_df = neighbours_df.unionByName(
            _get_duplicate_neighbours(points_df, search_df, k)
        )
    return neighbours_df


def _search_neighbours(
    points_df: DataFrame, n_points: int, k: int, slack: float
) -> DataFrame:
    cells, shards_per_cell = _partition_space(points_df, n_points)
    n_partitions = choose_task_count(points_df.sparkSession, n_points, _MIN_CELL_POINTS)

    # A cell's points are hash-partitioned across its shards, so a query on the cell must search all of them.
    assigned_df = points_df.mapInArrow(
        partial(_assign_cells, cells), "id bigint, vector array<double>, cell bigint"
    )
    assigned_df = assigned_df.selectExpr(
        "id",
        "vector",
        f"cell * {shards_per_cell} + pmod(xxhash64(id), {shards_per_cell}) AS shard",
    )
    local_results_df = materialize(
        assigned_df.repartition(n_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _search_local_shard(cells, k, slack, shard),
            f"{_NEIGHBOURS_SCHEMA}, vector array<double>, shard bigint, radius double, cells array<bigint>",
        )
    )

    index_points_df = local_results_df.selectExpr(
        "id", "vector", "shard", "radius", "false AS visiting"
    )
    query_points_df = (
        local_results_df.selectExpr(
            "id", "vector", "shard AS home", "radius", "explode(cells) AS cell"
        )
        .withColumn(
            "shard",
            expr(
                f"explode(sequence(cell * {shards_per_cell}, (cell + 1) * {shards_per_cell} - 1))"
            ),
        )
        .where("shard != home")
        .selectExpr("id", "vector", "shard", "radius", "true AS visiting")
    )
    cross_shard_results_df = (
        index_points_df.unionByName(query_points_df)
        .repartition(n_partitions, "shard")
        .sortWithinPartitions("shard", "visiting")
        .mapInArrow(partial(_search_candidate_shards, k), _NEIGHBOURS_SCHEMA)
    )

    candidates_df = (
        local_results_df.select(cross_shard_results_df.columns)
        .unionByName(cross_shard_results_df)
        .selectExpr(
            "id",
            "inline(arrays_zip(neighbour_ids, distances)) AS (neighbour_id, distance)",
        )
        .where("NOT isnan(distance)")
    )
    nearest_df = get_top_n_per_key(
        candidates_df, ["id"], ["distance", "neighbour_id"], k, "neighbour_rank"
    )
    return nearest_df.select("id", "neighbour_rank", "neighbour_id", "distance")


def _partition_space(points_df: DataFrame, n_points: int) -> tuple[KDTree, int]:
    """Return a k-d tree built from a sample and the shard count per cell needed for a shard to fit in one task.

    The cells depend only on the points, so a search with slack returns the same neighbours on any cluster.
    """
    points_per_task = option(points_df.sparkSession, "neighbourTaskPoints")
    n_cells = max(
        1, min(math.isqrt(n_points) // 2, n_points // _MIN_CELL_POINTS, _MAX_CELLS)
    )
    stride = max(1, n_points // (n_cells * _SAMPLES_PER_CELL))
    sample = (
        points_df.where(f"pmod(xxhash64(id, 'sample'), {stride}) = 0")
        .toArrow()
        .sort_by("id")
    )
    cells = KDTree(_to_vector_matrix(sample), math.ceil(len(sample) / n_cells))
    return cells, max(1, math.ceil(n_points / n_cells / points_per_task))


def _get_duplicate_neighbours(
    points_df: DataFrame, search_df: DataFrame, k: int
) -> DataFrame:
    """For each duplicate excluded from the search, return the first `k` copies of its vector at distance 0."""
    ids_by_vector_df = search_df.groupBy("vector").agg(
        expr("sort_array(collect_list(id)) AS ids")
    )
    duplicates_df = materialize(ids_by_vector_df.where(f"size(ids) > {k}"))
    return (
        join_lookup_tables(
            points_df,
            {"vector": duplicates_df},
            spread_by="id",
            small=fits_broadcast(duplicates_df),
        )
        .where(f"id > get(ids, {k})")
        .selectExpr("id", f"posexplode(slice(ids, 1, {k})) AS (place, neighbour_id)")
        .selectExpr(
            "id", "place + 1 AS neighbour_rank", "neighbour_id", "0D AS distance"
        )
    )


def _to_vector_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    flat_values = np.asarray(pc.list_flatten(rows["vector"]))
    return flat_values.reshape(len(rows), -1 if len(rows) else 0)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )


def _assign_cells(
    cells: KDTree, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cell_ids = np.empty(len(batch), dtype=np.int64)
        for cell, row_indices in cells.holding(_to_vector_matrix(batch)):
            cell_ids[row_indices] = cell
        yield batch.append_column("cell", pa.array(cell_ids))


def _search_local_shard(
    cells: KDTree, k: int, slack: float, shard: pa.Table
) -> pa.Table:
    """Find each point's nearest neighbours within its own shard and the cells that may contain closer ones."""
    ids = np.asarray(shard["id"])
    vectors = _to_vector_matrix(shard)
    neighbour_ids, distances = PointIndex(ids, vectors).nearest(
        ids, vectors, k, np.full(len(ids), np.inf)
    )
    radii = np.fmin(distances[:, -1], np.inf)
    candidate_cells = [[] for _ in ids]
    for cell, row_indices in cells.within(vectors, radii / (1 + slack)):
        for row_index in row_indices.tolist():
            candidate_cells[row_index].append(cell)
    return pa.table(
        {
            "id": ids,
            "neighbour_ids": _to_list_array(neighbour_ids),
            "distances": _to_list_array(distances),
            "vector": _to_list_array(vectors),
            "shard": shard["shard"],
            "radius": radii,
            "cells": pa.array(candidate_cells, pa.list_(pa.int64())),
        }
    )


def _search_candidate_shards(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index one shard at a time in memory and search it for each batch of query points."""
    index_by_shard = {}
    for (shard, is_query), keyed_batches in groupby(
        _split_by_shard_and_role(batches), key=lambda item: item[0]
    ):
        if not is_query:
            shard_table = pa.Table.from_batches([batch for _, batch in keyed_batches])
            index_by_shard = {
                shard: PointIndex(
                    np.asarray(shard_table["id"]), _to_vector_matrix(shard_table)
                )
            }
        elif shard in index_by_shard:
            for _, batch in keyed_batches:
                candidates = index_by_shard[shard].nearest(
                    np.asarray(batch["id"]),
                    _to_vector_matrix(batch),
                    k,
                    np.asarray(batch["radius"]),
                )
                yield pa.record_batch(
                    [batch["id"], *map(_to_list_array, candidates)],
                    names=["id", "neighbour_ids", "distances"],
                )


def _split_by_shard_and_role(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Split sorted batches wherever the shard or the role (index or query point) changes."""
    for batch in batches:
        keys = 2 * np.asarray(batch["shard"]) + np.asarray(batch["visiting"])
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        for start, end in pairwise([*starts, len(keys)]):
            yield divmod(int(keys[start]), 2), batch.slice(start, end - start)
