"""Scalable window operations over ordered groups that may be too large for one task.

A standard window sends each group to a single task. This module range-partitions large groups
into consecutive *blocks* using sampled boundaries. Windows run per block, and state from the
preceding blocks comes from a summary with one row per block. Boundaries only affect load
balancing: the result is the same for any choice of boundaries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, struct, when

from payrank.functions.sql import sql_string_literal
from payrank.session import option, get_parallelism

BLOCK = "_block"

# These bound the collected sample, the boundary list and every per-block summary, regardless of input size.
MAX_BLOCKS = 20_000
_SAMPLES_PER_BLOCK = 20
_TARGET_BLOCK_ROWS = 2_000_000


@dataclass(frozen=True)
class Blocks:
    """Rows tagged with a block number that is non-decreasing in sort order within each group."""

    rows: DataFrame
    groups: tuple[str, ...]
    order: tuple[Column | str, ...]
    in_cut_group: Column | None

    @property
    def any_cut(self) -> bool:
        """Whether any group was split into multiple blocks."""
        return self.in_cut_group is not None

    @property
    def keys(self) -> list[str]:
        """The columns that identify a block."""
        return [*self.groups, BLOCK]

    @property
    def window(self) -> WindowSpec:
        """An ordered window partitioned by block."""
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    @property
    def earlier_blocks(self) -> WindowSpec:
        """A window over the group's preceding blocks, for a table with one row per block."""
        return (
            Window.partitionBy(*self.groups)
            .orderBy(BLOCK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def cut_rows(self) -> DataFrame:
        """Return the rows of groups that were split into multiple blocks."""
        return self.rows.where(self.in_cut_group)

    def attach(self, df: DataFrame, summary_df: DataFrame) -> DataFrame:
        """Left join each row to its block summary. Summary columns are null for unsplit groups.

        A summary of `cut_rows` has about MAX_BLOCKS rows at most, so it is safe to broadcast.
        """
        key_aliases = {key: f"_summary{index}" for index, key in enumerate(self.keys)}
        join_condition = F.expr(
            " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
        )
        joined_df = df.join(
            broadcast(summary_df.withColumnsRenamed(key_aliases)),
            join_condition,
            "left",
        )
        return joined_df.drop(*key_aliases.values())

    def accumulate(self, value_exprs: Mapping[str, Column]) -> DataFrame:
        """Add a per-group cumulative sum of each named expression, including the current row."""
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sums = {name: F.sum(expr) for name, expr in value_exprs.items()}
        running_df = self.rows.withColumns(
            {name: total.over(running_window) for name, total in sums.items()}
        )
        if not self.any_cut:
            return running_df.drop(BLOCK)

        totals_df = (
            self.cut_rows()
            .groupBy(*self.keys)
            .agg(*(total.alias(name) for name, total in sums.items()))
        )
        offsets = struct(
            *(F.sum(name).over(self.earlier_blocks).alias(name) for name in sums)
        )
        return (
            self.attach(
                running_df, totals_df.select(*self.keys, offsets.alias("_before"))
            )
            .withColumns(
                {name: F.expr(f"{name} + coalesce(_before.{name}, 0)") for name in sums}
            )
            .drop(BLOCK, "_before")
        )


def assign_block_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> Blocks:
    """Assign each group to a single block. Use for groups that are known to be small."""
    return Blocks(
        df.withColumn(BLOCK, lit(0)), tuple(group_cols), tuple(order_by), None
    )


def split_into_blocks(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    min_rows: int | None = None,
) -> Blocks:
    """Cut the large groups of `df` into blocks of similar size, of `min_rows` or `spark.payrank.minBlockRows` up.

    `order` is ascending with nulls first; negate a number to descend. Rows that tie on it share a
    block. `df` is counted and sampled here, so materialize it first if it is costly to compute.
    """
    group_hash_sql = f"xxhash64({', '.join(group_cols)})" if group_cols else "0L"
    key_cols = [
        F.expr(group_hash_sql),
        *(F.col(col) if isinstance(col, str) else col for col in order_by),
    ]
    sort_key = struct(*(col.alias(f"k{index}") for index, col in enumerate(key_cols)))
    keys_df = df.select(sort_key.alias("key"))

    boundaries_by_group = _choose_block_boundaries(
        keys_df, min_rows or option(df.sparkSession, "minBlockRows")
    )
    if not boundaries_by_group:
        return assign_block_per_group(df, group_cols, order_by)

    boundaries = [
        boundary
        for group_boundaries in boundaries_by_group.values()
        for boundary in group_boundaries
    ]
    key_type = keys_df.schema["key"].dataType.simpleString()
    is_split = F.expr(
        f"{group_hash_sql} IN ({', '.join(f'{group_hash}L' for group_hash in boundaries_by_group)})"
    )
    keyed_df = df.withColumn("_key", when(is_split, sort_key.cast(key_type)))
    return Blocks(
        _assign_blocks_by_bisection(keyed_df, boundaries, key_type).drop("_key"),
        tuple(group_cols),
        tuple(order_by),
        is_split,
    )


def _choose_block_boundaries(keys_df: DataFrame, min_rows: int) -> dict[int, list[str]]:
    """Map the hash of each group larger than a block to its ascending, JSON-encoded boundary keys."""
    spark = keys_df.sparkSession
    n_rows = keys_df.count()
    target_blocks = max(4 * get_parallelism(spark), n_rows // _TARGET_BLOCK_ROWS)
    n_blocks = min(target_blocks, n_rows // min_rows, MAX_BLOCKS)
    if n_blocks < 2:
        return {}

    sample = (
        keys_df.sample(min(1.0, n_blocks * _SAMPLES_PER_BLOCK / n_rows), seed=0)
        .repartition(1)
        .sortWithinPartitions("key")
        .selectExpr("key.k0 AS digest", "to_json(key) AS point")
        .collect()
    )
    boundaries = {}
    for group_hash, group_rows in groupby(sample, key=lambda row: row.digest):
        keys = [row.point for row in group_rows]
        n_group_blocks = round(len(keys) * n_blocks / len(sample))
        if n_group_blocks > 1:
            boundaries[group_hash] = [
                keys[i * len(keys) // n_group_blocks] for i in range(1, n_group_blocks)
            ]
    return boundaries


def _assign_blocks_by_bisection(
    df: DataFrame, boundaries: Sequence[str], key_type: str
) -> DataFrame:
    """Set the block number to the count of sorted `boundaries` less than or equal to `_key`.

    The binary search is unrolled into one projection per step, which keeps it in generated code.
    Each step embeds only the boundaries it can probe, so each boundary appears once in the query plan.
    """
    df = df.withColumn(BLOCK, lit(0))
    for step in (1 << power for power in reversed(range(len(boundaries).bit_length()))):
        pivots_literal = sql_string_literal(
            f"[{','.join(boundaries[step - 1 :: 2 * step])}]"
        )
        pivot_sql = f"get(from_json({pivots_literal}, 'array<{key_type}>'), {BLOCK})"
        df = df.withColumn(
            BLOCK, F.expr(f"2 * {BLOCK} + if(_key >= {pivot_sql}, 1, 0)")
        )
    return df


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based bigint row number within each group. `order_by` should break all ties."""
    return split_into_blocks(df, group_cols, order_by).accumulate({output_col: lit(1)})
