"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), using only DataFrame functions.

Of all sampling rates that give each source its target token count, we choose those closest in
relative entropy to using every document once. These rates are exponentially tilted,

    rate = min(max_copies, exp(source tilt * document size)),

and the tilts minimise a convex dual whose gradient is each source's token surplus. The dual is solved with
Newton's method, using one Spark aggregation per step over the document counts by source and size. Long
documents deviate most from one copy, since that changes the fewest documents for a given target.

A token here is a run of characters other than ASCII whitespace. Null is treated as a source of its own.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from payrank.llm.tables import join_with_auto_broadcast, unique_column_name
from payrank.llm.words import WORD_PATTERN
from payrank.operators.lookup import fits_broadcast, join_lookup_tables
from payrank.operators.ordering import split_into_blocks, with_row_number
from payrank.session import materialize, choose_task_count

MAX_COPIES = 3

_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 100
_TASK_ROWS = 200_000
_BLOCK_ROWS = 1000
# Fixed-point units per copy used to round rates, and the number of systematic sampling phases to try.
_COPY_SCALE = 1 << 20
_PHASES = 32


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return doc_id, source, row_hash, size (token count) and repeats (occurrence count) per distinct row.

    A null text has size 0. Only doc_id, source and text are read.
    """
    token_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    sizes = docs.select(
        "doc_id", "source", _row_hash().alias("row_hash"), token_count.alias("size")
    )
    return materialize(sizes.groupBy(*sizes.columns).agg(count("*").alias("repeats")))


def assign_cyclic_weights(
    sizes: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Return source and weight, assigning weights round-robin from `cycle` in code point order, nulls last."""
    sources = materialize(sizes.select("source").distinct())
    numbered = with_row_number(sources, [], [isnull("source"), "source"], "number")
    weights = array(*(lit(float(weight)) for weight in cycle))
    return numbered.select(
        "source", weights[F.expr(f"int((number - 1) % {len(cycle)})")].alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    token_fraction: float = 1.0,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    `sizes` comes from `compute_document_sizes`, and `weights` has the columns source and weight.
    `token_fraction` of all tokens is allocated to the sources by weight. Each target is capped at `max_copies`
    times the source's size, and the excess is redistributed. A source without a positive weight gets no tokens.

    Returns the rows of `sizes` with source_size, target, rate and copies. A document without tokens gets
    no copies, and duplicate rows each get the same number. A source's token count differs from its target by
    at most half of its largest document, with duplicates combined into one. Ties are broken by hash, so results
    are deterministic regardless of partitioning. Empty input produces empty output.
    """
    sizes = sizes.withColumn("key", struct("source"))
    counts = materialize(sizes.groupBy("key", "size").agg(F.sum("repeats").alias("n")))
    n_partitions = choose_task_count(sizes.sparkSession, counts.count(), _TASK_ROWS)
    counts = counts.coalesce(n_partitions)

    sources = materialize(_describe_sources(counts, weights).coalesce(n_partitions))
    targets = _with_token_targets(sources, token_fraction, max_copies)
    use_broadcast = fits_broadcast(targets.withColumn("key", col("key.source")))
    tilts = _solve_dual(
        counts, targets, max_copies, use_broadcast, n_partitions
    ).select("key", "source_size", "target", "tilt")

    with_rates = join_lookup_tables(
        sizes, {"key": tilts}, "row_hash", use_broadcast
    ).withColumn("rate", _sampling_rate(max_copies))
    return _round_rates_to_copies(with_rates, use_broadcast).drop("key", "tilt")


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row of `docs` the planned number of times, with all columns unchanged. `plan` must be built from `docs`."""
    id_col, hash_col, copies_col = (
        unique_column_name(docs, name)
        for name in ("planned_id", "planned_hash", "copies")
    )
    copy_counts = (
        plan.where("copies > 0")
        .select("doc_id", "row_hash", "copies")
        .toDF(id_col, hash_col, copies_col)
    )
    join_condition = col("doc_id").eqNullSafe(col(id_col)) & (
        _row_hash() == col(hash_col)
    )
    sampled_docs = join_with_auto_broadcast(
        docs, materialize(copy_counts), join_condition, "inner"
    )
    return sampled_docs.withColumn(
        copies_col, explode(sequence(lit(1), copies_col))
    ).drop(id_col, hash_col, copies_col)


def _row_hash() -> Column:
    """Hash rows to distinguish those sharing a doc_id. Spark's hash skips nulls, so null flags are included."""
    return xxhash64("doc_id", isnull("source"), "source", isnull("text"), "text")


def _sampling_rate(max_copies: int) -> Column:
    return F.expr(f"if(size = 0, 0D, least({max_copies}D, exp(tilt * size)))")


def _deterministic_sum(expr: str) -> Column:
    """Sum in decimal arithmetic so the result does not depend on row order."""
    return F.expr(f"double(sum(cast({expr} AS decimal(38, 9))))")


def _describe_sources(counts: DataFrame, weights: DataFrame) -> DataFrame:
    source_stats = counts.groupBy("key").agg(
        F.expr("sum(n * size)").alias("source_size"),
        _deterministic_sum("double(n) * size * size").alias("squares"),
        F.expr("min(nullif(size, 0))").alias("shortest"),
        F.max("size").alias("longest"),
    )
    source_weights = (
        weights.where("weight > 0")
        .groupBy(col("source").alias("weighed"))
        .agg(F.sum("weight").alias("weight"))
    )
    joined = source_stats.join(
        source_weights, F.expr("key.source <=> weighed"), "left"
    ).drop("weighed")
    return joined.withColumn("weight", F.expr("coalesce(double(weight), 0D)"))


def _with_token_targets(
    sources: DataFrame, token_fraction: float, max_copies: int
) -> DataFrame:
    """Add targets by water-filling: raise the tokens per unit weight until uncapped sources use the remaining budget."""
    level = 0.0
    while True:
        is_capped = f"weight > 0 AND weight * {level!r}D >= {max_copies} * source_size"
        total_size, capped_size, uncapped_weight = sources.select(
            F.sum("source_size"),
            F.expr(f"sum(if({is_capped}, source_size, 0))"),
            _deterministic_sum(f"if({is_capped}, 0, weight)"),
        ).first()
        next_level = (
            (token_fraction * total_size - max_copies * capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target",
                F.expr(f"least(weight * {level!r}D, {max_copies}D * source_size)"),
            )
        level = next_level


def _solve_dual(
    counts: DataFrame,
    targets: DataFrame,
    max_copies: int,
    use_broadcast: bool,
    n_partitions: int,
) -> DataFrame:
    """Solve for each source's tilt. The dual's Hessian is diagonal, since each document has one source.

    The tilt is bracketed by the values that give the shortest and the longest document the source's mean rate.
    If a Newton step leaves this shrinking bracket, which the rate cap can cause, fall back to bisection.
    """
    log_ratio = f"""CASE WHEN target <= 0 THEN double('-inf') WHEN target >= {max_copies}D * source_size
        THEN double('inf') ELSE ln(target / source_size) END"""
    state = targets.withColumn("log_ratio", F.expr(log_ratio)).selectExpr(
        "key",
        "source_size",
        "target",
        "log_ratio * coalesce(try_divide(source_size, squares), 1) AS tilt",
        "least(log_ratio / shortest, try_divide(log_ratio, longest)) AS low",
        "greatest(log_ratio / shortest, try_divide(log_ratio, longest)) AS high",
    )
    for _ in range(_MAX_NEWTON_STEPS):
        with_rates = join_lookup_tables(
            counts, {"key": state}, "size", use_broadcast
        ).withColumn("rate", _sampling_rate(max_copies))
        derivatives = with_rates.groupBy(*state.columns).agg(
            (_deterministic_sum("rate * n * size") - col("target")).alias("gradient"),
            _deterministic_sum(
                f"if(rate < {max_copies}, rate * n * size * size, 0)"
            ).alias("curvature"),
        )
        has_converged = F.expr(f"abs(gradient) <= {_TOLERANCE} * (target + 1)")
        derivatives = materialize(
            derivatives.withColumn("is_met", has_converged).coalesce(n_partitions)
        )
        if derivatives.where("NOT is_met").isEmpty():
            return derivatives
        state = _newton_step(derivatives).select(*state.columns)
    raise ArithmeticError(f"the tilts did not converge in {_MAX_NEWTON_STEPS} steps")


def _newton_step(derivatives: DataFrame) -> DataFrame:
    bracketed = derivatives.withColumns(
        {
            "low": F.expr("if(gradient < 0, tilt, low)"),
            "high": F.expr("if(gradient > 0, tilt, high)"),
            "proposed": F.expr("tilt - try_divide(gradient, curvature)"),
        }
    )
    next_tilt = "CASE WHEN is_met THEN tilt WHEN proposed > low AND proposed < high THEN proposed ELSE (low + high) / 2 END"
    return bracketed.withColumn("tilt", F.expr(next_tilt))


def _round_rates_to_copies(rates: DataFrame, use_broadcast: bool) -> DataFrame:
    """Round each rate down or up by systematic sampling over its source's documents, ordered by size.

    A rate is rounded up when the cumulative sum of fractional parts, offset by a phase, crosses an integer, so
    rounding errors cancel between similarly sized documents. Each source uses the phase with the smallest error.
    """
    scaled_rates = rates.withColumn(
        "steps", F.expr(f"bigint(round(rate * {_COPY_SCALE}))")
    )
    blocks = split_into_blocks(
        scaled_rates,
        ["key"],
        [F.expr("size * repeats"), "row_hash", "doc_id"],
        _BLOCK_ROWS,
    )
    running_totals = materialize(
        blocks.accumulate({"reach": F.expr(f"steps % {_COPY_SCALE}")})
    )

    def build_copies_expr(phase: str) -> str:
        return f"(steps div {_COPY_SCALE} + int((reach + {phase}) % {_COPY_SCALE} < steps % {_COPY_SCALE}))"

    phase_errors = (
        f"struct(abs(sum(size * repeats * {build_copies_expr(str(phase))}) - max(target)) AS miss, {phase} AS phase)"
        for phase in range(0, _COPY_SCALE, _COPY_SCALE // _PHASES)
    )
    best_phases = running_totals.groupBy("key").agg(
        F.expr(f"array_min(array({', '.join(phase_errors)})).phase AS phase")
    )
    with_phases = join_lookup_tables(
        running_totals, {"key": best_phases}, "row_hash", use_broadcast
    )
    return with_phases.withColumn(
        "copies", F.expr(f"int({build_copies_expr('phase')})")
    ).drop("steps", "reach", "phase")
