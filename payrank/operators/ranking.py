"""Worklist ranking and top-segment metrics. Tied scores always receive the same flag."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    percentile_approx,
    struct,
)

from payrank.functions.numbers import is_finite
from payrank.functions.outcomes import is_labelled
from payrank.functions.sql import double_literal, sql_string_literal
from payrank.operators.cleaning import nullify_non_finite
from payrank.operators.lookup import fits_broadcast, join_lookup_tables, bloom_prefilter
from payrank.operators.ordering import with_row_number
from payrank.operators.quantiles import compute_percentile, compute_percentiles
from payrank.operators.reshaping import aggregate_to_rows
from payrank.schema import (
    BALANCE,
    CUSTOMER,
    LABEL,
    MONTH,
    PREDICTION,
    PROBABILITY,
    ROW_ID,
)
from payrank.session import materialize
from payrank.settings import TOP_PERCENT

POSITION = "list_position"
LIFT_PERCENTS = (1, 5, 10, 20, 30, 50, 100)
SEGMENT_METRIC_TYPES = {
    "cutoff": "double",
    "test_rows": "bigint",
    "segment_rows": "bigint",
    "segment_rate": "double",
    "base_rate": "double",
}

# The quantile sketch's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 5_000


def compute_top_cutoff(
    scored_df: DataFrame, score_col: str, top_percent: float = TOP_PERCENT
) -> float | None:
    """Compute the exact, interpolated score cutoff for the top `top_percent`, or None if there are no scores."""
    return compute_percentile(scored_df, score_col, 100 - top_percent)


def with_prediction(
    scored_df: DataFrame, score_col: str, threshold: float | None
) -> DataFrame:
    """Add `prediccion`: 1 where the score is at least the threshold, else 0."""
    return scored_df.withColumn(
        PREDICTION, expr(f"if({score_col} >= {double_literal(threshold)}, 1, 0)")
    )


def flag_top(
    scored_df: DataFrame, score_col: str = PROBABILITY, top_percent: float = TOP_PERCENT
) -> DataFrame:
    """Add `prediccion`, flagging the top `top_percent` of rows by score."""
    return with_prediction(
        scored_df, score_col, compute_top_cutoff(scored_df, score_col, top_percent)
    )


def worklist_order() -> list[Column | str]:
    """Return the worklist sort keys: probability descending, then customer (nulls last), month and row ID."""
    return [-col(PROBABILITY), isnull(CUSTOMER), CUSTOMER, MONTH, ROW_ID]


def rank_worklist(scored_df: DataFrame, top_percent: float = TOP_PERCENT) -> DataFrame:
    """Flag the top `top_percent` of persisted scores and number all rows in worklist order."""
    return with_row_number(
        flag_top(scored_df, PROBABILITY, top_percent), [], worklist_order(), POSITION
    )


def top_rows(
    scored_df: DataFrame, score_col: str, top_percent: float = TOP_PERCENT
) -> DataFrame:
    """Return the top `top_percent` of rows by score, with a `cutoff` column."""
    cutoff = lit(compute_top_cutoff(scored_df, score_col, top_percent)).cast("double")
    return scored_df.where(
        is_finite(score_col) & (col(score_col) >= cutoff)
    ).withColumn("cutoff", cutoff)


def describe_top(
    scored_df: DataFrame, details_df: DataFrame, top_percent: float = TOP_PERCENT
) -> DataFrame:
    """Join `details_df` to the top persisted scores, adding the probability and the SEGMENT_METRIC_TYPES columns."""
    cutoff = double_literal(compute_top_cutoff(scored_df, PROBABILITY, top_percent))
    is_top = f"{PROBABILITY} >= {cutoff}"
    outcome = f"if({LABEL} IN (0, 1), {LABEL}, NULL)"
    aggs = (
        cutoff,
        "count(*)",
        f"count_if({is_top})",
        f"avg({outcome}) FILTER (WHERE {is_top})",
        f"avg({outcome})",
    )
    metrics = zip(
        SEGMENT_METRIC_TYPES.items(), scored_df.selectExpr(*aggs).first(), strict=True
    )
    top_df = scored_df.where(is_top).select(ROW_ID, PROBABILITY)
    joined_df = bloom_prefilter(details_df, top_df, ROW_ID).join(top_df, ROW_ID)
    return joined_df.withColumns(
        {name: lit(value).cast(dtype) for (name, dtype), value in metrics}
    )


def get_approx_top_rows(
    scored_df: DataFrame,
    score_col: str,
    group_col: str,
    top_percent: float = TOP_PERCENT,
) -> DataFrame:
    """Approximate `top_rows` per group using quantile sketch cutoffs, without shuffling the rows."""
    valid_df = scored_df.where(is_finite(score_col) & isnotnull(group_col))
    cutoff = percentile_approx(score_col, (100 - top_percent) / 100, _RANK_ACCURACY)
    # Sketch results depend on merge order, so materialize the cutoffs once before filtering on them.
    cutoffs_df = materialize(valid_df.groupBy(group_col).agg(cutoff.alias("cutoff")))
    joined_df = join_lookup_tables(
        valid_df,
        {group_col: cutoffs_df},
        spread_by=ROW_ID,
        small=fits_broadcast(cutoffs_df),
    )
    return joined_df.where(f"{score_col} >= cutoff")


def rank_customers_by_month(
    scored_df: DataFrame, score_col: str, top_percent: int = TOP_PERCENT
) -> DataFrame:
    """Rank each month's distinct customers by their maximum score and add their previous month's position."""
    max_scores_df = materialize(
        scored_df.where(is_finite(score_col) & isnotnull(CUSTOMER) & isnotnull(MONTH))
        .groupBy(MONTH, CUSTOMER)
        .agg(F.max(score_col).alias(PROBABILITY))
    )
    ranked_df = materialize(
        with_row_number(max_scores_df, [MONTH], [-col(PROBABILITY), CUSTOMER], POSITION)
    )

    # No score lies strictly between two adjacent ranks, so comparing against the interpolated
    # percentile is equivalent to comparing against the higher of the two scores.
    cutoff_ranks_df = max_scores_df.groupBy(MONTH).agg(
        expr(f"(count(*) - 1) * {top_percent} DIV 100 + 1 AS edge")
    )
    can_broadcast = fits_broadcast(cutoff_ranks_df)
    cutoff_rows_df = join_lookup_tables(
        ranked_df, {MONTH: cutoff_ranks_df}, CUSTOMER, can_broadcast
    ).where(f"{POSITION} = edge")
    cutoffs_df = cutoff_rows_df.selectExpr(MONTH, f"{PROBABILITY} AS cutoff")

    previous_ranking = lag(struct(MONTH, POSITION)).over(
        Window.partitionBy(CUSTOMER).orderBy(MONTH)
    )
    return (
        join_lookup_tables(ranked_df, {MONTH: cutoffs_df}, CUSTOMER, can_broadcast)
        .withColumn("before", previous_ranking)
        .selectExpr(
            MONTH,
            CUSTOMER,
            PROBABILITY,
            POSITION,
            f"int({PROBABILITY} >= cutoff) AS {PREDICTION}",
            f"if(add_months(before.{MONTH}, 1) = {MONTH}, before.{POSITION}, NULL) AS previous_position",
        )
    )


def compute_lift_table(
    scored_df: DataFrame,
    score_cols: Sequence[str],
    percents: Sequence[int] = LIFT_PERCENTS,
) -> DataFrame:
    """Compute the cutoff, payment rate, cumulative lift and capture rate per score column and top percentage."""
    labelled_df = nullify_non_finite(scored_df.where(is_labelled()))
    cutoffs = compute_percentiles(
        labelled_df, score_cols, [100 - percent for percent in percents]
    )
    row_exprs = [
        {
            "model_name": sql_string_literal(score_col),
            "top_pct": str(percent),
            "cutoff": cutoff,
            "n_rows": f"count_if({score_col} >= {cutoff})",
            "payers": f"count_if({score_col} >= {cutoff} AND {LABEL} = 1)",
            "all_rows": f"count({score_col})",
            "all_payers": f"count_if({score_col} IS NOT NULL AND {LABEL} = 1)",
        }
        for score_col in score_cols
        for percent, cutoff in zip(
            percents, map(double_literal, cutoffs[score_col]), strict=True
        )
    ]
    return (
        aggregate_to_rows(labelled_df, row_exprs)
        .where("all_rows > 0")
        .selectExpr(
            "* EXCEPT (all_rows, all_payers)",
            "payers / n_rows AS pay_rate",
            "try_divide(payers / n_rows, all_payers / all_rows) AS lift",
            "try_divide(payers, all_payers) AS captured",
        )
    )


def compute_segment_lift(
    flagged_df: DataFrame, score_col: str, segment_cols: Sequence[str]
) -> DataFrame:
    """Compute the flagged rows' total balance and lift over the segment's payment rate, per segment."""
    is_top = f"{PREDICTION} = 1"
    totals_df = flagged_df.groupBy(*segment_cols).agg(
        expr("count(*) AS n_rows"),
        expr(f"count_if({LABEL} = 1) AS payers"),
        expr(f"count_if({is_top}) AS top_rows"),
        expr(f"count_if({is_top} AND {LABEL} = 1) AS top_payers"),
        expr(f"avg({score_col}) AS mean_score"),
        expr(f"coalesce(sum(if({is_top}, {BALANCE}, NULL)), 0) AS top_balance"),
    )
    return totals_df.withColumn(
        "lift", expr("try_divide(try_divide(top_payers, top_rows), payers / n_rows)")
    )


def with_account_details(
    scored_df: DataFrame, panel_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Left join panel columns to scored rows on `row_id`, which is unique on both sides. Unmatched rows get nulls."""
    return scored_df.join(
        nullify_non_finite(panel_df.select(ROW_ID, *columns)), ROW_ID, "left"
    )
