"""Areas under the ROC and precision-recall curves.

Rows are first aggregated to payer and non-payer counts per distinct score, so ties add no cost.
Cumulative counts are computed per block of scores, so no task has to hold an entire group.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull

from payrank.functions.numbers import is_finite, magnitude_bin_sql
from payrank.functions.outcomes import is_labelled
from payrank.operators.lookup import fits_broadcast, join_lookup_tables
from payrank.operators.ordering import Blocks, split_into_blocks
from payrank.operators.reshaping import with_placeholder_rows
from payrank.schema import LABEL
from payrank.session import materialize

MODEL = "model_name"


def filter_evaluable_rows(scored_df: DataFrame, score_col: str) -> DataFrame:
    """Filter to rows with a finite score and a known label."""
    return scored_df.where(is_finite(score_col) & is_labelled())


def unpivot_model_scores(scored_df: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Unpivot the score columns to long format: the label, `model_name` and `score`."""
    return scored_df.unpivot(LABEL, list(score_cols), MODEL, "score")


def _class_count_aggs() -> list:
    return [
        expr(f"count_if({LABEL} = 1) AS payers"),
        expr(f"count_if({LABEL} = 0) AS non_payers"),
    ]


def _count_classes_by_score(
    scored_df: DataFrame, score_col: str, group_cols: Sequence[str]
) -> Blocks:
    blocks = split_into_blocks(
        filter_evaluable_rows(scored_df, score_col), group_cols, [score_col]
    )
    return replace(
        blocks,
        rows=blocks.rows.groupBy(*blocks.keys, score_col).agg(*_class_count_aggs()),
    )


def _count_concordant_pairs(
    scored_df: DataFrame, score_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return each block's class counts and concordant pairs (payer outscores non-payer). Ties count as 0.5."""
    score_counts = _count_classes_by_score(scored_df, score_col, group_cols)
    cumulative_window = score_counts.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    block_stats_df = (
        score_counts.rows.withColumn(
            "at_most", F.sum("non_payers").over(cumulative_window)
        )
        .groupBy(*score_counts.keys)
        .agg(
            expr("sum(payers) AS payers"),
            expr("sum(non_payers) AS non_payers"),
            expr("sum(payers * (at_most - non_payers / 2)) AS wins"),
        )
    )
    if not score_counts.any_cut:
        return block_stats_df
    non_payers_below = F.sum("non_payers").over(score_counts.earlier_blocks)
    return block_stats_df.withColumn("below", non_payers_below).withColumn(
        "wins", expr("wins + payers * coalesce(below, 0D)")
    )


def _auc_from_concordant_pairs(
    pair_counts_df: DataFrame, group_cols: Sequence[str], *extra_aggs: str
) -> DataFrame:
    agg_exprs = (
        "coalesce(sum(payers + non_payers), 0) AS n_rows",
        "coalesce(sum(payers), 0) AS payers",
        "coalesce(sum(non_payers), 0) AS non_payers",
        "try_divide(sum(wins), double(sum(payers)) * sum(non_payers)) AS auc",
    )
    return pair_counts_df.groupBy(*group_cols).agg(
        *map(expr, (*agg_exprs, *extra_aggs))
    )


def roc_auc(
    scored_df: DataFrame, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return `n_rows`, `payers`, `non_payers` and the exact `auc` per group. The AUC is null if a class is absent."""
    return _auc_from_concordant_pairs(
        _count_concordant_pairs(scored_df, score_col, group_cols), group_cols
    )


def auc_by_group(
    scored_df: DataFrame, score_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute `roc_auc` per group, excluding groups with a null key or only one class."""
    auc_df = roc_auc(scored_df.dropna(subset=list(group_cols)), score_col, group_cols)
    return auc_df.where("auc IS NOT NULL").drop("non_payers")


def auc_by_model(scored_df: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Compute `roc_auc` with one output row per score column."""
    pair_counts_df = _count_concordant_pairs(
        unpivot_model_scores(scored_df, score_cols), "score", [MODEL]
    )
    return _auc_from_concordant_pairs(
        with_placeholder_rows(pair_counts_df, MODEL, score_cols), [MODEL]
    )


def compare_models(scored_df: DataFrame, base_col: str, main_col: str) -> DataFrame:
    """Return one row with both AUCs and the gain of `main_col`, using only rows where both scores are finite."""
    auc_df = auc_by_model(
        scored_df.where(is_finite(base_col) & is_finite(main_col)), [base_col, main_col]
    )
    return auc_df.selectExpr(
        "max(n_rows) AS n_rows",
        "max(payers) AS payers",
        f"max(if({MODEL} = '{base_col}', auc, NULL)) AS base_auc",
        f"max(if({MODEL} = '{main_col}', auc, NULL)) AS main_auc",
    ).withColumn("auc_gain", expr("main_auc - base_auc"))


def average_precision(scored_df: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Compute average precision per score column: the mean precision at each payer's score threshold, ties included."""
    negated_scores_df = unpivot_model_scores(scored_df, score_cols).withColumn(
        "score", -col("score")
    )
    cumulative_df = _count_classes_by_score(
        negated_scores_df, "score", [MODEL]
    ).accumulate(
        {"payers_reached": col("payers"), "rows_reached": expr("payers + non_payers")}
    )
    return (
        with_placeholder_rows(cumulative_df, MODEL, score_cols)
        .groupBy(MODEL)
        .agg(
            expr("coalesce(sum(payers + non_payers), 0) AS n_rows"),
            expr("coalesce(sum(payers), 0) AS payers"),
            expr(
                "try_divide(sum(payers * (payers_reached / rows_reached)), sum(payers)) AS average_precision"
            ),
        )
        .withColumn("base_rate", expr("try_divide(payers, n_rows)"))
    )


def approx_auc_by_group(
    scored_df: DataFrame, score_col: str, group_col: str, tolerance: float = 0.005
) -> DataFrame:
    """Approximate `auc_by_group` to within `tolerance` in a single pass that shuffles only a histogram.

    The error is bounded by the pairs that share a bin containing more than one distinct score. Groups
    whose error bound exceeds the tolerance fall back to the exact computation.
    """
    valid_df = filter_evaluable_rows(scored_df, score_col).where(isnotnull(group_col))
    histogram_df = valid_df.groupBy(
        group_col, expr(f"{magnitude_bin_sql(score_col, 256)} AS bin")
    ).agg(*_class_count_aggs(), expr(f"min({score_col}) < max({score_col}) AS mixed"))
    cumulative_non_payers = F.sum("non_payers").over(
        Window.partitionBy(group_col).orderBy("bin")
    )
    pair_counts_df = histogram_df.withColumn(
        "wins", col("payers") * (cumulative_non_payers - col("non_payers") / 2)
    )
    error_bound = "try_divide(sum(if(mixed, payers / 2 * non_payers, 0)), double(sum(payers)) * sum(non_payers))"
    estimates_df = materialize(
        _auc_from_concordant_pairs(
            pair_counts_df, [group_col], f"{error_bound} AS doubt"
        ).where("auc IS NOT NULL")
    )

    within_tolerance_df = estimates_df.where(col("doubt") <= tolerance).drop(
        "non_payers", "doubt"
    )
    fallback_groups_df = estimates_df.where(col("doubt") > tolerance).select(
        group_col, "doubt"
    )
    if fallback_groups_df.isEmpty():
        return within_tolerance_df
    joined_df = join_lookup_tables(
        valid_df,
        {group_col: fallback_groups_df},
        spread_by=score_col,
        small=fits_broadcast(fallback_groups_df),
    )
    return within_tolerance_df.unionByName(
        auc_by_group(joined_df.where("doubt IS NOT NULL"), score_col, [group_col])
    )
