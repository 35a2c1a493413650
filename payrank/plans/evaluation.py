"""Evaluate a model's scores on held-out months."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from payrank.operators.cleaning import with_month
from payrank.operators.curves import auc_by_group, filter_evaluable_rows, roc_auc
from payrank.operators.ranking import compute_top_cutoff
from payrank.operators.thresholds import (
    evaluate_at_threshold,
    evaluate_at_thresholds,
    class_report,
    confusion_matrix,
    tune_threshold,
)
from payrank.schema import MONTH
from payrank.session import run_concurrently, materialize
from payrank.settings import TOP_PERCENT
from payrank.sources.outputs import Output


def evaluate(
    scored_df: DataFrame,
    score_col: str,
    out: Output,
    threshold: float | None = None,
    top_percent: float = TOP_PERCENT,
) -> DataFrame:
    """Publish `metrics`, `confusion_matrix`, `class_report` and `monthly_auc`, and return the metrics.

    The decision threshold is `threshold` if given, otherwise the cutoff for the top `top_percent` percent of scores.
    """
    evaluable_df = filter_evaluable_rows(scored_df, score_col)

    def compute_confusion_counts() -> DataFrame:
        cutoff = (
            compute_top_cutoff(evaluable_df, score_col, top_percent)
            if threshold is None
            else threshold
        )
        return materialize(evaluate_at_threshold(evaluable_df, score_col, cutoff))

    counts_df, auc, _ = run_concurrently(
        out.spark,
        compute_confusion_counts,
        lambda: roc_auc(evaluable_df, score_col).first().auc,
        lambda: (out / "monthly_auc").write(
            auc_by_group(with_month(evaluable_df), score_col, [MONTH])
        ),
    )
    metrics_df = counts_df.selectExpr("tp + fp + fn + tn AS n_rows", "*").withColumn(
        "auc", lit(auc).cast("double")
    )
    published_df, *_ = run_concurrently(
        out.spark,
        lambda: (out / "metrics").write(metrics_df),
        lambda: (out / "confusion_matrix").write(confusion_matrix(counts_df)),
        lambda: (out / "class_report").write(class_report(counts_df)),
    )
    return published_df


def compare_threshold_rules(
    validation_df: DataFrame, test_df: DataFrame, score_col: str
) -> DataFrame:
    """Compare test metrics at the F1 threshold tuned on the validation set and at the top-decile cutoff."""
    (tuned_threshold, _), top_decile_cutoff = run_concurrently(
        test_df.sparkSession,
        lambda: tune_threshold(validation_df, score_col),
        lambda: compute_top_cutoff(
            filter_evaluable_rows(test_df, score_col), score_col, 10
        ),
    )
    return evaluate_at_thresholds(
        test_df, score_col, {"tuned": tuned_threshold, "top_decile": top_decile_cutoff}
    )
