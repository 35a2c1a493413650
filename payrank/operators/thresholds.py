"""Classification metrics and threshold tuning. Rows scoring at or above a threshold are predicted payers.

Rows without a finite score or a known label are ignored, and a metric with a zero denominator is 0.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from payrank.functions.outcomes import classification_metrics, safe_divide_sql
from payrank.functions.sql import double_literal, sql_string_literal
from payrank.operators.curves import filter_evaluable_rows
from payrank.operators.reshaping import explode_to_rows, aggregate_to_rows
from payrank.schema import LABEL

CANDIDATE_PERCENTS = range(10, 90, 5)
TUNABLE_METRICS = ("precision", "recall", "f1")


def _build_confusion_aggregates(
    score_col: str, threshold: float | None
) -> dict[str, str]:
    predicted_positive = f"{score_col} >= {double_literal(threshold)}"
    tp, fp = (
        f"count_if({predicted_positive} AND {LABEL} = {label})" for label in (1, 0)
    )
    return {
        "tp": tp,
        "fp": fp,
        "fn": f"count_if({LABEL} = 1) - {tp}",
        "tn": f"count_if({LABEL} = 0) - {fp}",
    }


def evaluate_at_thresholds(
    scored_df: DataFrame, score_col: str, thresholds: Mapping[str, float | None]
) -> DataFrame:
    """Compute confusion counts and metrics for each named threshold in a single pass."""
    row_exprs = [
        {
            "rule": sql_string_literal(rule),
            "threshold": double_literal(threshold),
            **_build_confusion_aggregates(score_col, threshold),
        }
        for rule, threshold in thresholds.items()
    ]
    return aggregate_to_rows(
        filter_evaluable_rows(scored_df, score_col), row_exprs
    ).withColumns(classification_metrics(*TUNABLE_METRICS, "accuracy"))


def evaluate_at_threshold(
    scored_df: DataFrame, score_col: str, threshold: float | None
) -> DataFrame:
    """Return a single row with the threshold, tp, fp, fn, tn, precision, recall, f1 and accuracy."""
    return evaluate_at_thresholds(scored_df, score_col, {"only": threshold}).drop(
        "rule"
    )


def sweep_thresholds(
    scored_df: DataFrame, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts and metrics at every candidate threshold in one streaming-compatible aggregation."""
    row_exprs = [
        {"threshold_pct": str(pct), **_build_confusion_aggregates(score_col, pct / 100)}
        for pct in CANDIDATE_PERCENTS
    ]
    return aggregate_to_rows(
        filter_evaluable_rows(scored_df, score_col), row_exprs, group_cols
    ).withColumns(classification_metrics(*TUNABLE_METRICS))


def find_best_thresholds(
    scored_df: DataFrame, score_col: str, metrics: Sequence[str] = TUNABLE_METRICS
) -> DataFrame:
    """Return the candidate threshold that maximises each metric, breaking ties by the lowest threshold."""
    if not set(metrics) <= set(TUNABLE_METRICS):
        raise ValueError(
            f"cannot tune {list(metrics)}; choose from {list(TUNABLE_METRICS)}"
        )
    return (
        sweep_thresholds(scored_df, score_col)
        .unpivot("threshold_pct", list(metrics), "metric", "value")
        .groupBy("metric")
        .agg(
            expr(
                "max_by(threshold_pct, struct(value, -threshold_pct)) AS threshold_pct"
            ),
            expr("max(value) AS metric_value"),
        )
    )


def tune_threshold(
    scored_df: DataFrame, score_col: str, metric: str = "f1"
) -> tuple[float, float]:
    """Return the best candidate threshold for `metric` and the metric's value at that threshold."""
    best_row = find_best_thresholds(scored_df, score_col, [metric]).first()
    return best_row.threshold_pct / 100, best_row.metric_value


def confusion_matrix(counts_df: DataFrame) -> DataFrame:
    """Unpivot `evaluate_at_threshold` output into one row per confusion matrix cell, including zero counts."""
    cells = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    row_exprs = [
        {"actual": str(a), "predicted": str(p), "n_rows": cell}
        for cell, (a, p) in cells.items()
    ]
    return explode_to_rows(counts_df, row_exprs)


def class_report(counts_df: DataFrame) -> DataFrame:
    """Return per-class, macro and weighted precision, recall and F1, plus accuracy, from `evaluate_at_threshold`."""

    def build_class_metrics(tp: str, fp: str, fn: str) -> dict[str, str]:
        return {
            "precision": safe_divide_sql(tp, f"{tp} + {fp}"),
            "recall": safe_divide_sql(tp, f"{tp} + {fn}"),
            "f1": safe_divide_sql(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
        }

    unpaid = build_class_metrics("tn", "fn", "fp")
    paid = build_class_metrics("tp", "fp", "fn")
    total = "tp + fp + fn + tn"
    weighted = {
        m: safe_divide_sql(f"(tn + fp) * {unpaid[m]} + (tp + fn) * {paid[m]}", total)
        for m in paid
    }
    report = {
        "0": (unpaid, "tn + fp"),
        "1": (paid, "tp + fn"),
        "accuracy": (dict.fromkeys(paid, safe_divide_sql("tp + tn", total)), total),
        "macro avg": ({m: f"({unpaid[m]} + {paid[m]}) / 2" for m in paid}, total),
        "weighted avg": (weighted, total),
    }
    row_exprs = [
        {"line": sql_string_literal(name), **metrics, "support": support}
        for name, (metrics, support) in report.items()
    ]
    return explode_to_rows(counts_df.select("tp", "fp", "fn", "tn"), row_exprs)
