"""Expressions over the payment label. Only 0 and 1 are valid outcomes; any other value is treated as unlabelled."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from payrank.schema import LABEL

_METRICS = {
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
    "accuracy": ("tp + tn", "tp + fp + fn + tn"),
}


def is_labelled(label_col: str = LABEL) -> Column:
    """Return true where the label is 0 or 1."""
    return expr(f"{label_col} IN (0, 1)")


def outcome_count_aggs() -> list[Column]:
    """Return the aggregate expressions for n_rows, labelled and payers."""
    return [
        expr("count(*) AS n_rows"),
        expr(f"count_if({LABEL} IN (0, 1)) AS labelled"),
        expr(f"count_if({LABEL} = 1) AS payers"),
    ]


def pay_rate() -> Column:
    """Compute payers / labelled from the `outcome_count_aggs` columns, or null if no rows are labelled."""
    return expr("try_divide(payers, labelled)")


def safe_divide_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a division that returns 0 when the denominator is 0."""
    return f"coalesce(try_divide(double({numerator}), {denominator}), 0D)"


def classification_metrics(*names: str) -> dict[str, Column]:
    """Compute the requested metrics from the confusion matrix columns tp, fp, fn and tn."""
    return {name: expr(safe_divide_sql(*_METRICS[name])) for name in names}
