"""Tests for empty and all-null input tables: reports keep their fixed rows, and fitting raises a clear error."""

from datetime import datetime

import pytest

from payrank.queries.catalog import get_all_queries
from payrank.schema import TABLE_TYPES
from tests import samples
from tests.support import assert_matches_reference_sql

FIXED_ROW_COUNTS = {
    "approx_profile_duplicates": 18,
    "approx_profile_numeric": 10,
    "best_threshold": 6,
    "class_balance": 4,
    "classification_report": 5,
    "confusion_matrix": 4,
    "correlation_matrix": 121,
    "exploration_report": 19,
    "full_evaluation": 1,
    "iqr_outliers": 4,
    "model_comparison": 1,
    "pr_auc": 2,
    "profile_categorical": 7,
    "profile_dates": 2,
    "profile_duplicates": 18,
    "profile_nulls": 18,
    "profile_numeric": 10,
    "profile_shape": 18,
    "roc_auc": 2,
    "split_summary": 3,
    "target_correlation": 10,
    "threshold_sweep": 16,
    "tuned_threshold_test": 2,
}
EMPTY_TRAIN_ERRORS = {
    "boosted_trees": "payers in train",
    "logistic_coefficients": "needs both classes",
    "next_month_model": "needs both classes",
    "redundant_feature_merge": "no labelled train rows",
    "scaler_fit": "no labelled train rows",
    "standard_scale": "no labelled train rows",
    "workbooks_to_worklist": "payers in train",
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("empty"), **{table: [] for table in TABLE_TYPES}
    )


@pytest.fixture(scope="module")
def null_dir(tmp_path_factory) -> str:
    id_only_rows = [{"row_id": row_id} for row_id in range(3)]
    feed_rows = [{"feed_id": 1, "sent_at": datetime(2026, 1, 1)}]
    return samples.write_tables(
        tmp_path_factory.mktemp("nulls"),
        debt_panel=id_only_rows,
        score_log=id_only_rows,
        panel_feed=feed_rows,
    )


@pytest.mark.parametrize("name", EMPTY_TRAIN_ERRORS)
def test_fit_on_empty_input_raises_clear_error(spark, empty_dir, name):
    with pytest.raises(ValueError, match=EMPTY_TRAIN_ERRORS[name]):
        get_all_queries()[name](spark, empty_dir)


@pytest.mark.parametrize(
    "name",
    [
        "class_balance",
        "classification_report",
        "exploration_report",
        "full_evaluation",
        "pr_auc",
        "profile_categorical",
        "roc_auc",
        "split_summary",
        "stream_daily_quality",
        "stream_scoring",
        "tuned_threshold_test",
    ],
)
def test_all_null_input_matches_reference_sql(spark, null_dir, name):
    assert_matches_reference_sql(
        get_all_queries()[name](spark, null_dir), name, null_dir
    )
