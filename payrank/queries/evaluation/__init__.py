"""Evaluation queries that measure how well logged scores separate payers from non-payers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from payrank.functions.numbers import is_finite
from payrank.models.calibration import Calibration
from payrank.operators import curves, ranking, thresholds
from payrank.operators.cleaning import fill_missing_categories, with_month
from payrank.operators.encoding import TARGET_ENCODED_COLUMNS
from payrank.operators.reshaping import melt
from payrank.operators.splitting import TEST, VALIDATION
from payrank.plans.evaluation import compare_threshold_rules, evaluate
from payrank.queries.inputs import (
    BASE_SCORE,
    MAIN_SCORE,
    SCORES,
    create_temp_output,
    panel,
    score_log,
)
from payrank.schema import LABEL, MONTH, ROW_ID
from payrank.session import materialize


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC over all scored rows."""
    return curves.auc_by_model(score_log(spark, data_dir), SCORES).drop("n_rows")


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's average precision, a metric suited to a rare positive class."""
    return curves.average_precision(score_log(spark, data_dir), SCORES)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the AUC of the baseline and main models on the same validation rows."""
    return curves.compare_models(
        score_log(spark, data_dir, VALIDATION), BASE_SCORE, MAIN_SCORE
    )


def auc_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main model's exact AUC per month to track its stability."""
    return curves.auc_by_group(
        with_month(score_log(spark, data_dir)), MAIN_SCORE, [MONTH]
    )


def approx_auc_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the main model's AUC per month to within 0.005 in a single pass."""
    return curves.approx_auc_by_group(
        with_month(score_log(spark, data_dir)), MAIN_SCORE, MONTH
    )


def auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main model's AUC for each lender, region and document type."""
    scored_df = curves.filter_evaluable_rows(
        score_log(spark, data_dir), MAIN_SCORE
    ).select(ROW_ID, LABEL, MAIN_SCORE)
    enriched_df = fill_missing_categories(
        ranking.with_account_details(
            scored_df, panel(spark, data_dir), TARGET_ENCODED_COLUMNS
        ),
        TARGET_ENCODED_COLUMNS,
    )
    melted_df = melt(
        materialize(enriched_df), TARGET_ENCODED_COLUMNS, keep=[LABEL, MAIN_SCORE]
    )
    return curves.auc_by_group(melted_df, MAIN_SCORE, ["column_name", "category"])


def full_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC, confusion counts and classification metrics on the test split at the top-decile cutoff."""
    return evaluate(
        score_log(spark, data_dir, TEST), MAIN_SCORE, create_temp_output(spark)
    )


def _compute_top_decile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    test_df = curves.filter_evaluable_rows(score_log(spark, data_dir, TEST), MAIN_SCORE)
    return thresholds.evaluate_at_threshold(
        test_df, MAIN_SCORE, ranking.compute_top_cutoff(test_df, MAIN_SCORE)
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix for the test split at the top-decile cutoff."""
    return thresholds.confusion_matrix(_compute_top_decile_counts(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 on the test split at the top-decile cutoff."""
    return thresholds.class_report(_compute_top_decile_counts(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main model's validation metrics at sixteen thresholds."""
    return thresholds.sweep_thresholds(
        score_log(spark, data_dir, VALIDATION), MAIN_SCORE
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the thresholds that maximise validation F1, precision and recall for each model."""
    validation_df = score_log(spark, data_dir, VALIDATION)
    main_df, baseline_df = (
        thresholds.find_best_thresholds(validation_df, score).select(
            lit(score).alias(curves.MODEL), "*"
        )
        for score in SCORES
    )
    return main_df.unionByName(baseline_df)


def tuned_threshold_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the validation-tuned threshold with the top-decile cutoff on the test split."""
    return compare_threshold_rules(
        score_log(spark, data_dir, VALIDATION),
        score_log(spark, data_dir, TEST),
        MAIN_SCORE,
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the main model's test scores to probabilities, using a saved mapping fitted on the validation split."""
    output = create_temp_output(spark) / "calibration"
    Calibration.fit(score_log(spark, data_dir, VALIDATION), MAIN_SCORE).publish(output)
    test_df = (
        score_log(spark, data_dir, TEST).where(is_finite(MAIN_SCORE)).drop(BASE_SCORE)
    )
    return Calibration.load(output).apply(test_df, MAIN_SCORE)
