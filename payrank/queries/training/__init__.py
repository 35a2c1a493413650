"""Training queries for individual models and the end-to-end pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from payrank.models.linear import LinearModel
from payrank.operators.cleaning import with_month
from payrank.operators.curves import roc_auc
from payrank.operators.features import fill_missing_measures
from payrank.operators.ranking import POSITION
from payrank.operators.splitting import TRAIN, VALIDATION, in_split, filter_split
from payrank.plans import forecasting, training
from payrank.queries.inputs import create_temp_output, fresh_run, panel
from payrank.schema import (
    ARREARS,
    BALANCE,
    CUSTOMER,
    DEBT_AGE,
    LABEL,
    MEASURES,
    MONTH,
    PREDICTION,
    PROBABILITY,
    ROW_ID,
    SPLIT,
)
from payrank.session import new_scratch_path
from payrank.sources.tables import load, table_path

DELIVERY_MONTH = 202601


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the validation split with the logistic regression baseline and add its validation AUC."""
    run = fresh_run(spark, data_dir)
    scored_df = run.logistic.score(filter_split(run.matrix, VALIDATION)).select(
        ROW_ID, LABEL, PROBABILITY
    )
    saved_df = (run.out / "validation_scores").write(scored_df)
    return saved_df.withColumn(
        "validation_auc", lit(roc_auc(saved_df, PROBABILITY).first().auc).cast("double")
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an interpretable model on the nine raw measures and return its coefficients and odds ratios."""
    train_df = fill_missing_measures(with_month(panel(spark, data_dir))).where(
        in_split(TRAIN)
    )
    return LinearModel.fit(train_df, MEASURES).coefficients(spark)


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the validation and test splits with the boosted model."""
    run = fresh_run(spark, data_dir)
    return run.boosted.score(run.matrix.where(col(SPLIT) != TRAIN)).select(
        ROW_ID, SPLIT, LABEL, PROBABILITY
    )


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation AUC for each boosting iteration and the early stopping point."""
    return fresh_run(spark, data_dir).boosting_trace


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features by importance in the boosted model and flag the top twenty."""
    return fresh_run(spark, data_dir).importance


def model_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of a training run: split sizes, AUCs, tuned threshold and test metrics."""
    return fresh_run(spark, data_dir).report


def panel_to_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the ingested panel and return the ranked test rows."""
    return training.panel_to_worklist(
        spark, table_path(data_dir, "debt_panel"), new_scratch_path(spark)
    )


def workbooks_to_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on raw workbooks and return the scored test rows."""
    workbooks_df = load(spark, data_dir, "panel_workbooks")
    return training.workbooks_to_worklist(workbooks_df, new_scratch_path(spark)).drop(
        POSITION
    )


def trained_top_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trained model's top decile of test rows, with account details and the segment's payment rate."""
    account_columns = (
        "banco",
        "departamento",
        "tipo_documento",
        BALANCE,
        ARREARS,
        DEBT_AGE,
    )
    behaviour_columns = ("contacto_total", "meses_sin_pagar_consecutivos")
    metric_columns = ("cutoff", "test_rows", "segment_rate", "base_rate")
    segment_df = fresh_run(spark, data_dir).top_segment
    return segment_df.select(
        ROW_ID,
        CUSTOMER,
        MONTH,
        LABEL,
        *account_columns,
        *behaviour_columns,
        PROBABILITY,
        *metric_columns
    )


def next_month_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the next-month payment probability for each customer-month in the test split."""
    return forecasting.predict_next_month(
        panel(spark, data_dir), create_temp_output(spark)
    ).drop(ROW_ID)


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline with an expanding training window and return its AUC for each recent month."""
    return forecasting.backtest(panel(spark, data_dir), create_temp_output(spark))
