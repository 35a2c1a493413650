"""Input and output helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from payrank.models.linear import LinearModel
from payrank.operators.splitting import in_split
from payrank.plans.training import TrainingRun
from payrank.session import new_scratch_path
from payrank.sources.outputs import Output
from payrank.sources.tables import load

MAIN_SCORE, BASE_SCORE = SCORES = ("score_main", "score_base")


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw panel."""
    return load(spark, data_dir, "debt_panel")


def score_log(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    """Read the score log, optionally filtered to one split."""
    df = load(spark, data_dir, "score_log")
    return df.where(in_split(split)) if split else df


def load_saved_model(
    spark: SparkSession, data_dir: str, model_name: str
) -> LinearModel:
    """Load a model by name from the `model_terms` table."""
    return LinearModel.from_table(load(spark, data_dir, "model_terms"), model_name)


def create_temp_output(spark: SparkSession) -> Output:
    """Create an empty output location in the session's shared directory."""
    return Output(spark, new_scratch_path(spark))


def fresh_run(spark: SparkSession, data_dir: str) -> TrainingRun:
    """Create a training run on the raw panel with an empty output directory."""
    return TrainingRun(panel(spark, data_dir), create_temp_output(spark))
