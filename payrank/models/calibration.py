"""Calibrate ranking scores to payment probabilities using isotonic regression."""

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr, lit

from payrank.operators.curves import filter_evaluable_rows
from payrank.schema import LABEL, PROBABILITY
from payrank.session import materialize
from payrank.sources.outputs import Output

_SCORE, _RATE = "_score", "_rate"


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing least-squares fit of payment rate to score. `mapping` is None if there were no training rows.

    Predictions are linearly interpolated between fitted scores and constant outside their range.
    """

    mapping: IsotonicRegressionModel | None

    @classmethod
    def fit(cls, scored_df: DataFrame, score_col: str) -> "Calibration":
        """Fit on labelled rows with a finite score.

        Rows are first aggregated to one payment rate per distinct score. MLlib pools these in parallel
        within score ranges, and collects only the pooled results.
        """
        by_score = filter_evaluable_rows(scored_df, score_col).groupBy(
            expr(f"double({score_col}) + 0 AS {_SCORE}")
        )
        rates = materialize(
            by_score.agg(avg(LABEL).alias("label"), count("*").alias("n_rows"))
        )
        estimator = IsotonicRegression(
            featuresCol=_SCORE, weightCol="n_rows", predictionCol=_RATE
        )
        return cls(None if rates.isEmpty() else estimator.fit(rates))

    def apply(
        self, scored_df: DataFrame, score_col: str, output_col: str = PROBABILITY
    ) -> DataFrame:
        """Add each row's calibrated probability. Scores must be finite."""
        if self.mapping is None:
            return scored_df.withColumn(output_col, lit(None).cast("double"))
        calibrated_df = self.mapping.transform(
            scored_df.withColumn(_SCORE, expr(f"double({score_col}) + 0"))
        )
        return calibrated_df.withColumn(
            output_col, expr(f"least(1D, greatest(0D, {_RATE}))")
        ).drop(_SCORE, _RATE)

    def publish(self, output: Output) -> "Calibration":
        """Save the calibration as the next version of `output`."""
        with output.publishing(is_fitted=self.mapping is not None) as version:
            if self.mapping is not None:
                self.mapping.save(f"{version.path}/mapping")
        return self

    @classmethod
    def load(cls, output: Output) -> "Calibration":
        """Load the calibration from the current version of `output`."""
        version = output.current()
        return cls(
            IsotonicRegressionModel.load(f"{version.path}/mapping")
            if version.facts["is_fitted"]
            else None
        )
