"""Standardise features using the training set's mean and population standard deviation."""

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark import RDD, cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from payrank.functions.sql import double_literal, to_double_array, quoted
from payrank.session import create_small_df

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Scale(NamedTuple):
    """Mean (`center`) and standard deviation (`spread`) of one column. Constant columns use a spread of 1."""

    column: str
    center: float
    spread: float
    is_constant: bool

    def sql(self) -> str:
        """Return the SQL expression that standardises the column."""
        return f"({quoted(self.column)} - {double_literal(self.center)}) / {double_literal(self.spread)}"


@dataclass(frozen=True)
class Scaler:
    """Standard scaler that, unlike MLlib's, uses the population standard deviation and keeps named columns."""

    scales: list[Scale]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit the scaler on `columns`, which must not contain missing values."""
        vectors_df = train_df.select(
            array_to_vector(to_double_array(columns)).alias("vector")
        )
        summary = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(
            col("vector")
        )
        # Group by a constant so empty input returns no rows instead of failing inside MLlib.
        summary_row = (
            vectors_df.groupBy(lit(True)).agg(summary.alias("summary")).first()
        )
        if summary_row is None:
            raise ValueError("there are no labelled train rows to fit the scaler on")
        return cls._from_summary(columns, *summary_row.summary)

    @classmethod
    def fit_blocks(
        cls, train_blocks: RDD[np.ndarray], columns: Sequence[str]
    ) -> "Scaler":
        """Fit the scaler on an RDD of NumPy blocks whose leading array rows correspond to `columns`."""
        summaries = train_blocks.map(
            lambda block: _compute_summary_stats(block[: len(columns)])
        )
        return cls._from_summary(columns, *summaries.reduce(_merge_summary_stats))

    @classmethod
    def _from_summary(
        cls, columns: Sequence[str], count: int, *stats: Sequence[float]
    ) -> "Scaler":
        scales = []
        for column, mean, variance, minimum, maximum in zip(
            columns, *stats, strict=True
        ):
            if minimum == maximum:
                scales.append(Scale(column, float(minimum), 1.0, True))
            else:
                scales.append(
                    Scale(
                        column,
                        float(mean),
                        math.sqrt(variance * (count - 1) / count) or 1.0,
                        False,
                    )
                )
        return cls(scales)

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their standardised values, without clipping."""
        return df.withColumns(
            {scale.column: expr(scale.sql()) for scale in self.scales}
        )

    def table(self, spark: SparkSession, features: Sequence[str]) -> DataFrame:
        """Return the scaling parameters as a DataFrame, using the given feature names."""
        rows = [
            (feature, *scale[1:])
            for feature, scale in zip(features, self.scales, strict=True)
        ]
        return create_small_df(
            spark,
            rows,
            "feature string, center double, spread double, is_constant boolean",
        )


def _compute_summary_stats(block: np.ndarray) -> tuple:
    """Return the sample count and each feature's mean, sample variance, minimum and maximum."""
    count = block.shape[1]
    return (
        count,
        block.mean(axis=1),
        block.var(axis=1, ddof=min(1, count - 1)),
        block.min(axis=1),
        block.max(axis=1),
    )


def _merge_summary_stats(first: tuple, second: tuple) -> tuple:
    """Merge the summary statistics of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    (m, n), means, variances, minima, maxima = zip(first, second, strict=True)
    delta = means[1] - means[0]
    sum_squares = (
        (m - 1) * variances[0] + (n - 1) * variances[1] + delta**2 * (m * n / (m + n))
    )
    return (
        m + n,
        means[0] + delta * (n / (m + n)),
        sum_squares / (m + n - 1),
        np.minimum(*minima),
        np.maximum(*maxima),
    )
