"""Grade document toxicity with cumulative-link ordinal regression on term counts.

Grade 0 is clean and higher grades are more severe. A document's features are log(1 + count) of each term
in its full text. Features are not length-normalized, so toxic content is not diluted in long documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode_outer,
    expr,
    sqrt,
    try_divide,
)

from payrank.llm import ordinal
from payrank.llm.batches import Ragged, apply_text_kernel
from payrank.llm.ordinal import OrdinalModel, SparseMatrix
from payrank.llm.tables import SAMPLE_KEY, balanced_sample
from payrank.llm.terms import distinct_terms, count_terms
from payrank.session import materialize
from payrank.sources.outputs import Output

MAX_PROBABILITY = 0.5

_PREDICTION_SCHEMA = "severity double, grade int, p_toxic double"
# Feature selection thresholds: the number of toxic examples containing a term, the z-score of that count,
# and the factor by which the term raises the odds of toxicity. The last one filters out common words.
_MIN_TOXIC_EXAMPLES = 2
_MIN_Z_SCORE = 2.5
_MIN_ODDS_RATIO = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted ordinal regression, its terms with nonzero weight, and the grades its thresholds separate."""

    terms: list[str]
    regression: OrdinalModel
    grades: list[int]

    def rate(self, text: Column | str) -> Column:
        """Return a struct of severity (expected grade), grade (median grade) and p_toxic (probability of grade > 0).

        Null or empty text is scored like any text that contains none of the model's terms.
        """
        terms = pa.array(self.terms, pa.string())
        regression = self.regression
        grades = np.array(self.grades)
        return apply_text_kernel(
            lambda texts: _build_predictions(
                regression.at_least(_extract_features(texts, terms)), grades
            ),
            text,
            _PREDICTION_SCHEMA,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add severity, grade and p_toxic columns, replacing any existing columns with those names."""
        prediction = self.rate("text")
        return docs.withColumns(
            {name: prediction[name] for name in ("severity", "grade", "p_toxic")}
        )

    def keep_clean(
        self, docs: DataFrame, max_probability: float = MAX_PROBABILITY
    ) -> DataFrame:
        """Filter to rows whose p_toxic is at most `max_probability`, leaving the columns unchanged."""
        return docs.where(self.rate("text")["p_toxic"] <= max_probability)

    def save(self, output: Output) -> None:
        """Publish the model as the next version of `output`."""
        weights = dict(zip(self.terms, self.regression.weights.tolist(), strict=True))
        output.record(
            weights=weights,
            thresholds=self.regression.thresholds.tolist(),
            grades=self.grades,
        )

    @classmethod
    def load(cls, output: Output) -> "ToxicityModel":
        """Load the model most recently saved to `output`."""
        metadata = output.current().facts
        regression = OrdinalModel(
            np.array(list(metadata["weights"].values())),
            np.array(metadata["thresholds"]),
        )
        return cls(list(metadata["weights"]), regression, metadata["grades"])


@dataclass(frozen=True)
class ToxicityTrainer:
    """Trains a toxicity model on a class-balanced sample of at most `max_examples` documents.

    Feature selection runs in Spark; only the `max_terms` terms most associated with toxicity are collected.
    """

    max_examples: int = 20_000
    max_terms: int = 20_000
    l1: float = 0.3
    l2: float = 0.02

    def fit(
        self, docs: DataFrame, labels: DataFrame, label_col: str, toxic_grades: int = 1
    ) -> ToxicityModel:
        """Fit on the integer grades in the `label_col` column of `labels`, joined to `docs` on doc_id.

        If the labels are binary and `toxic_grades` is above 1, toxic examples are first split into that
        many quantile buckets by their score under a binary model. Null labels and labels with no matching
        document are ignored, and texts are deduplicated per label. With no training examples, the model
        scores every text as clean.
        """
        examples = self._sample(
            docs, labels.select("doc_id", col(label_col).cast("int").alias("grade"))
        )
        terms = self._leaning_terms(examples)
        vocabulary = pa.array(terms, pa.string())
        features_col = apply_text_kernel(
            lambda texts: _to_sparse_rows(_extract_features(texts, vocabulary)),
            "text",
            "c array<bigint>, v array<double>",
        )
        table = (
            examples.select(SAMPLE_KEY, "grade", features_col.alias("cells"))
            .select(SAMPLE_KEY, "grade", "cells.*")
            .toArrow()
        )
        table = table.sort_by([(SAMPLE_KEY, "ascending"), ("grade", "ascending")])
        columns = Ragged.of_lists(table["c"])
        values = Ragged.of_lists(table["v"])
        features = SparseMatrix(
            len(table), columns.row_numbers, columns.values, values.values
        )

        grades = table["grade"].to_numpy()
        regression, levels = self._regress(features, len(terms), grades)
        if toxic_grades > 1 and levels == [0, 1]:
            scores = features.times(regression.weights)
            edges = np.quantile(
                scores[grades > 0], np.arange(1, toxic_grades) / toxic_grades
            )
            regression, levels = self._regress(
                features, len(terms), grades * (1 + np.searchsorted(edges, scores))
            )
        nonzero = np.flatnonzero(regression.weights)
        return ToxicityModel(
            [terms[i] for i in nonzero],
            regression._replace(weights=regression.weights[nonzero]),
            levels,
        )

    def _sample(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        matched_labels = materialize(
            labels.distinct().join(docs.select("doc_id").distinct(), "doc_id")
        )
        sampled_labels = (
            balanced_sample(matched_labels, "grade", "doc_id", self.max_examples)
            .orderBy(SAMPLE_KEY)
            .limit(self.max_examples)
        )
        examples = docs.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        return materialize(
            examples.groupBy("text", "grade").agg(F.min(SAMPLE_KEY).alias(SAMPLE_KEY))
        )

    def _leaning_terms(self, examples: DataFrame) -> list[str]:
        toxic_rate = examples.selectExpr("avg(int(grade > 0))").first()[0]
        if toxic_rate in (None, 0, 1):
            return []
        doc_terms = examples.select(
            "grade",
            apply_text_kernel(distinct_terms, "text", "array<string>").alias("terms"),
        )
        counts = (
            doc_terms.select("grade", explode_outer("terms").alias("term"))
            .groupBy("term")
            .agg(
                count("term").alias("n"),
                expr("count_if(grade > 0 AND term IS NOT NULL) AS toxic"),
            )
        )
        z_score = try_divide(
            col("toxic") - toxic_rate * col("n"),
            sqrt(toxic_rate * (1 - toxic_rate) * col("n")),
        )
        meets_odds_ratio = (
            col("toxic") * (1 - toxic_rate)
            >= expr("n - toxic") * toxic_rate * _MIN_ODDS_RATIO
        )
        candidates = counts.where(
            (col("toxic") >= _MIN_TOXIC_EXAMPLES)
            & (z_score > _MIN_Z_SCORE)
            & meets_odds_ratio
        )
        return [
            row.term
            for row in candidates.orderBy(z_score.desc(), "term")
            .limit(self.max_terms)
            .collect()
        ]

    def _regress(
        self, features: SparseMatrix, n_terms: int, grades: np.ndarray
    ) -> tuple[OrdinalModel, list[int]]:
        levels, ranks = np.unique(grades, return_inverse=True)
        if len(levels) < 2:
            return OrdinalModel(np.zeros(n_terms), np.empty(0)), levels.tolist() or [0]
        return ordinal.fit(features, n_terms, ranks, self.l1, self.l2), levels.tolist()


def _extract_features(texts: pa.Array, terms: pa.Array) -> SparseMatrix:
    counts = count_terms(texts, terms)
    return counts._replace(values=np.log1p(counts.values))


def _to_sparse_rows(features: SparseMatrix) -> pa.Array:
    offsets = np.searchsorted(features.rows, np.arange(features.n_rows + 1))
    fields = [
        Ragged(array, offsets).to_lists()
        for array in (features.columns, features.values)
    ]
    return pa.StructArray.from_arrays(fields, ["c", "v"])


def _build_predictions(p_at_least: np.ndarray, grades: np.ndarray) -> pa.Array:
    grade_probs = -np.diff(p_at_least, axis=1, prepend=1.0, append=0.0)
    median = grades[(p_at_least > 0.5).sum(axis=1)].astype(np.int32)
    columns = [grade_probs @ grades, median, (grade_probs @ (grades > 0)).clip(0, 1)]
    return pa.StructArray.from_arrays(columns, ["severity", "grade", "p_toxic"])
