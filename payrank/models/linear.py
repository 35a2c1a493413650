"""Logistic models stored as a table of terms and scored with SQL expressions and lookup joins (batch or streaming)."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, exp, expr

from payrank.functions.sql import double_literal, quoted, sql_string_literal
from payrank.models.examples import require_both_classes, with_class_weights
from payrank.models.logistic import fit_coefficients
from payrank.operators.oversampling import ClassCounts
from payrank.schema import LABEL, PROBABILITY, get_columns_by_type
from payrank.session import option, create_small_df
from payrank.settings import LogisticSettings
from payrank.sources import files

INTERCEPT = "intercept"

_TERM_BYTES = 32


class Term(NamedTuple):
    """A model term that adds `coefficient * (x - center) / spread` to the log-odds.

    x is 1 for the intercept. If `category` is set, x indicates whether the string column equals it;
    otherwise x is the value of the numeric column. x is 0 if the value or column is missing.
    """

    feature: str
    category: str | None
    center: float
    spread: float
    coefficient: float

    def at(self, x: float) -> float:
        """Return the term's log-odds contribution at `x`. A spread of 0 is treated as 1."""
        return self.coefficient * (x - self.center) / (self.spread or 1.0)

    def sql(self, x: str) -> str:
        """Return the SQL equivalent of `at` for the SQL expression `x`."""
        center, spread, coefficient = map(
            double_literal, (self.center, self.spread or 1.0, self.coefficient)
        )
        return f"{coefficient} * ({x} - {center}) / {spread}"


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression model with its feature scaling parameters."""

    terms: list[Term]
    converged: bool = True

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        columns: Sequence[str],
        settings: LogisticSettings = LogisticSettings(),
        label_col: str = LABEL,
        counts: ClassCounts | None = None,
    ) -> "LinearModel":
        """Fit on standardised features with balanced class weights and L2 regularisation.

        Pass the class counts of `train_df` as `counts` to avoid recomputing them.
        """
        counts = require_both_classes(
            counts or ClassCounts.of(train_df, label_col), "the train set"
        )
        n_rows = sum(counts)
        weights = (n_rows / (2 * counts.non_payers), n_rows / (2 * counts.payers))
        weighted_df = with_class_weights(train_df, weights, label_col)
        scaler, (intercept, *slopes), converged = fit_coefficients(
            weighted_df, columns, n_rows, settings
        )
        terms = [
            Term(scale.column, None, scale.center, scale.spread, slope)
            for scale, slope in zip(scaler.scales, slopes, strict=True)
        ]
        return cls([Term(INTERCEPT, None, 0.0, 1.0, intercept), *terms], converged)

    @classmethod
    def from_table(cls, terms_df: DataFrame, model_name: str) -> "LinearModel":
        """Load the named model from a table of terms, skipping terms with non-finite values."""
        rows = (
            terms_df.where(col("model_name") == model_name)
            .select("term_id", *Term._fields)
            .collect()
        )
        return cls(
            [Term(*row[1:]) for row in sorted(rows) if all(map(math.isfinite, row[3:]))]
        )

    def score(self, df: DataFrame, output_col: str = PROBABILITY) -> DataFrame:
        """Add the predicted payment probability as `output_col`."""
        joined_df, contributions = self._contributions(df)
        log_odds = _balanced_sum_sql(["0D", *contributions.values()])
        scored_df = joined_df.withColumn(
            output_col, expr(f"1 / (1 + exp(-nanvl({log_odds}, 0D)))")
        )
        return scored_df.drop(*joined_df.columns[len(df.columns) :])

    def explain(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add per-feature log-odds contributions, excluding the intercept, as an array of (feature, contribution)."""
        joined_df, contributions = self._contributions(df)
        structs_sql = ", ".join(
            f"struct({sql_string_literal(name)}, {sql})"
            for name, sql in contributions.items()
            if name != INTERCEPT
        )
        contribution_array = expr(
            f"CAST(array({structs_sql}) AS array<struct<feature: string, contribution: double>>)"
        )
        return joined_df.withColumn(output_col, contribution_array).drop(
            *joined_df.columns[len(df.columns) :]
        )

    def _contributions(self, df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
        """Return `df` joined to the category lookup tables, and the SQL for each feature's total contribution."""
        numeric_cols = set(get_columns_by_type(df, "numeric"))
        text_cols = set(get_columns_by_type(df, "text"))
        terms_by_feature = defaultdict(list)
        contributions = {}
        for term in self.terms:
            terms_by_feature[term.feature].append(term)
        for index, (feature, terms) in enumerate(terms_by_feature.items()):
            if feature != INTERCEPT and feature in numeric_cols:
                x = f"coalesce(double({quoted(feature)}), 0D)"
                contributions[feature] = _balanced_sum_sql(
                    [term.sql(x if term.category is None else "0D") for term in terms]
                )
                continue
            default_contribution = math.fsum(
                term.at(feature == INTERCEPT) for term in terms
            )
            contributions[feature] = double_literal(default_contribution)
            if feature != INTERCEPT and feature in text_cols:
                df = _join_category_terms(
                    df, terms, default_contribution, f"_term{index}"
                )
                contributions[feature] = (
                    f"coalesce(_term{index}, {contributions[feature]})"
                )
        return df, contributions

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return each feature's standardised coefficient and odds ratio."""
        rows = [(term.feature, term.coefficient) for term in self.terms]
        coefficients_df = create_small_df(
            spark, rows, "feature string, coefficient double"
        )
        return coefficients_df.withColumn("odds_ratio", exp("coefficient"))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        payload = {
            "converged": self.converged,
            "terms": [term._asdict() for term in self.terms],
        }
        files.write_json(spark, f"{model_dir}/terms.json", payload)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LinearModel":
        payload = files.read_json(spark, f"{model_dir}/terms.json")
        return cls([Term(**term) for term in payload["terms"]], payload["converged"])


def _join_category_terms(
    df: DataFrame, terms: Sequence[Term], default_contribution: float, output_col: str
) -> DataFrame:
    """Left-join a categorical feature's total contribution as `output_col`, which is null for unmatched values."""
    contributions = defaultdict(lambda: default_contribution)
    for term in terms:
        if term.category is not None:
            contributions[term.category] = math.fsum(
                [contributions[term.category], term.at(1), -term.at(0)]
            )
    spark = df.sparkSession
    category_col = f"{output_col}_category"
    lookup_df = create_small_df(
        spark, contributions.items(), f"{category_col} string, {output_col} double"
    )
    can_broadcast = sum(
        _TERM_BYTES + len(value.encode()) for value in contributions
    ) <= option(spark, "broadcastBytes")
    join_condition = expr(f"{quoted(terms[0].feature)} = {category_col}")
    return df.join(
        broadcast(lookup_df) if can_broadcast else lookup_df, join_condition, "left"
    )


def _balanced_sum_sql(exprs: Sequence[str]) -> str:
    """Sum SQL expressions as a balanced binary tree to keep the nesting depth logarithmic."""
    if len(exprs) == 1:
        return exprs[0]
    middle = len(exprs) // 2
    return (
        f"({_balanced_sum_sql(exprs[:middle])} + {_balanced_sum_sql(exprs[middle:])})"
    )
