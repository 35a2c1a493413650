"""Encode categorical columns as numeric features. All encoders are fitted on training rows only."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, lit

from payrank.functions.bands import ALL_BANDS
from payrank.functions.numbers import finite_or_default, parse_double
from payrank.functions.outcomes import is_labelled
from payrank.functions.sql import quoted, sql_string_literal
from payrank.operators.features import FEATURE_TABLE_COLUMNS, NUMERIC_FEATURES
from payrank.operators.reshaping import melt
from payrank.operators.splitting import SPLITS, TEST, TRAIN, VALIDATION
from payrank.schema import LABEL, SPLIT
from payrank.session import run_concurrently, materialize, option
from payrank.settings import ColumnRoles
from payrank.sources import files
from payrank.sources.outputs import Output

ONE_HOT_COLUMNS = ColumnRoles.one_hot
TARGET_ENCODED_COLUMNS = ColumnRoles.target_encoded

_ENTRY_BYTES_SQL = "32 + octet_length(category)"


class DummyFeature(NamedTuple):
    """A binary indicator's feature name, internal column name, source column and category level."""

    feature: str
    column: str
    source: str
    level: str


@dataclass(frozen=True)
class OneHotEncoder:
    """One-hot encoder holding each column's ordered levels. The first level is the baseline and has no dummy."""

    levels: dict[str, list[str]]

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: Sequence[str] = ONE_HOT_COLUMNS
    ) -> "OneHotEncoder":
        """Learn the sorted distinct training values of `columns`, followed by all business band labels.

        Levels become column names, so all of them are collected to the driver regardless of cardinality.
        """
        observed_levels = (
            _melt_categories(train_df, columns).dropna().distinct().collect()
        )
        levels = {
            name: sorted(level for source, level in observed_levels if source == name)
            for name in columns
        }
        return cls(levels | {bands.name: list(bands.labels) for bands in ALL_BANDS})

    @cached_property
    def dummies(self) -> list[DummyFeature]:
        """The dummy features in feature order, each named `<column>_<level>`.

        Feature names keep the level verbatim and are the names that `store` writes. Internal column names
        replace characters that are special in Spark identifiers with underscores. Spark is case-insensitive
        by default, so a name that collides with an earlier one gets a trailing underscore.
        """
        used_names, dummies = set(), []
        for source, levels in self.levels.items():
            for level in levels[1:]:
                feature = f"{source}_{level}"
                column = re.sub(r"[.`$\x00-\x1f]", "_", feature)
                while column.upper().lower() in used_names:
                    column += "_"
                used_names.add(column.upper().lower())
                dummies.append(DummyFeature(feature, column, source, level))
        return dummies

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the source columns with their dummies. A null, baseline or unseen level encodes as all zeros."""
        dummy_exprs = (
            f"int(string({quoted(d.source)}) <=> {sql_string_literal(d.level)}) AS {quoted(d.column)}"
            for d in self.dummies
        )
        return df.selectExpr(
            *(quoted(name) for name in df.columns if name not in self.levels),
            *dummy_exprs,
        )

    def store(self, df: DataFrame, output: Output) -> DataFrame:
        """Encode `df`, write it with exact feature names and return it with internal column names.

        Levels may differ only by case, so both `df` and downstream readers need a case-sensitive session.
        """
        encoded_df = self.apply(df)
        feature_names = {dummy.column: dummy.feature for dummy in self.dummies}
        return output.write(
            encoded_df.toDF(
                *(feature_names.get(name, name) for name in encoded_df.columns)
            )
        ).toDF(*encoded_df.columns)

    def save(self, spark: SparkSession, folder: str) -> None:
        files.write_json(spark, f"{folder}/one_hot_levels.json", self.levels)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "OneHotEncoder":
        return cls(files.read_json(spark, f"{folder}/one_hot_levels.json"))


@dataclass(frozen=True)
class TargetEncoder:
    """Target encoder mapping each category to a smoothed payment rate, and unseen ones to the overall rate.

    The mapping is kept as a DataFrame because free-text columns can have unbounded cardinality.
    """

    columns: tuple[str, ...]
    mapping: DataFrame
    prior: float | None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        columns: Sequence[str] = TARGET_ENCODED_COLUMNS,
        label: str = LABEL,
        half_weight_rows: float = 20,
        smoothing: float = 10,
    ) -> "TargetEncoder":
        """Smooth each category's rate toward the prior, weighting the two equally at `half_weight_rows` rows."""
        counts_df = materialize(
            _melt_categories(train_df.where(is_labelled(label)), columns, keep=[label])
            .groupBy("column_name", "category")
            .agg(count("*").alias("n_rows"), F.sum(label).alias("payers"))
        )
        prior = counts_df.selectExpr("try_divide(sum(payers), sum(n_rows))").first()[0]
        weight_sql = f"1 / (1 + exp(-(n_rows - {half_weight_rows}D) / {smoothing}D))"
        mapping_df = counts_df.withColumns(
            {
                "pay_rate": expr("payers / n_rows"),
                "prior_rate": lit(prior).cast("double"),
            }
        ).selectExpr(
            "* EXCEPT (payers)",
            f"({weight_sql}) * pay_rate + (1 - {weight_sql}) * prior_rate AS encoded",
        )
        return cls(tuple(columns), mapping_df, prior)

    @cached_property
    def _sizes(self) -> dict[str, tuple[int, int]]:
        """The estimated mapping size in bytes and the training row count for each column."""
        sizes_df = self.mapping.groupBy("column_name").agg(
            expr(f"coalesce(sum({_ENTRY_BYTES_SQL}), 0)"), F.sum("n_rows")
        )
        return dict.fromkeys(self.columns, (0, 0)) | {
            name: (size_bytes, n_rows)
            for name, size_bytes, n_rows in sizes_df.collect()
        }

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each column with its encoded rate.

        A column's mapping is broadcast if it fits in `spark.payrank.broadcastBytes`. Otherwise only frequent
        categories are broadcast: those whose share of the training rows is at least their share of the byte
        limit, which guarantees that they fit. Only the rows left unmatched are shuffled.
        """
        broadcast_limit = option(df.sparkSession, "broadcastBytes")
        rate_columns = {name: f"_rate{i}" for i, name in enumerate(self.columns)}
        encoded_df = df.withColumns(
            dict.fromkeys(rate_columns.values(), lit(None).cast("double"))
        )
        rare_mappings = {}
        for name, (size_bytes, n_rows) in self._sizes.items():
            mapping_df = self.mapping.where(col("column_name") == name)
            if size_bytes > broadcast_limit:
                is_frequent = expr(
                    f"n_rows / {n_rows} * {broadcast_limit} >= {_ENTRY_BYTES_SQL}"
                )
                mapping_df, rare_mappings[name] = mapping_df.where(
                    is_frequent
                ), mapping_df.where(~is_frequent)
            encoded_df = _fill_target_encoding(
                encoded_df, name, rate_columns[name], mapping_df, "broadcast"
            )

        if rare_mappings:
            is_unmatched = expr(
                " OR ".join(f"{rate_columns[name]} IS NULL" for name in rare_mappings)
            )
            unmatched_df = encoded_df.where(is_unmatched)
            for name, mapping_df in rare_mappings.items():
                unmatched_df = _fill_target_encoding(
                    unmatched_df, name, rate_columns[name], mapping_df, "merge"
                )
            encoded_df = encoded_df.where(~is_unmatched).union(unmatched_df)
        rates = {
            name: coalesce(rate_column, lit(self.prior))
            for name, rate_column in rate_columns.items()
        }
        return encoded_df.withColumns(rates).drop(*rate_columns.values())

    def save(self, spark: SparkSession, folder: str) -> None:
        self.mapping.write.parquet(f"{folder}/target_rates")
        files.write_json(
            spark,
            f"{folder}/target_prior.json",
            {"columns": self.columns, "prior": self.prior},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TargetEncoder":
        metadata = files.read_json(spark, f"{folder}/target_prior.json")
        return cls(
            tuple(metadata["columns"]),
            spark.read.parquet(f"{folder}/target_rates"),
            metadata["prior"],
        )


def _fill_target_encoding(
    df: DataFrame, column: str, rate_column: str, mapping_df: DataFrame, join_hint: str
) -> DataFrame:
    lookup_df = mapping_df.selectExpr(
        "category AS _category", "encoded AS _encoded"
    ).hint(join_hint)
    joined_df = df.join(
        lookup_df, expr(f"string({quoted(column)}) = _category"), "left"
    )
    return joined_df.withColumn(rate_column, coalesce(rate_column, "_encoded")).drop(
        "_category", "_encoded"
    )


@dataclass(frozen=True)
class Encoders:
    """The two encoders and extra numeric columns used to convert the feature table to a numeric matrix."""

    one_hot: OneHotEncoder
    target: TargetEncoder
    extra_numbers: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        label: str = LABEL,
        roles: ColumnRoles = ColumnRoles(),
        extra: Sequence[str] = (),
    ) -> "Encoders":
        """Fit both encoders on cleaned training rows. Only the categories and label are required, not history."""
        one_hot, target = run_concurrently(
            train_df.sparkSession,
            lambda: OneHotEncoder.fit(train_df, roles.one_hot),
            lambda: TargetEncoder.fit(train_df, roles.target_encoded, label),
        )
        return cls(
            one_hot,
            target,
            tuple(
                name
                for name in extra
                if name not in roles.one_hot + roles.target_encoded
            ),
        )

    @property
    def extra_columns(self) -> list[str]:
        """The non-standard panel columns required for encoding."""
        input_columns = (
            *self.one_hot.levels,
            *self.target.columns,
            *self.extra_numbers,
        )
        return [name for name in input_columns if name not in FEATURE_TABLE_COLUMNS]

    @property
    def continuous(self) -> list[str]:
        """The names of all features other than the dummies."""
        return [*self.target.columns, *NUMERIC_FEATURES, *self.extra_numbers]

    @property
    def features(self) -> list[str]:
        """The names of all model features, in matrix order."""
        return [*self.continuous, *(dummy.feature for dummy in self.one_hot.dummies)]

    @property
    def columns(self) -> list[str]:
        """The matrix column name for each entry in `features`."""
        return [*self.continuous, *(dummy.column for dummy in self.one_hot.dummies)]

    @property
    def sources(self) -> list[str]:
        """The source column in the feature table for each entry in `features`."""
        return [*self.continuous, *(dummy.source for dummy in self.one_hot.dummies)]

    def apply(self, features_df: DataFrame) -> DataFrame:
        """Encode every feature as a finite number, using 0 if missing or unparseable. Other columns pass through."""
        dtypes = dict(features_df.dtypes)
        numeric_exprs = {
            name: (
                parse_double(name)
                if dtypes[name] == "string"
                else expr(f"double({quoted(name)})")
            )
            for name in self.extra_numbers
        }
        encoded_df = self.target.apply(features_df.withColumns(numeric_exprs))
        return self.one_hot.apply(
            encoded_df.withColumns(
                {name: finite_or_default(name, 0.0) for name in self.continuous}
            )
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.one_hot.save(spark, folder)
        self.target.save(spark, folder)
        metadata = {
            "features": self.features,
            "columns": self.columns,
            "extra_numbers": self.extra_numbers,
        }
        files.write_json(spark, f"{folder}/features.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Encoders":
        extra_numbers = files.read_json(spark, f"{folder}/features.json")[
            "extra_numbers"
        ]
        return cls(
            OneHotEncoder.load(spark, folder),
            TargetEncoder.load(spark, folder),
            tuple(extra_numbers),
        )


def _melt_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Cast `columns` to strings and unpivot them with `melt`. Return an empty DataFrame if `columns` is empty."""
    if not columns:
        return df.limit(0).selectExpr(*keep, "'' AS column_name", "'' AS category")
    return melt(
        df.withColumns({name: expr(f"string({quoted(name)})") for name in columns}),
        columns,
        keep,
    )


def find_unseen_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return validation and test categories absent from training, with their share of each split's rows."""
    split_count_aggs = [
        expr(f"count_if({SPLIT} = '{split}') AS {split}") for split in SPLITS
    ]
    split_sizes_df = df.groupBy(SPLIT).agg(count("*").alias("split_rows"))
    return (
        melt(df, columns, keep=[SPLIT])
        .groupBy("column_name", "category")
        .agg(*split_count_aggs)
        .where(f"{TRAIN} = 0")
        .unpivot(["column_name", "category"], [VALIDATION, TEST], SPLIT, "n_rows")
        .where("n_rows > 0")
        .join(broadcast(split_sizes_df), SPLIT)
        .selectExpr(
            "column_name", SPLIT, "category", "n_rows", "n_rows / split_rows AS share"
        )
    )
