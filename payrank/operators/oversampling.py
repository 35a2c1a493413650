"""Class balance statistics and SMOTE oversampling of payers (Chawla, Bowyer, Hall and Kegelmeyer, 2002)."""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, explode, expr

from payrank.functions.outcomes import is_labelled
from payrank.functions.sql import to_double_array, quoted
from payrank.operators.lookup import fits_broadcast, join_lookup_tables
from payrank.operators.neighbours import find_nearest_neighbours
from payrank.operators.ordering import with_row_number
from payrank.operators.reshaping import explode_to_rows
from payrank.schema import LABEL, ROW_ID
from payrank.session import materialize, option, choose_task_count
from payrank.settings import OversamplingSettings

SAMPLE_NO = "sample_no"
ORIGIN_COLUMNS = (SAMPLE_NO, "base_row_id", "neighbour_row_id", "gap")

_DRAWS_PER_LIST = 256


class ClassCounts(NamedTuple):
    non_payers: int
    payers: int

    @classmethod
    def of(cls, df: DataFrame, label_col: str = LABEL) -> "ClassCounts":
        return cls(
            *df.selectExpr(
                f"count_if({label_col} = 0)", f"count_if({label_col} = 1)"
            ).first()
        )

    def missing_payers(self, ratio: float) -> int:
        """Return the number of extra payers needed to reach `floor(ratio * non_payers)`, using exact arithmetic."""
        return max(0, math.floor(Fraction(str(ratio)) * self.non_payers) - self.payers)

    def oversampled(self, ratio: float) -> "ClassCounts":
        """Return the class counts after oversampling to `ratio`."""
        return self._replace(payers=self.payers + self.missing_payers(ratio))


def class_balance(
    train_df: DataFrame, settings: OversamplingSettings = OversamplingSettings()
) -> DataFrame:
    """Compute class counts and each model's class weights before and after oversampling."""
    counts_df = train_df.selectExpr(
        f"count_if({LABEL} = 0) AS class0", f"count_if({LABEL} = 1) AS class1"
    )
    target_payers_sql = (
        f"bigint(floor(class0 * CAST('{settings.ratio}' AS decimal(16, 15))))"
    )
    stages_df = explode_to_rows(
        counts_df,
        [
            {"stage": "'before'", "n0": "class0", "n1": "class1"},
            {
                "stage": "'after'",
                "n0": "class0",
                "n1": f"greatest(class1, {target_payers_sql})",
            },
        ],
    )
    class_exprs = [
        {
            LABEL: str(label),
            "n_rows": f"n{label}",
            "balanced_weight": f"try_divide(n0 + n1, 2 * n{label})",
            "boost_weight": boost_weight,
        }
        for label, boost_weight in enumerate(["1D", "try_divide(n0, n1)"])
    ]
    return explode_to_rows(stages_df, class_exprs, keep=["stage"])


def find_payer_neighbours(
    train_df: DataFrame, columns: Sequence[str], k: int = 5, slack: float = 0.0
) -> DataFrame:
    """Find the `k` nearest other payers for each payer using unscaled features, keyed by `row_id`."""
    payers_df = train_df.where(f"{LABEL} = 1").select(
        col(ROW_ID).alias("id"), to_double_array(columns).alias("vector")
    )
    neighbours_df = find_nearest_neighbours(materialize(payers_df), k, slack)
    return neighbours_df.withColumnsRenamed(
        {"id": ROW_ID, "neighbour_id": "neighbour_row_id"}
    )


def union_synthetic_rows(train_df: DataFrame, synthetic_df: DataFrame) -> DataFrame:
    """Union the unchanged labelled training rows with the output of `generate_synthetic_payers`."""
    data_cols = [
        quoted(name) for name in synthetic_df.columns if name not in ORIGIN_COLUMNS
    ]
    labelled_df = train_df.where(is_labelled()).selectExpr(ROW_ID, *data_cols)
    return labelled_df.unionByName(synthetic_df, allowMissingColumns=True)


def generate_synthetic_payers(
    train_df: DataFrame,
    columns: Sequence[str],
    settings: OversamplingSettings = OversamplingSettings(),
    counts: ClassCounts | None = None,
) -> DataFrame:
    """Generate synthetic payers up to the target class ratio, with ORIGIN_COLUMNS instead of a `row_id`.

    Each sample is interpolated between a real payer and one of its nearest neighbours. Random draws are
    hashes of the seed and the sample number, so the output is deterministic across clusters and retries.
    """
    spark = train_df.sparkSession
    counts = counts or ClassCounts.of(train_df)
    if counts.payers <= settings.neighbours:
        raise ValueError(
            f"oversampling needs more than {settings.neighbours} payers in train, found {counts.payers}"
        )
    n_samples = counts.missing_payers(settings.ratio)
    vectors_df = train_df.where(f"{LABEL} = 1").select(
        ROW_ID, to_double_array(columns).alias("vector")
    )
    payers_df = materialize(
        with_row_number(
            vectors_df if n_samples else vectors_df.limit(0), [], [ROW_ID], "id"
        )
    )
    knn_df = (
        find_nearest_neighbours(payers_df.select("id", "vector"), settings.neighbours)
        .groupBy("id")
        .agg(expr("sort_array(collect_list(neighbour_id)) AS nearest"))
    )
    bases_df = materialize(
        payers_df.join(knn_df, "id").withColumnsRenamed(
            {ROW_ID: "base_row_id", "vector": "base"}
        )
    )
    neighbours_df = payers_df.selectExpr(
        "id AS neighbour_id", f"{ROW_ID} AS neighbour_row_id", "vector AS partner"
    )
    can_broadcast = fits_broadcast(bases_df)

    def build_hash_sql(salt: str) -> str:
        return f"xxhash64({settings.seed}L, '{salt}', {SAMPLE_NO})"

    range_df = spark.range(
        1,
        n_samples + 1,
        numPartitions=choose_task_count(spark, n_samples, min_task_rows=5_000),
    )
    samples_df = range_df.toDF(SAMPLE_NO).selectExpr(
        SAMPLE_NO,
        f"pmod({build_hash_sql('base')}, {counts.payers}) + 1 AS id",
        f"int(pmod({build_hash_sql('neighbour')}, {settings.neighbours})) AS place",
    )
    if can_broadcast:
        pairs_df = join_lookup_tables(
            _join_base_vectors(samples_df, broadcast(bases_df)),
            {"neighbour_id": neighbours_df},
            SAMPLE_NO,
            can_broadcast,
        )
    else:
        pairs_df = _shuffle_join_vectors(
            samples_df, bases_df, neighbours_df, counts.payers
        )
    feature_exprs = (
        f"base[{i}] + gap * (partner[{i}] - base[{i}]) AS {quoted(name)}"
        for i, name in enumerate(columns)
    )
    with_gap_df = pairs_df.withColumn(
        "gap", expr(f"shiftrightunsigned({build_hash_sql('gap')}, 11) / pow(2, 53)")
    )
    return with_gap_df.selectExpr(*ORIGIN_COLUMNS, f"1 AS {LABEL}", *feature_exprs)


def _join_base_vectors(samples_df: DataFrame, bases_df: DataFrame) -> DataFrame:
    return samples_df.join(bases_df, "id").withColumn(
        "neighbour_id", expr("nearest[place]")
    )


def _shuffle_join_vectors(
    samples_df: DataFrame, bases_df: DataFrame, neighbours_df: DataFrame, n_payers: int
) -> DataFrame:
    """Join base and neighbour vectors to samples, shuffling each pair once per batch rather than per sample."""
    batch_id = expr(f"{SAMPLE_NO} DIV {_DRAWS_PER_LIST * n_payers}")
    batches_df = samples_df.groupBy("id", "place", batch_id).agg(
        collect_list(SAMPLE_NO).alias("numbers")
    )
    # Bases are sampled uniformly, but many can share a neighbour and skew the join. Salt only those hot keys.
    key_counts_df = (
        bases_df.selectExpr("explode(nearest) AS neighbour_id")
        .groupBy("neighbour_id")
        .count()
    )
    hot_keys_df = materialize(
        key_counts_df.where(
            col("count") > option(bases_df.sparkSession, "minBlockRows")
        )
    )
    joined_df = join_lookup_tables(
        _join_base_vectors(batches_df, bases_df),
        {"neighbour_id": hot_keys_df},
        "id",
        fits_broadcast(hot_keys_df),
    )
    salted_df = joined_df.withColumn("spread", expr("if(count IS NULL, 0, id)"))
    return join_lookup_tables(
        salted_df, {"neighbour_id": neighbours_df}, "spread", False
    ).withColumn(SAMPLE_NO, explode("numbers"))
