"""Tests for nearest-neighbour search (checked against brute force) and the SMOTE oversampling built on it."""

import numpy as np
import pandas as pd
import pytest

from payrank.operators.neighbours import find_nearest_neighbours
from payrank.operators.oversampling import (
    ClassCounts,
    generate_synthetic_payers,
    union_synthetic_rows,
)
from payrank.queries import encoding
from payrank.session import create_small_df
from payrank.settings import OversamplingSettings
from tests.support import assert_same_rows, run_reference_sql, collect_tuples

RNG = np.random.default_rng(7)
POINT_CLOUDS = {
    "even": RNG.normal(size=(600, 6)),
    "money beside flags": np.column_stack(
        [1e12 * RNG.integers(3, size=500), RNG.random((500, 3))]
    ),
    "lattice full of ties": RNG.integers(6, size=(500, 3)).astype(float),
    "a third are copies": np.vstack([np.zeros((200, 2)), RNG.normal(size=(400, 2))]),
    "all copies": np.ones((30, 2)),
    "fewer than six": RNG.normal(size=(4, 2)),
    "alone": np.zeros((1, 2)),
    "none": np.zeros((0, 2)),
}


def compute_pairwise_distances(points: np.ndarray) -> np.ndarray:
    distances = np.sqrt(((points[:, None] - points) ** 2).sum(axis=2))
    np.fill_diagonal(distances, np.inf)
    return distances


@pytest.mark.parametrize("cloud", POINT_CLOUDS)
@pytest.mark.parametrize("task_points", [100_000, 7])
def test_neighbours_match_brute_force(spark, options, cloud, task_points):
    points = POINT_CLOUDS[cloud]
    expected = [
        (point_id, rank, int(neighbour_id), float(distances[neighbour_id]))
        for point_id, distances in enumerate(compute_pairwise_distances(points))
        for rank, neighbour_id in enumerate(
            np.argsort(distances, kind="stable")[: min(5, len(points) - 1)], start=1
        )
    ]
    points_df = create_small_df(
        spark, enumerate(points.tolist()), "id bigint, vector array<double>"
    ).repartition(3)
    with options(neighbourTaskPoints=task_points):
        assert_same_rows(
            collect_tuples(find_nearest_neighbours(points_df, 5)), expected
        )


def test_approx_neighbours_are_within_slack_and_independent_of_partition_count(spark):
    points = np.random.default_rng(1).normal(size=(3000, 3))
    results = []
    for partitions in (2, 11):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", partitions)
        points_df = create_small_df(
            session, enumerate(points.tolist()), "id bigint, vector array<double>"
        )
        results.append(
            sorted(collect_tuples(find_nearest_neighbours(points_df, 5, slack=1.0)))
        )
    exact_distances = np.sort(compute_pairwise_distances(points))[:, :5].ravel()
    ratios = np.array([distance for *_, distance in results[0]]) / exact_distances
    assert results[0] == results[1] and 1.01 < ratios.max() <= 2


@pytest.fixture(scope="module")
def shared(data_root):
    """Return the shared panel's data directory, training features and pairwise distances between payers."""
    data_dir = str(data_root / "sf0.01")
    train_pdf = (
        run_reference_sql("feature_matrix", data_dir)
        .df()
        .query("split == 'train'")
        .set_index("row_id")
    )
    payers_pdf = train_pdf[train_pdf.pago.isin([1])]
    one_hot = np.array(
        [list(bit_string) for bit_string in payers_pdf.dummies], dtype=float
    )
    vectors = np.hstack(
        [payers_pdf.drop(columns=["split", "pago", "dummies"]).to_numpy(float), one_hot]
    )
    return (
        data_dir,
        train_pdf,
        pd.DataFrame(
            compute_pairwise_distances(vectors), payers_pdf.index, payers_pdf.index
        ),
    )


@pytest.mark.parametrize(
    ("query", "allowed"),
    [(encoding.minority_neighbours, 0), (encoding.approx_minority_neighbours, 0.05)],
)
def test_minority_neighbours_on_shared_panel(spark, shared, query, allowed):
    data_dir, _, distances = shared
    result_pdf = (
        query(spark, data_dir).toPandas().sort_values(["row_id", "neighbour_rank"])
    )
    assert list(result_pdf.row_id) == sorted(list(distances.index) * 5)
    assert not result_pdf.duplicated(["row_id", "neighbour_row_id"]).any()
    exact_distances = [
        distances.at[a, b]
        for a, b in zip(result_pdf.row_id, result_pdf.neighbour_row_id, strict=True)
    ]
    assert list(result_pdf.distance) == pytest.approx(exact_distances, rel=1e-12)
    kth_distances = np.sort(distances.loc[result_pdf.row_id])[:, 4]
    assert (result_pdf.distance > kth_distances * (1 + 1e-12)).mean() <= allowed


def test_smote_oversample_on_shared_panel(spark, shared):
    data_dir, train_pdf, distances = shared
    synthetic_pdf = encoding.smote_oversample(spark, data_dir).toPandas()
    assert sorted(synthetic_pdf.sample_no) == list(
        range(1, 3 * (train_pdf.pago == 0).sum() // 10 - len(distances) + 1)
    )
    assert (synthetic_pdf.pago == 1).all() and synthetic_pdf.gap.between(
        0, 1, inclusive="left"
    ).all()
    assert np.histogram(synthetic_pdf.gap, 10)[0].min() > len(synthetic_pdf) / 10 * 0.8
    assert synthetic_pdf.base_row_id.nunique() == len(distances)

    pair_distances = np.array(
        [
            distances.at[a, b]
            for a, b in zip(
                synthetic_pdf.base_row_id, synthetic_pdf.neighbour_row_id, strict=True
            )
        ]
    )
    neighbour_ranks = (
        distances.loc[synthetic_pdf.base_row_id].to_numpy() < pair_distances[:, None]
    ).sum(axis=1)
    assert (
        neighbour_ranks.max() == 4
        and np.bincount(neighbour_ranks).min() > len(synthetic_pdf) / 5 * 0.8
    )
    for name in (
        "saldo_capital",
        "dias_mora",
        "saldo_x_mora",
        "contacto_total",
        "banco",
    ):
        base, neighbour = (
            train_pdf[name][ids].to_numpy()
            for ids in (synthetic_pdf.base_row_id, synthetic_pdf.neighbour_row_id)
        )
        assert synthetic_pdf[name].to_numpy() == pytest.approx(
            base + synthetic_pdf.gap.to_numpy() * (neighbour - base)
        )


def oversample(train_df, columns, settings=OversamplingSettings()):
    return union_synthetic_rows(
        train_df, generate_synthetic_payers(train_df, columns, settings)
    )


def create_train_df(spark, n_payers: int, n_non_payers: int, partitions: int = 2):
    df = spark.range(0, n_payers + n_non_payers + 1, numPartitions=partitions)
    label_expr = (
        f"CASE WHEN id < {n_payers} THEN 1 WHEN id > {n_payers} THEN 0 END AS pago"
    )
    return df.selectExpr(
        "id AS row_id", label_expr, "sin(id) AS x", "int(id % 2) AS flag"
    )


def test_oversampling_preserves_labelled_rows_and_is_independent_of_partitioning(
    spark, options
):
    train_df = create_train_df(spark, 12, 100)
    first_df = oversample(train_df, ["x", "flag"], OversamplingSettings(ratio=0.5))
    assert ClassCounts.of(first_df) == (100, 50)
    assert sorted(
        collect_tuples(first_df.where("sample_no IS NULL").select(train_df.columns))
    ) == sorted(collect_tuples(train_df.dropna()))
    with options(minBlockRows=2, neighbourTaskPoints=3):
        second_df = oversample(
            create_train_df(spark, 12, 100, partitions=7),
            ["x", "flag"],
            OversamplingSettings(ratio=0.5),
        )
        assert_same_rows(collect_tuples(second_df), collect_tuples(first_df))


def test_synthetic_payers_match_with_and_without_broadcast(spark, options):
    train_df = create_train_df(spark, 20, 20_000).selectExpr(
        "row_id", "pago", "if(row_id < 12, 0D, x) AS x"
    )
    expected = sorted(collect_tuples(generate_synthetic_payers(train_df, ["x"])))
    with options(broadcastBytes=0, minBlockRows=7):
        assert (
            sorted(collect_tuples(generate_synthetic_payers(train_df, ["x"])))
            == expected
            and len(expected) == 5980
        )


def test_oversampling_adds_no_rows_when_ratio_is_met(spark):
    assert ClassCounts.of(oversample(create_train_df(spark, 10, 20), ["x"])) == (20, 10)


def test_oversampling_raises_with_too_few_payers(spark):
    with pytest.raises(ValueError, match="more than 5 payers in train, found 5"):
        oversample(create_train_df(spark, 5, 100), ["x"])


def test_target_payer_count_is_floored_without_float_error():
    assert ClassCounts(17_282, 293).missing_payers(0.3) == 4_891
    assert ClassCounts(100, 0).missing_payers(0.29) == 29
