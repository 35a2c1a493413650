"""Tests for histogram-based boosted trees: correctness against a brute-force reference, and compute cost."""

import gc
import socket

import numpy as np
import pytest

from payrank.models import boosting
from payrank.models.binning import Bins
from payrank.models.boosting import BoostedModel
from payrank.models.trees import advance
from payrank.settings import BoostingSettings
from tests.support import pairwise_auc

COLUMNS = ["level", "flag", "rare", "constant"]


def create_step_function_df(spark, start: int = 0, partitions: int = 3):
    return spark.range(start, start + 900, numPartitions=partitions).selectExpr(
        "id AS row_id",
        "double(id * 7 % 23) - 9 AS level",
        "int(id % 2) AS flag",
        "if(id % 11 = 0, id % 5, 0) AS rare",
        "1D AS constant",
        "int(level / 9 + flag - rare + 2 * sin(id * id) > 1.5) AS pago",
    )


def compute_reference_newton_steps(
    x: np.ndarray,
    neg_gradient: np.ndarray,
    hessian: np.ndarray,
    depth: int,
    min_child_weight: float,
) -> np.ndarray:
    """Return each row's Newton step in a tree built by exhaustive split search over all features."""
    steps = np.full(len(x), neg_gradient.sum() / hessian.sum())
    splits = [
        (values <= threshold, values > threshold)
        for values in x.T
        for threshold in np.unique(values)
    ]
    splits = [
        split
        for split in splits
        if min(hessian[mask].sum() for mask in split) >= min_child_weight
    ]
    if depth and splits:
        for mask in max(
            splits,
            key=lambda split: sum(
                neg_gradient[m].sum() ** 2 / hessian[m].sum() for m in split
            ),
        ):
            steps[mask] = compute_reference_newton_steps(
                x[mask], neg_gradient[mask], hessian[mask], depth - 1, min_child_weight
            )
    return steps


def test_trees_match_exhaustive_split_search(spark):
    df = create_step_function_df(spark)
    model = BoostedModel.fit(
        df,
        df,
        COLUMNS,
        BoostingSettings(4, 3, learning_rate=0.5, row_share=1, feature_share=1),
    )
    scored_pdf = model.score(df).toPandas()
    x = scored_pdf[COLUMNS].to_numpy(float)
    labels = scored_pdf.pago.to_numpy()
    log_odds = np.zeros(len(scored_pdf))
    weights = np.where(labels, (1 - labels).sum() / labels.sum(), 1)
    for _ in range(model.best.round_no):
        probability = 1 / (1 + np.exp(-log_odds))
        hessian = weights * np.maximum(probability * (1 - probability), 0.01)
        log_odds += 0.5 * compute_reference_newton_steps(
            x,
            weights * (labels - probability),
            hessian,
            3,
            4 * hessian.sum() / weights.sum(),
        )
    assert model.best.round_no > 1
    assert scored_pdf.probabilidad_pago.to_numpy() == pytest.approx(
        1 / (1 + np.exp(-log_odds)), abs=1e-4
    )


def test_each_additional_tree_runs_one_job_per_level(spark):
    def count_jobs(n_trees: int) -> int:
        sc = spark.sparkContext
        job_group = f"boosting {n_trees} trees"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            BoostedModel.fit(
                create_step_function_df(spark),
                create_step_function_df(spark, 1000),
                COLUMNS,
                BoostingSettings(n_trees, max_depth=2),
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert round((count_jobs(9) - count_jobs(1)) / 8) == 2


def test_model_and_exact_auc_are_independent_of_partitioning(spark, options):
    columns = [*COLUMNS, "row_id"]
    settings = BoostingSettings(max_trees=35, max_depth=2, patience=35)
    validation_df = create_step_function_df(spark, 1000, partitions=5)
    baseline_model = BoostedModel.fit(
        create_step_function_df(spark, partitions=1), validation_df, columns, settings
    )
    with options(treeTaskRows=200):
        partitioned_model = BoostedModel.fit(
            create_step_function_df(spark, partitions=7),
            validation_df,
            columns,
            settings,
        )
    scored_pdf = partitioned_model.score(validation_df).toPandas()
    assert partitioned_model.trace == baseline_model.trace and baseline_model.score(
        validation_df
    ).toPandas().equals(scored_pdf)
    assert partitioned_model.best.validation_auc == pytest.approx(
        pairwise_auc(scored_pdf.pago, scored_pdf.probabilidad_pago), abs=1e-12
    )


def test_constant_feature_produces_no_splits(spark):
    df = create_step_function_df(spark)
    model = BoostedModel.fit(df, df, ["constant"], BoostingSettings(patience=2))
    assert [step.validation_auc for step in model.trace] == [0.5] * 3
    assert model.importance(spark, ["constant"]).first().importance == 0


def test_cached_rdd_is_reused_across_trees(spark, monkeypatch):
    rdd_ids = set()
    original_fit_tree = boosting.fit_tree
    monkeypatch.setattr(
        boosting,
        "fit_tree",
        lambda rdd, *args: rdd_ids.add(rdd.id()) or original_fit_tree(rdd, *args),
    )
    fit_args = (
        create_step_function_df(spark),
        create_step_function_df(spark, 1000),
        COLUMNS,
        BoostingSettings(8, max_depth=3, learning_rate=0.5),
    )
    model = BoostedModel.fit(*fit_args)
    assert len(model.trace) == 8 and len(rdd_ids) == 2
    monkeypatch.setattr(boosting, "_TREES_PER_CACHE", 1)
    monkeypatch.setattr(boosting, "_MAX_LINEAGE", 3)
    assert BoostedModel.fit(*fit_args).trace == model.trace


def test_binned_rows_are_balanced_across_partitions(spark, options):
    df = spark.range(30_000, numPartitions=1).selectExpr(
        "id AS row_id", "id % 7 AS level", "int(id % 2) AS pago"
    )
    with options(treeTaskRows=10_000):
        blocks_rdd = Bins.fit(df, ["level"], 30_000).apply(df, ["level"], 30_000)
    partition_sizes = [
        sum(len(block["paid"]) for block in partition)
        for partition in blocks_rdd.glom().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 1.2 * min(
        partition_sizes
    )


@pytest.mark.parametrize("n_splits", [0, 1, 9, 200])
def test_leaf_assignment_matches_naive_tree_traversal(n_splits):
    rng = np.random.default_rng(1)
    leaves = [0]
    splits = []
    for i in range(n_splits):
        node, shift = leaves.pop(rng.integers(min(3, len(leaves)))), 4 * (i % 3)
        splits.append((node, i % 5, 15 << shift, int(rng.integers(4, 11)) << shift))
        leaves += [2 * i + 1, 2 * i + 2]
    packed_bins, expected_nodes = (
        rng.integers(1 << 12, size=(5, 300), dtype=np.uint16),
        [0] * 300,
    )
    for i, (node, word_index, mask, threshold) in enumerate(splits):
        expected_nodes = [
            2 * i + 1 + int(word & mask > threshold) if current == node else current
            for current, word in zip(expected_nodes, packed_bins[word_index])
        ]
    updated_block = advance(
        [(splits, np.arange(2.0 * n_splits + 1))],
        {"words": packed_bins, "log_odds": np.zeros(300)},
    )
    assert updated_block["log_odds"].tolist() == expected_nodes


def test_validation_scores_are_updated_incrementally(spark, monkeypatch):
    trees_applied = spark.sparkContext.accumulator(0)

    def advance_spy(trees, block):
        trees_applied.add(len(trees) * (len(block["paid"]) == 700))
        return advance(trees, block)

    monkeypatch.setattr("payrank.models.boosting.advance", advance_spy)
    monkeypatch.setattr("payrank.models.validation.advance", advance_spy)
    monkeypatch.setattr(
        boosting,
        "_trees_due",
        lambda trace, settings: int(len(trace) < settings.max_trees),
    )
    validation_df = create_step_function_df(spark, 1000).where("row_id < 1700")
    trace = BoostedModel.fit(
        create_step_function_df(spark),
        validation_df,
        COLUMNS,
        BoostingSettings(8, max_depth=2),
    ).trace
    assert len(trace) == 8 and 8 <= trees_applied.value <= 2 * 8
