import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from payrank.models import boosting
from payrank.models.boosting import BoostedModel, apply_early_stopping
from payrank.models.calibration import Calibration
from payrank.models.linear import LinearModel, Term
from payrank.operators.oversampling import ClassCounts
from payrank.queries.evaluation import score_calibration
from payrank.queries.training import logistic_coefficients
from payrank.schema import MEASURES
from payrank.session import get_shared_dir, create_small_df
from payrank.settings import BoostingSettings, LogisticSettings
from payrank.sources import files
from tests import samples
from tests.support import column, pairwise_auc, run_reference_sql


def fit_reference_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the intercept and coefficients minimising class-balanced, L2-penalised loss on standardised features."""
    x = np.column_stack(
        [
            np.ones(len(labels)),
            (features - features.mean(axis=0)) / features.std(axis=0),
        ]
    )
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        gradient = x.T @ (weights * (p - labels)) + penalty @ beta
        beta -= np.linalg.solve(x.T * (weights * p * (1 - p)) @ x + penalty, gradient)
    return beta


@pytest.mark.parametrize("tables", ["shared", "awkward"])
def test_logistic_coefficients_match_reference(spark, data_root, tmp_path, tables):
    data_dir = (
        str(data_root / "sf0.01")
        if tables == "shared"
        else samples.write_tables(tmp_path)
    )
    train_pdf = (
        run_reference_sql("feature_matrix", data_dir)
        .filter("split = 'train' AND pago IN (0, 1)")
        .df()
    )
    expected = fit_reference_logistic_regression(
        train_pdf[list(MEASURES)].to_numpy(), train_pdf.pago.to_numpy(int)
    )
    rows = logistic_coefficients(spark, data_dir).collect()
    assert [row.feature for row in rows] == ["intercept", *MEASURES]
    assert [row.coefficient for row in rows] == pytest.approx(expected, abs=1e-4)
    assert all(
        row.odds_ratio == pytest.approx(math.exp(row.coefficient)) for row in rows
    )


@pytest.mark.parametrize("separable", [False, True])
@pytest.mark.parametrize("solver", ["newton", "lbfgs"])
def test_solvers_match_reference_with_collinear_features(spark, solver, separable):
    a, b, noise = np.random.default_rng(0).normal(size=(3, 300))
    features = np.column_stack([a, b, a + b, np.exp(4 * b)])
    labels = (a + noise * (not separable) > 1).astype(int)
    rows = [
        (*row, 5.0, int(label))
        for row, label in zip(features.tolist(), labels, strict=True)
    ]
    train_df = create_small_df(
        spark,
        rows,
        "a double, b double, total double, skewed double, constant double, pago int",
    )
    model = LinearModel.fit(
        train_df, train_df.columns[:-1], LogisticSettings(solvers=(solver,))
    )
    assert model.converged
    assert [term.coefficient for term in model.terms] == pytest.approx(
        [*fit_reference_logistic_regression(features, labels), 0], abs=1e-3
    )


@pytest.mark.parametrize(
    "settings", [LogisticSettings(newton_steps=2), LogisticSettings(max_iterations=2)]
)
def test_solver_non_convergence_is_logged(spark, caplog, settings):
    model = LinearModel.fit(create_noisy_df(spark, 0), ["signal", "noise"], settings)
    assert "'newton' did not converge" in caplog.text
    assert (
        model.converged
        == ("'lbfgs' did not converge" not in caplog.text)
        == (settings.max_iterations > 2)
    )


def test_newton_matches_reference_on_large_input_without_materializing(spark):
    def list_shared_dir() -> set[str]:
        return set(files.list_names_descending(spark, f"{get_shared_dir(spark)}/*"))

    train_df = spark.range(0, 450_000, numPartitions=2).selectExpr(
        "sin(id) AS fine",
        "id % 3 AS few",
        "id % 999 AS more",
        "int(fine + few + 2 * sin(id * id) > 3) AS pago",
    )
    entries_before = list_shared_dir()
    train_pdf = train_df.toArrow().to_pandas()
    model = LinearModel.fit(
        train_df, train_df.columns[:-1], LogisticSettings(solvers=("newton",))
    )
    expected = fit_reference_logistic_regression(
        train_pdf.drop(columns="pago").to_numpy(float), train_pdf.pago.to_numpy()
    )
    assert model.converged and list_shared_dir() <= entries_before
    assert [term.coefficient for term in model.terms] == pytest.approx(
        expected, abs=1e-8
    )


def test_scaler_and_newton_steps_share_single_scan(spark):
    rows_read = spark.sparkContext.accumulator(0)
    df = spark.range(0, 301, numPartitions=4).selectExpr(
        "id * id + 1e9D AS x", "0.1D AS y", "int(id % 2) AS pago"
    )
    instrumented_df = df.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        df.schema,
    )
    _, x_term, y_term = LinearModel.fit(
        instrumented_df, ["x", "y"], counts=ClassCounts.of(df)
    ).terms
    values = np.arange(301) ** 2 + 1e9
    assert rows_read.value == 301
    assert (x_term.center, x_term.spread) == pytest.approx(
        (values.mean(), values.std()), rel=1e-10
    )
    assert (y_term.center, y_term.spread) == (0.1, 1.0)


def test_linear_model_supports_many_terms(spark):
    terms_df = spark.range(120_000).selectExpr(
        "id AS term_id",
        "'m' AS model_name",
        "'banco' AS feature",
        "string(id) AS category",
        "0D AS center",
        "1D AS spread",
        "id / 1e5D AS coefficient",
    )
    df = create_small_df(
        spark, enumerate(["119999", "none", None]), "row_id int, banco string"
    )
    scored_df = LinearModel.from_table(terms_df, "m").score(df)
    assert scored_df.columns == ["row_id", "banco", "probabilidad_pago"]
    assert column(scored_df, "probabilidad_pago") == pytest.approx(
        [1 / (1 + math.exp(-1.19999)), 0.5, 0.5]
    )


def test_calibration_matches_isotonic_regression(spark, tmp_path):
    scores_pdf = pd.DataFrame(samples.make_score_rows()).dropna(subset="mes")
    scores_pdf = scores_pdf[np.isfinite(scores_pdf.score_main)]
    october_pdf = scores_pdf[
        scores_pdf.mes.between(date(2025, 10, 1), date(2025, 10, 31))
        & scores_pdf.pago.isin([0, 1])
    ]
    counts_by_score = october_pdf.groupby("score_main").pago.agg(["sum", "count"])
    cum_payers, cum_rows = (
        np.append(0, counts_by_score[name].cumsum()) for name in ("sum", "count")
    )
    # Max-min formula: the isotonic fit at i is the max over start <= i of the min over end >= i of the interval mean.
    fitted = [
        max(
            (
                (cum_payers[i + 1 :] - cum_payers[start])
                / (cum_rows[i + 1 :] - cum_rows[start])
            ).min()
            for start in range(i + 1)
        )
        for i in range(len(counts_by_score))
    ]
    expected = np.interp(
        scores_pdf[scores_pdf.mes > date(2025, 10, 31)].score_main,
        counts_by_score.index,
        fitted,
    )
    calibrated_df = score_calibration(spark, samples.write_tables(tmp_path))
    assert calibrated_df.columns == [
        "row_id",
        "identificacion",
        "mes",
        "pago",
        "score_main",
        "probabilidad_pago",
    ]
    assert column(calibrated_df, "probabilidad_pago") == pytest.approx(
        expected, abs=1e-12
    )


def test_calibration_without_labels_returns_null_probability(spark, out):
    df = create_small_df(spark, [(1, 0.5, None)], "row_id int, score double, pago int")
    Calibration.fit(df, "score").publish(out)
    assert column(Calibration.load(out).apply(df, "score"), "probabilidad_pago") == [
        None
    ]


def test_extreme_log_odds_produce_valid_probabilities(spark):
    df = create_small_df(
        spark, enumerate([-1e308, 0.0, None, 1e308]), "row_id int, x double"
    )
    assert column(
        LinearModel([Term("x", None, 0, 0, 10)]).score(df), "probabilidad_pago"
    ) == [0, 0.5, 0.5, 1]


def test_early_stopping_counter_resets_only_on_strictly_better_auc():
    curve = [(9, auc) for auc in (0.6, 0.6, 0.7, 0.65, 0.7, 0.9)]
    assert [
        step.rounds_since_best for step in apply_early_stopping(curve, patience=2)
    ] == [0, 1, 0, 1, 2]


def create_noisy_df(spark, start: int):
    return spark.range(start, start + 600).selectExpr(
        "id AS row_id",
        "sin(id) AS signal",
        "cos(id * id) AS noise",
        "1D AS constant",
        "int(sin(id) + 1.5 * sin(id * id * 3) > 1) AS pago",
    )


def test_boosted_model_is_truncated_to_best_round_and_reloads(spark, tmp_path):
    columns = ["signal", "noise", "constant"]
    validation_df = create_noisy_df(spark, 1000)
    model = BoostedModel.fit(
        create_noisy_df(spark, 0),
        validation_df,
        columns,
        BoostingSettings(max_trees=40, max_depth=2, patience=3),
    )
    assert model.trace[-1].rounds_since_best == 3
    assert model.ensemble.getNumTrees == model.best.round_no == len(model.trace) - 3

    scored_pdf = model.score(validation_df).toPandas()
    assert pairwise_auc(scored_pdf.pago, scored_pdf.probabilidad_pago) == pytest.approx(
        model.best.validation_auc, abs=1e-12
    )
    assert model.best.validation_auc > 0.75

    importances = model.importance(spark, columns, top=1).collect()
    assert (importances[0].feature, importances[0].in_top, importances[1].in_top) == (
        "signal",
        True,
        False,
    )
    assert sum(row.importance for row in importances) == pytest.approx(1)
    assert {row.feature: row.importance for row in importances}["constant"] == 0

    model.save(spark, str(tmp_path))
    assert (
        BoostedModel.load(spark, str(tmp_path))
        .score(validation_df)
        .toPandas()
        .equals(scored_pdf)
    )


@pytest.mark.parametrize(("max_trees", "patience"), [(5, 4), (60, 2)])
def test_no_tree_is_fitted_twice_or_after_stopping(
    spark, monkeypatch, max_trees, patience
):
    seeds, original_fit_tree = [], boosting.fit_tree
    monkeypatch.setattr(
        boosting,
        "fit_tree",
        lambda *args: seeds.append(args[-1]) or original_fit_tree(*args),
    )
    settings = BoostingSettings(max_trees=max_trees, max_depth=2, patience=patience)
    trace = BoostedModel.fit(
        create_noisy_df(spark, 0), create_noisy_df(spark, 1000), ["signal"], settings
    ).trace
    assert len(seeds) == len(set(seeds)) == len(trace)
    assert len(trace) == max_trees or trace[-1].rounds_since_best == patience


def test_boosting_requires_both_classes_in_validation(spark):
    with pytest.raises(
        ValueError, match="validation set needs both classes, but has 0 payers"
    ):
        BoostedModel.fit(
            create_noisy_df(spark, 0),
            create_noisy_df(spark, 0).where("pago = 0"),
            ["signal"],
        )
