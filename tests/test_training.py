"""End-to-end training tests: holdout metrics, restarts, saved models and data leakage checks."""

from dataclasses import replace
from datetime import date
from functools import partial
from threading import Barrier

import numpy as np
import pandas as pd
import pytest

from payrank import cli
from payrank.models.boosting import BoostedModel
from payrank.operators.oversampling import ClassCounts
from payrank.plans import forecasting
from payrank.plans.training import TrainingRun, assess_columns, panel_to_worklist
from payrank.queries import training
from payrank.schema import SchemaError
from payrank.session import run_concurrently
from payrank.settings import BoostingSettings, SplitCutoffs, Settings
from payrank.sources import worklist_csv
from payrank.sources.outputs import Output
from payrank.sources.tables import fingerprint, load
from tests import samples
from tests.support import (
    LARGE_SCALE_OPTIONS,
    assert_same_rows,
    create_input_df,
    pairwise_auc,
    run_reference_sql,
    collect_tuples,
    write_file,
)

FEW_TREES_SETTINGS = Settings(boosting=BoostingSettings(max_trees=4))


def compute_auc(
    scores_pdf: pd.DataFrame, label: str = "pago", score: str = "probabilidad_pago"
) -> float:
    return pairwise_auc(scores_pdf[label], scores_pdf[score])


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def finished(spark, data_dir, tmp_path_factory) -> Output:
    """Run training through the CLI with default settings and return its output."""
    output_dir = str(tmp_path_factory.mktemp("run"))
    cli.main(
        ["train", "--panel", f"{data_dir}/debt_panel.parquet", "--out", output_dir]
    )
    return Output(spark, output_dir)


def test_worklist_ranks_every_test_row(finished, data_dir):
    ranked_pdf = (finished / "ranked").read().toPandas().sort_values("list_position")
    test_pdf = (
        run_reference_sql("temporal_split", data_dir).filter("split = 'test'").df()
    )
    assert sorted(ranked_pdf.row_id) == sorted(test_pdf.row_id)
    assert list(ranked_pdf.list_position) == list(range(1, len(ranked_pdf) + 1))
    expected_pdf = ranked_pdf.assign(doubt=-ranked_pdf.probabilidad_pago).sort_values(
        ["doubt", "identificacion", "mes", "row_id"]
    )
    assert list(expected_pdf.row_id) == list(ranked_pdf.row_id)
    assert list(ranked_pdf.prediccion) == list(
        ranked_pdf.probabilidad_pago >= np.percentile(ranked_pdf.probabilidad_pago, 90)
    )
    assert (
        ranked_pdf.probabilidad_pago.between(0, 1).all()
        and compute_auc(ranked_pdf) > 0.7
    )

    exported_df = worklist_csv.read_export(finished / "worklist")
    assert_same_rows(
        collect_tuples(exported_df),
        collect_tuples((finished / "ranked").read().select(exported_df.columns)),
    )


def test_report_matches_metrics_recomputed_from_scores(finished, data_dir):
    report = (finished / "report").read().first()
    scores_pdf = (finished / "scores").read().dropna(subset="pago").toPandas()
    validation_pdf = scores_pdf[scores_pdf.split == "validation"]
    test_pdf = scores_pdf[scores_pdf.split == "test"]
    class_counts = {
        (stage, label): n
        for stage, label, n, *_ in run_reference_sql(
            "class_balance", data_dir
        ).fetchall()
    }
    top_decile_pdf = test_pdf[
        test_pdf.probabilidad_pago >= np.percentile(test_pdf.probabilidad_pago, 90)
    ]

    def compute_f1(threshold: float) -> float:
        predicted_positive = validation_pdf.probabilidad_pago >= threshold
        return (
            2
            * validation_pdf.pago[predicted_positive].sum()
            / (predicted_positive.sum() + validation_pdf.pago.sum())
        )

    best_threshold = max((pct / 100 for pct in range(10, 90, 5)), key=compute_f1)
    true_positives = top_decile_pdf.pago.sum()
    actual_positives = test_pdf.pago.sum()
    assert report.asDict() == pytest.approx(
        {
            "train_rows": class_counts["before", 0] + class_counts["before", 1],
            "validation_rows": len(validation_pdf),
            "test_rows": len(test_pdf),
            "train_payers": class_counts["before", 1],
            "test_payers": actual_positives,
            "balanced_payers": class_counts["after", 1],
            "logistic_auc": compute_auc(validation_pdf, score="probabilidad_base"),
            "boosted_auc": compute_auc(validation_pdf),
            "tuned_threshold": best_threshold,
            "tuned_f1": compute_f1(best_threshold),
            "test_auc": compute_auc(test_pdf),
            "top_rows": len(top_decile_pdf),
            "top_payers": true_positives,
            "test_precision": true_positives / len(top_decile_pdf),
            "test_recall": true_positives / actual_positives,
            "test_f1": 2 * true_positives / (len(top_decile_pdf) + actual_positives),
            "test_accuracy": 1
            - (len(top_decile_pdf) + actual_positives - 2 * true_positives)
            / len(test_pdf),
        }
    )
    assert min(report.logistic_auc, report.boosted_auc) > 0.7


def test_boosting_trace_and_feature_importance_match_saved_model(finished, data_dir):
    trace = sorted((finished / "boosting_trace").read().collect())
    (best_round,) = (row for row in trace if row.is_best)
    assert trace[-1].rounds_since_best == 20 and best_round.round_no == len(trace) - 20
    assert best_round.validation_auc == pytest.approx(
        (finished / "report").read().first().boosted_auc
    )

    importance_pdf = (finished / "importance").read().toPandas()
    assert sorted(importance_pdf.feature) == sorted(
        run_reference_sql("scaler_fit", data_dir).df().feature
    )
    assert (
        importance_pdf.importance.sum() == pytest.approx(1)
        and importance_pdf.in_top.sum() == 20
    )


def test_restart_reuses_completed_stages_until_input_changes(
    spark, out, tmp_path, monkeypatch
):
    path = write_file(
        tmp_path / "panel.parquet", "debt_panel", samples.make_panel_rows()
    )

    def count_versions(*stages: str) -> list[int]:
        return [len(list((out / stage).versions())) for stage in stages]

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BoostedModel, "fit", raise_interrupted)
        panel_to_worklist(spark, path, out.folder, FEW_TREES_SETTINGS)
    assert count_versions("features", "synthetic", "boosted", "worklist") == [
        1,
        1,
        0,
        0,
    ]

    for _ in range(2):
        panel_to_worklist(spark, path, out.folder, FEW_TREES_SETTINGS)
        assert count_versions("features", "synthetic", "boosted", "worklist") == [
            1,
            1,
            1,
            1,
        ]

    write_file(
        tmp_path / "panel.parquet", "debt_panel", samples.make_panel_rows(seed=9)
    )
    panel_to_worklist(spark, path, out.folder, FEW_TREES_SETTINGS)
    assert count_versions("features", "synthetic", "boosted", "worklist") == [
        2,
        2,
        2,
        2,
    ]


def test_changed_settings_invalidate_saved_stage(spark, out):
    panel_df = create_input_df(spark, "debt_panel", samples.make_panel_rows(60))
    max_debt_ages = [
        TrainingRun(
            panel_df,
            out,
            replace(FEW_TREES_SETTINGS, as_of=date(2026, 1, day)),
            "same input",
        )
        .features.selectExpr("max(antiguedad_deuda_dias)")
        .first()[0]
        for day in (1, 11)
    ]
    assert max_debt_ages[1] == max_debt_ages[0] + 10


def test_models_are_independent_of_test_split_row_order_and_table_size(
    spark, out, options
):
    rows = samples.make_panel_rows()
    modified_rows = [
        (
            row | {"pago": 1, "saldo_capital": 5.0, "banco": "Otro"}
            if row["mes"] == "2025-11"
            else row
        )
        for row in reversed(rows)
        if row["mes"] != "2025-12"
    ]
    original_scores_df = TrainingRun(
        create_input_df(spark, "debt_panel", rows), out / "first", FEW_TREES_SETTINGS
    ).scores
    with options(**LARGE_SCALE_OPTIONS):
        modified_scores_df = TrainingRun(
            create_input_df(spark, "debt_panel", modified_rows),
            out / "second",
            FEW_TREES_SETTINGS,
        ).scores
    assert_same_rows(
        *(
            collect_tuples(df.where("split = 'validation'"))
            for df in (original_scores_df, modified_scores_df)
        )
    )


@pytest.mark.parametrize("job", [forecasting.predict_next_month, forecasting.backtest])
def test_future_data_does_not_leak_into_earlier_forecasts(spark, out, job):
    rows = samples.make_panel_rows()
    overrides = {"pago": 1, "saldo_capital": 5.0, "banco": "Otro"}
    modified_rows = [
        row | overrides if row["mes"] == "2025-12" else row for row in rows
    ]
    settings = Settings(cutoffs=SplitCutoffs(202510, 202510))

    def collect_before_december(run_name: str, panel_rows: list[dict]) -> list[tuple]:
        result_df = job(
            create_input_df(spark, "debt_panel", panel_rows), out / run_name, settings
        )
        return collect_tuples(
            result_df.where("mes < '2025-12-01'").drop("pago_siguiente")
        )

    original_results, modified_results = run_concurrently(
        spark,
        partial(collect_before_december, "a", rows),
        partial(collect_before_december, "b", modified_rows),
    )
    assert original_results
    assert_same_rows(original_results, modified_results)


def test_top_segment_contains_flagged_rows_with_features(finished, data_dir):
    segment_df = (finished / "top_segment").read()
    ranked_pdf = (finished / "ranked").read().toPandas()
    flagged_pdf = ranked_pdf[ranked_pdf.prediccion == 1]
    features = run_reference_sql("feature_table", data_dir)
    flagged_ids = set(flagged_pdf.row_id)
    assert_same_rows(
        collect_tuples(segment_df.select(features.columns)),
        [row for row in features.fetchall() if row[0] in flagged_ids],
    )
    (metrics,) = (
        segment_df.select(
            "cutoff", "test_rows", "segment_rows", "segment_rate", "base_rate"
        )
        .distinct()
        .collect()
    )
    cutoff = np.percentile(ranked_pdf.probabilidad_pago, 90)
    assert tuple(metrics) == pytest.approx(
        (
            cutoff,
            len(ranked_pdf),
            len(flagged_pdf),
            flagged_pdf.pago.mean(),
            ranked_pdf.pago.mean(),
        )
    )
    assert metrics.segment_rate > 2 * metrics.base_rate


def test_rejects_extra_column_colliding_with_derived_column(spark, out):
    with pytest.raises(SchemaError, match="named like derived ones"):
        TrainingRun(
            create_input_df(spark, "debt_panel", []).selectExpr("*", "1 AS Split"), out
        )


def test_baseline_meets_minimum_auc_on_larger_dataset(spark, data_root):
    scores_df = training.logistic_baseline(spark, str(data_root / "sf0.1"))
    payer_count, auc = scores_df.selectExpr("sum(pago)", "min(validation_auc)").first()
    assert payer_count >= 400 and auc >= 0.75


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (training.boosted_trees, "row_id split pago probabilidad_pago"),
        (
            training.early_stopping,
            "round_no validation_rows validation_auc rounds_since_best is_best",
        ),
        (training.feature_importance, "feature importance importance_rank in_top"),
        (
            training.model_run_report,
            "train_rows validation_rows test_rows train_payers test_payers balanced_payers",
        ),
        (
            training.trained_top_segment,
            "row_id identificacion mes pago banco departamento tipo_documento",
        ),
    ],
)
def test_training_queries_return_expected_columns_and_unique_keys(
    spark, finished, data_dir, monkeypatch, query, columns
):
    input_fingerprint = fingerprint(spark, f"{data_dir}/debt_panel.parquet")
    resumed_run = TrainingRun(
        load(spark, data_dir, "debt_panel"), finished, Settings(), input_fingerprint
    )
    monkeypatch.setattr(training, "fresh_run", lambda *_: resumed_run)
    result_df = query(spark, data_dir)
    keys = [row[0] for row in result_df.collect()]
    assert " ".join(result_df.columns).startswith(columns) and 0 < len(keys) == len(
        set(keys)
    )
    if query is training.boosted_trees:
        assert_same_rows(
            collect_tuples(result_df),
            collect_tuples(resumed_run.scores.select(result_df.columns)),
        )


def test_invalid_panel_schema_fails_before_writing_output(spark, tmp_path):
    create_input_df(spark, "debt_panel", []).drop("pago").write.parquet(
        str(tmp_path / "panel")
    )
    with pytest.raises(SchemaError, match="pago is missing"):
        panel_to_worklist(spark, str(tmp_path / "panel"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_standalone_baseline_matches_full_run(spark, finished, data_dir):
    scores_pdf = training.logistic_baseline(spark, data_dir).toPandas()
    assert (
        len(scores_pdf)
        == (finished / "scores").read().where("split = 'validation'").count()
    )
    assert list(scores_pdf.validation_auc.unique()) == [
        pytest.approx(compute_auc(scores_pdf))
    ]
    assert compute_auc(scores_pdf) == pytest.approx(
        (finished / "report").read().first().logistic_auc
    )


def test_builds_worklist_from_workbooks(spark, data_dir):
    worklist_pdf = training.workbooks_to_worklist(spark, data_dir).toPandas()
    assert not worklist_pdf.duplicated(
        ["file_id", "sheet_row"]
    ).any() and worklist_pdf.mes.min() == date(2025, 11, 1)
    assert list(worklist_pdf.prediccion) == list(
        worklist_pdf.probabilidad_pago
        >= np.percentile(worklist_pdf.probabilidad_pago, 90)
    )
    assert compute_auc(worklist_pdf) > 0.65


def test_backtest_trains_on_all_earlier_months(spark, data_dir):
    monthly_counts = (
        run_reference_sql("rate_by_period", data_dir)
        .select("mes, labelled, payers")
        .fetchall()
    )
    folds = sorted(training.rolling_backtest(spark, data_dir).collect())
    assert [fold.mes.month for fold in folds] == [10, 11, 12]
    for fold in folds:
        expected_train_counts = np.sum(
            [counts for month, *counts in monthly_counts if month < fold.mes], axis=0
        )
        assert [fold.train_rows, fold.train_payers] == list(expected_train_counts)
        assert (
            fold.mes,
            fold.test_rows,
            fold.test_payers,
        ) in monthly_counts and fold.auc > 0.7


def test_backtest_computes_class_counts_once_for_all_months(spark, out, monkeypatch):
    monkeypatch.delattr(ClassCounts, "of")
    folds = forecasting.backtest(
        create_input_df(spark, "debt_panel", samples.make_panel_rows()), out
    ).collect()
    assert any(fold.auc is not None for fold in folds)


def patch_publish_with_barrier(monkeypatch, *stages: str) -> None:
    """Patch ``Output.publishing`` to block the given stages until all of them have reached it."""
    barrier = Barrier(len(stages), timeout=300)
    original_publishing = Output.publishing

    def publish_after_barrier(output: Output, **metadata):
        if output.folder.rpartition("/")[2] in stages:
            barrier.wait()
        return original_publishing(output, **metadata)

    monkeypatch.setattr(Output, "publishing", publish_after_barrier)


def test_top_segment_fits_encoders_and_writes_features_concurrently(
    spark, out, monkeypatch
):
    patch_publish_with_barrier(monkeypatch, "features", "encoders")
    assert not TrainingRun(
        create_input_df(spark, "debt_panel", samples.make_panel_rows()),
        out,
        FEW_TREES_SETTINGS,
    ).top_segment.isEmpty()


def test_report_and_ranking_stages_run_concurrently_and_only_once(
    spark, out, monkeypatch
):
    stages = ("report", "importance", "top_segment", "ranked")
    patch_publish_with_barrier(monkeypatch, *stages)
    TrainingRun(
        create_input_df(spark, "debt_panel", samples.make_panel_rows()),
        out,
        FEW_TREES_SETTINGS,
    ).finish()
    assert {
        len(list((out / stage).versions()))
        for stage in (*stages, "boosted", "scores", "worklist")
    } == {1}
