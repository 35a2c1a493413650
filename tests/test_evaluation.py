import random
from datetime import date

import pytest

from payrank.operators import curves, ranking, thresholds
from payrank.operators.allocation import apportion_attempts
from payrank.plans.evaluation import evaluate
from payrank.session import create_small_df
from tests.support import column, pairwise_auc, collect_tuples

SCORE_LABEL_ROWS = [
    (0.92, 1),
    (0.92, 0),
    (0.72, 1),
    (0.62, 0),
    (0.42, 0),
    (0.42, 1),
    (0.32, 0),
    (0.22, 0),
    (0.12, 0),
    (0.02, 0),
]
MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)


def create_scores_df(spark, rows, month=MAY):
    return create_small_df(
        spark, [(*row, month) for row in rows], "score double, pago int, mes date"
    )


def test_metrics_match_hand_computed_values(spark):
    scores_df = create_scores_df(spark, SCORE_LABEL_ROWS)
    assert curves.roc_auc(scores_df, "score").first().auc == pytest.approx(17 / 21)
    assert ranking.compute_top_cutoff(scores_df, "score", 25) == pytest.approx(0.695)
    assert ranking.top_rows(scores_df, "score").count() == 2
    (metrics,) = collect_tuples(
        thresholds.evaluate_at_threshold(scores_df, "score", 0.92)
    )
    assert metrics == pytest.approx((0.92, 1, 1, 2, 6, 0.5, 1 / 3, 0.4, 0.7))
    assert thresholds.tune_threshold(scores_df, "score") == pytest.approx((0.35, 2 / 3))


def test_metrics_with_imbalanced_classes(spark):
    rows = [(0.9, 1)] * 40 + [(0.9, 0)] * 760 + [(0.1, 1)] * 58 + [(0.1, 0)] * 7140
    metrics = thresholds.evaluate_at_threshold(
        create_scores_df(spark, rows), "score", 0.5
    ).first()
    expected = {"precision": 0.05, "recall": 0.4082, "f1": 0.0891, "accuracy": 0.8977}
    assert {name: round(metrics[name], 4) for name in expected} == expected


def test_tune_threshold_rejects_unsupported_metric(spark):
    with pytest.raises(ValueError, match="cannot tune"):
        thresholds.tune_threshold(
            create_scores_df(spark, SCORE_LABEL_ROWS), "score", "auc"
        )


def test_auc_by_group_omits_single_class_month(spark):
    scores_df = create_scores_df(spark, SCORE_LABEL_ROWS).unionByName(
        create_scores_df(spark, [(0.3, 0), (0.4, 0)], JUNE)
    )
    assert [
        row.mes for row in curves.auc_by_group(scores_df, "score", ["mes"]).collect()
    ] == [MAY]


@pytest.mark.parametrize(
    "rescale", [lambda s: s, lambda s: 0.5 + s * 1e-9, lambda s: (s - 0.5) * 1e300]
)
def test_auc_depends_only_on_score_order(spark, at_scale, rescale):
    rng = random.Random(6)
    labels = [int(rng.random() < 0.2) for _ in range(1500)]
    scores = [
        0.25 if rng.random() < 1 / 3 else round(rng.random() ** (2 - label), 3)
        for label in labels
    ]
    scores_df = create_scores_df(spark, zip(map(rescale, scores), labels, strict=True))
    expected = pairwise_auc(labels, scores)
    assert curves.roc_auc(scores_df, "score").first().auc == pytest.approx(
        expected, abs=1e-12
    )
    assert curves.approx_auc_by_group(
        scores_df, "score", "mes"
    ).first().auc == pytest.approx(expected, abs=0.005)


def test_evaluate_uses_given_threshold_and_writes_zero_count_cells(spark, out):
    metrics = evaluate(
        create_scores_df(spark, SCORE_LABEL_ROWS), "score", out, threshold=0.4
    ).first()
    assert (metrics.threshold, metrics.recall) == (0.4, 1.0)
    assert sorted(collect_tuples((out / "confusion_matrix").read())) == [
        (0, 0, 4),
        (0, 1, 3),
        (1, 0, 0),
        (1, 1, 3),
    ]
    assert (out / "class_report").read().count() == 5
    assert collect_tuples((out / "monthly_auc").read()) == [
        (MAY, 10, 3, pytest.approx(17 / 21))
    ]


def test_apportion_attempts_allocates_exact_budget_by_payment_probability(spark):
    probs_by_month = {MAY: [0.5, 0.3, 0.15, 0.05, 0.0], JUNE: [0.0, 0.0]}
    rows = [
        (month, customer_id, p)
        for month, probs in probs_by_month.items()
        for customer_id, p in enumerate(probs)
    ]
    allocation_df = apportion_attempts(
        create_small_df(
            spark, rows, "mes date, identificacion int, probabilidad_pago double"
        ),
        140,
    )
    assert column(
        allocation_df.where(f"mes = '{MAY}'"), "attempts", "identificacion"
    ) == [4, 2, 1, 0, 0]
    assert column(
        allocation_df.where(f"mes = '{JUNE}'"), "attempts", "identificacion"
    ) == [0, 0]
