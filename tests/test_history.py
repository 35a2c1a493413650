import pytest

from payrank.operators.features import build_features
from payrank.operators.history import HISTORY_COLUMNS
from tests import samples
from tests.support import (
    assert_same_rows,
    column,
    create_input_df,
    create_panel_df,
    get_query_plan,
    collect_tuples,
)

INPUT_COLUMNS = ("identificacion", "mes", "saldo_capital", "dias_mora", "pago")
PANEL_ROWS = [
    (1, "2025-01", 900.0, 10, 0),
    (1, "2025-02", 900.0, 40, 0),
    (1, "2025-03", 600.0, 70, 1),
    (1, "2025-05", 300.0, 20, 0),
    (1, "2025-06", None, 50, 0),
    (1, "2025-07", 100.0, 0, 1),
    (2, "2025-03", 50.0, 0, 1),
]
EXPECTED_FEATURES = {
    "saldo_capital_lag1": [0, 900, 900, 600, 300, 0, 0],
    "dias_mora_lag3": [0, 0, 0, 10, 40, 70, 0],
    "saldo_avg_3m": [0, 900, 900, 800, 600, 450, 0],
    "total_pagos_historicos": [0, 0, 0, 1, 1, 1, 0],
    "cambio_saldo": [None, 0, -300, -300, None, None, None],
    "mejora_mora": [0, 0, 0, 1, 0, 1, 0],
    "es_cliente_nuevo": [1, 0, 0, 0, 0, 0, 1],
    "meses_en_cartera": [1, 2, 3, 4, 5, 6, 1],
    "ratio_pagos_exitosos": [0, 0, 0, 1 / 3.001, 1 / 4.001, 1 / 5.001, 0],
    "meses_sin_pagar_consecutivos": [1, 2, 3, 0, 1, 2, 1],
}


def build_features_from_rows(spark, rows):
    return build_features(create_input_df(spark, "debt_panel", rows))


def test_history_features_match_hand_computed_values(spark):
    features_df = build_features(
        create_panel_df(
            spark, [dict(zip(INPUT_COLUMNS, row, strict=True)) for row in PANEL_ROWS]
        )
    )
    rows = sorted(features_df.collect())
    for name, expected in EXPECTED_FEATURES.items():
        assert [row[name] for row in rows] == pytest.approx(expected), name


def test_rows_with_null_customer_id_are_kept_with_null_history(spark):
    features_df = build_features(
        create_panel_df(spark, [{"mes": "2025-01", "pago": 1}, {"mes": "2025-02"}])
    )
    assert collect_tuples(features_df.select(*HISTORY_COLUMNS)) == [(None,) * 20] * 2


def test_change_feature_is_null_on_overflow(spark):
    rows = [
        {"identificacion": 1, "mes": "2025-01", "dias_mora": days}
        for days in (2**63 - 1, -5)
    ]
    assert column(build_features(create_panel_df(spark, rows)), "cambio_mora") == [
        None,
        None,
    ]


@pytest.mark.parametrize("n_rows", [20, 60, 600])
def test_splitting_skewed_customer_preserves_features_with_single_row_blocks(
    spark, options, n_rows
):
    rows = samples.make_panel_rows(n_rows)
    expected = collect_tuples(build_features_from_rows(spark, rows))
    with options(minBlockRows=1):
        blockwise_df = build_features_from_rows(spark, rows[::-1])
        assert "BroadcastHashJoin" in get_query_plan(blockwise_df)
        assert_same_rows(collect_tuples(blockwise_df), expected)


def test_features_do_not_leak_current_label_or_future_months(spark):
    rows = samples.make_panel_rows(300)
    august_rows = [
        row
        for row in rows
        if row["identificacion"] == samples.HOT_CUSTOMER and row["mes"] == "2025-08"
    ]
    last_row = max(august_rows, key=lambda row: row["row_id"])
    future_months = ("2025-9", "2025-09", "2025-10", "2025-11", "2025-12")
    modified_rows = [
        (
            row | {"pago": 7}
            if row is last_row
            else (
                row | {"pago": 1, "saldo_capital": 1.0}
                if row["mes"] in future_months
                else row
            )
        )
        for row in rows
    ]
    before_df, after_df = (
        build_features_from_rows(spark, r).where("mes <= '2025-08-01'").drop("pago")
        for r in (rows, modified_rows)
    )
    assert_same_rows(collect_tuples(after_df), collect_tuples(before_df))
