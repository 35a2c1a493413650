"""Tests for every CLI command on small tables, except `train`, which the end-to-end tests cover."""

import pytest

from payrank import cli
from payrank.schema import PANEL_COLUMNS
from tests import samples

PANEL_ARG = "--panel {data}/debt_panel.parquet"
SCORES_ARGS = "--scores {data}/score_log.parquet"
MODEL_ARGS = "--model {data}/model_terms.parquet --model-name"

# Each case is (command, output table, SQL predicate that every row of that table must satisfy).
COMMAND_CASES = [
    (f"explore {PANEL_ARG}", "overview", "null_count >= 0"),
    (
        "land-workbooks --workbooks {data}/panel_workbooks.parquet",
        "landed",
        "identificacion = 7",
    ),
    ("land-text --export {data}/panel_text.parquet", "quarantine", "bad_columns != ''"),
    (
        f"clean {PANEL_ARG} --as-of 1400-01-01",
        "cleaned",
        "coalesce(antiguedad_deuda_dias, 0) = 0",
    ),
    (f"features {PANEL_ARG}", "feature_table", "mes IS NOT NULL"),
    (
        f"split {PANEL_ARG} --train-end 202512 --validation-end 202601",
        "splits",
        "split = 'train'",
    ),
    (
        f"merge {PANEL_ARG} --feed {{data}}/panel_feed.parquet",
        "history",
        "meses_en_cartera <= 8",
    ),
    (
        f"score {PANEL_ARG} {MODEL_ARGS} basic",
        "scores",
        "probabilidad_pago BETWEEN 0 AND 1",
    ),
    (
        f"score-month {PANEL_ARG} {MODEL_ARGS} full --month 202501 --top-percent 100",
        "202501/ranked",
        "prediccion = 1",
    ),
    (
        f"next-month {PANEL_ARG} --train-end 202510 --validation-end 202511",
        "scores",
        "target_month = '2026-01-01'",
    ),
    (
        f"backtest {PANEL_ARG} --train-end 202511",
        "backtest",
        "mes = '2025-12-01' AND auc > 0.5",
    ),
    (
        f"evaluate {SCORES_ARGS} --score score_base --threshold 0.3",
        "metrics",
        "threshold = 0.3",
    ),
    (f"rank-months {SCORES_ARGS} --top-percent 100", "rankings", "prediccion = 1"),
    (
        f"allocate {SCORES_ARGS} {PANEL_ARG} --attempts 0",
        "campaign_effort",
        "attempts = 0",
    ),
    (
        f"allocate {SCORES_ARGS} {PANEL_ARG} --attempts 300",
        "campaign_effort",
        "contacted <= least(attempts, customers)",
    ),
    (f"calibrate {SCORES_ARGS}", "calibrated", "probabilidad_pago BETWEEN 0 AND 1"),
    (
        f"explain-month {PANEL_ARG} {MODEL_ARGS} basic --month 202501",
        "202501/reasons",
        "reason_rank BETWEEN 1 AND 3",
    ),
    (
        f"drift {PANEL_ARG} --one-hot --target-encode genero --date-formats YYYY/MM/DD",
        "drift",
        "feature != 'genero_M'",
    ),
    (
        "stream quality --source {data}/panel_feed.parquet",
        "daily_quality",
        "messages <= deliveries",
    ),
    (
        f"stream-scores --source {{data}}/panel_feed.parquet {MODEL_ARGS} basic",
        "scores",
        "probabilidad_pago > 0",
    ),
    ("query split_summary --data {data}", "split_summary", "n_rows > 0"),
    (
        "train-from-workbooks --workbooks {data}/inbox --max-trees 2 --ratio 0.5",
        "report",
        "boosted_auc > 0.5",
    ),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("tables")
    (tables_dir / "inbox").mkdir()
    (tables_dir / "inbox" / "branch.xlsx").write_bytes(
        samples.make_workbook([PANEL_COLUMNS, *samples.make_sheet_rows(600)])
    )
    return samples.write_tables(tables_dir)


def run_cli(command: str, data_dir: str, out) -> None:
    cli.main(
        [*(arg.format(data=data_dir) for arg in command.split()), "--out", out.folder]
    )


@pytest.mark.parametrize(
    ("command", "table", "rule"),
    COMMAND_CASES,
    ids=[case[0].split()[0] for case in COMMAND_CASES],
)
def test_command_publishes_output_table(data_dir, out, command, table, rule):
    run_cli(command, data_dir, out)
    assert (out / table).read().selectExpr(f"every(({rule}) IS TRUE)").first()[0]


def test_export_includes_only_months_after_validation_end(spark, data_dir, out):
    run_cli(f"export {SCORES_ARGS} --validation-end 202512", data_dir, out)
    exported_df = spark.read.csv((out / "worklist").current().path, header=True)
    assert {row.mes for row in exported_df.collect()} == {"2026-01-15"}


def test_rejects_unknown_model_name(data_dir, out):
    with pytest.raises(ValueError, match="no terms for a model named 'ful'"):
        run_cli(f"score {PANEL_ARG} {MODEL_ARGS} ful", data_dir, out)
