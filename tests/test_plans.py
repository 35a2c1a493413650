"""Tests for the physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest

from payrank.functions.sql import to_double_array
from payrank.operators.features import build_features
from payrank.operators.lookup import bloom_prefilter
from payrank.queries.catalog import get_all_queries
from payrank.session import apply_session_tuning
from payrank.sources.tables import load
from tests.support import get_query_plan


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


def test_build_features_uses_one_shuffle_one_sort_and_no_python_udfs(spark, data_dir):
    plan = get_query_plan(build_features(load(spark, data_dir, "debt_panel")))
    assert re.findall(r"^\(\d+\) (Exchange|Sort|Scan)", plan, re.MULTILINE) == [
        "Scan",
        "Exchange",
        "Sort",
    ]
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize(
    "name",
    ["band_features", "coerce_numeric", "target_encode_apply", "approx_top_segment"],
)
def test_row_wise_queries_do_not_shuffle(spark, data_dir, name):
    assert ") Exchange" not in get_query_plan(get_all_queries()[name](spark, data_dir))


def test_scan_pushes_down_month_filter_and_prunes_columns(spark, data_dir):
    plan = get_query_plan(get_all_queries()["threshold_sweep"](spark, data_dir))
    assert "GreaterThanOrEqual(mes,2025-10-01), LessThan(mes,2025-11-01)" in plan
    assert "ReadSchema: struct<mes:date,pago:int,score_main:double>" in plan


@pytest.mark.parametrize(
    "name", ["profile_nulls", "profile_numeric", "top_values", "correlation_matrix"]
)
def test_profiling_queries_use_single_scan(spark, data_dir, name):
    assert (
        get_query_plan(get_all_queries()[name](spark, data_dir)).count(") Scan parquet")
        == 1
    )


@pytest.mark.parametrize(
    "name",
    ["payment_history", "panel_order", "pr_auc", "auc_by_segment", "rate_by_category"],
)
def test_windows_over_large_groups_are_partitioned_by_block(
    spark, at_scale, data_dir, name
):
    plan = get_query_plan(get_all_queries()[name](spark, data_dir))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("_block" in window for window in windows)
    assert not re.search("CartesianProduct|NestedLoopJoin", plan)


@pytest.mark.parametrize(("broadcast_bytes", "most_rows"), [(0, 9000), (8192, 1100)])
def test_bloom_prefilter_has_no_false_negatives_regardless_of_size(
    spark, options, broadcast_bytes, most_rows
):
    with options(broadcastBytes=broadcast_bytes):
        candidate_ids = {
            row.id
            for row in bloom_prefilter(
                spark.range(9000), spark.range(0, 9000, 9), "id"
            ).collect()
        }
    assert candidate_ids >= set(range(0, 9000, 9)) and len(candidate_ids) <= most_rows


def test_wide_feature_scan_exceeds_tuned_codegen_method_limit(spark, out, capsys):
    stored_df = out.write(
        spark.range(3).selectExpr(*(f"double(id + {i}) AS x{i}" for i in range(70)))
    )
    stored_df.select(to_double_array(stored_df.columns)).explain("codegen")
    max_method_size = max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
    )
    assert max_method_size > int(
        apply_session_tuning(spark.newSession()).conf.get(
            "spark.sql.codegen.hugeMethodLimit"
        )
    )
