"""Tests that approximate queries stay within their documented error bounds."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from payrank.queries import campaigns, evaluation, exploration
from payrank.schema import TEXT_COLUMNS
from tests import samples
from tests.support import run_reference_sql


@pytest.fixture(scope="module", params=["shared", "awkward"])
def data_dir(request, data_root, tmp_path_factory) -> str:
    if request.param == "shared":
        return str(data_root / "sf0.1")
    return samples.write_tables(tmp_path_factory.mktemp("awkward"))


def is_within_rank_tolerance(estimate: float, values, quantile: float) -> bool:
    sorted_values, n = np.sort(values), len(values)
    min_rank = max(1, math.floor((quantile - 0.001) * n))
    max_rank = min(n, math.ceil((quantile + 0.001) * n) + 1)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_numeric_profile(spark, data_dir):
    panel_pdf = pd.read_parquet(f"{data_dir}/debt_panel.parquet")
    rows = exploration.approx_profile_numeric(spark, data_dir).collect()
    assert len(rows) == 10
    for row in rows:
        values = panel_pdf[row.column_name][np.isfinite(panel_pdf[row.column_name])]
        exact_stats = (
            len(values),
            values.mean(),
            values.std(),
            values.min(),
            values.max(),
        )
        assert (
            row.n_values,
            row.mean,
            row.stddev,
            row.min_value,
            row.max_value,
        ) == pytest.approx(exact_stats)
        assert all(
            is_within_rank_tolerance(row[name], values, q)
            for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))
        )


def test_distinct_counts(spark, data_dir):
    exact_counts = {
        name: counts
        for name, *counts, _ in run_reference_sql(
            "profile_duplicates", data_dir
        ).fetchall()
    }
    rows = exploration.approx_profile_duplicates(spark, data_dir).collect()
    assert {row.column_name for row in rows} == set(exact_counts)
    for row in rows:
        n_distinct, n_duplicates = exact_counts[row.column_name]
        assert abs(row.n_distinct - n_distinct) <= 0.02 * n_distinct
        assert (
            row.n_distinct + row.duplicates == row.n_rows == n_distinct + n_duplicates
        )


def test_frequent_values(spark, data_dir):
    panel_table = pq.read_table(f"{data_dir}/debt_panel.parquet")
    rows = exploration.approx_frequent_values(spark, data_dir).collect()
    for name in ("identificacion", *TEXT_COLUMNS):
        counts = Counter(map(str, panel_table[name].drop_null().to_pylist()))
        total = counts.total()
        rows_by_value = {row.category: row for row in rows if row.column_name == name}
        assert {value for value, n in counts.items() if n >= 0.01 * total} <= set(
            rows_by_value
        )
        for value, row in rows_by_value.items():
            assert counts[value] >= 0.005 * total and row.n_values == total
            assert abs(row.n_rows - counts[value]) <= 0.0025 * total


def test_monthly_top_segment(spark, data_dir):
    scores_pdf = pd.read_parquet(f"{data_dir}/score_log.parquet").dropna(subset="mes")
    scores_pdf = scores_pdf[np.isfinite(scores_pdf.score_main)]
    top_segment_pdf = campaigns.approx_top_segment(spark, data_dir).toPandas()
    for month, month_pdf in scores_pdf.groupby(
        scores_pdf.mes.map(lambda day: day.replace(day=1))
    ):
        selected_pdf = top_segment_pdf[top_segment_pdf.mes == month]
        (cutoff,) = set(selected_pdf.cutoff)
        assert is_within_rank_tolerance(cutoff, month_pdf.score_main, 0.9)
        assert sorted(selected_pdf.row_id) == sorted(
            month_pdf.row_id[month_pdf.score_main >= cutoff]
        )


def test_monthly_auc(spark, data_dir):
    exact_rows = sorted(run_reference_sql("auc_by_period", data_dir).fetchall())
    expected = [(*counts, pytest.approx(auc, abs=0.005)) for *counts, auc in exact_rows]
    assert (
        sorted(map(tuple, evaluation.approx_auc_by_period(spark, data_dir).collect()))
        == expected
    )
