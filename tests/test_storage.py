"""Tests for batch job outputs, including behaviour after failed writes and reruns."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from payrank.plans import exploration, ingestion, preparation
from payrank.queries.exploration import profile_shape
from payrank.schema import PANEL_COLUMNS, PANEL_TYPES
from payrank.settings import SplitCutoffs
from tests import samples
from tests.support import assert_same_rows, create_input_df, collect_tuples


@pytest.fixture
def panel(spark):
    return create_input_df(spark, "debt_panel", samples.make_panel_rows())


@pytest.fixture
def many_files(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def list_part_files(output, suffix: str) -> list[Path]:
    return sorted(Path(output.current().path).rglob(f"part-*{suffix}"))


def test_failed_write_keeps_previous_version_current(spark, out):
    out.write(spark.range(3))
    with pytest.raises(PySparkException):
        out.write(
            spark.range(100).selectExpr("if(id = 99, raise_error('stopped'), id) AS id")
        )
    assert out.read().count() == 3
    out.write(spark.range(5))
    assert out.read().count() == 5


def test_empty_partitioned_table_preserves_schema(spark, out):
    stored_df = out.write(
        spark.range(0).selectExpr("string(id) AS split", "id"), partition_by=["split"]
    )
    assert (
        stored_df.dtypes == [("split", "string"), ("id", "bigint")]
        and stored_df.isEmpty()
    )


def test_cleaned_table_is_sorted_by_customer_and_month_across_files(
    panel, out, many_files
):
    preparation.store_cleaned(panel, out)
    part_files = list_part_files(out / "cleaned", ".parquet")
    rows = [
        row
        for path in part_files
        for row in pq.read_table(path).to_pylist()
        if row["identificacion"] is not None
    ]
    sort_keys = [
        (row["identificacion"], row["mes"] is None, str(row["mes"]), row["row_id"])
        for row in rows
    ]
    assert len(part_files) > 1 and sort_keys == sorted(sort_keys)


def test_month_and_split_partitions_can_be_read_independently(spark, panel, out):
    features_df = preparation.store_features(panel, out)
    october_df = spark.read.parquet(
        f"{(out / 'feature_table').current().path}/mes=2025-10-01"
    )
    assert october_df.count() == features_df.where("mes = '2025-10-01'").count() > 0

    preparation.store_splits(panel, out, SplitCutoffs(202501, 202508))
    validation_df = spark.read.parquet(
        f"{(out / 'splits').current().path}/split=validation"
    )
    assert set(PANEL_COLUMNS) <= set(validation_df.columns)
    assert {row.mes_int for row in validation_df.collect()} == {202503, 202508}


def test_malformed_lines_are_quarantined_with_raw_values(spark, out):
    # The unparseable values are synthetic test data.
    lines = [
        {"line_id": 1, "mes": "202501", "pago": " "},
        {"line_id": 2, "mes": "ene", "pago": "SI", "dias_mora": " 4"},
    ]
    typed_df = ingestion.ingest_text_export(
        create_input_df(spark, "panel_text", lines), out
    )
    assert sorted(
        collect_tuples(typed_df.select("line_id", "dias_mora", "bad_columns"))
    ) == [(1, None, ""), (2, 4, "mes,pago")]
    assert collect_tuples(
        (out / "quarantine").read().select("line_id", "mes", "pago", "dias_mora")
    ) == [(2, "ene", "SI", " 4")]
    assert sorted(
        collect_tuples((out / "bad_cells").read().where("bad_cells > 0"))
    ) == [("mes", 1), ("pago", 1)]


def test_explore_publishes_all_tables_in_two_scans(spark, panel, out):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    exploration.explore(panel.mapInArrow(count_rows, panel.schema), out)
    assert rows_read.value == 2 * len(samples.make_panel_rows())
    assert_same_rows(
        collect_tuples((out / "rate_by_category").read()),
        collect_tuples(exploration.compute_rates_by_category(panel)),
    )
    assert_same_rows(
        collect_tuples((out / "rate_by_month").read()),
        collect_tuples(exploration.compute_monthly_rates(panel)),
    )
    expected_counts = {
        "shape": 18,
        "numeric_summary": 11,
        "text_summary": 7,
        "correlations": 121,
        "rate_by_month": 8,
    }
    assert {
        name: (out / name).read().count() for name in expected_counts
    } == expected_counts
    assert (
        not (out / "top_values").read().isEmpty()
        and not (out / "rate_by_category").read().isEmpty()
    )


def test_profile_shape_lists_every_column(spark, tmp_path):
    rows = (
        profile_shape(spark, samples.write_tables(tmp_path))
        .orderBy("position")
        .collect()
    )
    assert [(row.column_name, row.data_type) for row in rows] == list(
        PANEL_TYPES.items()
    )
    assert {(row.n_rows, row.n_columns) for row in rows} == {
        (len(samples.make_panel_rows()), 18)
    }
