"""Check that each streaming job matches the batch result regardless of micro-batch boundaries and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from payrank.models.linear import LinearModel
from payrank.plans.ingestion import ingest_workbooks
from payrank.schema import PANEL_COLUMNS
from payrank.sources import files
from payrank.sources.outputs import Output
from payrank.sources.tables import load, read_stream
from payrank.streaming.customers import CustomerHistoryJob
from payrank.streaming.delivery import run
from payrank.streaming.feed import DailyQualityJob, PaymentRatesJob, ScoringJob
from payrank.streaming.landing import WorkbookIngestionJob
from payrank.streaming.monitoring import ThresholdSweepJob
from tests import samples
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    create_input_df,
    collect_tuples,
    write_file,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def rough_ride(spark, tmp_path, monkeypatch, at_scale):
    """Return a runner that feeds a job four micro-batches, injecting a failure after each write of the second."""

    def run_with_failures(job, table_name: str, rows: list[dict]):
        batch_size = -(-len(rows) // 4)

        def run_batches(*batch_ids: int):
            for i in batch_ids:
                write_file(
                    tmp_path / "in" / f"{i}.parquet",
                    table_name,
                    rows[i * batch_size : (i + 1) * batch_size],
                )
            return run(
                job, read_stream(spark, str(tmp_path / "in"), table_name, max_files=1)
            )

        def write_then_fail(*args, original_write_json=files.write_json):
            original_write_json(*args)
            raise OSError("stopped for the test")

        run_batches(0)
        with monkeypatch.context() as patch:
            patch.setattr(files, "write_json", write_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                run_batches(1)
            for _ in range(3):
                try:
                    run_batches()
                    break
                except StreamingQueryException as exc:
                    assert "stopped for the test" in str(exc)
        return run_batches(2, 3)

    return run_with_failures


def test_state_store_defaults_to_rocksdb_unless_configured(spark, tmp_path, data_dir):
    hdfs_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    for name, suffix in (("default", "changelog"), ("chosen", "delta")):
        session = spark.newSession()
        if name == "chosen":
            session.conf.set(
                "spark.sql.streaming.stateStore.providerClass", hdfs_provider
            )
        feed_df = read_stream(session, f"{data_dir}/panel_feed.parquet", "panel_feed")
        run(DailyQualityJob(Output(session, str(tmp_path / name))), feed_df)
        assert any((tmp_path / name).rglob(f"state/*/*/1.{suffix}"))


def test_payment_rates_retract_superseded_values(rough_ride, out, data_dir):
    assert_matches_reference_sql(
        rough_ride(PaymentRatesJob(out), "panel_feed", samples.make_feed_rows()),
        "stream_rate_by_period",
        data_dir,
    )


def test_daily_quality(rough_ride, out, data_dir):
    assert_matches_reference_sql(
        rough_ride(DailyQualityJob(out), "panel_feed", samples.make_feed_rows()),
        "stream_daily_quality",
        data_dir,
    )


def test_each_message_is_scored_exactly_once(spark, rough_ride, out, data_dir):
    job = ScoringJob(
        out, LinearModel.from_table(load(spark, data_dir, "model_terms"), "basic")
    )
    assert_matches_reference_sql(
        rough_ride(job, "panel_feed", samples.make_feed_rows()),
        "stream_scoring",
        data_dir,
    )


def test_threshold_metrics(rough_ride, out, data_dir):
    result_df = rough_ride(
        ThresholdSweepJob(out), "score_log", samples.make_score_rows()
    )
    assert_matches_reference_sql(result_df, "stream_threshold_metrics", data_dir)


@pytest.mark.parametrize("order", ["shuffled", "by month"])
def test_customer_history(rough_ride, out, data_dir, order):
    rows = samples.make_panel_rows()
    if order == "by month":
        rows.sort(
            key=lambda row: (samples.MONTHS + samples.BAD_MONTHS).index(row["mes"])
        )
    assert_matches_reference_sql(
        rough_ride(CustomerHistoryJob(out), "debt_panel", rows),
        "stream_customer_history",
        data_dir,
    )


def test_each_workbook_is_ingested_exactly_once(spark, rough_ride, out):
    # The valid workbooks and the invalid plain-text payloads are synthetic test data.
    workbook = samples.make_workbook([PANEL_COLUMNS[::-1], [1], [0], [1]])
    rows = samples.make_file_rows(
        [
            workbook,
            b"text",
            workbook,
            b"text",
            samples.make_workbook([PANEL_COLUMNS]),
            workbook,
            workbook,
        ]
    )
    job = WorkbookIngestionJob(out / "live")
    file_stats_df = rough_ride(job, "panel_workbooks", rows)

    assert_same_rows(
        collect_tuples(job.landed()),
        collect_tuples(
            ingest_workbooks(
                create_input_df(spark, "panel_workbooks", rows), out / "batch"
            )
        ),
    )
    assert sorted(row.file_id for row in job.quarantine().collect()) == [2, 4]
    assert [(r.n_rows, r.payers) for r in sorted(file_stats_df.collect())] == [
        (3, 2),
        (0, 0),
    ] * 2 + [(0, 0), (3, 2), (3, 2)]
