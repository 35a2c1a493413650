"""Streaming workbook ingestion that loads each file exactly once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from payrank.schema import BALANCE, CUSTOMER, LABEL
from payrank.session import materialize
from payrank.sources import workbooks
from payrank.sources.keyed_table import KeyedTable
from payrank.sources.outputs import Output
from payrank.streaming.delivery import start_foreach_batch, write_batch_idempotently


@dataclass(frozen=True)
class WorkbookIngestionJob:
    """Append accepted rows to `landed`, rejected files to `quarantine` and one row per file to `receipts`."""

    out: Output

    def start(
        self, workbooks_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        return [
            start_foreach_batch(
                workbooks_df, self._land, self.out / "receipts", trigger_interval
            )
        ]

    def result(self) -> DataFrame:
        """Return each file's status and ingestion totals."""
        return self._log("receipts").read()

    def landed(self) -> DataFrame:
        return self._log("landed").read()

    def quarantine(self) -> DataFrame:
        return self._log("quarantine").read()

    def _log(self, name: str) -> KeyedTable:
        return KeyedTable(self.out / name)

    def _land(self, batch_df: DataFrame, batch_id: int) -> None:
        unpacked_df = materialize(workbooks.unpack(batch_df))
        statuses_df = materialize(workbooks.get_file_statuses(unpacked_df))
        write_batch_idempotently(
            self._log("quarantine"),
            batch_id,
            lambda: workbooks.get_rejected_files(batch_df, statuses_df),
        )
        ingested_df = write_batch_idempotently(
            self._log("landed"),
            batch_id,
            lambda: workbooks.extract_panel_rows(unpacked_df, statuses_df),
        )
        self._log("receipts").upsert(
            _build_receipts(ingested_df, statuses_df), batch=batch_id
        )


def _build_receipts(ingested_df: DataFrame, statuses_df: DataFrame) -> DataFrame:
    totals_df = ingested_df.groupBy("file_id").agg(
        expr("count(*) AS n_rows"),
        expr(f"count_if({LABEL} = 1) AS payers"),
        expr(f"count(DISTINCT {CUSTOMER}) AS customers"),
        expr(f"sum({BALANCE}) AS total_balance"),
    )
    joined_df = totals_df.join(
        statuses_df.select("file_id", "status"), "file_id", "right"
    )
    return joined_df.select("file_id", "status", *totals_df.columns[1:]).fillna(0)
