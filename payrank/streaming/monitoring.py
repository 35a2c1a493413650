"""Streaming monitoring of a live model's scored outcomes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from payrank.operators.cleaning import with_month
from payrank.operators.thresholds import sweep_thresholds
from payrank.schema import MONTH
from payrank.sources.keyed_table import KeyedTable
from payrank.sources.outputs import Output
from payrank.streaming.delivery import start_upserts


@dataclass(frozen=True)
class ThresholdSweepJob:
    """Streaming job that upserts monthly threshold sweep metrics. State is one row of counters per month."""

    out: Output
    score: str = "score_main"

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(self.out / "metrics", [MONTH, "threshold_pct"])

    def start(
        self, scored_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        metrics_df = sweep_thresholds(
            with_month(scored_df).where(isnotnull(MONTH)), self.score, [MONTH]
        )
        return [start_upserts(metrics_df, self.table, trigger_interval)]

    def result(self) -> DataFrame:
        return self.table.read()
