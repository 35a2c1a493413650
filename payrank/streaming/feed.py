"""Streaming jobs for the live feed, in which each message upserts a customer-month."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from payrank.functions.outcomes import pay_rate
from payrank.models.linear import LinearModel
from payrank.operators.cleaning import (
    fill_missing_categories,
    nullify_non_finite,
    with_month,
)
from payrank.operators.features import fill_never_paid
from payrank.operators.keys import (
    MESSAGE_VERSION,
    PANEL_KEY,
    PANEL_VALUES,
    keyed_rows,
    newer_messages,
    unkeyed_rows,
)
from payrank.operators.reshaping import explode_to_rows
from payrank.schema import BALANCE, CUSTOMER, LABEL, MONTH, PROBABILITY, TEXT_COLUMNS
from payrank.sources.keyed_table import KeyedTable
from payrank.sources.outputs import Output
from payrank.streaming.delivery import (
    merge_running_aggregates,
    is_first_seen,
    start_foreach_batch,
    start_upserts,
    create_stream_writer,
    with_batch_timestamp,
    write_batch_idempotently,
)


@dataclass(frozen=True)
class PanelUpsertJob:
    """Upsert the latest version of each customer-month, using streaming state to track the latest message."""

    out: Output

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(self.out / "panel", PANEL_KEY)

    def start(
        self, feed_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        latest_message = max_by(
            struct(*MESSAGE_VERSION, *PANEL_VALUES), struct(*MESSAGE_VERSION)
        )
        latest_df = (
            keyed_rows(feed_df)
            .groupBy(*PANEL_KEY)
            .agg(latest_message.alias("newest"))
            .select(*PANEL_KEY, "newest.*")
        )
        quarantine_writer = create_stream_writer(
            unkeyed_rows(feed_df), self.out / "quarantine_checkpoint", trigger_interval
        )
        return [
            start_upserts(latest_df, self.table, trigger_interval),
            quarantine_writer.start((self.out / "quarantine").folder, "parquet"),
        ]

    def result(self) -> DataFrame:
        return self.table.read()

    def quarantine(self) -> DataFrame:
        """Return all deliveries with no customer ID or no valid month."""
        return self.out.spark.read.parquet((self.out / "quarantine").folder)


@dataclass(frozen=True)
class PaymentRatesJob:
    """Maintain payment rates per month and lender over the latest version of each customer-month.

    A message that supersedes another adds its own counts and retracts those of the previous version.
    """

    out: Output

    def start(
        self, feed_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        messages_df = fill_missing_categories(keyed_rows(feed_df), ["banco"]).select(
            *PANEL_KEY, *MESSAGE_VERSION, "banco", LABEL
        )
        return [
            start_foreach_batch(
                messages_df, self._apply, self.out / "rates", trigger_interval
            )
        ]

    def result(self) -> DataFrame:
        return (
            (self.out / "rates")
            .read()
            .where("n_rows > 0")
            .withColumn("pay_rate", pay_rate())
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        versions_table = KeyedTable(
            self.out / "versions", PANEL_KEY, bucket_by=CUSTOMER
        )

        def get_changes() -> DataFrame:
            existing_df = (
                versions_table.read(near=batch_df).drop("replaced")
                if versions_table.exists()
                else batch_df.limit(0)
            )
            return newer_messages(batch_df, existing_df)

        def build_increment_exprs(prefix: str, sign: str) -> dict[str, str]:
            return {
                "banco": f"{prefix}banco",
                "n_rows": sign,
                "labelled": f"if({prefix}{LABEL} IN (0, 1), {sign}, 0)",
                "payers": f"if({prefix}{LABEL} = 1, {sign}, 0)",
            }

        changes_df = write_batch_idempotently(versions_table, batch_id, get_changes)
        increments_df = explode_to_rows(
            changes_df,
            [
                build_increment_exprs("", "1L"),
                build_increment_exprs("replaced.", "-1L"),
            ],
            keep=[MONTH],
        )
        agg_exprs = [
            F.sum(name).alias(name) for name in ("n_rows", "labelled", "payers")
        ]
        merge_running_aggregates(
            self.out / "rates",
            batch_id,
            increments_df.where("banco IS NOT NULL"),
            [MONTH, "banco"],
            agg_exprs,
        )


@dataclass(frozen=True)
class ScoringJob:
    """Append one score per message on first arrival, ignoring redeliveries."""

    out: Output
    model: LinearModel

    def start(
        self, feed_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        features_df = fill_never_paid(
            fill_missing_categories(nullify_non_finite(feed_df), TEXT_COLUMNS)
        )
        # Score before deduplicating, so only three numbers per message are shuffled and kept in state.
        scores_df = (
            with_batch_timestamp(self.model.score(features_df))
            .groupBy("feed_id")
            .agg(
                *(first(name).alias(name) for name in (CUSTOMER, PROBABILITY)),
                is_first_seen().alias("is_new"),
            )
        )
        return [
            start_foreach_batch(
                scores_df, self._append, self.out / "scores", trigger_interval
            )
        ]

    def result(self) -> DataFrame:
        return KeyedTable(self.out / "scores").read()

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        KeyedTable(self.out / "scores").upsert(
            batch_df.where("is_new").drop("is_new"), batch=batch_id
        )


@dataclass(frozen=True)
class DailyQualityJob:
    """Count deliveries, distinct messages and data quality defects by send date."""

    out: Output

    DEFECTS = {
        "no_id": f"{CUSTOMER} IS NULL",
        "bad_month": f"{MONTH} IS NULL",
        "no_balance": f"{BALANCE} IS NULL",
        "unlabelled": f"({LABEL} IN (0, 1)) IS NOT TRUE",
    }

    def start(
        self, feed_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        cleaned_df = nullify_non_finite(
            with_month(with_batch_timestamp(feed_df))
        ).withColumn("sent_day", col("sent_at").cast("date"))
        # One aggregation tracks both individual messages and daily delivery totals (rows with a null feed_id).
        metrics_df = cleaned_df.groupingSets(
            [["sent_day", "feed_id"], ["sent_day"]], "sent_day", "feed_id"
        ).agg(
            count("*").alias("deliveries"),
            is_first_seen().alias("is_new"),
            *(
                expr(f"bool_or({condition}) AS {name}")
                for name, condition in self.DEFECTS.items()
            ),
        )
        return [
            start_foreach_batch(
                metrics_df, self._add, self.out / "daily_quality", trigger_interval
            )
        ]

    def result(self) -> DataFrame:
        return (self.out / "daily_quality").read()

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        count_conditions = {"messages": "true"} | {name: name for name in self.DEFECTS}
        increments_df = batch_df.selectExpr(
            "sent_day",
            "if(feed_id IS NULL, deliveries, 0) AS deliveries",
            *(
                f"bigint(feed_id IS NOT NULL AND is_new AND {condition}) AS {name}"
                for name, condition in count_conditions.items()
            ),
        )
        agg_exprs = [
            F.max("deliveries").alias("deliveries"),
            *(F.sum(name).alias(name) for name in count_conditions),
        ]
        merge_running_aggregates(
            self.out / "daily_quality", batch_id, increments_df, ["sent_day"], agg_exprs
        )
