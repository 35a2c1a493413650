"""Incrementally maintain each customer's payment history from panel rows that may arrive out of order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, inline
from pyspark.sql.streaming import StreamingQuery

from payrank.operators.keys import keyed_rows
from payrank.operators.lookup import fits_broadcast, join_lookup_tables
from payrank.operators.reshaping import get_top_n_per_key
from payrank.schema import BALANCE, CUSTOMER, LABEL, MONTH, ROW_ID
from payrank.session import materialize
from payrank.sources.keyed_table import KeyedTable
from payrank.sources.outputs import Output
from payrank.streaming.delivery import start_foreach_batch, write_batch_idempotently

_RECENT_ROWS = 3
_ORDER_KEY = f"struct({MONTH}, {ROW_ID})"
_ORDER_KEY_TYPE = f"struct<{MONTH}: date, {ROW_ID}: bigint>"
_STORED_TYPE = f"struct<last_paid: {_ORDER_KEY_TYPE}, unpaid_rows: bigint, last_row: {_ORDER_KEY_TYPE}>"


@dataclass(frozen=True)
class CustomerHistoryJob:
    """Merge each micro-batch into a fixed-size summary per customer.

    All metrics merge incrementally except `unpaid_rows`: after a late-arriving payment, the rows that
    follow it must be recounted. Rows are also appended to a log solely for that purpose. Keeping them
    in per-customer state instead would put a placeholder ID's entire history in a single state row.
    """

    out: Output

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(self.out / "customers", [CUSTOMER], bucket_by=CUSTOMER)

    def start(
        self, panel_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        keyed_df = keyed_rows(panel_df).select(CUSTOMER, MONTH, ROW_ID, LABEL, BALANCE)
        return [
            start_foreach_batch(
                keyed_df, self._absorb, self.table.output, trigger_interval
            )
        ]

    def result(self) -> DataFrame:
        balances_sql = f"array_compact(recent.{BALANCE})"
        return self.table.read().selectExpr(
            CUSTOMER,
            "n_rows",
            "first_month",
            f"recent[0].place.{MONTH} AS last_month",
            "payments",
            "unpaid_rows",
            f"recent[0].{BALANCE} AS last_saldo",
            f"try_divide(aggregate({balances_sql}, 0D, (total, b) -> total + b), size({balances_sql})) AS recent_saldo_avg",
        )

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        log_table = KeyedTable(self.out / "rows", bucket_by=CUSTOMER)
        new_rows_df = write_batch_idempotently(log_table, batch_id, lambda: batch_df)
        summaries_df = _to_row_summaries(new_rows_df)
        if self.table.exists():
            existing_df = self.table.read(near=new_rows_df).join(
                new_rows_df.select(CUSTOMER).distinct(), CUSTOMER, "left_semi"
            )
            stored_state = expr(
                "struct(last_paid, unpaid_rows, recent[0].place AS last_row)"
            )
            summaries_df = summaries_df.unionByName(
                existing_df.withColumn("stored", stored_state).drop("unpaid_rows")
            )
        self.table.upsert(
            _with_unpaid_row_count(
                materialize(_merge_summaries(summaries_df)), new_rows_df, log_table
            ),
            batch=batch_id,
        )


def _to_row_summaries(df: DataFrame) -> DataFrame:
    """Convert each row to a partial summary covering only that row."""
    return df.selectExpr(
        CUSTOMER,
        "1L AS n_rows",
        f"{MONTH} AS first_month",
        f"bigint({LABEL} <=> 1) AS payments",
        f"if({LABEL} = 1, {_ORDER_KEY}, NULL) AS last_paid",
        f"array(struct({_ORDER_KEY} AS place, {BALANCE})) AS recent",
        f"CAST(NULL AS {_STORED_TYPE}) AS stored",
    )


def _merge_summaries(summaries_df: DataFrame) -> DataFrame:
    """Merge summaries into one per customer. Both join sides reduce to a few rows per customer before the shuffle."""
    totals_df = summaries_df.groupBy(CUSTOMER).agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("first_month").alias("first_month"),
        F.sum("payments").alias("payments"),
        F.max("last_paid").alias("last_paid"),
        F.max("stored").alias("stored"),
    )
    latest_df = get_top_n_per_key(
        summaries_df.select(CUSTOMER, inline("recent")),
        [CUSTOMER],
        [desc("place")],
        _RECENT_ROWS,
        "age",
    )
    newest_first = expr(f"sort_array(collect_list(struct(place, {BALANCE})), false)")
    return totals_df.join(
        latest_df.groupBy(CUSTOMER).agg(newest_first.alias("recent")), CUSTOMER
    )


def _with_unpaid_row_count(
    merged_df: DataFrame, new_rows_df: DataFrame, log_table: KeyedTable
) -> DataFrame:
    """Count the rows after each customer's last payment, reading only the log buckets with late-arriving payments."""
    last_paid_changed_sql = "NOT last_paid <=> stored.last_paid"
    payers_df = merged_df.where("last_paid IS NOT NULL").selectExpr(
        CUSTOMER,
        f"last_paid.{MONTH} AS paid_month",
        f"last_paid.{ROW_ID} AS paid_row",
        f"({last_paid_changed_sql} AND last_paid < stored.last_row) IS TRUE AS is_late",
    )
    can_broadcast = fits_broadcast(payers_df)

    def get_rows_after_last_payment(
        source_df: DataFrame, customers_df: DataFrame
    ) -> DataFrame:
        joined_df = join_lookup_tables(
            source_df, {CUSTOMER: customers_df}, ROW_ID, can_broadcast
        )
        return joined_df.where(
            f"{MONTH} > paid_month OR ({MONTH} = paid_month AND {ROW_ID} > paid_row)"
        )

    unpaid_df = get_rows_after_last_payment(new_rows_df, payers_df.where("NOT is_late"))
    if not (late_df := payers_df.where("is_late")).isEmpty():
        unpaid_df = unpaid_df.unionByName(
            get_rows_after_last_payment(log_table.read(near=late_df), late_df)
        )
    counts_df = unpaid_df.groupBy(CUSTOMER).agg(count("*").alias("counted"))
    unpaid_rows_sql = f"if(last_paid IS NULL, n_rows, coalesce(counted, 0) + if({last_paid_changed_sql}, 0, stored.unpaid_rows))"
    joined_df = merged_df.join(counts_df, CUSTOMER, "left")
    return joined_df.withColumn("unpaid_rows", expr(unpaid_rows_sql)).drop(
        "counted", "stored"
    )
