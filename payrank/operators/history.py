"""Compute lag, trend and payment features from each customer's preceding rows.

A customer's rows are ordered by month (nulls last), then by `row_id`. Windows are measured in
rows, not calendar months, and exclude the current row's label to avoid leakage. All features share
one shuffle and one sort. A skewed customer key, such as a placeholder id, is split into blocks,
each initialized from a summary of the preceding blocks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    expr,
    flatten,
    lead,
    lit,
    reverse,
    row_number,
    struct,
)

from payrank.functions.numbers import finite_or_default
from payrank.operators.ordering import (
    BLOCK,
    Blocks,
    split_into_blocks,
    assign_block_per_group,
)
from payrank.schema import ARREARS, BALANCE, CUSTOMER, LABEL, MONTH, ROW_ID

_HISTORY_DEPTH = 3
_LAG_OFFSETS = range(1, _HISTORY_DEPTH + 1)
_LAG_SOURCE_COLUMNS = (LABEL, BALANCE, ARREARS, "contacto_total")
_LAGS = {
    f"{name}_lag{offset}": (name, offset)
    for offset in _LAG_OFFSETS
    for name in (LABEL, BALANCE, ARREARS)
}
_LAGS["contacto_total_lag1"] = ("contacto_total", 1)

LAG_COLUMNS = tuple(_LAGS)
TREND_COLUMNS = (
    "saldo_avg_3m",
    "mora_avg_3m",
    "cambio_saldo",
    "cambio_mora",
    "mejora_mora",
)
PAYMENT_COLUMNS = (
    "total_pagos_historicos",
    "es_cliente_nuevo",
    "meses_en_cartera",
    "ratio_pagos_exitosos",
    "meses_sin_pagar_consecutivos",
)
HISTORY_COLUMNS = (*LAG_COLUMNS, *TREND_COLUMNS, *PAYMENT_COLUMNS)


def with_history(df: DataFrame) -> DataFrame:
    """Add HISTORY_COLUMNS to a cleaned DataFrame that includes `contacto_total`.

    Rows with a null customer id are kept, with nulls in all history columns.
    """
    sortable_df = df.withColumn("_month", expr(f"coalesce({MONTH}, DATE'9999-12-31')"))
    return _derive_history_features(
        split_into_blocks(sortable_df, [CUSTOMER], ["_month", ROW_ID])
    ).drop("_month")


def with_monthly_history(df: DataFrame) -> DataFrame:
    """Add HISTORY_COLUMNS to a table with one row per customer and month, which needs no skew handling."""
    return _derive_history_features(assign_block_per_group(df, [CUSTOMER], [MONTH]))


def _derive_history_features(blocks: Blocks) -> DataFrame:
    history_df = _with_block_history(blocks)
    if blocks.any_cut:
        history_df = _merge_prior_block_history(history_df, blocks)
    features = {
        name: expr(f"if({CUSTOMER} IS NULL, NULL, {sql})")
        for name, sql in _build_feature_expressions().items()
    }
    return (
        history_df.withColumns(features)
        .withColumns(
            {name: finite_or_default(name) for name in ("saldo_avg_3m", "cambio_saldo")}
        )
        .drop(BLOCK, "_position", "_payments", "_last_paid")
    )


def _with_block_history(blocks: Blocks) -> DataFrame:
    """Add raw lags, the row number, the prior payment count and the last payment's row number within each block."""
    window = blocks.window
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    lags = {
        lag: F.lag(name, offset).over(window) for lag, (name, offset) in _LAGS.items()
    }
    return blocks.rows.withColumns(
        {**lags, "_position": row_number().over(window)}
    ).withColumns(
        {
            "_payments": F.sum(LABEL).over(preceding_window),
            "_last_paid": expr(f"max(if({LABEL} != 0, _position, NULL))").over(
                preceding_window
            ),
        }
    )


def _merge_prior_block_history(history_df: DataFrame, blocks: Blocks) -> DataFrame:
    """Extend the per-block results of `_with_block_history` to cover each customer's full history."""
    numbered_df = blocks.cut_rows().withColumns(
        {
            "_position": row_number().over(blocks.window),
            "_near_end": lead(lit(False), _HISTORY_DEPTH, True).over(blocks.window),
        }
    )
    tail_row_sql = (
        f"if(_near_end, struct(_position, {', '.join(_LAG_SOURCE_COLUMNS)}), NULL)"
    )
    block_totals_df = numbered_df.groupBy(*blocks.keys).agg(
        expr("count(*) AS n_rows"),
        expr(f"sum({LABEL}) AS payments"),
        expr(f"max(if({LABEL} != 0, _position, NULL)) AS last_paid"),
        expr(f"sort_array(collect_list({tail_row_sql})) AS closing_rows"),
    )
    preceding_window = blocks.earlier_blocks
    recent_rows = collect_list("closing_rows").over(
        preceding_window.rowsBetween(-_HISTORY_DEPTH, -1)
    )
    prior_state_df = block_totals_df.withColumn(
        "start", coalesce(F.sum("n_rows").over(preceding_window), lit(0))
    ).select(
        *blocks.keys,
        struct(
            "start",
            F.sum("payments").over(preceding_window).alias("payments"),
            expr("max(start + last_paid)").over(preceding_window).alias("last_paid"),
            reverse(flatten(recent_rows)).alias("recent"),
        ).alias("_carry"),
    )

    merge_exprs = {
        lag: f"if(_position > {offset}, {lag}, get(_carry.recent, {offset} - _position).{name})"
        for lag, (name, offset) in _LAGS.items()
    } | {
        "_position": "_position + coalesce(_carry.start, 0)",
        "_payments": "coalesce(_payments, 0) + coalesce(_carry.payments, 0)",
        "_last_paid": "coalesce(_last_paid + coalesce(_carry.start, 0), _carry.last_paid)",
    }
    joined_df = blocks.attach(history_df, prior_state_df)
    return joined_df.withColumns(
        {name: expr(sql) for name, sql in merge_exprs.items()}
    ).drop("_carry")


def _build_feature_expressions() -> dict[str, str]:
    """Build the SQL expression for each feature from the raw lags, in which missing values are still null."""

    def build_trailing_mean_sql(name: str) -> str:
        lags = [f"{name}_lag{offset}" for offset in reversed(_LAG_OFFSETS)]
        sum_sql = " + ".join(f"coalesce(double({lag}), 0D)" for lag in lags)
        non_null_count_sql = " + ".join(f"int({lag} IS NOT NULL)" for lag in lags)
        return f"({sum_sql}) / greatest({non_null_count_sql}, 1)"

    return {lag: f"coalesce({lag}, 0)" for lag in LAG_COLUMNS} | {
        "saldo_avg_3m": build_trailing_mean_sql(BALANCE),
        "mora_avg_3m": build_trailing_mean_sql(ARREARS),
        "cambio_saldo": f"{BALANCE} - {BALANCE}_lag1",
        "cambio_mora": f"try_subtract({ARREARS}, {ARREARS}_lag1)",
        "mejora_mora": f"if({ARREARS} < {ARREARS}_lag1, 1, 0)",
        "total_pagos_historicos": "coalesce(_payments, 0)",
        "es_cliente_nuevo": "int(_position = 1)",
        "meses_en_cartera": "try_cast(_position AS int)",
        "ratio_pagos_exitosos": "coalesce(_payments, 0) / (_position - 1 + 0.001D)",
        "meses_sin_pagar_consecutivos": "try_cast(_position - coalesce(_last_paid + 1, 0) AS int)",
    }
