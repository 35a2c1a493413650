"""Compute row-level features and combine them with history features into the feature table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull

from payrank.functions.bands import ALL_BANDS
from payrank.functions.numbers import finite_or_default
from payrank.functions.sql import quoted
from payrank.operators.cleaning import (
    clean_categories,
    nullify_non_finite,
    with_debt_age,
    with_month,
)
from payrank.operators.history import HISTORY_COLUMNS, with_history
from payrank.schema import (
    CATEGORIES,
    CUSTOMER,
    DEBT_AGE,
    LABEL,
    MEASURES,
    MONTH,
    MONTHS_SINCE_PAYMENT,
    PANEL_TYPES,
    ROW_ID,
    SchemaError,
    get_columns_by_type,
    require_columns,
)
from payrank.settings import AS_OF, ColumnRoles

# Sentinel for months since the last payment when no payment is on record.
NEVER_PAID = -1.0

MISSING_FLAGS = {
    "sin_historial_pago": "int(meses_desde_ultimo_pago IS NULL)",
    "sin_antiguedad_conocida": "int(antiguedad_deuda IS NULL)",
}
BUSINESS_FEATURES = {
    "ratio_mora_saldo": "try_divide(dias_mora, saldo_capital + 1)",
    "contacto_total": "bigint(contacto_mes_actual) + contacto_mes_anterior + contacto_ultimos_6meses",
    "pago_reciente": "if(pago_mes_anterior = 1 OR sin_pago_previo = 0, 1, 0)",
    "saldo_x_mora": "saldo_capital * dias_mora",
}
# August to October is the peak collection season.
CALENDAR_FEATURES = {
    "mes_numero": "month(mes)",
    "trimestre": "quarter(mes)",
    "es_mes_alto": "if(month(mes) IN (8, 9, 10), 1, 0)",
    "es_fin_anio": "if(month(mes) IN (11, 12), 1, 0)",
}
BAND_COLUMNS = tuple(bands.name for bands in ALL_BANDS)

_ROW_FEATURES = (DEBT_AGE, *MISSING_FLAGS, *BUSINESS_FEATURES)
NUMERIC_FEATURES = (*MEASURES, *_ROW_FEATURES, *HISTORY_COLUMNS, *CALENDAR_FEATURES)
FEATURE_TABLE_COLUMNS = (
    ROW_ID,
    CUSTOMER,
    MONTH,
    *CATEGORIES,
    *MEASURES,
    LABEL,
    *_ROW_FEATURES,
    *BAND_COLUMNS,
    *HISTORY_COLUMNS,
    *CALENDAR_FEATURES,
)


def _add(df: DataFrame, sql_exprs: dict[str, str]) -> DataFrame:
    return df.withColumns({name: expr(sql) for name, sql in sql_exprs.items()})


def fill_never_paid(cleaned: DataFrame) -> DataFrame:
    """Fill months since payment with the `NEVER_PAID` sentinel where no payment is on record."""
    return cleaned.withColumn(
        MONTHS_SINCE_PAYMENT, finite_or_default(MONTHS_SINCE_PAYMENT, NEVER_PAID)
    )


def with_missing_flags(cleaned: DataFrame) -> DataFrame:
    """Add missing-value indicators, since missingness predicts payment, then apply `fill_never_paid`."""
    return fill_never_paid(_add(cleaned, MISSING_FLAGS))


def with_business_features(cleaned: DataFrame) -> DataFrame:
    """Add the arrears ratio and product, the contact total and the recent-payment flag."""
    features_df = _add(cleaned, BUSINESS_FEATURES)
    return features_df.withColumns(
        {name: finite_or_default(name) for name in ("ratio_mora_saldo", "saldo_x_mora")}
    )


def with_contact_total(cleaned: DataFrame) -> DataFrame:
    """Add the contact total, the only business feature that the history features depend on."""
    return cleaned.withColumn(
        "contacto_total", expr(BUSINESS_FEATURES["contacto_total"])
    )


def with_bands(cleaned: DataFrame) -> DataFrame:
    """Add the balance, arrears and debt-age bands."""
    return cleaned.withColumns({bands.name: bands.column() for bands in ALL_BANDS})


def with_calendar(cleaned: DataFrame) -> DataFrame:
    """Add the month number, the quarter and the season flags."""
    return _add(cleaned, CALENDAR_FEATURES)


def fill_missing_measures(panel: DataFrame) -> DataFrame:
    """Impute missing values in the nine raw measures and cast them to doubles for model input."""
    return fill_never_paid(panel).withColumns(
        {name: finite_or_default(name, 0.0) for name in MEASURES}
    )


def get_extra_columns(
    panel: DataFrame, roles: ColumnRoles, reserved: Sequence[str] = ()
) -> list[str]:
    """Return the panel's non-standard numeric, boolean and text columns, excluding ignored ones."""
    supported_columns = {
        *get_columns_by_type(panel, "numeric", "text"),
        *(name for name, dtype in panel.dtypes if dtype == "boolean"),
    }
    extra_columns = [
        name
        for name in panel.columns
        if name in supported_columns - {ROW_ID, *PANEL_TYPES, *roles.ignored}
    ]
    if unknown_columns := set(roles.one_hot + roles.target_encoded) - {
        *CATEGORIES,
        *extra_columns,
    }:
        raise SchemaError(
            f"the panel has no category columns named {sorted(unknown_columns)}"
        )
    if name_conflicts := [
        name
        for name in extra_columns
        if name.lower() in (*FEATURE_TABLE_COLUMNS, *reserved) or name.startswith("_")
    ]:
        raise SchemaError(
            f"the panel's columns {name_conflicts} are named like derived ones; rename or ignore them"
        )
    return extra_columns


def build_features(
    panel: DataFrame, as_of: date = AS_OF, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build all row-level and history features for raw panel rows with a valid month, keeping `extra_columns`.

    `row_id` may be of any orderable type. Rows with a null month sort last in a customer's history,
    so filtering them out before the shuffle does not affect other rows.
    """
    require_columns(panel, PANEL_TYPES, "the panel")
    valid_month_df = with_month(nullify_non_finite(panel)).where(isnotnull(MONTH))
    # Clean text while the rows are narrow, then add history before the other features to shuffle fewer columns.
    return (
        with_history(
            with_contact_total(clean_categories(with_debt_age(valid_month_df, as_of)))
        )
        .transform(with_missing_flags)
        .transform(with_business_features)
        .transform(with_bands)
        .transform(with_calendar)
        .selectExpr(*FEATURE_TABLE_COLUMNS, *map(quoted, extra_columns))
    )
