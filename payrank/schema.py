"""Column roles and declared schemas of the input tables.

The panel has one row per customer and month. Columns keep the lenders' original Spanish names.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

ROW_ID = "row_id"
CUSTOMER = "identificacion"
MONTH = "mes"
LABEL = "pago"
BALANCE = "saldo_capital"
ARREARS = "dias_mora"
DEBT_START = "antiguedad_deuda"
DEBT_AGE = "antiguedad_deuda_dias"
MONTHS_SINCE_PAYMENT = "meses_desde_ultimo_pago"
SPLIT = "split"
PROBABILITY = "probabilidad_pago"
PREDICTION = "prediccion"

# Placeholder category for missing values.
UNKNOWN = "sin_info"

PANEL_TYPES = {
    "identificacion": "bigint",
    "mes": "string",
    "genero": "string",
    "rango_edad_probable": "string",
    "departamento": "string",
    "banco": "string",
    "tipo_documento": "string",
    "antiguedad_deuda": "string",
    "saldo_capital": "double",
    "dias_mora": "bigint",
    "meses_desde_ultimo_pago": "double",
    "pago_mes_anterior": "int",
    "sin_pago_previo": "int",
    "contacto_mes_actual": "int",
    "contacto_mes_anterior": "int",
    "contacto_ultimos_6meses": "int",
    "duracion_llamadas_ultimos_6meses": "double",
    "pago": "int",
}
PANEL_COLUMNS = tuple(PANEL_TYPES)
TEXT_COLUMNS = tuple(
    name for name, sql_type in PANEL_TYPES.items() if sql_type == "string"
)
CATEGORIES = tuple(name for name in TEXT_COLUMNS if name not in (MONTH, DEBT_START))
MEASURES = tuple(
    name for name in PANEL_COLUMNS if name not in (CUSTOMER, LABEL, *TEXT_COLUMNS)
)
AMOUNTS = (BALANCE, ARREARS, MONTHS_SINCE_PAYMENT)
FLAGS = (*(name for name in MEASURES if name not in AMOUNTS), LABEL)

TABLE_TYPES = {
    "debt_panel": {"row_id": "bigint", **PANEL_TYPES},
    "panel_feed": {"feed_id": "bigint", "sent_at": "timestamp_ntz", **PANEL_TYPES},
    "panel_text": {"line_id": "bigint", **dict.fromkeys(PANEL_COLUMNS, "string")},
    "panel_workbooks": {
        "file_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "payload": "binary",
    },
    "score_log": {
        "row_id": "bigint",
        "identificacion": "bigint",
        "mes": "date",
        "pago": "int",
        "score_main": "double",
        "score_base": "double",
    },
    "model_terms": {
        "term_id": "bigint",
        "model_name": "string",
        "feature": "string",
        "category": "string",
        "center": "double",
        "spread": "double",
        "coefficient": "double",
    },
}

_TYPE_CATEGORIES = {
    "text": StringType,
    "numeric": NumericType,
    "date": (DateType, TimestampType, TimestampNTZType),
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items())


def classify_type(data_type: DataType) -> str:
    """Classify a Spark type as 'text', 'numeric', 'date' or 'other'."""
    return next(
        (
            category
            for category, classes in _TYPE_CATEGORIES.items()
            if isinstance(data_type, classes)
        ),
        "other",
    )


def get_columns_by_type(
    df: DataFrame, *type_categories: str, exclude: Iterable[str] = ()
) -> list[str]:
    """Return the names of the columns in the given type categories, in schema order."""
    excluded = set(exclude)
    return [
        f.name
        for f in df.schema
        if classify_type(f.dataType) in type_categories and f.name not in excluded
    ]


def require_columns(
    df: DataFrame, expected_types: Mapping[str, str], table: str
) -> None:
    """Validate the schema without reading data, raising one `SchemaError` for all missing or mistyped columns.

    The month and debt start columns are also accepted as dates or timestamps when declared as strings.
    """
    actual_types = dict(df.dtypes)
    date_columns = {MONTH, DEBT_START}.intersection(get_columns_by_type(df, "date"))
    errors = []
    for name, expected in expected_types.items():
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif actual_types[name] != expected and name not in date_columns:
            errors.append(f"{name} is {actual_types[name]}, expected {expected}")
    if errors:
        raise SchemaError(f"{table} cannot be used: {'; '.join(errors)}")
