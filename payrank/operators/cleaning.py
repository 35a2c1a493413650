"""Row-level cleaning of the raw panel data. No rows are dropped or merged."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, to_date, trunc

from payrank.functions.dates import age_in_days, parse_date, parse_month
from payrank.functions.numbers import finite_or_default, parse_double
from payrank.functions.text import GENDER_ALIASES, normalize_category
from payrank.schema import (
    CATEGORIES,
    DEBT_AGE,
    DEBT_START,
    MONTH,
    UNKNOWN,
    classify_type,
)
from payrank.settings import AS_OF


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return df.withColumns(
        {
            name: finite_or_default(name)
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def with_month(df: DataFrame, compact: bool = False) -> DataFrame:
    """Convert `mes` (a string, date or YYYYMM integer) to the first day of its month, or null if invalid."""
    type_category = classify_type(df.schema[MONTH].dataType)
    if type_category == "date":
        return df.withColumn(MONTH, trunc(MONTH, "month"))
    if type_category == "numeric":
        return with_month(df.withColumn(MONTH, col(MONTH).cast("string")), compact=True)
    return df.withColumn(MONTH, parse_month(MONTH, compact))


def with_debt_age(df: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Parse the debt start date (null if invalid) and add the debt age in days at `as_of`."""
    is_date = classify_type(df.schema[DEBT_START].dataType) == "date"
    start_date = to_date(DEBT_START) if is_date else parse_date(DEBT_START)
    return df.withColumn(DEBT_START, start_date).withColumn(
        DEBT_AGE, age_in_days(DEBT_START, as_of)
    )


def fill_missing_categories(
    df: DataFrame, columns: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Fill nulls in categorical columns with UNKNOWN. Empty strings are left unchanged."""
    return df.fillna(UNKNOWN, list(columns))


def clean_categories(df: DataFrame) -> DataFrame:
    """Normalise gender values and fill nulls in the other categorical columns."""
    return fill_missing_categories(df).withColumn(
        "genero", normalize_category("genero", GENDER_ALIASES)
    )


def clean(panel: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Parse months and debt dates, normalise gender, fill missing categories and derive the debt age."""
    return clean_categories(with_debt_age(with_month(nullify_non_finite(panel)), as_of))


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as doubles, replacing missing or invalid values with 0 and counting them in `zeroed`."""
    parsed_df = df.withColumns({name: parse_double(name) for name in columns})
    null_count = expr(" + ".join(f"int({name} IS NULL)" for name in columns))
    return parsed_df.withColumn("zeroed", null_count).fillna(0.0, list(columns))


def downcast_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string flags to 8-bit integers, truncating toward zero. Out-of-range values become null and never wrap.

    `non_binary` counts the numeric values other than 0 or 1 in each row.
    """
    parsed_df = df.withColumns({name: parse_double(name) for name in columns})
    cast_exprs = {
        name: expr(f"if({name} > -129 AND {name} < 128, tinyint({name}), NULL)")
        for name in columns
    }
    non_binary_count = expr(
        " + ".join(f"if({name} != 0 AND {name} != 1, 1, 0)" for name in columns)
    )
    return parsed_df.withColumns({**cast_exprs, "non_binary": non_binary_count})
