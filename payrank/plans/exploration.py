"""Exploratory data analysis of a raw panel, run as a single job."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when
from pyspark.sql.types import DataType

from payrank.functions.dates import parse_date
from payrank.operators import profiling
from payrank.operators.cleaning import with_debt_age, with_month
from payrank.operators.correlation import correlation_matrix
from payrank.operators.frequencies import Frequencies
from payrank.operators.rates import (
    compute_category_rates,
    compute_payment_rates,
    rank_rates,
    roll_up_rates,
)
from payrank.schema import (
    AMOUNTS,
    CUSTOMER,
    DEBT_AGE,
    DEBT_START,
    LABEL,
    MEASURES,
    MONTH,
    PANEL_TYPES,
    ROW_ID,
    TEXT_COLUMNS,
    get_columns_by_type,
    require_columns,
)
from payrank.session import run_concurrently
from payrank.settings import AS_OF
from payrank.sources.outputs import Output

NUMERIC_COLUMNS = (*MEASURES, LABEL, DEBT_AGE)
OUTLIER_COLUMNS = (*AMOUNTS, DEBT_AGE)

# Placeholder for a null gender in frequency and rate tables.
UNKNOWN_GENDER = "SIN INFO"


def label_unknown_gender(panel: DataFrame) -> DataFrame:
    """Fill null genders with `UNKNOWN_GENDER` without normalising the other values."""
    return panel.fillna(UNKNOWN_GENDER, ["genero"])


def compute_monthly_rates(panel: DataFrame) -> DataFrame:
    """Compute the payment rate for each valid month."""
    return compute_payment_rates(with_month(panel), [MONTH]).where(isnotnull(MONTH))


def compute_rates_by_category(panel: DataFrame) -> DataFrame:
    """Compute the payment rate for each value of the non-numeric columns, parsing debt dates first."""
    return compute_category_rates(
        with_debt_age(label_unknown_gender(panel)), TEXT_COLUMNS
    )


def explore(panel: DataFrame, out: Output, as_of: date = AS_OF) -> DataFrame:
    """Publish the source tables for every exploratory chart, plus an `overview` with one row per column.

    Extra columns are profiled too. The panel is scanned twice: once for value counts and once for
    correlations. All other tables are derived from the value counts.
    """
    require_columns(panel, PANEL_TYPES, "the panel")
    raw_df = panel.drop(ROW_ID)
    debt_age_df = with_debt_age(
        raw_df.withColumn("_as_written", col(DEBT_START)), as_of
    )
    df = debt_age_df.withColumn(DEBT_START, col("_as_written")).drop("_as_written")
    text_cols = get_columns_by_type(df, "text")
    numeric_cols = get_columns_by_type(df, "numeric", exclude=[CUSTOMER])

    frequencies = Frequencies.count(df, out / "frequencies")
    quartiles = frequencies.quartiles(numeric_cols)
    report_builders = {
        "correlations": lambda: correlation_matrix(df, numeric_cols),
        "rate_by_category": lambda: rank_rates(
            _aggregate_category_outcomes(
                frequencies.outcomes([*text_cols, MONTH, DEBT_START])
            )
        ),
        "rate_by_month": lambda: _roll_up_monthly_rates(
            frequencies.outcomes([MONTH]), df.schema[MONTH].dataType
        ),
        "numeric_summary": lambda: frequencies.describe_numbers(quartiles),
        "duplicates": frequencies.duplicates,
        "shape": lambda: frequencies.shape(raw_df.columns),
        "nulls": frequencies.nulls,
        "outliers": lambda: frequencies.outliers(
            {name: quartiles[name] for name in OUTLIER_COLUMNS}
        ),
        "text_summary": lambda: profiling.describe_text(
            frequencies.value_counts(), frequencies.non_numeric
        ),
        "top_values": lambda: profiling.top_values(frequencies.value_counts()),
    }

    def publish_report(name: str) -> DataFrame:
        return (out / name).write(report_builders[name]())

    report_dfs = run_concurrently(
        out.spark, *(partial(publish_report, name) for name in report_builders)
    )
    return (out / "overview").write(
        _build_overview(dict(zip(report_builders, report_dfs, strict=True)))
    )


def _aggregate_category_outcomes(outcomes_df: DataFrame) -> DataFrame:
    """Roll up outcome counts per raw value into the categories used by `compute_rates_by_category`."""
    column = col("column_name")
    value = col("category")
    category = (
        when(column == DEBT_START, parse_date("category").cast("string"))
        .when(column == "genero", coalesce(value, lit(UNKNOWN_GENDER)))
        .otherwise(value)
    )
    valid_df = outcomes_df.withColumn("category", category).where(
        "category IS NOT NULL AND labelled > 0"
    )
    return roll_up_rates(
        valid_df.withColumn("n_rows", col("labelled")), ["column_name", "category"]
    )


def _roll_up_monthly_rates(outcomes_df: DataFrame, month_type: DataType) -> DataFrame:
    monthly_df = with_month(
        outcomes_df.withColumn(MONTH, col("category").try_cast(month_type))
    )
    return roll_up_rates(monthly_df.where(isnotnull(MONTH)), [MONTH])


def _build_overview(reports: dict[str, DataFrame]) -> DataFrame:
    label_correlations_df = reports["correlations"].where(
        f"column_b = '{LABEL}' AND column_a != '{LABEL}'"
    )
    summary_dfs = [
        reports["nulls"].select("column_name", "null_count"),
        reports["duplicates"].select("column_name", "duplicates"),
        reports["numeric_summary"].select("column_name", "mean", "stddev", "median"),
        reports["text_summary"].select("column_name", "top_value", "top_count"),
        reports["outliers"].select("column_name", "outliers"),
        label_correlations_df.selectExpr(
            "column_a AS column_name", f"correlation AS {LABEL}_correlation"
        ),
    ]
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summary_dfs
    )
    return union_df.groupBy("column_name").agg(
        *(F.max(name).alias(name) for name in union_df.columns[1:])
    )
