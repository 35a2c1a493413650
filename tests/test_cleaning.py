"""Tests for cleaning and row-level features against hand-computed values. The malformed inputs are synthetic."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr, lit

from payrank.functions.bands import ARREARS_BANDS, BALANCE_BANDS, DEBT_AGE_BANDS
from payrank.functions.dates import parse_date_with_format
from payrank.functions.numbers import parse_double, parse_integer
from payrank.functions.sql import sql_string_literal
from payrank.operators.cleaning import clean, downcast_flags, with_month
from payrank.operators.debt_dates import infer_debt_date_formats
from payrank.operators.features import (
    build_features,
    with_business_features,
    with_missing_flags,
)
from payrank.operators.splitting import with_period_keys
from payrank.schema import SchemaError, get_columns_by_type
from payrank.session import create_small_df
from payrank.settings import SplitCutoffs
from tests.support import column, create_panel_df, collect_tuples


def evaluate_expression(
    spark, expression, cases: dict, dtype: str = "string", input_col: str = "cell"
) -> dict:
    rows = (
        create_small_df(spark, [(value,) for value in cases], f"{input_col} {dtype}")
        .select(input_col, expression)
        .collect()
    )
    return dict(rows)


def get_cleaned_values(
    spark, input_col: str, values, output_col: str | None = None, **options
) -> list:
    return column(
        clean(
            create_panel_df(spark, [{input_col: value} for value in values]), **options
        ),
        output_col or input_col,
    )


def test_month_parsing_is_strict(spark):
    invalid = [
        "2025-13",
        "2025-00",
        "2025-01-15",
        "202501",
        " 2025-01",
        "2025-01\n",
        "25-01",
        "0000-01",
        "x",
        "",
        None,
    ]
    assert get_cleaned_values(spark, "mes", ["2025-01", "2025-1", *invalid]) == [
        date(2025, 1, 1)
    ] * 2 + [None] * len(invalid)


@pytest.mark.parametrize(
    ("kind", "value"),
    [
        ("date", date(2025, 3, 17)),
        ("timestamp_ntz", datetime(2025, 3, 31, 23)),
        ("int", 202503),
    ],
)
def test_with_month_accepts_non_string_types(spark, kind, value):
    assert with_month(
        create_small_df(spark, [(value,)], f"mes {kind}")
    ).first().mes == date(2025, 3, 1)


def test_normalises_gender_values(spark):
    male = [" hombre ", "h", "Masculino\n", "\tm"]
    female = ["mujer", "FEMENINO\xa0", "　f"]
    other = ["otro", "M.", "m f", "", " ", None]
    assert (
        get_cleaned_values(spark, "genero", male + female + other)
        == ["M"] * 4 + ["F"] * 3 + ["sin_info"] * 6
    )


def test_debt_age_is_relative_to_as_of_date(spark):
    start_dates = [
        "2025-12-02",
        "2025/12/02 08:00:00",
        "2026-01-01",
        "2026-03-01",
        "2025-02-30",
        "2025/12-02",
        None,
    ]
    assert get_cleaned_values(
        spark, "antiguedad_deuda", start_dates, "antiguedad_deuda_dias"
    ) == [30, 30, 0, 0, None, None, None]
    assert get_cleaned_values(
        spark,
        "antiguedad_deuda",
        start_dates[:1],
        "antiguedad_deuda_dias",
        as_of=date(2025, 12, 9),
    ) == [7]


def test_only_null_categories_are_filled(spark):
    assert get_cleaned_values(spark, "banco", [None, "", " A "]) == [
        "sin_info",
        "",
        " A ",
    ]


@pytest.mark.parametrize(
    ("bands", "cases"),
    [
        (
            BALANCE_BANDS,
            {0: None, 1: "bajo", 5e5: "bajo", 500_001: "medio", 2e6: "medio"},
        ),
        (
            BALANCE_BANDS,
            {1e7: "alto", 2e7: "muy_alto", None: None, math.inf: None, -math.inf: None},
        ),
        (
            ARREARS_BANDS,
            {
                -1: None,
                0: "al_dia",
                1: "mora_leve",
                30: "mora_leve",
                90: "mora_grave",
                91: "critico",
            },
        ),
        (
            DEBT_AGE_BANDS,
            {
                0: "0-30d",
                30: "0-30d",
                31: "31-90d",
                365: "181-365d",
                1500: "2-4a",
                1501: "4a+",
            },
        ),
    ],
)
def test_band_upper_bounds_are_inclusive(spark, bands, cases):
    assert (
        evaluate_expression(spark, bands.column(), cases, "double", bands.source)
        == cases
    )


def test_input_equal_to_sentinel_is_not_flagged_as_missing(spark):
    panel_df = create_panel_df(
        spark,
        [{"meses_desde_ultimo_pago": value} for value in (None, math.nan, -1.0, 2.0)],
    )
    flagged_df = with_missing_flags(clean(panel_df))
    assert column(flagged_df, "sin_historial_pago") == [1, 1, 0, 0]
    assert column(flagged_df, "meses_desde_ultimo_pago") == [-1, -1, -1, 2]


def test_business_features_handle_extreme_values(spark):
    max_int = 2**31 - 1
    contacts = {
        "contacto_mes_actual": max_int,
        "contacto_mes_anterior": max_int,
        "contacto_ultimos_6meses": 2,
    }
    rows = [
        {"saldo_capital": -1.0, "dias_mora": 5, **contacts},
        {"saldo_capital": 1e308, "dias_mora": 9},
    ]
    features_df = with_business_features(clean(create_panel_df(spark, rows)))
    assert column(features_df, "ratio_mora_saldo") == [None, 9 / 1e308]
    assert column(features_df, "saldo_x_mora") == [-5.0, None]
    assert column(features_df, "contacto_total") == [2**32, None]


def test_parse_double_is_strict(spark):
    cases = {" +1.5 ": 1.5, ".5": 0.5, "3.": 3.0, "-2E-1": -0.2} | dict.fromkeys(
        [
            "12d",
            "1f",
            "0x10",
            "NaN",
            "inf",
            "1e999",
            "1,5",
            "１",
            "\t1",
            "1\n",
            "1 2",
            ".",
            "e3",
            "",
            None,
        ]
    )
    assert evaluate_expression(spark, parse_double("cell"), cases) == cases


def test_parse_integer_is_lossless(spark):
    cases = {
        "007": 7,
        " -1.0 ": -1,
        "2e3": 2000,
        "1200e-2": 12,
        "0e-99999999999": 0,
        "9007199254740993.0": 9007199254740993,
        "9223372036854775807": 2**63 - 1,
        "-9.223372036854775808e18": -(2**63),
        "1." + "0" * 60: 1,
    } | dict.fromkeys(
        [
            "9223372036854775808",
            "1.5",
            "1210e-2",
            "1e-400",
            "1e30",
            "1." + "0" * 30 + "1",
        ]
    )
    assert evaluate_expression(spark, parse_integer("cell", "bigint"), cases) == cases


def test_downcast_flags_truncates_toward_zero_and_nulls_overflow(spark):
    values = ["127.9", "128", "-128.9", "-129", "-0.5", "1.0", "SI"]
    downcast_df = downcast_flags(
        create_small_df(spark, enumerate(values), "row_id int, flag string"), ["flag"]
    )
    assert column(downcast_df, "flag") == [127, None, -128, None, 0, 1, None]
    assert column(downcast_df, "non_binary") == [1, 1, 1, 1, 1, 0, 0]


def test_string_literals_round_trip_through_sql_parser(spark):
    texts = [
        "o'k",
        "a\\",
        "\\n",
        "\\%",
        "${spark.app.name}",
        "two\nlines",
        "\\u0041",
        "\0",
        "\U0001f4b0",
    ]
    assert (
        list(
            spark.range(1)
            .select(*(expr(sql_string_literal(text)) for text in texts))
            .first()
        )
        == texts
    )


def test_selects_columns_by_type(spark):
    df = clean(create_panel_df(spark, []))
    assert get_columns_by_type(df, "date") == ["mes", "antiguedad_deuda"]
    assert (
        get_columns_by_type(df, "text", "date", exclude=["mes", "genero"])[0]
        == "rango_edad_probable"
    )


def test_schema_error_reports_all_violations(spark):
    invalid_df = create_panel_df(spark, []).drop("banco").withColumn("pago", lit("1"))
    with pytest.raises(
        SchemaError, match="banco is missing; pago is string, expected int"
    ):
        build_features(invalid_df)


@pytest.mark.parametrize("months", [(202513, 202601), (2025, 202510), (202510, 202509)])
def test_rejects_invalid_split_cutoffs(months):
    with pytest.raises(ValueError):
        SplitCutoffs(*months)


def test_period_keys_accept_any_year(spark):
    keyed_df = with_period_keys(
        create_small_df(
            spark, [("0000-01",), ("000012",), ("2025-7",), ("20257",)], "mes string"
        )
    )
    assert collect_tuples(keyed_df.drop("mes")) == [
        (1, "000001"),
        (12, "000012"),
        (202507, "202507"),
    ]


def test_date_parsing_requires_valid_date_and_exact_format(spark):
    cases = {"29.02.2024": date(2024, 2, 29), "01.01.0001 23:59:59": date(1, 1, 1)}
    cases |= dict.fromkeys(
        [
            "29.02.2025",
            "01.01.0000",
            "1.02.2024",
            "01x02x2024",
            "01.02.2024\n",
            "",
            None,
        ]
    )
    assert (
        evaluate_expression(spark, parse_date_with_format("cell", "DD.MM.YYYY"), cases)
        == cases
    )
    with pytest.raises(ValueError, match="YYYY, MM and DD once each"):
        parse_date_with_format("cell", "DD/MM/YY")


def test_ambiguous_dates_use_format_inferred_per_lender(spark, at_scale):
    raw_dates = [
        ("A", "03/04/2025"),
        ("A", "25/04/2025"),
        ("A", "25/04/2025"),
        ("A", "04/26/2025"),
    ]
    raw_dates += [(None, "03/04/2025"), ("B", "x")]
    panel_df = create_panel_df(
        spark,
        [{"banco": lender, "antiguedad_deuda": text} for lender, text in raw_dates],
    )
    parsed_df = infer_debt_date_formats(panel_df, ["MM/DD/YYYY", "DD/MM/YYYY"])
    month_days = [(4, 3), (4, 25), (4, 25), (4, 26), (3, 4)]
    assert column(parsed_df, "antiguedad_deuda") == [
        *(date(2025, *month_day) for month_day in month_days),
        None,
    ]
    assert column(parsed_df, "date_format") == ["DD/MM/YYYY"] * 3 + [
        "MM/DD/YYYY"
    ] * 2 + [None]
