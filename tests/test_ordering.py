"""Tests for the skew-resistant operators: block splitting, lookup joins and exact percentiles."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from payrank.operators.lookup import fits_broadcast, join_lookup_tables
from payrank.operators.ordering import split_into_blocks, with_row_number
from payrank.operators.quantiles import compute_percentile, compute_percentiles
from payrank.session import create_small_df
from tests.support import assert_same_rows, collect_tuples


def test_skewed_group_is_split_across_blocks(spark):
    df = spark.range(1_200_000).selectExpr(
        "if(id % 3 = 0, -1, id DIV 7) AS customer", "id"
    )
    blocks = split_into_blocks(df, ["customer"], ["id"])
    max_block_rows = (
        blocks.rows.groupBy(*blocks.keys).count().agg(F.max("count")).first()[0]
    )
    assert max_block_rows < 1_200_000 / 12
    assert blocks.cut_rows().where("customer != -1").isEmpty()


def test_row_numbers_match_python_sort(spark, at_scale):
    rng = random.Random(5)
    words = ["", "a", "A", "é", "￮", "\U0001f4b0", 'q"\\', None]
    groups = ["x", "x", "y", None]
    scores = [0.0, 0.5, -1e300]
    rows = [
        (rng.choice(groups), rng.choice(scores), rng.choice(words), n)
        for n in range(700)
    ]
    df = create_small_df(
        spark, rows, "g string, score double, word string, id int"
    ).repartition(5)
    numbered_df = with_row_number(df, ["g"], [-col("score"), "word", "id"], "n")

    expected = []
    for group in ("x", "y", None):
        group_rows = sorted(
            (r for r in rows if r[0] == group),
            key=lambda r: (-r[1], r[2] is not None, r[2] or "", r[3]),
        )
        expected += [
            (*row, row_number) for row_number, row in enumerate(group_rows, start=1)
        ]
    assert_same_rows(collect_tuples(numbered_df), expected)


def test_salted_join_matches_broadcast_join(spark):
    df = spark.range(500).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 40, 7)) AS a", "id % 4 AS b"
    )
    lookups = {
        "a": spark.range(30).selectExpr("id AS a", "id * 2 AS twice"),
        "b": spark.range(2).selectExpr("id AS b", "string(id) AS text"),
    }
    salted_df, broadcast_df = (
        join_lookup_tables(df, lookups, "id", use_broadcast).select(
            "id", "twice", "text"
        )
        for use_broadcast in (False, True)
    )
    assert salted_df.count() == 500
    assert sorted(collect_tuples(salted_df)) == sorted(collect_tuples(broadcast_df))


def test_fits_broadcast_measures_strings_in_bytes(spark, options):
    with options(broadcastBytes=1000):
        assert fits_broadcast(spark.range(10).selectExpr("repeat('é', 10) AS word"))
        assert not fits_broadcast(spark.range(10).selectExpr("repeat('é', 50) AS word"))


def test_percentiles_interpolate(spark):
    df = create_small_df(
        spark,
        [(1, None), (2, math.nan), (3, math.inf), (4, None)],
        "x int, nothing double",
    )
    assert compute_percentiles(df, ["x", "nothing"], [0, 25, 100]) == {
        "x": [1, 1.75, 4],
        "nothing": [None] * 3,
    }


def test_percentile_at_integer_position_returns_exact_value(spark):
    assert (
        compute_percentile(spark.range(101).selectExpr("id / 7 AS x"), "x", 57)
        == 57 / 7
    )


def test_percentiles_match_numpy_after_multiple_refinement_passes(spark):
    df = spark.range(300_000).selectExpr(
        "if(id = 0, 1.02, 1.01 + id * 1e-15) AS crowded", "tan(id) AS wide"
    )
    pdf = df.toPandas()
    actual = compute_percentiles(df, df.columns, [1, 33.3, 50, 90])
    for name in df.columns:
        expected = np.percentile(pdf[name], [1, 33.3, 50, 90])
        assert actual[name] == pytest.approx(
            expected, rel=5e-16, abs=1e-13 * (name == "wide")
        )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    values=st.lists(
        st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=40
    ),
    percent=st.integers(0, 100),
)
def test_percentile_is_exact_for_arbitrary_finite_doubles(spark, values, percent):
    sorted_values = sorted(map(Fraction, values))
    position = Fraction(percent * (len(values) - 1), 100)
    low = sorted_values[math.floor(position)]
    high = sorted_values[math.ceil(position)]
    df = create_small_df(spark, [(value,) for value in values], "x double")
    assert compute_percentile(df, "x", percent) == float(
        low + position % 1 * (high - low)
    )
