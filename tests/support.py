"""Test helpers for building small tables and comparing results."""

import io
import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from payrank.queries.statements import load_statements
from payrank.schema import TABLE_TYPES, to_ddl

# Force small inputs through the large-scale code paths: group splitting, salted joins, sharding and slicing.
LARGE_SCALE_OPTIONS = {
    "minBlockRows": 4,
    "broadcastBytes": 0,
    "neighbourTaskPoints": 20,
    "workbookSliceBytes": 512,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def _to_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLE_TYPES[table].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_input_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from dicts using the schema of `table`. Omitted columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(table, rows), to_ddl(TABLE_TYPES[table])
    )


def create_panel_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a raw panel DataFrame, assigning `row_id` from 1 in input order."""
    return create_input_df(
        spark,
        "debt_panel",
        ({"row_id": row_id, **row} for row_id, row in enumerate(rows, start=1)),
    )


def write_file(path: Path, table: str, rows: Iterable[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)
    return str(path)


def column(df: DataFrame, name: str, order_by: str = "row_id") -> list:
    return [row[1] for row in sorted(df.select(order_by, name).collect())]


def collect_tuples(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(values.to_pylist() for values in df.toArrow().columns), strict=True)
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing doubles with a tolerance of 1e-9."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value)
            for value in row
            if value is not None and not isinstance(value, float)
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
                math.isnan(a) and math.isnan(b)
            )
        return a == b

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert all(
            values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def run_reference_sql(query_name: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a query's reference SQL in DuckDB against the tables in `data_dir`."""
    connection = duckdb.connect()
    for table in TABLE_TYPES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(load_statements()[query_name])


def assert_matches_reference_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    expected = run_reference_sql(query_name, data_dir)
    expected_types = [str(dtype).lower() for dtype in expected.types]
    assert df.dtypes == [
        (n, _SPARK_TYPE_NAMES.get(t, t))
        for n, t in zip(expected.columns, expected_types, strict=True)
    ]
    assert_same_rows(collect_tuples(df), expected.fetchall())


def pairwise_auc(labels: Sequence, scores: Sequence[float]) -> float:
    """Compute AUC by comparing every positive (payer) with every negative (non-payer)."""
    labels = np.array(labels)
    scores = np.array(scores)
    positive_scores = scores[labels == 1, None]
    negative_scores = scores[labels == 0]
    return float(
        (
            (positive_scores > negative_scores)
            + (positive_scores == negative_scores) / 2
        ).mean()
    )


def run_cases_concurrently(
    request, test_func: Callable, run_case: Callable[[str], object]
) -> dict[str, Future]:
    """Call `run_case` for each selected `name` parameter of a test, concurrently since small queries are latency-bound."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_func
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_case, name) for name in names}
