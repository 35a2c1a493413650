"""Parse a lender's all-string export into typed panel rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from payrank.functions.dates import parse_date, parse_month
from payrank.functions.numbers import parse_number
from payrank.operators.reshaping import aggregate_per_column
from payrank.schema import CATEGORIES, DEBT_START, MONTH, PANEL_COLUMNS, PANEL_TYPES

PARSED_COLUMNS = tuple(sorted(set(PANEL_COLUMNS) - set(CATEGORIES)))


def _parse_column(name: str) -> Column:
    if name == MONTH:
        return parse_month(name, compact=True)
    if name == DEBT_START:
        return parse_date(name)
    return parse_number(name, PANEL_TYPES[name])


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line and list the columns that fail to parse in `bad_columns`. Blank cells are valid.

    Lines with an invalid cell retain their raw values in `received`.
    """
    typed_df = lines_df.withColumns(
        {f"_{name}": _parse_column(name) for name in PARSED_COLUMNS}
    )
    error_exprs = (
        f"if(_{name} IS NULL AND trim({name}) != '', '{name}', NULL)"
        for name in PARSED_COLUMNS
    )
    return typed_df.withColumn(
        "bad_columns", expr(f"concat_ws(',', {', '.join(error_exprs)})")
    ).selectExpr(
        "line_id",
        *(
            f"_{name} AS {name}" if name in PARSED_COLUMNS else name
            for name in PANEL_COLUMNS
        ),
        "bad_columns",
        f"if(bad_columns != '', struct({', '.join(PANEL_COLUMNS)}), NULL) AS received",
    )


def get_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw values of lines with an invalid cell, given the output of `parse_lines`."""
    return parsed_df.where("bad_columns != ''").select(
        "line_id", "received.*", "bad_columns"
    )


def count_invalid_cells(parsed_df: DataFrame) -> DataFrame:
    """Count parse failures per column, given the output of `parse_lines`."""
    return aggregate_per_column(
        parsed_df,
        PARSED_COLUMNS,
        lambda name: {"bad_cells": f"count_if(find_in_set('{name}', bad_columns) > 0)"},
    )
