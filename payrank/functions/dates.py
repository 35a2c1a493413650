"""Helpers for months, debt dates and ages. Strings that do not exactly match a supported format parse to null."""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

from payrank.functions.sql import quoted, sql_string_literal

# Anchor with `\z` because `$` would accept a trailing newline. Year 0000 is not valid in a date.
_MONTH_PATTERN = r"^(?!0000)[0-9]{4}-(?:0?[1-9]|1[0-2])\z"
_COMPACT_MONTH_PATTERN = r"^(?!0000)[0-9]{4}(?:0[1-9]|1[0-2])\z"
_DATE_PATTERN = (
    r"^(?!0000)[0-9]{4}([-/])[0-9]{2}\1[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)
_MONTH_KEY_PATTERN = r"^[0-9]{4}(?:-0?[1-9]|0[1-9]|-?1[0-2])\z"
_OPTIONAL_TIME_PATTERN = r"(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?"
_DATE_FORMAT_FIELDS = ("YYYY", "MM", "DD")


def parse_month(column: str, compact: bool = False) -> Column:
    """Parse YYYY-MM or YYYY-M to the first day of the month. With `compact`, also accept YYYYMM."""
    col_sql = quoted(column)
    cases = f"WHEN {col_sql} RLIKE r'{_MONTH_PATTERN}' THEN try_cast({col_sql} AS date)"
    if compact:
        hyphenated = f"overlay({col_sql} PLACING '-' FROM 5 FOR 0)"
        cases += f" WHEN {col_sql} RLIKE r'{_COMPACT_MONTH_PATTERN}' THEN try_cast({hyphenated} AS date)"
    return expr(f"CASE {cases} END")


def parse_date(column: str) -> Column:
    """Parse a valid YYYY-MM-DD or YYYY/MM/DD date, ignoring any trailing time component."""
    col_sql = quoted(column)
    parsed = f"try_cast(replace(substr({col_sql}, 1, 10), '/', '-') AS date)"
    return expr(f"if({col_sql} RLIKE r'{_DATE_PATTERN}', {parsed}, NULL)")


def parse_date_with_format(column: str, date_format: str) -> Column:
    """Strictly parse a date using a format of YYYY, MM, DD and separators, ignoring any trailing time component."""
    tokens = re.split(f"({'|'.join(_DATE_FORMAT_FIELDS)})", date_format)
    if sorted(tokens[1::2]) != sorted(_DATE_FORMAT_FIELDS):
        raise ValueError(
            f"a date format has YYYY, MM and DD once each, got {date_format!r}"
        )
    date_regex = "".join(
        f"[0-9]{{{len(token)}}}" if token in _DATE_FORMAT_FIELDS else re.escape(token)
        for token in tokens
    )
    col_sql = quoted(column)
    pattern = sql_string_literal(rf"^{date_regex}{_OPTIONAL_TIME_PATTERN}\z")
    year, month, day = (
        f"substr({col_sql}, {date_format.index(field) + 1}, {len(field)})"
        for field in _DATE_FORMAT_FIELDS
    )
    parsed = f"try_cast(concat_ws('-', {year}, {month}, {day}) AS date)"
    return expr(f"if({col_sql} RLIKE {pattern} AND {year} != '0000', {parsed}, NULL)")


def parse_month_key(column: str) -> Column:
    """Parse YYYY-MM, YYYY-M or YYYYMM to the integer YYYYMM. The result is not a date, so any year is accepted."""
    col_sql = quoted(column)
    key = f"int(substr({col_sql}, 1, 4)) * 100 + abs(int(substr({col_sql}, 5)))"
    return expr(f"if({col_sql} RLIKE r'{_MONTH_KEY_PATTERN}', {key}, NULL)")


def age_in_days(column: str, as_of: date) -> Column:
    """Return the number of days from a date to `as_of`, clamped to 0 for later dates. Nulls are preserved."""
    col_sql = quoted(column)
    return expr(f"if({col_sql} > DATE'{as_of}', 0, datediff(DATE'{as_of}', {col_sql}))")


def month_key(column: str) -> Column:
    """Convert a date to the sortable integer month key YYYYMM."""
    return expr(f"year({quoted(column)}) * 100 + month({quoted(column)})")


def first_day_of_month(key: int) -> date:
    """Return the first day of the month YYYYMM."""
    return date(key // 100, key % 100, 1)


def first_day_of_next_month(key: int) -> date:
    """Return the first day of the month after YYYYMM."""
    year, month = divmod(key, 100)
    return date(year + month // 12, month % 12 + 1, 1)
