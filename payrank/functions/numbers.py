"""Helpers for parsing numeric strings and handling non-finite values."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from payrank.functions.sql import double_literal, quoted

# Stricter than Spark's cast, which also accepts 'NaN', 'Infinity', hexadecimal and suffixes such as '12d'.
_NUMBER_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def is_finite(column: str) -> Column:
    """Return whether the value is finite, or null for null. NaN gives false because Spark orders it above infinity."""
    return expr(f"abs(double({quoted(column)})) < double('Infinity')")


def finite_or_default(column: str, default: float | None = None) -> Column:
    """Replace null, NaN and infinite values in a numeric column with `default`."""
    col_sql = quoted(column)
    default_sql = "NULL" if default is None else double_literal(default)
    return expr(
        f"if(abs(double({col_sql})) < double('Infinity'), {col_sql}, {default_sql})"
    )


def magnitude_bin_sql(value: str, bins_per_doubling: int) -> str:
    """Build SQL that maps a finite double to a monotonic log-scale bin index, without needing the data's range.

    Doubles span about 2,100 powers of two on each side of zero, so the number of bins is fixed.
    """
    return f"int(if({value} = 0, 0, signum({value}) * floor({bins_per_doubling} * (log2(abs({value})) + 1100))))"


def parse_double(column: str) -> Column:
    """Parse a string as a finite double, returning null if it is invalid.

    Accepts an optional sign, ASCII digits with at most one decimal point, and an optional exponent.
    Leading and trailing spaces are ignored.
    """
    col_sql = quoted(column)
    parsed = f"try_cast({col_sql} AS double)"
    return expr(
        f"if({col_sql} RLIKE r'{_NUMBER_PATTERN}' AND abs({parsed}) < double('Infinity'), {parsed}, NULL)"
    )


def parse_integer(column: str, sql_type: str) -> Column:
    """Parse a string as an integer of `sql_type`, returning null if it is invalid, fractional or out of range.

    Accepts '1.0', '007' and '2e3'. Integrality is checked on the digits and the value is cast via
    decimal, because a double would round long ids and lose small fractional parts.
    """
    col_sql = quoted(column)
    digits = f"replace(regexp_extract({col_sql}, '[0-9.]+', 0), '.', '')"
    trailing_zeros = f"length({digits}) - length(trim(TRAILING '0' FROM {digits}))"
    decimal_places = f"length(regexp_extract({col_sql}, '[.]([0-9]*)', 1))"
    exponent = (
        f"coalesce(try_cast(regexp_extract({col_sql}, '[eE](.*)', 1) AS double), 0)"
    )
    return expr(f"""CASE
            WHEN {col_sql} RLIKE r'^ *+[+-]?[0-9]++ *+\\z' THEN try_cast({col_sql} AS {sql_type})
            WHEN {col_sql} RLIKE r'{_NUMBER_PATTERN}' AND abs(try_cast({col_sql} AS double)) < 1e19 THEN CASE
                WHEN {digits} NOT RLIKE '[1-9]' THEN CAST(0 AS {sql_type})
                WHEN {exponent} + {trailing_zeros} >= {decimal_places}
                    THEN try_cast(try_cast({col_sql} AS decimal(38, 0)) AS {sql_type})
            END
        END""")


def parse_number(column: str, sql_type: str) -> Column:
    """Parse a string as a double or an integer type, returning null if it is invalid."""
    return (
        parse_double(column)
        if sql_type == "double"
        else parse_integer(column, sql_type)
    )
