"""Helpers for safely quoting and escaping data-derived SQL identifiers and literals."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Format a string as a SQL literal. Dollar signs are also escaped to prevent `${...}` variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def double_literal(value: float | None) -> str:
    """Format a double as a SQL literal without losing precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine the given columns into an array of doubles."""
    return expr(f"array({', '.join(f'double({quoted(name)})' for name in columns)})")
