"""Helpers for normalizing category values and column names."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    regexp_extract,
    try_element_at,
    upper,
)

from payrank.schema import UNKNOWN

# Uppercase aliases that lenders use for each gender code.
GENDER_ALIASES = {
    "M": ("HOMBRE", "H", "MASCULINO", "M"),
    "F": ("MUJER", "FEMENINO", "F"),
}


def strip(column: str) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` only removes ASCII spaces."""
    return regexp_extract(column, r"(?sU)^\s*+(.*\S)?", 1)


def normalize_category(
    column: str, aliases_by_code: Mapping[str, Sequence[str]]
) -> Column:
    """Map an alias to its canonical code, ignoring case and surrounding whitespace. Unmatched values map to UNKNOWN."""
    lookup_key = upper(strip(column))
    map_args = [
        lit(item)
        for code, aliases in aliases_by_code.items()
        for alias in aliases
        for item in (alias, code)
    ]
    return coalesce(try_element_at(create_map(*map_args), lookup_key), lit(UNKNOWN))
