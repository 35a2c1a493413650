"""Parse debt start dates whose format varies by lender."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, get, lit

from payrank.functions.dates import parse_date_with_format
from payrank.functions.sql import quoted
from payrank.operators.lookup import fits_broadcast, join_lookup_tables
from payrank.schema import DEBT_START, ROW_ID, UNKNOWN
from payrank.session import materialize

DATE_TEXT = "date_text"
DATE_FORMAT = "date_format"


def infer_debt_date_formats(panel: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Parse the debt start date, adding the raw string as `date_text` and the matched format as `date_format`.

    Ambiguous dates such as 03/04/2025 are resolved using the same lender's other dates. Formats are ranked
    per lender by the number of rows they parse, with ties broken by their order in `formats`. Each row uses
    the highest-ranked format that parses it. The date and the format are null if no format matches.
    """
    candidate_dates = array(
        *(parse_date_with_format(DEBT_START, date_format) for date_format in formats)
    )
    parsed_df = panel.withColumns(
        {"_lender": coalesce("banco", lit(UNKNOWN)), "_readings": candidate_dates}
    )
    scores_sql = ", ".join(
        f"struct(-count(_readings[{i}]) AS misses, {i} AS number)"
        for i in range(len(formats))
    )
    rankings_df = materialize(
        parsed_df.groupBy("_lender").agg(
            expr(f"sort_array(array({scores_sql})).number AS _ranking")
        )
    )

    format_index = expr(
        "get(filter(_ranking, number -> _readings[number] IS NOT NULL), 0)"
    )
    ranked_df = join_lookup_tables(
        parsed_df, {"_lender": rankings_df}, ROW_ID, fits_broadcast(rankings_df)
    ).withColumn("_chosen", format_index)
    output_columns = {
        DATE_TEXT: col(DEBT_START),
        DATE_FORMAT: get(lit(list(formats)), "_chosen"),
        DEBT_START: get("_readings", "_chosen"),
    }
    return ranked_df.withColumns(output_columns).selectExpr(
        *map(quoted, dict.fromkeys([*panel.columns, *output_columns]))
    )


def parse_debt_dates(panel: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Parse debt start dates with `infer_debt_date_formats`, or return the panel unchanged if `formats` is empty."""
    return (
        infer_debt_date_formats(panel, formats).drop(DATE_TEXT, DATE_FORMAT)
        if formats
        else panel
    )
