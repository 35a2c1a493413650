"""Read and write worklists as CSV. An export's part files form one sorted list when read in name order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from payrank.operators.ordering import with_row_number
from payrank.operators.ranking import POSITION
from payrank.schema import CUSTOMER, LABEL, MONTH, PREDICTION, PROBABILITY
from payrank.session import materialize
from payrank.sources.outputs import Output

WORKLIST_COLUMNS = (CUSTOMER, MONTH, LABEL, PROBABILITY, PREDICTION)


def export(
    df: DataFrame,
    output: Output,
    order_by: Sequence[Column | str],
    columns: Sequence[str] = WORKLIST_COLUMNS,
    **metadata,
) -> None:
    """Publish `columns` as sorted CSV files, each with a header. The sort is distributed across all tasks."""
    sorted_df = df.orderBy(*order_by).select(*columns)
    with output.publishing(schema=sorted_df.schema.jsonValue(), **metadata) as version:
        sorted_df.write.csv(version.path, header=True)


def read_export(output: Output) -> DataFrame:
    """Read the current export with its stored schema, adding each row's position as `list_position`."""
    version = output.current()
    schema = version.schema
    order_by = ["_file", "_offset", "_line"]
    lines_df = output.spark.read.csv(
        version.path, schema, header=True, enforceSchema=False, mode="FAILFAST"
    ).select(
        "*",
        col("_metadata.file_name").alias("_file"),
        col("_metadata.file_block_start").alias("_offset"),
        monotonically_increasing_id().alias("_line"),
    )
    return with_row_number(materialize(lines_df), [], order_by, POSITION).select(
        POSITION, *schema.names
    )
