"""Efficient transfer of many numeric columns to NumPy inside a task.

The columns are packed into one array per row. Spark checks the size of every column in an Arrow batch
after appending each row, so sixty separate columns are several times as expensive.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from payrank.functions.sql import to_double_array

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CELLS_PER_CHUNK = 1_000_000

# A non-empty batch: a numeric (n_columns, n_rows) matrix with NaN for null, and a table of the other columns.
Chunk = tuple[np.ndarray, pa.Table]


def map_chunks(
    df: DataFrame,
    columns: Sequence[str],
    extra_exprs: Sequence[str],
    func: Callable[[Iterator[Chunk]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's chunks of the numeric `columns` and the SQL expressions `extra_exprs`."""
    packed_df = df.withColumn(
        "_numbers", to_double_array(columns).cast("array<double>")
    ).selectExpr("_numbers", *extra_exprs)
    return packed_df.mapInArrow(
        lambda batches: func(_iter_chunks(len(columns), batches)), schema
    )


def _iter_chunks(n_columns: int, batches: Iterable[pa.RecordBatch]) -> Iterator[Chunk]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) * (n_columns + batch.num_columns) >= _CELLS_PER_CHUNK:
            yield _build_chunk(n_columns, buffer)
            buffer = []
    if buffer:
        yield _build_chunk(n_columns, buffer)


def _build_chunk(n_columns: int, batches: list[pa.RecordBatch]) -> Chunk:
    table = pa.Table.from_batches(batches)
    matrices = [
        np.asarray(batch[0].flatten()).reshape(len(batch), n_columns).T
        for batch in batches
    ]
    return np.concatenate(
        matrices, axis=1, out=np.empty((n_columns, len(table)))
    ), table.remove_column(0)
