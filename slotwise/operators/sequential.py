"""Helpers for processing a group's rows sequentially within a single task.

Use these only for groups whose size has been checked. The operators built on this module
distribute larger groups across multiple tasks.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rank
from pyspark.sql.types import StructType

IS_GROUP_START = "_opens_group"


def sort_within_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Sort each group into contiguous rows by ``order`` and flag its first row.

    Rows that tie on ``order`` are duplicates. Deduplication reuses the sort to avoid a shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    row_number = F.row_number().over(window)
    return (
        df.withColumns(
            {
                IS_GROUP_START: row_number == 1,
                "_is_copy": row_number > rank().over(window),
            }
        )
        .where(~col("_is_copy"))
        .drop("_is_copy")
        .sortWithinPartitions(*keys, *order)
    )


def extended_schema(df: DataFrame, extra_columns_ddl: str) -> StructType:
    """Return the schema of ``df`` with the columns in ``extra_columns_ddl`` appended."""
    return StructType([*df.schema, *StructType.fromDDL(extra_columns_ddl)])


def column_to_numpy(batch: pa.RecordBatch, column_name: str) -> np.ndarray:
    """Convert an Arrow batch column to a NumPy array. Numeric nulls become NaN."""
    return batch[column_name].to_numpy(zero_copy_only=False)


def append_arrays(
    batch: pa.RecordBatch, arrays: Mapping[str, np.ndarray]
) -> pa.RecordBatch:
    """Return the Arrow batch with the NumPy arrays appended as columns."""
    for name, values in arrays.items():
        batch = batch.append_column(name, pa.array(values))
    return batch


def rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign Arrow batches from ``sort_within_groups`` so that no group spans multiple batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        group_starts = np.flatnonzero(column_to_numpy(batch, IS_GROUP_START))
        if group_starts.size and (buffer or group_starts[-1] > 0):
            yield pa.concat_batches([*buffer, batch.slice(0, group_starts[-1])])
            buffer = [batch.slice(group_starts[-1])]
        else:
            buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)
