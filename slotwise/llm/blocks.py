"""Vectorized processing of row blocks sized independently of the session's Arrow batch size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

# Text bytes or list elements per block, sized so that intermediate arrays fit in the CPU cache.
BLOCK_SIZE = 2**19


def lengths_to_offsets(lengths: np.ndarray | pa.Array) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(np.asarray(lengths), dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each segment."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def block_slices(values: pa.Array, block_size: int) -> Iterator[slice]:
    """Return slices that split a string or list array into blocks.

    Values are never split, so a block's last value may push it over ``block_size``.
    """
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    block_ids = lengths_to_offsets(lengths.fill_null(0))[:-1] // block_size
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def apply_in_blocks(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    block_size: int = BLOCK_SIZE,
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF, in blocks sized by the first column."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in block_slices(batch.field(0), block_size):
                yield func(*batch[block].flatten())

    udf_input = struct(
        *[column.alias(f"_{index}") for index, column in enumerate(columns)]
    )
    return arrow_udf(process_batches, return_type)(udf_input)
