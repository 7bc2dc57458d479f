"""Apply Python functions to a column in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gridtide.shipping import ship_library

# Maximum input bytes per slice, since operators expand text 10x or more. A larger value gets its own slice.
SLICE_BYTES = 4 << 20
# Overhead added to each row's length, which also caps the number of rows per slice.
ROW_BYTES = 1024


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package whose size is independent of the corpus, such as a model."""
    ship_library(spark)
    return spark.sparkContext.broadcast(value)


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Split a string, binary or list array into contiguous slices of at most ``SLICE_BYTES``."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = np.cumsum(
        np.append(0, length_func(values).fill_null(0).to_numpy() + ROW_BYTES)
    )
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right") - 1,
        )
        yield values[start:stop]
        start = stop


def map_column(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
) -> Column:
    """Apply ``func`` to each slice of ``column`` and return a column of type ``return_type``.

    The function is broadcast along with its bound object, so each worker loads a model once for all its tasks.
    """
    broadcast_func = broadcast_object(spark, func)

    @F.arrow_udf(return_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(broadcast_func.value, iter_slices(batch))

    return map_slices(column)


def concat_lists(lists: pa.ListArray, group_offsets: pa.Array) -> pa.ListArray:
    """Concatenate ``lists`` into one list for each pair of consecutive ``group_offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)
