"""Helpers for running vectorized Arrow UDFs and staging intermediate tables."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from graphweft.plans.checkpoints import stage_table as stage_table
from graphweft.plans.shipping import ship_library as ship_library

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_SLICE_SIZE = 2 << 20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Intended for jobs, which own their session. Spark's default uses several hundred megabytes of
    off-heap memory per task.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, str(2 * _SLICE_SIZE))


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string or list array, small enough to process in memory."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // _SLICE_SIZE
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)]
    ):
        yield values.slice(start, end - start)


def make_batch_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of its input, one result per value."""
    ship_library(spark)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch))

    # Mark as nondeterministic so the optimizer does not copy the call into each filter on its result.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()


def to_struct_array(**fields: pa.Array | np.ndarray | list) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    name = "_work"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any column of the same name."""
    temp_col = temp_column_name(df)
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )
