"""Small helpers for creating, combining and inspecting DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    first, *rest = dfs
    # A bare ``spark.range`` is a typed Dataset, which cannot gain columns until it is projected.
    result = first.select("*")
    for df in rest:
        result = result.unionByName(df, allowMissingColumns=True)
    return result


def get_referenced_columns(df: DataFrame, condition: Column | str) -> set[str]:
    """Return the names of the columns of ``df`` that ``condition`` references."""
    attributes = (
        df.where(condition)._jdf.queryExecution().analyzed().references().toSeq()
    )
    return {attributes.apply(i).name() for i in range(attributes.size())}


def create_bigint_df(spark: SparkSession, **columns: Sequence[int]) -> DataFrame:
    """Create a small DataFrame of BIGINT columns that is read without starting Python workers."""
    arrays = {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    return spark.createDataFrame(pa.table(arrays))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows to be empty."""
    return spark.range(1).limit(0).drop("id").to(StructType.fromDDL(schema))
