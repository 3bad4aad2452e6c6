"""Top-N selection and row numbering without sorting a whole table or hot key in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from graphweft.plans.checkpoints import checkpoint
from graphweft.plans.frames import create_bigint_df
from graphweft.plans.skew import HotKeys, hash_keys_sql

Order = Sequence[Column | str]


def min_per_key(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Return the smallest row per key, comparing the other columns in order with nulls last.

    ``extra_aggs`` are aliased aggregates over all rows of the key, computed in the same pass.
    """
    fields = [field for field in df.schema if field.name != key]
    sort_cols = [lit(0).alias("_first")]
    for i, field in enumerate(fields):
        value = col(field.name)
        comparable = value if _is_sortable(field.dataType) else value.cast("string")
        sort_cols += [value.isNull().alias(f"_null{i}"), comparable.alias(field.name)]
    if all(_is_sortable(field.dataType) for field in fields):
        min_row = F.min(struct(*sort_cols))
    else:
        min_row = min_by(struct(*(field.name for field in fields)), struct(*sort_cols))
    grouped = df.groupBy(key).agg(min_row.alias("_row"), *extra_aggs)
    return grouped.select(
        key, *(f"_row.{field.name}" for field in fields), *grouped.columns[2:]
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, using map-side aggregation."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_row")
    return df.groupBy(*keys).agg(latest).select(*keys, "_row.*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based rank in ``place``.

    Spark applies this limit in every task before the shuffle, so a hot group stays small.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).where(col("place") <= n)


def top_rows(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the first ``n`` rows overall, with a 1-based rank in ``place``.

    Each task computes a local top N, so the unpartitioned window sees only the final ``n`` rows.
    """
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def add_row_numbers(df: DataFrame, order_by: Order, name: str = "place") -> DataFrame:
    """Add 1-based row numbers by ``order_by``, which must have no ties. The result stays sorted.

    Each range partition of a distributed sort numbers its own rows; only one count per partition
    is collected and broadcast.
    """
    index_cols = {
        "_range": spark_partition_id(),
        "_index": monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(*order_by).withColumns(index_cols))
    stats = sorted(
        sorted_df.groupBy("_range").agg(count("*"), F.min("_index")).collect()
    )
    starts = accumulate((size for _, size, _ in stats), initial=1)
    offsets_df = create_bigint_df(
        df.sparkSession,
        _range=[partition_id for partition_id, _, _ in stats],
        _shift=[start - min_index for start, (_, _, min_index) in zip(starts, stats)],
    )
    row_number = (col("_index") + col("_shift")).alias(name)
    return sorted_df.join(broadcast(offsets_df), "_range").select(
        *df.columns, row_number
    )


def add_row_numbers_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order_by: Order,
    hot_keys: HotKeys,
    name: str = "place",
) -> DataFrame:
    """Add 1-based row numbers per key by ``order_by``, and the key's row count in ``total``.

    Regular keys use a window, while ``hot_keys`` are sorted and numbered across many tasks. For a
    composite key, ``hot_keys`` must be computed on the ``hash_keys_sql`` of its columns.
    """
    keys, key_expr = (
        ([key], key) if isinstance(key, str) else (list(key), hash_keys_sql(key))
    )
    window = Window.partitionBy(keys).orderBy(*order_by)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        name: F.row_number().over(window).cast("long"),
        "total": count("*").over(full_window),
    }
    if not hot_keys:
        return df.withColumns(window_cols)
    hot_df, regular_df = hot_keys.split(df, key_expr)
    hot_df = add_row_numbers(hot_df, [*keys, *order_by], "_overall")
    # One row per hot key, so the number of hot keys bounds the size of the broadcast.
    key_stats = hot_df.groupBy(keys).agg(
        expr("min(_overall) _start"), count("*").alias("total")
    )
    hot_df = hot_df.join(broadcast(key_stats), keys).withColumn(
        name, expr("_overall - _start + 1")
    )
    return regular_df.withColumns(window_cols).unionByName(
        hot_df.drop("_overall", "_start")
    )


def _is_sortable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_sortable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_sortable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))
