"""Spark session configuration read by the library."""

from __future__ import annotations

from pyspark.sql import SparkSession

HOT_KEY_ROWS = "spark.graphweft.hotKeyRows"
HOT_FAN_OUT = "spark.graphweft.hotFanOut"
LOOP_ROWS_PER_TASK = "spark.graphweft.loopRowsPerTask"
TABLE_BUCKETS = "spark.graphweft.tableBuckets"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def get_hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is hot and is split across several tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, "100000"))


def get_hot_fan_out(spark: SparkSession) -> int:
    """Return the hot key threshold for many-to-many joins, where the sides' row counts multiply."""
    return int(spark.conf.get(HOT_FAN_OUT, "500"))


def get_loop_rows_per_task(spark: SparkSession) -> int:
    """Return the number of rows per partition above which a loop uses more partitions."""
    return int(spark.conf.get(LOOP_ROWS_PER_TASK, "10000000"))


def get_table_buckets(spark: SparkSession) -> int:
    """Return the number of bucket directories per stored table, used to prune key lookups."""
    return int(spark.conf.get(TABLE_BUCKETS, "16"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))
