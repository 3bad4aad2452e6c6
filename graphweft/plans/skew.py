"""Skew-resistant joins for data in which one key holds a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come straight from a shuffle, which
a deduplicated or aggregated vertex table does not. Hot keys are therefore detected up front and
salted: their rows are spread over shards, and the matching rows of the other side are replicated to
each shard. The choice of hot keys affects a join's load balance, never its result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from graphweft.plans.sessions import create_isolated_session
from graphweft.plans.settings import (
    SHUFFLE_PARTITIONS,
    get_hot_fan_out,
    get_hot_key_rows,
    get_loop_rows_per_task,
    get_shuffle_partitions,
)

SHARD = "_shard"

# Caps the list that is collected to the driver and inlined in query plans. Any key beyond the cap
# holds less than one ten-thousandth of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000

_DOMINANT_SHARE = 0.2
_SAMPLED_ROWS_AT_LIMIT = 400
_SHARDS_AT_LIMIT = 8
_SHARDS_PER_PARTITION = 4
_LARGEST_SHARD = 10_000_000
_FEWEST_ROWS_PER_TASK = 50_000
# Memory cost of a row in a task's sorts and hash tables, relative to an edge in an iterative loop.
_GROUPING_LOAD = 10
# Narrow rows of a few ids take over ten times their compressed size in memory.
_BYTES_PER_SMALL_TASK = 16 * 2**20
_BYTES_PER_TASK = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


@dataclass(frozen=True)
class HotKeys:
    """The keys with too many rows for one task, each mapped to its number of shards.

    With no hot keys, the instance is falsy and its joins are unsalted. ``rows`` is the estimated
    row count of the table.
    """

    shards: Mapping[int, int]
    rows: int

    @classmethod
    def of(cls, df: DataFrame, *columns: str, limit: int | None = None) -> HotKeys:
        """Sample ``df`` to detect keys that occur more than ``limit`` times in ``columns``.

        A key that dominates the table counts as hot once it exceeds a tenth of the limit.
        """
        spark = df.sparkSession
        limit = limit or get_hot_key_rows(spark)
        fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / limit)
        counts = (
            df.sample(fraction, seed=0)
            .selectExpr(f"explode(array({', '.join(columns)})) AS key")
            .where("key IS NOT NULL")
            .rollup("key")
            .count()
            .where(f"key IS NULL OR count > {max(1, limit * fraction / 10)}")
            .orderBy(desc("count"), "key")
            .take(MAX_HOT_KEYS + 1)
        )
        sizes = {key: sample_count / fraction for key, sample_count in counts}
        rows = round(sizes.pop(None, 0) / len(columns))
        return cls._sized(spark, sizes, rows, limit)

    @classmethod
    def counted(cls, counts: DataFrame, key: str, count: str) -> HotKeys:
        """Detect hot keys from precomputed row counts per ``key`` in the ``count`` column."""
        spark = counts.sparkSession
        limit = get_hot_key_rows(spark)
        rows, max_count = counts.agg(F.sum(count), F.max(count)).first()
        if not rows or max_count <= limit / 10:
            return cls({}, rows or 0)
        candidates = counts.select(key, count).where(col(count) > max(1, limit / 10))
        sizes = dict(candidates.orderBy(desc(count), key).take(MAX_HOT_KEYS))
        return cls._sized(spark, sizes, rows, limit)

    @classmethod
    def _sized(
        cls, spark: SparkSession, sizes: Mapping[int, float], rows: int, limit: int
    ) -> HotKeys:
        threshold = min(limit, rows * _DOMINANT_SHARE)
        soft_cap = _SHARDS_PER_PARTITION * get_shuffle_partitions(spark)

        def get_shard_count(size: float) -> int:
            target = max(
                size / _LARGEST_SHARD,
                min(soft_cap, _SHARDS_AT_LIMIT * size / threshold),
            )
            return 2 ** math.ceil(math.log2(target))

        return cls(
            {
                key: get_shard_count(size)
                for key, size in sizes.items()
                if size > threshold
            },
            rows,
        )

    def __bool__(self) -> bool:
        return bool(self.shards)

    def join(
        self,
        skewed_df: DataFrame,
        lookup_df: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join ``skewed_df`` to a lookup table with few rows per key, salting the hot keys.

        If ``on`` lists several columns, the first one is salted. ``how`` is ``inner``, ``left``,
        ``left_semi`` or ``left_anti``.
        """
        _validate_salted_join_type(how)
        keys = [on] if isinstance(on, str) else list(on)
        if not self:
            return skewed_df.join(lookup_df, keys, how)
        salted = self.spread(skewed_df, keys[0])
        replicated = self.replicate(lookup_df, keys[0])
        return salted.join(replicated, [*keys, SHARD], how).drop(SHARD)

    def join_each(
        self, skewed_df: DataFrame, lookups: Mapping[str, DataFrame], how: str = "inner"
    ) -> DataFrame:
        """Apply ``join`` to several lookup tables, each on its own join key.

        All salting comes first, so that a later filter can still be pushed below every shuffle.
        """
        _validate_salted_join_type(how)
        if self:
            for key in lookups:
                skewed_df = self.spread(skewed_df, key, SHARD + key)
        for key, lookup_df in lookups.items():
            if self:
                replicated = self.replicate(lookup_df, key, SHARD + key)
                skewed_df = skewed_df.join(replicated, [key, SHARD + key], how).drop(
                    SHARD + key
                )
            else:
                skewed_df = skewed_df.join(lookup_df, key, how)
        return skewed_df

    def spread(self, df: DataFrame, key: str, shard_col: str = SHARD) -> DataFrame:
        """Add the salt column ``shard_col``, which splits the rows of each hot ``key`` value.

        The salt depends on a row's values and partition, not on row order. It is therefore
        deterministic across task retries, and exact duplicates are still spread out.
        """
        integer_cols = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, IntegralType)
        ]
        salt = xxhash64(spark_partition_id(), *integer_cols)
        return df.withColumn(shard_col, pmod(salt, expr(self._shard_count(key))))

    def shard_by(self, key: str, member: str) -> Column:
        """Return a shard for a hot ``key``, the same for all its rows with the same ``member``."""
        return pmod(xxhash64(member), expr(self._shard_count(key)))

    def replicate(self, df: DataFrame, key: str, shard_col: str = SHARD) -> DataFrame:
        """Add ``shard_col``, replicating each row with a hot ``key`` value once per shard."""
        return df.selectExpr(
            "*", f"explode(sequence(0L, {self._shard_count(key)} - 1)) {shard_col}"
        )

    def holds(self, key: str) -> Column:
        """Return a predicate that is true where the column ``key`` contains a hot key."""
        return expr(_build_in_predicate(key, self.shards) if self else "false")

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows with a hot key and all other rows."""
        is_hot = _build_in_predicate(key, self.shards) if self else "false"
        return df.where(is_hot), df.where(f"{key} IS NULL OR NOT {is_hot}")

    def _shard_count(self, key: str) -> str:
        """Build SQL for a key's shard count. Counts are powers of two, so it has few branches."""
        keys_by_count = defaultdict(list)
        for hot_key, count in self.shards.items():
            keys_by_count[count].append(hot_key)
        branches = (
            f"WHEN {_build_in_predicate(key, ids)} THEN {count}L"
            for count, ids in keys_by_count.items()
        )
        return f"CASE {' '.join(branches)} ELSE 1L END" if self else "1L"


def salted_lookup_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a salted join on columns of any type, detecting the hot keys automatically.

    ``skewed_df`` is read twice, so it should be materialized or cheap to compute.
    """
    _validate_salted_join_type(how)
    keys = [on] if isinstance(on, str) else list(on)
    if mismatched_keys := [
        key
        for key in keys
        if dict(skewed_df.dtypes)[key] != dict(lookup_df.dtypes)[key]
    ]:
        raise TypeError(
            f"{mismatched_keys} must have one type on both sides, or equal keys hash apart"
        )
    key_hash = hash_keys_sql(keys)
    hot_keys = HotKeys.of(skewed_df, key_hash)
    if not hot_keys:
        return skewed_df.join(lookup_df, keys, how)
    salted = hot_keys.spread(skewed_df, key_hash)
    replicated = hot_keys.replicate(lookup_df, key_hash)
    return salted.join(replicated, [*keys, SHARD], how).drop(SHARD)


def repartition_to_fit_memory(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Repartition about ``rows`` rows by ``keys`` so that each partition fits in task memory."""
    spark = df.sparkSession
    parallelism = min(get_shuffle_partitions(spark), rows // _FEWEST_ROWS_PER_TASK)
    return df.repartition(max(2, parallelism, _estimate_task_count(spark, rows)), *keys)


def get_bounded_task_session(spark: SparkSession, rows: int) -> SparkSession:
    """Return a session that scans, groups and joins about ``rows`` narrow rows in bounded tasks.

    Returns ``spark`` itself if its configuration is already sufficient.
    """
    num_tasks = _estimate_task_count(spark, rows)
    overrides = {}
    if num_tasks > get_shuffle_partitions(spark):
        overrides[SHUFFLE_PARTITIONS] = str(num_tasks)
    for key in _BYTES_PER_TASK if num_tasks > 1 else ():
        parse_bytes = (
            spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
        )
        if parse_bytes(spark.conf.get(key)) > _BYTES_PER_SMALL_TASK:
            overrides[key] = str(_BYTES_PER_SMALL_TASK)
    return create_isolated_session(spark, overrides) if overrides else spark


def hash_keys_sql(keys: Sequence[str]) -> str:
    """Return SQL that hashes a composite key to one 64-bit value for use with ``HotKeys``."""
    return f"xxhash64({', '.join(keys)})"


def with_group_sums(
    df: DataFrame, key: str, member: str, **values: Column
) -> DataFrame:
    """Add the per-``key`` sums of ``values`` to every row, regardless of group size.

    Partial sums are computed per shard, salted by a hash of ``member``, and the group total is
    joined back to every shard.
    """
    num_shards = _SHARDS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn(SHARD, pmod(xxhash64(member), lit(num_shards)))
    partial_sums = salted.groupBy(key, SHARD).agg(
        *(F.sum(values[name]).alias(name) for name in values)
    )
    totals = partial_sums.withColumns(
        {name: F.sum(name).over(Window.partitionBy(key)) for name in values}
    )
    return salted.join(totals, [key, SHARD]).drop(SHARD)


def join_many_to_many(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner-join two DataFrames whose join key may be skewed on either side or both.

    The matches of a hot key are salted into a grid whose cells go to different tasks.
    """
    limit = get_hot_fan_out(left.sparkSession)
    hot_left, hot_right = (HotKeys.of(side, key, limit=limit) for side in (left, right))
    salt_cols = []
    if hot_left:
        left, right = hot_left.spread(left, key, "_row"), hot_left.replicate(
            right, key, "_row"
        )
        salt_cols.append("_row")
    if hot_right:
        left, right = hot_right.replicate(left, key, "_col"), hot_right.spread(
            right, key, "_col"
        )
        salt_cols.append("_col")
    spark = left.sparkSession
    sizes = (hot_left.rows, hot_right.rows)
    if _estimate_task_count(spark, min(sizes)) > get_shuffle_partitions(spark):
        left, right = (
            repartition_to_fit_memory(side, max(sizes), key, *salt_cols)
            for side in (left, right)
        )
    return left.join(right, [key, *salt_cols]).drop(*salt_cols)


def _estimate_task_count(spark: SparkSession, rows: int) -> int:
    return math.ceil(rows * _GROUPING_LOAD / get_loop_rows_per_task(spark))


def _build_in_predicate(key: str, ids: Iterable[int]) -> str:
    return f"{key} IN ({', '.join(f'{id_:d}L' for id_ in sorted(ids))})"


def _validate_salted_join_type(how: str) -> None:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot be a {how} join")
