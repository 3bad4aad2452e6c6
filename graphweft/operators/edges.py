"""Transformations that derive simpler views from a multigraph's edge table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
)

from graphweft.plans.checkpoints import materialize
from graphweft.plans.frames import union_by_name
from graphweft.plans.settings import get_hot_key_rows
from graphweft.plans.skew import (
    SHARD,
    HotKeys,
    repartition_to_fit_memory,
    join_many_to_many,
    salted_lookup_join,
)

_SAMPLED_ROWS_AT_LIMIT = 100


def get_endpoints(edges: DataFrame) -> DataFrame:
    """Return the distinct ids that appear as ``src`` or ``dst``."""
    return edges.select(explode(array("src", "dst")).alias("id")).distinct()


def find_missing_endpoints(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the distinct endpoints missing from ``ids``, which may contain duplicates."""
    endpoints = edges.selectExpr("explode(array(src, dst)) AS id", "false AS listed")
    by_id = endpoints.union(ids.selectExpr("id", "true")).groupBy("id")
    return by_id.agg(bool_or("listed").alias("listed")).where("NOT listed").select("id")


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Return the edges whose ``src`` and ``dst`` differ."""
    return edges.where("src != dst")


def reverse(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst`` on every edge."""
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse in one scan, with ``forward`` true for the original."""
    doubled = edges.withColumn("forward", explode(array(lit(True), lit(False))))
    endpoints = {
        "src": expr("if(forward, src, dst)"),
        "dst": expr("if(forward, dst, src)"),
    }
    return doubled.withColumns(endpoints)


def links(edges: DataFrame) -> DataFrame:
    """Return the distinct ``(src, dst)`` pairs, excluding self-loops."""
    return drop_self_loops(edges).select("src", "dst").distinct()


def ties(edges: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per pair of neighbors ``a < b``, with ``aggregates`` over its edges.

    ``ab`` is true if there is an edge from ``a`` to ``b``, and ``ba`` if there is a reverse edge.
    """
    pair_keys = least("src", "dst").alias("a"), greatest("src", "dst").alias("b")
    direction_flags = expr("bool_or(src < dst) AS ab"), expr("bool_or(src > dst) AS ba")
    return drop_self_loops(edges).groupBy(*pair_keys).agg(*direction_flags, *aggregates)


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return the undirected graph as one edge in each direction per pair of neighbors."""
    return add_reverse_edges(ties(edges).selectExpr("a AS src", "b AS dst")).drop(
        "forward"
    )


def merge_parallel(edges: DataFrame) -> DataFrame:
    """Return one row per ``(src, dst)`` with its edge count and total, min and max weight."""
    return edges.groupBy("src", "dst").agg(
        count("*").alias("edges"),
        F.sum("weight").alias("total_weight"),
        F.min("weight").alias("min_weight"),
        F.max("weight").alias("max_weight"),
    )


def join_endpoints(
    edges: DataFrame,
    vertices: DataFrame,
    hot_keys: HotKeys | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``vertices`` (unique by ``id``) to both endpoints as ``src_<name>`` and ``dst_<name>``.

    ``left_semi`` keeps the edges with both endpoints in ``vertices``, and ``left_anti`` keeps
    those with neither.
    """
    hot_keys = HotKeys.of(edges, "src", "dst") if hot_keys is None else hot_keys
    lookups = {
        endpoint: vertices.toDF(
            *(
                endpoint if name == "id" else f"{endpoint}_{name}"
                for name in vertices.columns
            )
        )
        for endpoint in ("src", "dst")
    }
    return hot_keys.join_each(edges, lookups, how)


def find_two_hop_paths(first_hop: DataFrame, second_hop: DataFrame) -> DataFrame:
    """Return ``(src, via, dst)`` for each ``first_hop`` edge followed by a ``second_hop`` edge.

    Paths that return to their source are excluded. Other columns of both inputs are kept.
    """
    incoming = first_hop.withColumnRenamed("dst", "via")
    outgoing = second_hop.withColumnRenamed("src", "via")
    return drop_self_loops(join_many_to_many(incoming, outgoing, "via"))


def aggregate_two_hop_pairs(
    first_hop: DataFrame,
    second_hop: DataFrame,
    extra_dfs: Sequence[DataFrame],
    *aggregates: Column,
) -> DataFrame:
    """Compute ``aggregates`` per ``(src, dst)`` over ``find_two_hop_paths`` and ``extra_dfs``.

    Path rows carry an ``is_path`` flag instead of ``via``. A pair's paths go through different ids
    and so are produced in different tasks, where map-side aggregation would only waste memory. They
    are shuffled unaggregated and clustered by source, which compresses well, into a partition count
    sized to the number of rows. All inputs are read several times, so they should be materialized.
    """
    paths = (
        find_two_hop_paths(first_hop, second_hop)
        .drop("via")
        .withColumn("is_path", lit(True))
    )
    combined = union_by_name([paths, *extra_dfs])
    partition_keys = ["src"]
    if hot_sources := _find_hot_sources(first_hop, second_hop, extra_dfs):
        combined = combined.withColumn(SHARD, hot_sources.shard_by("src", "dst"))
        partition_keys = ["src", SHARD]
    return (
        repartition_to_fit_memory(combined, hot_sources.rows, *partition_keys)
        .groupBy(*partition_keys, "dst")
        .agg(*aggregates)
        .drop(SHARD)
    )


def _find_hot_sources(
    first_hop: DataFrame, second_hop: DataFrame, extra_dfs: Sequence[DataFrame]
) -> HotKeys:
    """Find skewed sources from a sample of the rows plus all edges into high fan-out vertices."""
    hot_key_threshold = get_hot_key_rows(first_hop.sparkSession)
    sample_interval = max(1, hot_key_threshold // _SAMPLED_ROWS_AT_LIMIT)
    fan_outs = materialize(second_hop.groupBy(col("src").alias("dst")).count())
    hubs = materialize(fan_outs.where(f"count > {sample_interval}"))
    is_low_fan_out = f"count <= {sample_interval}"
    first_hop = first_hop.select("src", "dst")
    sampled = salted_lookup_join(
        first_hop.sample(1 / sample_interval, seed=0),
        fan_outs.where(is_low_fan_out),
        "dst",
    )
    row_estimates = [
        sampled.withColumn("count", col("count") * sample_interval),
        *(
            df.sample(1 / sample_interval, seed=0).selectExpr(
                "src", f"{sample_interval}L AS count"
            )
            for df in extra_dfs
        ),
    ]
    if not hubs.isEmpty():
        row_estimates.append(salted_lookup_join(first_hop, hubs, "dst"))
    rows_per_source = materialize(
        union_by_name(row_estimates).groupBy("src").agg(F.sum("count").alias("count"))
    )
    return HotKeys.counted(rows_per_source, "src", "count")
