"""Iterative propagation of minimum values along edges, and graph searches built on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, min_by

from graphweft.plans.checkpoints import materialize
from graphweft.plans.iteration import (
    IterationResult,
    PartitionedEdges,
    Test,
    any_active,
    upsert_state,
    pinned_edges,
)
from graphweft.plans.skew import HotKeys, salted_lookup_join

_IMPROVED = "NOT (min(best) <=> min(best) FILTER (WHERE held))"
_SELECT_BEST = f"if({_IMPROVED}, min({{0}}) FILTER (WHERE NOT held), min({{0}}) FILTER (WHERE held))"


def propagate_minimum(
    edges: DataFrame,
    start: DataFrame,
    message: Column,
    *,
    keys: Sequence[str] = (),
    unfinished: Test = any_active,
    max_steps: int | None = None,
    load: float = 1,
) -> IterationResult:
    """Iteratively lower each vertex's ``best`` to the minimum message on its incoming edges.

    ``start`` has ``id``, ``best`` and the ``keys``, which identify independent searches; a key
    also present in ``edges`` restricts a search to the matching edges. ``message`` is an expression
    over the sender's ``id`` and ``best`` and the edge's ``dst`` and properties. Only vertices
    that improved in the previous step send messages; initially, all of ``start`` or those it marks
    ``active`` do. The state contains only the vertices reached.
    """
    edge_keys = [name for name in keys if name in edges.columns]
    with pinned_edges(edges, lanes=edge_keys, load=load) as partitioned:
        return relax(
            partitioned,
            start,
            message,
            keys=keys,
            unfinished=unfinished,
            max_steps=max_steps,
        )


def relax(
    partitioned: PartitionedEdges,
    start: DataFrame,
    message: Column,
    *,
    keys: Sequence[str] = (),
    unfinished: Test = any_active,
    max_steps: int | None = None,
    **payload: Column,
) -> IterationResult:
    """Run ``propagate_minimum`` on pre-partitioned edges, shuffling only the messages each step.

    ``payload`` columns are sent with each message but are not compared. Plain numeric values
    use hash aggregation, which is much cheaper than the sort aggregation a struct requires.
    """
    state_key = ["id", *keys]
    values = {"best": message, **payload}
    message_cols = [
        col("dst").alias("id"),
        *keys,
        *(values[name].alias(name) for name in values),
    ]
    message_aggs = [
        F.min("best"),
        *(min_by(name, "best") for name in payload),
        lit(False),
    ]
    state_aggs = [expr(f"{_SELECT_BEST.format(name)} AS {name}") for name in payload]
    state_aggs = [
        expr("min(best) AS best"),
        *state_aggs,
        expr(f"{_IMPROVED} AS active"),
    ]
    if "active" not in start.columns:
        start = start.withColumn("active", lit(True))

    def step(state: DataFrame) -> DataFrame:
        messages = partitioned.leaving(state.where("active")).select(message_cols)
        current = state.selectExpr(*state_key, *values, "true AS held")
        return (
            upsert_state(current, messages, state_key, *message_aggs)
            .groupBy(state_key)
            .agg(*state_aggs)
        )

    return partitioned.iterate(
        start.repartition(*state_key), step, unfinished=unfinished, max_steps=max_steps
    )


def find_reachable(
    edges: DataFrame, sources: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the ids of ``sources`` and all ids reachable from them, per value of ``keys``."""
    start = sources.selectExpr("id", *keys, "0 AS best")
    result = propagate_minimum(
        edges.select("src", "dst", *keys), start, col("best"), keys=keys
    )
    return result.state.select("id", *keys)


def extract_ego_networks(
    edges: DataFrame, centres: DataFrame, radius: int
) -> DataFrame:
    """Return the subgraph induced by the ids within ``radius`` hops of each centre.

    The result has one row per ``centre`` and row of ``edges``, with ``src_hops`` and ``dst_hops``.
    Members are materialized after every hop so that Spark knows their size and, while they are
    few, can filter the edges without shuffling them.
    """
    hot_keys = HotKeys.of(edges, "src")
    members = centres.selectExpr("id AS src", "id AS centre", "0 AS src_hops")
    for _ in range(radius):
        next_hop = hot_keys.join(edges, members, "src").selectExpr(
            "dst", "centre", "src_hops + 1"
        )
        min_hops = members.union(next_hop).groupBy("src", "centre").min("src_hops")
        members = materialize(min_hops.toDF(*members.columns))
    out_edges = materialize(hot_keys.join(edges, members, "src"))
    return salted_lookup_join(
        out_edges, members.toDF("dst", "centre", "dst_hops"), ["dst", "centre"]
    )
