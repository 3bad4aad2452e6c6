"""Weighted shortest paths using Bellman-Ford, relaxing only from vertices that improved.

``cost`` is an expression over the edge columns and may be fractional or negative. Ties in cost go
to the path with the fewest edges. A negative cycle is detected when a path improves by revisiting
one of its own vertices; the search then raises ``NegativeCycleError`` immediately instead of
running one iteration per vertex.

Relaxation propagates only a few scalars. Each route is built once afterwards, from the *tight*
edges: those that lie on a shortest path. Vertices with the same hop count form a *layer*.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bool_or, coalesce, col, expr, lit

from graphweft.errors import NegativeCycleError
from graphweft.functions.weights import required
from graphweft.operators.edges import reverse
from graphweft.operators.propagation import find_reachable, propagate_minimum
from graphweft.operators.searches import relax
from graphweft.plans.checkpoints import materialize
from graphweft.plans.frames import union_by_name
from graphweft.plans.iteration import pinned_edges
from graphweft.plans.packing import Arrays, Block, PackedEdges, packed_edges
from graphweft.plans.skew import salted_lookup_join

# Limits the size of the search state, which holds one distance per source and vertex.
_SOURCES_PER_SEARCH = 32
_SOURCES_PER_FULL_BLOCK = 3

# Each path tracks one earlier vertex: the smallest id visited since its length last doubled. That
# is enough to detect a cycle (as in Brent's algorithm).
_NO_MEMORY = "0Y AS remembers", "0L AS earlier"


def find_shortest_routes(
    ids: DataFrame,
    edges: DataFrame,
    source: int,
    cost: Column,
    target: int | None = None,
) -> DataFrame:
    """Return ``(id, distance, route)`` for all ``ids``, or only for ``target`` if given.

    A route includes both endpoints, and remaining ties go to the lexicographically smallest route.
    An unreachable id has an infinite distance and an empty route.
    """
    sources = materialize(ids.where(col("id") == source))
    targets = None
    if target is not None:
        ids = targets = materialize(ids.where(col("id") == target))
    with packed_edges(_to_weighted_edges(edges, cost), sources) as packed:
        routes = _find_cheapest_routes(packed, sources, targets)
    return ids.join(routes, "id", "left").select("id", *_route_or_unreachable())


def find_requested_routes(
    ids: DataFrame, edges: DataFrame, requests: DataFrame, cost: Column
) -> DataFrame:
    """Add ``distance`` and ``route`` to each ``(src, dst)`` row of ``requests``.

    Distinct sources are searched once each, in batches that all reuse the same packed edges.
    An endpoint that is null or not in ``ids`` is treated as unreachable.
    """
    pairs = materialize(
        requests.selectExpr("src AS source", "dst AS id").dropna().distinct()
    )
    sources = materialize(ids.join(pairs.selectExpr("source AS id").distinct(), "id"))
    num_sources = sources.count()
    num_batches = max(1, math.ceil(num_sources / _SOURCES_PER_SEARCH))
    load = max(1, num_sources / num_batches / _SOURCES_PER_FULL_BLOCK)
    results = []
    with packed_edges(_to_weighted_edges(edges, cost), sources, load=load) as packed:
        for batch_id in range(num_batches):
            batch = sources.where(f"pmod(xxhash64(id), {num_batches}) = {batch_id}")
            targets = pairs.where(f"pmod(xxhash64(source), {num_batches}) = {batch_id}")
            routes = _find_cheapest_routes(
                packed, batch.withColumn("source", col("id")), targets
            )
            results.append(materialize(routes.join(targets, ["source", "id"])))
    all_routes = union_by_name(results).withColumnsRenamed(
        {"source": "src", "id": "dst"}
    )
    with_routes = salted_lookup_join(requests, all_routes, ["src", "dst"], "left")
    return with_routes.select(*requests.columns, *_route_or_unreachable())


def build_shortest_path_tree(
    edges: DataFrame, sources: DataFrame, cost: Column
) -> DataFrame:
    """Return ``(id, distance, hops, origin, parent)`` of the shortest path from any of ``sources``.

    Only reachable ids are included. Messages are fixed-width because they carry no route.
    Remaining ties go to the smallest ``origin``.
    """
    roots = sources.selectExpr(
        "id",
        "0D AS distance",
        "0 AS hops",
        "id AS origin",
        "CAST(NULL AS BIGINT) AS parent",
    )
    return _grow_tree(edges, roots.withColumn("active", lit(True)), cost)


def repair_tree(
    tree: DataFrame, edges: DataFrame, changed: DataFrame, cost: Column
) -> DataFrame:
    """Incrementally update a ``build_shortest_path_tree`` result to match ``edges``.

    Paths that use a ``(src, dst)`` pair in ``changed`` are invalidated. The search resumes only
    from vertices that have a changed edge or an edge into an invalidated subtree.
    """
    tree_edges = tree.where("parent IS NOT NULL").selectExpr(
        "parent AS src", "id AS dst"
    )
    stale_roots = tree_edges.join(changed, ["src", "dst"], "left_semi").selectExpr(
        "dst AS id"
    )
    stale_ids = find_reachable(tree_edges, stale_roots)
    boundary = salted_lookup_join(
        edges, stale_ids.selectExpr("id AS dst"), "dst", "left_semi"
    )
    frontier = union_by_name([boundary.select("src"), changed.select("src")]).distinct()
    valid_tree = tree.join(stale_ids, "id", "left_anti")
    start = valid_tree.join(
        frontier.selectExpr("src AS id", "true AS active"), "id", "left"
    )
    return _grow_tree(edges, materialize(start.fillna({"active": False})), cost)


def _grow_tree(edges: DataFrame, tree: DataFrame, cost: Column) -> DataFrame:
    def extend_tree_paths(path: Arrays, costs: np.ndarray) -> Arrays:
        return _extend_paths(path, costs) | {
            "origin": path["origin"],
            "parent": path["id"],
        }

    base_cols = ["id", "distance", "hops", "origin"]
    start = tree.selectExpr(
        *base_cols, "coalesce(parent, id) AS parent", *_NO_MEMORY, "active"
    )
    with packed_edges(_to_weighted_edges(edges, cost), tree) as packed:
        relaxed = relax(
            packed,
            start,
            extend_tree_paths,
            start.columns[1:-1],
            unfinished=_has_active_vertices,
        )
        return materialize(
            relaxed.selectExpr(*base_cols, "if(hops > 0, parent, NULL) AS parent")
        )


def _extend_paths(path: Arrays, costs: np.ndarray) -> Arrays:
    """Extend each path by one edge and update its cycle detection state."""
    hops = path["hops"]
    should_reset = (hops & (hops - 1) == 0) | (path["remembers"] == 0)
    return {
        "distance": path["distance"] + costs,
        "hops": hops + 1,
        "remembers": np.ones_like(path["remembers"]),
        "earlier": np.where(
            should_reset, path["id"], np.minimum(path["id"], path["earlier"])
        ),
    }


def _to_weighted_edges(edges: DataFrame, cost: Column) -> DataFrame:
    return edges.select("src", "dst", required(cost).cast("double").alias("weight"))


def _find_cheapest_routes(
    packed: PackedEdges, sources: DataFrame, wanted: DataFrame | None
) -> DataFrame:
    """Return ``(id, distance, route)`` for all reachable ids, or those on paths to ``wanted``.

    An optional second column of ``sources`` identifies independent searches; ``wanted`` and the
    result then have that column too.
    """
    keys = sources.columns[1:]
    start = sources.selectExpr(
        "*", "0D AS distance", "0 AS hops", *_NO_MEMORY, "true AS active"
    )
    search_key = keys[0] if keys else None
    relax(
        packed,
        start,
        _extend_paths,
        ["distance"],
        lane=search_key,
        unfinished=_has_active_vertices,
    )
    schema = "src BIGINT, dst BIGINT, distance DOUBLE, onward BOOLEAN"
    tight_edges = materialize(
        packed.edge_table(_find_tight_edges, schema, far=["distance", "hops"])
    )
    if _has_layer_gap(tight_edges, keys):
        tight_edges = _recompute_layers(tight_edges, sources, keys)
    forward_edges = tight_edges.where("onward").select("src", "dst", *keys, "distance")
    if wanted is not None:
        ancestors = find_reachable(reverse(forward_edges), wanted, keys).toDF(
            "dst", *keys
        )
        forward_edges = materialize(
            salted_lookup_join(forward_edges, ancestors, ["dst", *keys], "left_semi")
        )
    return _build_routes(forward_edges, sources, keys)


def _find_tight_edges(block: Block, near: Arrays, far: Arrays) -> Arrays:
    """Return the edges that attain the ``distance`` of ``dst``; ``onward`` ones advance a layer."""
    src_idx, edge_idx = block.leaving(near["reached"])
    slots = block.slots[edge_idx]
    candidate_dist = near["distance"][src_idx] + block.weights[edge_idx]
    final_dist = far["distance"][slots]
    is_tight = (candidate_dist == final_dist) | (
        np.isnan(candidate_dist) & np.isnan(final_dist)
    )
    src_idx = src_idx[is_tight]
    slots = slots[is_tight]
    is_route_edge = (far["hops"][slots] > 0) & (block.ids[src_idx] != far["id"][slots])
    src_idx = src_idx[is_route_edge]
    slots = slots[is_route_edge]
    return {
        "src": block.ids[src_idx],
        "dst": far["id"][slots],
        "distance": far["distance"][slots],
        "onward": far["hops"][slots] == near["hops"][src_idx] + 1,
    }


def _has_layer_gap(tight_edges: DataFrame, keys: list[str]) -> bool:
    """Return whether any vertex lacks a tight edge from the previous layer.

    This only happens through floating-point rounding, when a vertex improves by too little to
    change its successor's distance.
    """
    per_vertex = tight_edges.groupBy("dst", *keys).agg(
        bool_or("onward").alias("onward")
    )
    return not per_vertex.where("NOT onward").isEmpty()


def _recompute_layers(
    tight_edges: DataFrame, sources: DataFrame, keys: list[str]
) -> DataFrame:
    """Recompute the ``onward`` flag from hop counts measured along the tight edges only."""
    edges = tight_edges.select("src", "dst", *keys)
    start = sources.selectExpr("*", "0 AS best")
    layers = propagate_minimum(edges, start, expr("best + 1"), keys=keys).state
    for endpoint in ("src", "dst"):
        hops = layers.selectExpr(f"id AS {endpoint}", *keys, f"best AS {endpoint}_hops")
        tight_edges = materialize(
            salted_lookup_join(tight_edges, hops, [endpoint, *keys])
        )
    return tight_edges.withColumn("onward", expr("dst_hops = src_hops + 1"))


def _build_routes(onward: DataFrame, sources: DataFrame, keys: list[str]) -> DataFrame:
    """Build routes from the sources layer by layer, holding only one layer in each step."""
    route_aggs = expr("min(distance) AS distance"), expr(
        "array_append(min(route), dst) AS route"
    )
    with pinned_edges(onward, lanes=keys) as partitioned:

        def step(layer: DataFrame) -> DataFrame:
            messages = partitioned.leaving(layer.drop("distance"))
            return messages.groupBy(col("dst").alias("id"), *keys).agg(*route_aggs)

        start = sources.selectExpr("*", "0D AS distance", "array(id) AS route")
        return partitioned.unfold(start, step, emitted="true")


def _has_active_vertices(state: DataFrame) -> bool:
    progress = state.selectExpr(
        "count_if(active) AS active",
        "min(id) FILTER (WHERE remembers = 1 AND earlier = id) AS witness",
        "max(hops) >= count(*) AS too_long",
    ).first()
    if progress.witness is not None or progress.too_long:
        location = (
            "" if progress.witness is None else f" through vertex {progress.witness}"
        )
        raise NegativeCycleError(f"a cycle of negative cost{location} can be reached")
    return progress.active > 0


def _route_or_unreachable() -> list[Column]:
    return [
        coalesce("distance", lit(math.inf)).alias("distance"),
        coalesce("route", array().cast("array<bigint>")).alias("route"),
    ]
