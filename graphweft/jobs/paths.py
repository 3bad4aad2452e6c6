"""Path and distance jobs on the follower graph. An edge's cost is its weight, or 1 if null."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least

from graphweft.functions.weights import weight_plus_one, weight_or_one
from graphweft.jobs.sql import GRAPH_CTES
from graphweft.operators.changes import (
    get_current_edges,
    merge_events,
    pairs_changed_since,
)
from graphweft.operators.hops import compute_landmark_hops
from graphweft.operators.propagation import extract_ego_networks
from graphweft.operators.searches import find_widest_paths
from graphweft.operators.shortest_paths import (
    find_requested_routes,
    build_shortest_path_tree,
    repair_tree,
)
from graphweft.plans.checkpoints import materialize
from graphweft.plans.frames import create_bigint_df
from graphweft.sources.output import OutputWriter
from graphweft.sources.tables import read_graph, read_landmarks, read_table

# Shortest path from each of the given sources to every vertex reachable from it.
_ROUTES_SQL = """
found(source, id, best) USING KEY (source, id) AS (
    SELECT id, id, struct_pack(distance := 0::DOUBLE, hops := 0, route := [id])
    FROM vertices WHERE id IN ({sources})
    UNION ALL
    SELECT s.source, dst, min(struct_pack(distance := s.best.distance + cost,
        hops := s.best.hops + 1, route := list_append(s.best.route, dst)))
    FROM found s JOIN costed ON src = s.id
    LEFT JOIN recurring.found known ON known.source = s.source AND known.id = dst
    WHERE known.id IS NULL OR s.best.distance + cost < known.best.distance
    GROUP BY s.source, dst),
routes AS (SELECT source, id, unnest(best) FROM found)
"""


def shortest_paths(spark: SparkSession, data_dir: str, *, source: int = 2) -> DataFrame:
    """Compute the weighted shortest path and distance from ``source`` to every account."""
    return read_graph(spark, data_dir).shortest_paths(source, weight_or_one())


SHORTEST_PATHS_SQL = f"""{GRAPH_CTES}, {_ROUTES_SQL.format(sources=2)}
SELECT id, coalesce(distance, 'infinity') AS distance, coalesce(route, []) AS route
FROM vertices LEFT JOIN routes USING (id)
"""


def shortest_path_to(
    spark: SparkSession, data_dir: str, *, source: int = 2, target: int = 5
) -> DataFrame:
    """Compute the weighted shortest path and distance from ``source`` to ``target``."""
    return read_graph(spark, data_dir).shortest_path(source, target, weight_or_one())


SHORTEST_PATH_TO_SQL = f"{SHORTEST_PATHS_SQL} WHERE id = 5"


def shortest_path_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: int = 2,
    target: int = 5,
) -> DataFrame:
    """Write all shortest paths from ``source`` to ``routes``, and the target's row to ``target``.

    Unreachable accounts have an infinite distance and an empty route. Raises
    ``NegativeCycleError`` if a negative-cost cycle is reachable from the source.
    """
    routes = shortest_paths(spark, data_dir, source=source)
    with OutputWriter(spark, output_dir) as writer:
        routes = writer.table(
            "routes", routes.withColumn("is_target", col("id") == target)
        )
        writer.table("target", routes.where("is_target"))
    return writer.read("routes")


SHORTEST_PATH_REPORT_SQL = f"SELECT *, id = 5 AS is_target FROM ({SHORTEST_PATHS_SQL})"


def route_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted shortest path and distance for each route request."""
    graph = read_graph(spark, data_dir)
    requests = read_table(spark, data_dir, "route_requests")
    return find_requested_routes(graph.ids, graph.edges, requests, weight_or_one())


ROUTE_LOOKUP_SQL = f"""{GRAPH_CTES}, {_ROUTES_SQL.format(sources="SELECT src FROM route_requests")}
SELECT request_id, src, dst,
       coalesce(distance, 'infinity') AS distance, coalesce(route, []) AS route
FROM route_requests LEFT JOIN routes ON source = src AND id = dst
"""


def nearest_landmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to its nearest landmark by path cost (a graph Voronoi partition)."""
    graph = read_graph(spark, data_dir)
    landmarks = read_landmarks(spark, data_dir, graph).select("id").distinct()
    tree = build_shortest_path_tree(graph.edges, landmarks, weight_or_one())
    assignments = graph.ids.join(tree, "id", "left").fillna({"distance": math.inf})
    return assignments.selectExpr("id", "origin AS landmark", "distance", "hops")


NEAREST_LANDMARK_SQL = f"""{GRAPH_CTES}, {_ROUTES_SQL.format(sources="SELECT id FROM landmarks")}
SELECT id, source AS landmark, coalesce(distance, 'infinity') AS distance, hops
FROM vertices LEFT JOIN routes USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance, hops, source) = 1
"""


def landmark_hops(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each account's minimum hop counts to and from each landmark to the ``hops`` table."""
    graph = read_graph(spark, data_dir)
    landmarks = read_landmarks(spark, data_dir, graph).select("id").distinct()
    return OutputWriter(spark, output_dir).table(
        "hops", compute_landmark_hops(graph.edges, landmarks)
    )


LANDMARK_HOPS_SQL = f"""{GRAPH_CTES},
lanes AS (SELECT src, dst, true AS away FROM links UNION ALL SELECT dst, src, false FROM links),
found(landmark, away, id, hops) USING KEY (landmark, away, id) AS (
    SELECT id, unnest([true, false]), id, 0 FROM vertices SEMI JOIN landmarks USING (id)
    UNION ALL
    SELECT DISTINCT s.landmark, s.away, dst, s.hops + 1
    FROM found s JOIN lanes l ON src = s.id AND l.away = s.away
    ANTI JOIN recurring.found k ON k.landmark = s.landmark AND k.away = s.away AND k.id = dst)
SELECT id, landmark, min(hops) FILTER (NOT away) AS hops_to, min(hops) FILTER (away) AS hops_from
FROM found GROUP BY id, landmark
"""


def ego_networks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    radius: int = 2,
) -> DataFrame:
    """Extract the subgraph reachable within ``radius`` hops of each landmark.

    Parallel edges are merged and counted in ``edges``. The result is written to the ``networks``
    table, partitioned by landmark.
    """
    landmarks = read_table(spark, data_dir, "landmarks").select("id").distinct()
    ego_edges = extract_ego_networks(
        read_table(spark, data_dir, "follow_edges"), landmarks, radius
    )
    edge_counts = ego_edges.groupBy(
        "centre", "src", "dst", "src_hops", "dst_hops"
    ).count()
    networks = edge_counts.selectExpr(
        "centre AS landmark", "src", "dst", "count AS edges", "src_hops", "dst_hops"
    )
    return OutputWriter(spark, output_dir).table(
        "networks", networks, folder_per="landmark"
    )


EGO_NETWORKS_SQL = """
WITH RECURSIVE walks(landmark, id, hops) AS (
    SELECT id, id, 0 FROM landmarks
    UNION
    SELECT landmark, dst, hops + 1 FROM walks JOIN follow_edges ON src = id WHERE hops < 2),
members AS (SELECT landmark, id, min(hops) AS hops FROM walks GROUP BY landmark, id)
SELECT s.landmark, src, dst, count(*) AS edges, s.hops AS src_hops, d.hops AS dst_hops
FROM follow_edges JOIN members s ON s.id = src
JOIN members d ON d.id = dst AND d.landmark = s.landmark GROUP BY ALL
"""


def widest_paths(spark: SparkSession, data_dir: str, *, source: int = 2) -> DataFrame:
    """Compute the maximum bottleneck weight over paths from ``source`` to each other account."""
    return find_widest_paths(
        read_table(spark, data_dir, "follow_edges"), source, weight_or_one()
    )


WIDEST_PATHS_SQL = """
WITH RECURSIVE chains(id, width) AS (
    SELECT dst, coalesce(weight, 1) FROM follow_edges WHERE src = 2
    UNION
    SELECT dst, least(width, coalesce(weight, 1)) FROM chains JOIN follow_edges ON src = id)
SELECT id, max(width) AS width FROM chains WHERE id <> 2 GROUP BY id
"""


def shortest_paths_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: int = 2,
) -> DataFrame:
    """Incrementally update distances from ``source`` with follow events and return the changes.

    The stored ``distances`` table holds the shortest-path tree; if it is missing, it is initialized
    from the graph before the events. Only changed rows are merged into it. The events are merged
    into the stored ``edges`` table, so later runs need only their new events. The distances are
    tagged with the version of the edges they were computed from.
    """
    edges = read_table(spark, data_dir, "follow_edges")
    writer = OutputWriter(spark, output_dir)
    tree_table = writer.stored("distances", ["id"])
    edge_table = writer.stored("edges", ["src", "dst"])
    if tree_table.version is None:
        tree_table.replace(
            build_shortest_path_tree(
                edges, create_bigint_df(spark, id=[source]), weight_or_one()
            )
        )
    merge_events(
        edge_table, lambda: edges, read_table(spark, data_dir, "follow_events")
    )
    old_tree = tree_table.read()
    changed_pairs = materialize(pairs_changed_since(edge_table, tree_table.version))
    new_edges = materialize(get_current_edges(edge_table.read()).drop("changed_at"))
    new_tree = repair_tree(old_tree, new_edges, changed_pairs, weight_or_one())
    tree_table.revise(
        old_tree.join(new_tree, "id", "left_anti"),
        new_tree.subtract(old_tree),
        edge_table.version,
    )
    comparison = old_tree.selectExpr("id", "distance AS old_distance").join(
        new_tree.selectExpr("id", "distance AS new_distance"), "id", "full"
    )
    distances = comparison.fillna({"old_distance": math.inf, "new_distance": math.inf})
    return distances.where("old_distance != new_distance")


SHORTEST_PATHS_REFRESH_SQL = f"""{GRAPH_CTES},
graphs AS (
    SELECT false AS changed, * FROM costed
    UNION ALL SELECT true, src, dst, coalesce(weight, 1) FROM changed_edges),
found(changed, id, distance) USING KEY (changed, id) AS (
    SELECT unnest([false, true]), 2::BIGINT, 0::DOUBLE
    UNION ALL
    SELECT s.changed, dst, min(s.distance + cost)
    FROM found s JOIN graphs g ON src = s.id AND g.changed = s.changed
    LEFT JOIN recurring.found known ON known.changed = s.changed AND known.id = dst
    WHERE known.id IS NULL OR s.distance + cost < known.distance GROUP BY s.changed, dst)
SELECT id, coalesce(min(distance) FILTER (NOT changed), 'infinity') AS old_distance,
       coalesce(min(distance) FILTER (changed), 'infinity') AS new_distance
FROM found GROUP BY id HAVING old_distance <> new_distance
"""


def pregel_round_limit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_steps: int = 5,
) -> DataFrame:
    """Use Pregel to find the maximum-cost walk of at most ``max_steps`` edges into each account.

    In this job an edge's cost is its weight plus one. Message passing never converges on a cycle,
    so the run stops after ``max_steps`` supersteps; ``active`` flags the accounts that were still
    receiving messages. The ``run`` report records the superstep count and whether it converged.
    """
    graph = read_graph(spark, data_dir).map_edges(cost=weight_plus_one())
    # Negate costs so that a single min picks the highest cost, breaking ties by hops, then origin.
    initial_graph = graph.project_vertices(
        walk=expr("named_struct('debt', 0L, 'hops', 0, 'origin', id)")
    )
    extended_walk = col("src.walk").withField("debt", expr("src.walk.debt - edge.cost"))
    result = initial_graph.pregel(
        to_dst=extended_walk.withField("hops", expr("src.walk.hops + 1")),
        merge=F.min("msg"),
        update={"walk": least("walk", "msg")},
        ends=["src"],
        max_steps=max_steps,
    )
    OutputWriter(spark, output_dir).report(
        "run", steps=result.steps, converged=result.converged
    )
    return result.state.selectExpr("id", "-walk.debt AS cost", "walk.origin", "active")


PREGEL_ROUND_LIMIT_SQL = f"""{GRAPH_CTES},
walks(id, hops, best) AS (
    SELECT id, 0, struct_pack(debt := 0::BIGINT, origin := id) FROM vertices
    UNION ALL
    SELECT dst, hops + 1,
           min(struct_pack(debt := best.debt - 1 - cost::BIGINT, origin := best.origin))
    FROM walks JOIN costed ON src = id WHERE hops < 5 GROUP BY dst, hops)
SELECT id, -best.debt AS cost, best.origin, max(hops) OVER (PARTITION BY id) = 5 AS active
FROM walks QUALIFY row_number() OVER (PARTITION BY id ORDER BY best.debt, hops) = 1
"""
