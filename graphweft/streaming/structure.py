"""Incrementally maintain a graph's edges, degrees, oldest followers and connected components.

Tables are bucketed so that each batch reads only the rows of the affected accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, struct

from graphweft.graph import Graph
from graphweft.operators.changes import (
    FOLLOW,
    filter_edge_changes,
    filter_follow_events,
)
from graphweft.operators.components import connected_components, find_component_merges
from graphweft.operators.degrees import degree_table
from graphweft.operators.edges import get_endpoints
from graphweft.plans.checkpoints import materialize
from graphweft.plans.frames import union_by_name
from graphweft.plans.sessions import rebind_to_session
from graphweft.plans.skew import salted_lookup_join, get_bounded_task_session
from graphweft.sources.stored import DELETED, VersionedTable
from graphweft.sources.text_files import (
    extract_edges,
    filter_malformed_lines,
    parse_edge_lines,
)
from graphweft.streaming.flow import StreamingFlow, deduplicate_events

# Schemas of the output tables.
DEGREES_SCHEMA = "id BIGINT, in_degree BIGINT, out_degree BIGINT"
EDGE_STATES_SCHEMA = (
    "src BIGINT, dst BIGINT, active BOOLEAN, weight INT, changed_at TIMESTAMP_LTZ, "
    "event_count BIGINT"
)

_EDGE_KEYS = ["src", "dst"]


def ingest_edge_lines(
    lines: DataFrame,
    edges: VersionedTable,
    quarantine: VersionedTable,
    degrees: VersionedTable,
) -> StreamingFlow:
    """Append edges from a stream of lines, quarantine malformed lines and update degrees."""

    def write_batch(batch_df: DataFrame, version: int) -> None:
        edges.append(extract_edges(batch_df), version)
        quarantine.append(filter_malformed_lines(batch_df), version)
        deltas = degree_table(extract_edges(batch_df))
        previous = degrees.rows_for(deltas.select("id"), version - 1)
        totals = deltas.join(
            previous.toDF("id", "in_before", "out_before"), "id", "left"
        ).selectExpr(
            "id",
            "in_degree + coalesce(in_before, 0) AS in_degree",
            "out_degree + coalesce(out_before, 0) AS out_degree",
        )
        degrees.upsert(totals, version)

    return StreamingFlow(parse_edge_lines(lines), "append", write_batch)


def track_edge_states(
    events: DataFrame, table: VersionedTable, lateness: str | None = None
) -> StreamingFlow:
    """Upsert each edge's latest state by event time into ``table``, regardless of arrival order."""
    latest_event = F.max(struct("event_time", "event_id", "kind", "weight")).alias(
        "last"
    )
    changes = deduplicate_events(filter_edge_changes(events), lateness)
    pairs = changes.groupBy("src", "dst").agg(
        latest_event, count("*").alias("event_count")
    )
    edge_states = pairs.withColumn("active", col("last.kind") == FOLLOW).selectExpr(
        "src",
        "dst",
        "active",
        "if(active, last.weight, NULL) AS weight",
        "last.event_time AS changed_at",
        "event_count",
    )
    return StreamingFlow(edge_states, "update", table.upsert)


def oldest_followers(
    events: DataFrame,
    initial_edges: DataFrame,
    profiles: VersionedTable,
    follows: VersionedTable,
    table: VersionedTable,
) -> StreamingFlow:
    """Maintain each account's follower count and oldest follower in ``table``.

    State is initialized from ``initial_edges``. Each batch updates the counts incrementally and
    compares new followers with the current oldest. ``follows`` stores the active edges with the
    follower's age, bucketed by ``dst``. An account's oldest follower is recomputed from all its
    followers only when the current one unfollows.
    """
    if table.version is None:
        pairs = materialize(initial_edges.select("src", "dst").distinct())
        follows.replace(_with_profile(pairs, profiles.read(), "age"), version=0)
        oldest = _aggregate_oldest_follower(
            follows.read(0).withColumn("followers", lit(1))
        )
        table.replace(_with_follower_names(oldest, profiles.read()), version=0)

    def write_batch(batch_df: DataFrame, version: int) -> None:
        follower_profiles = profiles.rows_for(batch_df.select("src"))
        batch_df = materialize(_with_profile(batch_df, follower_profiles, "age"))
        follows.upsert(batch_df, version)
        accounts = batch_df.select("dst")
        replaced_edges = follows.rows_for(accounts, version - 1).join(
            batch_df, _EDGE_KEYS, "left_semi"
        )
        previous = table.rows_for(accounts, version - 1).selectExpr(
            "id AS dst", "followers", "follower_id AS src", "follower_age AS age"
        )
        previous = materialize(
            previous.join(batch_df.drop("age"), _EDGE_KEYS, "left").fillna(
                {DELETED: False}
            )
        )
        contributions = [
            previous.select("dst", "followers"),
            replaced_edges.selectExpr("dst", "-1 AS followers"),
            batch_df.where(~col(DELETED)).withColumn("followers", lit(1)),
            previous.where(~col(DELETED)).drop("followers"),
            follows.rows_for(previous.where(DELETED).select("dst"), version),
        ]
        oldest = _aggregate_oldest_follower(union_by_name(contributions))
        updates = _with_follower_names(oldest, profiles.rows_for(oldest.select("src")))
        table.revise(previous.selectExpr("dst AS id"), updates, version)

    latest_kind = max_by("kind", struct("event_time", "event_id"))
    pairs = (
        filter_edge_changes(events)
        .groupBy(_EDGE_KEYS)
        .agg((latest_kind != FOLLOW).alias(DELETED))
    )
    return StreamingFlow(pairs, "update", write_batch)


def track_components(
    events: DataFrame,
    initial_graph: Graph,
    members: VersionedTable,
    table: VersionedTable,
) -> StreamingFlow:
    """Maintain the connected components of ``initial_graph`` plus all follows seen in ``table``.

    ``members`` stores the same rows bucketed by ``component``, so a component can be relabelled
    without a full scan. Duplicate edges do not change the components, so the streaming query is
    stateless.
    """
    if table.version is None:
        initial_components = connected_components(
            initial_graph.edges, initial_graph.ids
        )
        members.replace(
            initial_components.selectExpr(
                "id", "component", "component AS first_component"
            ),
            0,
        )
        table.replace(members.read(0), 0)

    def write_batch(new_edges: DataFrame, version: int) -> None:
        new_edges = rebind_to_session(
            new_edges, get_bounded_task_session(table.spark, new_edges.count())
        )
        endpoints = get_endpoints(new_edges)
        affected = endpoints.join(
            table.rows_for(endpoints, version - 1), "id", "left"
        ).selectExpr(
            "id", "coalesce(component, id) AS component", "component IS NULL AS new"
        )
        affected = materialize(affected)
        merges = find_component_merges(affected.drop("new"), new_edges)
        stale_members = materialize(
            members.rows_for(merges.select("component"), version - 1)
        )
        to_relabel = union_by_name([stale_members, affected.where("new")])
        relabelled = salted_lookup_join(
            to_relabel, merges, "component", "left"
        ).selectExpr(
            "id", "coalesce(renamed, component) AS component", "first_component"
        )
        relabelled = materialize(relabelled)
        members.revise(stale_members, relabelled, version)
        table.upsert(relabelled, version)

    return StreamingFlow(
        filter_follow_events(events).select(_EDGE_KEYS), "append", write_batch
    )


def _with_profile(df: DataFrame, profiles: DataFrame, column: str) -> DataFrame:
    return salted_lookup_join(
        df, profiles.selectExpr("id AS src", column), "src", "left"
    )


def _aggregate_oldest_follower(contributions: DataFrame) -> DataFrame:
    """Return the follower count, oldest ``src`` and its ``age`` for each ``dst`` with followers."""
    # Bitwise NOT reverses the id order without overflow, so ties go to the smallest id.
    oldest = expr("max(struct(age, ~src AS tie)) AS best")
    totals = contributions.groupBy("dst").agg(
        F.sum("followers").alias("followers"), oldest
    )
    result = totals.where("followers > 0").selectExpr(
        "dst", "followers", "~best.tie src", "best.age"
    )
    return materialize(result)


def _with_follower_names(oldest: DataFrame, profiles: DataFrame) -> DataFrame:
    return _with_profile(oldest, profiles, "name").selectExpr(
        "dst AS id",
        "followers",
        "src AS follower_id",
        "name follower_name",
        "age follower_age",
    )
