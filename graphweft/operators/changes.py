"""Apply change logs to vertex and edge tables.

Merges are idempotent and independent of arrival order. A stored table holds *records*: each tracks
the change that produced it and remains as a tombstone when its edge or account is deleted. A
late-arriving older change therefore cannot overwrite a newer one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from graphweft.plans.ordering import latest_per_key
from graphweft.sources.stored import VersionedTable

FOLLOW, UNFOLLOW = "follow", "unfollow"

_EDGE_KEYS = ["src", "dst"]
_EVENT_ORDER = ["event_time", "event_id"]
_UPDATE_ORDER = ["updated_at", "update_id"]


def filter_follow_events(events: DataFrame) -> DataFrame:
    """Return the events that create an edge."""
    return events.where(col("kind") == FOLLOW)


def filter_edge_changes(events: DataFrame) -> DataFrame:
    """Return the events that create or remove an edge."""
    return events.where(col("kind").isin(FOLLOW, UNFOLLOW))


def get_latest_edge_events(events: DataFrame) -> DataFrame:
    """Return the latest follow or unfollow per ``(src, dst)``, by event time and then event id."""
    changes = filter_edge_changes(events).select(
        *_EDGE_KEYS, "kind", "weight", *_EVENT_ORDER
    )
    return latest_per_key(changes, _EDGE_KEYS, _EVENT_ORDER)


def merge_events(
    table: VersionedTable,
    load_initial_edges: Callable[[], DataFrame],
    events: DataFrame,
) -> None:
    """Upsert ``events`` into a table of edge records as a new version.

    A new table is first populated from ``load_initial_edges``. An event replaces all edges of its
    pair: a follow leaves one edge and an unfollow leaves none.
    """
    if table.version is None:
        table.replace(to_edge_records(load_initial_edges()))
    table.upsert(get_changed_edge_records(table.read(), events))


def pairs_changed_since(table: VersionedTable, version: int) -> DataFrame:
    """Return the ``(src, dst)`` pairs whose record was changed by an event after ``version``."""
    current, previous = (
        table.read(as_of).where("event_id IS NOT NULL") for as_of in (None, version)
    )
    return current.join(previous, [*_EDGE_KEYS, *_EVENT_ORDER], "left_anti").select(
        _EDGE_KEYS
    )


def to_edge_records(edges: DataFrame) -> DataFrame:
    """Convert an edge table to initial records with no event applied."""
    return edges.selectExpr(
        "src",
        "dst",
        f"'{FOLLOW}' AS kind",
        "weight",
        "CAST(NULL AS TIMESTAMP_LTZ) AS event_time",
        "CAST(NULL AS BIGINT) AS event_id",
    )


def get_changed_edge_records(records: DataFrame, events: DataFrame) -> DataFrame:
    """Return the record to upsert for each pair with an event newer than its stored record."""
    return _filter_newer_records(
        get_latest_edge_events(events), records, _EDGE_KEYS, _EVENT_ORDER
    ).select(*records.columns)


def get_current_edges(records: DataFrame) -> DataFrame:
    """Return ``(src, dst, weight, changed_at)`` for the edges that currently exist."""
    return filter_follow_events(records).selectExpr(
        *_EDGE_KEYS, "weight", "event_time AS changed_at"
    )


def get_latest_profile_updates(updates: DataFrame) -> DataFrame:
    """Return the latest profile update per id, by update time and then update id."""
    return latest_per_key(updates, ["id"], _UPDATE_ORDER)


def to_profile_records(profiles: DataFrame) -> DataFrame:
    """Convert a vertex table to initial records with no update applied, flagged as ``listed``."""
    return profiles.selectExpr(
        "id",
        "name",
        "age",
        "false AS deleted",
        "CAST(NULL AS TIMESTAMP_LTZ) AS updated_at",
        "CAST(NULL AS BIGINT) AS update_id",
        "true AS listed",
    )


def get_changed_profile_records(records: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the record to upsert for each id with an update newer than its stored record."""
    newer = _filter_newer_records(
        get_latest_profile_updates(updates), records, ["id"], _UPDATE_ORDER
    )
    flagged = newer.join(records.select("id", "listed"), "id", "left").fillna(
        {"listed": False}
    )
    return flagged.select(*records.columns)


def get_current_profiles(records: DataFrame) -> DataFrame:
    """Return ``(id, name, age, status, updated_at)`` for the accounts that are not deleted."""
    status = (
        "if(updated_at IS NULL, 'kept', if(listed, 'updated', 'inserted')) AS status"
    )
    return records.where("NOT deleted").selectExpr(
        "id", "name", "age", status, "updated_at"
    )


def _filter_newer_records(
    latest: DataFrame, records: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    sort_key = struct(*order_by)
    applied = records.where(col(order_by[0]).isNotNull()).select(
        *keys, sort_key.alias("applied")
    )
    joined = latest.join(applied, keys, "left")
    return joined.where(col("applied").isNull() | (sort_key > col("applied"))).drop(
        "applied"
    )
