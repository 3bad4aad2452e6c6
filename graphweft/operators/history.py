"""Validity periods of follow edges (SCD Type 2), for point-in-time queries on the graph."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit

from graphweft.operators.changes import FOLLOW, filter_edge_changes
from graphweft.plans.checkpoints import materialize
from graphweft.plans.frames import union_by_name
from graphweft.plans.ordering import add_row_numbers_per_key
from graphweft.plans.skew import HotKeys, hash_keys_sql

_EDGE_KEYS = ["src", "dst"]


def build_validity_periods(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``(src, dst, period_no, valid_from, valid_to)``, where a null time is unbounded.

    Each pair in ``edges`` starts with an open period. In event time and event id order, a follow
    opens a period unless one is open, and an unfollow closes the open one. Events are numbered and
    compared with their predecessors across tasks, so a pair may have any number of events.
    """
    changes = filter_edge_changes(events).selectExpr(
        *_EDGE_KEYS, "event_time", "event_id", f"kind = '{FOLLOW}' AS opens"
    )
    changes = materialize(changes.distinct())
    changed_pairs = changes.select(_EDGE_KEYS).distinct().withColumn("opens", lit(True))
    initial_pairs = materialize(
        edges.select(_EDGE_KEYS).distinct().join(changed_pairs, _EDGE_KEYS, "left")
    )
    hot_keys = HotKeys.of(changes, hash_keys_sql(_EDGE_KEYS))

    all_events = union_by_name([changes, initial_pairs.where("opens")])
    ordered_events = add_row_numbers_per_key(
        all_events, _EDGE_KEYS, ["event_time", "event_id"], hot_keys
    )
    event_log = materialize(
        ordered_events.select(*_EDGE_KEYS, "place", "event_time", "opens")
    )
    previous = event_log.selectExpr(
        *_EDGE_KEYS, "place + 1 AS place", "opens AS was_open"
    )
    transitions = event_log.join(previous, [*_EDGE_KEYS, "place"], "left").where(
        "opens != (was_open IS TRUE)"
    )
    # Transitions alternate between opening and closing a period, and the first one always opens.
    numbered = add_row_numbers_per_key(
        materialize(transitions), _EDGE_KEYS, ["place"], hot_keys, name="turn"
    )
    periods = numbered.groupBy(
        *_EDGE_KEYS, expr("int((turn + 1) DIV 2) AS period_no")
    ).agg(
        expr("min(event_time) FILTER (WHERE opens) AS valid_from"),
        expr("min(event_time) FILTER (WHERE NOT opens) AS valid_to"),
    )
    return union_by_name(
        [
            periods,
            initial_pairs.where("opens IS NULL").selectExpr(
                *_EDGE_KEYS, "1 AS period_no"
            ),
        ]
    )


def get_edges_as_of(periods: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the ``(src, dst)`` pairs valid at ``timestamp``, using ``[valid_from, valid_to)``."""
    has_started = isnull("valid_from") | (col("valid_from") <= timestamp)
    has_not_ended = isnull("valid_to") | (col("valid_to") > timestamp)
    return periods.where(has_started & has_not_ended).select(_EDGE_KEYS)
