"""Multi-source breadth-first search (BFS) using bitmasks.

Each source is one bit of a 64-bit word, so one message serves up to 64 searches (Then et al.,
multi-source BFS). The state holds each vertex's visited bitmask and keeps its partitioning between
steps. A word is pruned from the state once all its searches have finished. The bits newly set in a
step are emitted as that step's BFS layer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr

from graphweft.operators.edges import add_reverse_edges, get_endpoints
from graphweft.plans.checkpoints import checkpoint, materialize
from graphweft.plans.frames import union_by_name
from graphweft.plans.iteration import UNROLL_LOAD_FACTOR, upsert_state, pinned_edges
from graphweft.plans.ordering import add_row_numbers
from graphweft.plans.skew import salted_lookup_join

# Maximum number of active words to broadcast when pruning finished searches from the state.
_MAX_BROADCAST_WORDS = 1_000_000

# If every vertex is a source, each step adds about a row per edge until the state is first counted.
_LINEAGE_ROWS_PER_EDGE = 5

# By that first count, a few landmarks have reached most vertices, which have several edges each.
_LANDMARK_ROWS_PER_EDGE = 1 / 3


def compute_landmark_hops(edges: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Return ``(id, landmark, hops_to, hops_from)`` for pairs connected in either direction.

    The hop count is null for a direction that has no path.
    """
    source_bits = _assign_source_bits(landmarks)
    searches = source_bits.withColumn("forward", expr("explode(array(true, false))"))
    load = _LANDMARK_ROWS_PER_EDGE * UNROLL_LOAD_FACTOR
    layers = _compute_bfs_layers(
        add_reverse_edges(edges), searches, lanes=["forward"], load=load
    )
    return (
        _explode_source_bits(layers, source_bits)
        .groupBy("id", col("source").alias("landmark"))
        .agg(
            expr("min(hops) FILTER (WHERE NOT forward) AS hops_to"),
            expr("min(hops) FILTER (WHERE forward) AS hops_from"),
        )
    )


def compute_lineage_sizes(edges: DataFrame) -> DataFrame:
    """Return exact descendant and ancestor counts for each endpoint.

    ``direct`` counts the ids one edge away, ``downline`` all descendants and ``upline`` all
    ancestors. ``depth`` is the distance to the farthest descendant. The counts come from the
    bitmasks, without enumerating reachable pairs. The cost still grows with the number of pairs,
    so this suits hierarchies; use the estimates in ``operators.sketches`` for strongly connected
    graphs.
    """
    source_bits = _assign_source_bits(edges.selectExpr("src AS id").distinct())
    layers = _compute_bfs_layers(
        edges, source_bits, load=_LINEAGE_ROWS_PER_EDGE * UNROLL_LOAD_FACTOR
    ).where("hops > 0")
    bitmask_counts = materialize(layers.groupBy("word", "fresh", "hops").count())
    partial_counts = [
        _explode_source_bits(bitmask_counts, source_bits).selectExpr(
            "source AS id", "hops", "count"
        ),
        layers.selectExpr("id", "bit_count(fresh) AS above"),
        get_endpoints(edges).selectExpr("id", "0 AS hops", "0L AS count", "0 AS above"),
    ]
    return (
        union_by_name(partial_counts)
        .groupBy("id")
        .agg(
            expr("sum(if(hops = 1, count, 0)) AS direct"),
            F.sum("count").alias("downline"),
            F.sum("above").alias("upline"),
            F.max("hops").alias("depth"),
        )
    )


def _assign_source_bits(sources: DataFrame) -> DataFrame:
    return add_row_numbers(sources, ["id"]).selectExpr(
        "id AS source",
        "(place - 1) DIV 64 AS word",
        "shiftleft(1L, int((place - 1) % 64)) AS bit",
    )


def _explode_source_bits(layers: DataFrame, source_bits: DataFrame) -> DataFrame:
    """Explode the ``fresh`` bitmask into one row per set bit and look up its ``source``."""
    bit_positions = "filter(sequence(0, 63), place -> bit_get(fresh, place) = 1)"
    set_bits = explode(
        expr(f"transform({bit_positions}, place -> shiftleft(1L, place))")
    )
    return salted_lookup_join(
        layers.withColumn("bit", set_bits), source_bits, ["word", "bit"]
    )


def _compute_bfs_layers(
    edges: DataFrame, source_bits: DataFrame, lanes: Sequence[str] = (), load: float = 1
) -> DataFrame:
    """Return the BFS layers as ``(id, word, hops, fresh)``.

    ``fresh`` is the bitmask of the sources that first reach ``id`` at distance ``hops``.
    """
    search_keys = ["word", *lanes]
    initial_state = source_bits.selectExpr(
        "source AS id", *search_keys, "0 AS hops", "bit AS seen", "bit AS fresh"
    )
    state_keys = ["id", *search_keys]
    message_aggs = [expr("max(hops) + 1"), expr("0L"), expr("bit_or(fresh)")]
    merge_aggs = [
        expr("max(hops) AS hops"),
        expr("bit_or(seen) | bit_or(heard) AS seen"),
        expr("bit_or(heard) & ~bit_or(seen) AS fresh"),
    ]

    def prune_finished_searches(state: DataFrame) -> DataFrame:
        active_words = checkpoint(
            state.where("fresh != 0").select(search_keys).distinct()
        )
        if active_words.count() > _MAX_BROADCAST_WORDS:
            return state
        return state.join(broadcast(active_words), search_keys, "left_semi")

    with pinned_edges(
        edges.select("src", "dst", *lanes), lanes=lanes, load=load
    ) as pinned:

        def step(state: DataFrame) -> DataFrame:
            visited = state.selectExpr(*state_keys, "hops", "seen", "0L AS heard")
            messages = pinned.leaving(state.where("fresh != 0")).withColumn(
                "id", col("dst")
            )
            return (
                upsert_state(visited, messages, state_keys, *message_aggs)
                .groupBy(state_keys)
                .agg(*merge_aggs)
            )

        layers = pinned.unfold(
            initial_state.repartition(*state_keys),
            step,
            "fresh != 0",
            prune=prune_finished_searches,
        )
    return layers.drop("seen")
