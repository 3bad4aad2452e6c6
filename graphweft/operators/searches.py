"""Searches over packed edges that start from a few vertices and reach much of the graph.

These searches can end with hundreds of steps that each improve only a few vertices. Such steps are
cheap here, whereas ``propagate_minimum`` aggregates a row for every reached vertex in every step.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit

from graphweft.functions.weights import required
from graphweft.operators.edges import drop_self_loops
from graphweft.plans.checkpoints import materialize
from graphweft.plans.iteration import Test
from graphweft.plans.packing import (
    Arrays,
    Block,
    MessageBatch,
    PackedEdges,
    packed_edges,
    take_arrays,
)

# Maps the state and ``id`` of each edge's source, plus the edge weights, to the message values.
RelaxFn = Callable[[Arrays, np.ndarray | None], Arrays]

_CONVERGENCE_CHECK_INTERVAL = 4


def relax(
    packed: PackedEdges,
    start: DataFrame,
    offer: RelaxFn,
    compared: Sequence[str],
    *,
    lane: str | None = None,
    unfinished: Test | None = None,
) -> DataFrame:
    """Update each vertex to its minimum incoming message, ordered by the ``compared`` columns.

    On a tie, a vertex keeps its current value. Only vertices that improved in the previous step
    send messages, starting with those that ``start`` marks ``active``. Returns ``packed.rows()``.
    """

    def send(block: Block, state: Arrays) -> MessageBatch:
        src_idx, edge_idx = block.leaving(state["active"])
        weights = None if block.weights is None else block.weights[edge_idx]
        values = offer(take_arrays(state | {"id": block.ids}, src_idx), weights)
        slots = block.slots[edge_idx].astype(np.intp)
        min_idx = _argmin_per_group(
            slots, block.bounds[-1], [values[name] for name in compared]
        )
        return MessageBatch(slots[min_idx], take_arrays(values, min_idx))

    def receive(block: Block, state: Arrays, messages: MessageBatch) -> Arrays:
        active = np.zeros(len(block.ids), bool)
        active[messages.to] = True
        revisited = np.flatnonzero(active & state["reached"])
        candidates = [
            np.append(messages.values[name], state[name][revisited])
            for name in compared
        ]
        min_idx = _argmin_per_group(
            np.append(messages.to, revisited), len(active), candidates
        )
        min_idx = min_idx[min_idx < len(messages.to)]
        improved = messages.to[min_idx]
        for name in value_cols:
            state[name][improved] = messages.values[name][min_idx]
        active[revisited], active[improved] = False, True
        return {"active": active}

    value_cols = [name for name in start.columns if name not in ("id", "active", lane)]
    packed.begin(start, send, lane)
    while unfinished(packed.rows()) if unfinished else packed.sending():
        packed.advance([receive] * _CONVERGENCE_CHECK_INTERVAL, send)
    return packed.rows()


def find_reachable_ids(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the ids of ``sources``, which must be distinct, and all ids reachable from them."""
    start = sources.selectExpr("id", "true AS active")
    with packed_edges(edges.select("src", "dst"), start) as packed:
        return materialize(
            relax(packed, start, lambda src_state, weights: {}, []).select("id")
        )


def find_widest_paths(edges: DataFrame, source: int, width: Column) -> DataFrame:
    """Return ``(id, width)``, the maximum bottleneck width over all paths from ``source``.

    ``width`` is an integer expression over the edge columns. The source itself is excluded.
    """

    def update_bottleneck(src_state: Arrays, weights: np.ndarray) -> Arrays:
        return {"best": np.maximum(src_state["best"], weights)}

    inverted_width = bitwise_not(required(width)).alias("weight")
    weighted_edges = drop_self_loops(edges).select("src", "dst", inverted_width)
    first_hops = weighted_edges.where(col("src") == source).groupBy(
        col("dst").alias("id")
    )
    start = materialize(
        first_hops.agg(F.min("weight").alias("best"), lit(True).alias("active"))
    )
    with packed_edges(weighted_edges, start) as packed:
        reached = materialize(relax(packed, start, update_bottleneck, ["best"]))
    return reached.where(col("id") != source).select(
        "id", bitwise_not("best").alias("width")
    )


def _argmin_per_group(
    groups: np.ndarray, num_groups: int, columns: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the index of the minimum entry in each non-empty group; ties go to the last entry.

    As in SQL, NaN is greater than every number.
    """
    indices = np.arange(len(groups))
    for column in columns:
        values = column[indices]
        group_min = np.empty(num_groups, column.dtype)
        group_min[groups] = values
        (np.fmin if column.dtype.kind == "f" else np.minimum).at(
            group_min, groups, values
        )
        min_per_entry = group_min[groups]
        is_min = (values == min_per_entry) | np.isnan(min_per_entry)
        indices, groups = indices[is_min], groups[is_min]
    argmin = np.full(num_groups, -1, np.int32)
    argmin[groups] = indices
    return argmin[argmin >= 0]
