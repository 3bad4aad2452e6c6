"""Longest paths in a graph that is expected to be acyclic.

Vertices are finalized in topological order: a vertex sends once it has received a message on every
incoming edge. Each edge therefore carries at most one message, and a step processes only pending
vertices that have started receiving. The algorithm terminates on any input; the vertices that are
never finalized are exactly those on a cycle or downstream of one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from graphweft.errors import CycleError
from graphweft.functions.weights import required
from graphweft.operators.degrees import degree_table
from graphweft.operators.edges import reverse
from graphweft.plans.checkpoints import materialize
from graphweft.plans.iteration import pinned_edges
from graphweft.plans.skew import HotKeys, salted_lookup_join

# ``debt`` is the negated path cost, so a single min orders by highest cost, then hops, then origin.
_EMPTY_PATH = "named_struct('debt', 0L, 'hops', 0, 'origin', {0})"
_EXTENDED_PATH = (
    "named_struct('debt', {0}.debt - _{0}, 'hops', {0}.hops + 1, 'origin', {0}.origin)"
)


def longest_paths(
    edges: DataFrame,
    costs: Mapping[str, Column],
    ids: DataFrame | None = None,
    *,
    allow_cycles: bool = False,
) -> DataFrame:
    """Return the longest path ending at each endpoint and each of ``ids``, for each cost.

    ``costs`` maps names to edge cost expressions. Each name produces two columns: ``<name>``, the
    maximum total cost (at least 0, for the empty path), and ``<name>_origin``, the start of that
    path. Ties are broken by fewest edges, then smallest origin. A cycle raises ``CycleError``; with
    ``allow_cycles``, the affected vertices get nulls and have ``cyclic`` set instead.
    """
    in_degrees = materialize(degree_table(edges, ids).select("id", "in_degree"))
    empty_paths = (f"{_EMPTY_PATH.format('id')} AS {name}" for name in costs)
    initial_state = in_degrees.where("in_degree = 0").selectExpr(
        "id", "0L AS heard", "in_degree", *empty_paths
    )
    candidate_paths = (
        f"least({_EXTENDED_PATH.format(name)}, {_EMPTY_PATH.format('dst')})"
        for name in costs
    )
    message_exprs = ["dst", "1L", "dst_in_degree", *candidate_paths]
    merge_aggs = [
        F.sum("heard").alias("heard"),
        *(F.min(n).alias(n) for n in ("in_degree", *costs)),
    ]
    weighted_edges = edges.select(
        "src", "dst", *(required(costs[n]).alias(f"_{n}") for n in costs)
    )
    hot_keys = HotKeys.of(edges, "src", "dst")
    edges_with_in_degree = hot_keys.join(
        weighted_edges, in_degrees.toDF("dst", "dst_in_degree"), "dst"
    )
    with pinned_edges(edges_with_in_degree, hot=hot_keys) as pinned:

        def step(state: DataFrame) -> DataFrame:
            messages = pinned.leaving(state.where("heard = in_degree")).selectExpr(
                message_exprs
            )
            return (
                state.where("heard < in_degree")
                .union(messages)
                .groupBy("id")
                .agg(*merge_aggs)
            )

        finalized = pinned.unfold(initial_state, step, emitted="heard = in_degree")

    output_exprs = [
        column
        for name in costs
        for column in (f"0 - {name}.debt AS {name}", f"{name}.origin AS {name}_origin")
    ]
    paths = in_degrees.join(finalized, "id", "left").selectExpr(
        "id", *output_exprs, "heard IS NULL cyclic"
    )
    if not allow_cycles and (num_cyclic := paths.where("cyclic").count()):
        raise CycleError(f"{num_cyclic} vertices lie on a cycle or downstream of one")
    return paths


def find_cycle_affected_ids(edges: DataFrame) -> DataFrame:
    """Return the ids that are on a cycle (including a self-loop) or reachable from one."""
    return longest_paths(edges, {}, allow_cycles=True).where("cyclic").select("id")


def compute_path_slack(edges: DataFrame, cost: Column) -> DataFrame:
    """Run critical-path analysis on the subgraph that is not affected by cycles.

    ``cost_to`` and ``cost_from`` are the costs of the longest paths that end and start at a vertex.
    ``slack`` is the cost of the critical path minus their sum.
    """
    forward_paths = longest_paths(edges, {"cost_to": cost}, allow_cycles=True).where(
        "NOT cyclic"
    )
    # Ancestors of an unaffected vertex are also unaffected, so filtering on ``dst`` is enough.
    weighted_edges = edges.select("src", "dst", cost.alias("cost"))
    acyclic_edges = materialize(
        salted_lookup_join(
            weighted_edges, forward_paths.selectExpr("id AS dst"), "dst", "left_semi"
        )
    )
    backward_paths = longest_paths(
        reverse(acyclic_edges), {"cost_from": col("cost")}, forward_paths.select("id")
    )
    critical_path_cost = forward_paths.agg(F.max("cost_to")).first()[0] or 0
    slack = lit(critical_path_cost) - col("cost_to") - col("cost_from")
    return forward_paths.join(backward_paths, "id").select(
        "id", "cost_to", "cost_from", slack.alias("slack")
    )
