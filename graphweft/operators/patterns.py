"""Graph pattern matching over typed edges, with predicates on nodes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    array_position,
    col,
    count,
)

from graphweft.operators.edges import links
from graphweft.plans.checkpoints import materialize
from graphweft.plans.frames import union_by_name
from graphweft.plans.skew import join_many_to_many, salted_lookup_join


class Edge(NamedTuple):
    """An edge of a given ``type`` between two pattern variables."""

    src: str
    type: str
    dst: str

    @property
    def ends(self) -> list[str]:
        """The source and destination variables."""
        return [self.src, self.dst]


@dataclass(frozen=True)
class Pattern:
    """A graph pattern of required edges, absent edges and node predicates per variable.

    The ``required`` edges must connect all variables. Matching starts from the first edge, so put
    a selective one there. A variable with a predicate only matches ids whose node satisfies it.
    """

    required: Sequence[Edge]
    absent: Sequence[Edge] = ()
    where: Mapping[str, Column | str] = field(default_factory=dict)

    def variables(self) -> list[str]:
        """Return the variables in join order, preferring those with most edges to bound ones."""
        edges = [*self.required, *self.absent]
        if not self.required or any(edge.src == edge.dst for edge in edges):
            raise ValueError(
                "a pattern needs a required edge, and an edge needs two variables"
            )
        bound = self.required[0].ends
        while unbound := sorted(
            {*self.where, *(end for e in edges for end in e.ends)} - {*bound}
        ):
            next_var = max(
                unbound,
                key=lambda var: len(_get_connecting_edges(self.required, var, bound)),
            )
            if not _get_connecting_edges(self.required, next_var, bound):
                raise ValueError(f"no required edges lead to {unbound}")
            bound.append(next_var)
        return bound


def find_matches(
    pattern: Pattern, edges: Mapping[str, DataFrame], nodes: DataFrame | None = None
) -> DataFrame:
    """Return one row per match, with a column per variable and a distinct id in each.

    ``edges`` maps each edge type to a DataFrame; edges are deduplicated and self-loops never match.
    ``nodes`` has one row per ``id``. Node predicates filter the edges before they are joined, and
    each absent edge is anti-joined as soon as both its endpoints are bound.
    """
    variables = pattern.variables()
    pairs = {
        edge: _get_candidate_pairs(pattern, edge, edges[edge.type], nodes)
        for edge in pattern.required
    }
    first_edge, *other_edges = pairs
    matches = pairs[first_edge]
    for num_bound, var in enumerate(variables[1:], 1):
        edge_dfs = [
            pairs[edge]
            for edge in _get_connecting_edges(other_edges, var, variables[:num_bound])
        ]
        if var in matches.columns:
            matches = _filter_matches(matches, edge_dfs)
        else:
            matches = _extend_matches(matches, var, edge_dfs)
        for edge in _get_connecting_edges(pattern.absent, var, variables[:num_bound]):
            forbidden = links(edges[edge.type]).toDF(*edge.ends)
            matches = materialize(
                salted_lookup_join(matches, forbidden, edge.ends, "left_anti")
            )
    return matches.select(variables)


def _get_connecting_edges(
    edges: Sequence[Edge], var: str, bound: Sequence[str]
) -> list[Edge]:
    return [
        edge for edge in edges if var in edge.ends and {*edge.ends} <= {var, *bound}
    ]


def _get_candidate_pairs(
    pattern: Pattern, edge: Edge, edge_df: DataFrame, nodes: DataFrame | None
) -> DataFrame:
    for endpoint, var in zip(("src", "dst"), edge.ends):
        if var in pattern.where:
            eligible = nodes.where(pattern.where[var]).select(col("id").alias(endpoint))
            edge_df = salted_lookup_join(edge_df, eligible, endpoint, "left_semi")
    return materialize(links(edge_df).toDF(*edge.ends))


def _filter_matches(matches: DataFrame, edge_dfs: Sequence[DataFrame]) -> DataFrame:
    for pairs in edge_dfs:
        matches = salted_lookup_join(
            materialize(matches), pairs, pairs.columns, "left_semi"
        )
    return matches


def _extend_matches(
    matches: DataFrame, var: str, edge_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Bind ``var``, which each of ``edge_dfs`` connects to an already bound variable.

    Each partial match is expanded along the edge with the lowest fan-out, and the other edges are
    applied as semi-joins. This avoids expanding a hub when a low-degree vertex is available.
    """
    join_keys = [next(end for end in pairs.columns if end != var) for pairs in edge_dfs]
    fan_out_cols = [f"_fan{i}" for i in range(len(edge_dfs))]
    with_fan_outs = matches
    for pairs, join_key, fan_out_col in zip(edge_dfs, join_keys, fan_out_cols):
        fan_outs = pairs.groupBy(join_key).agg(count("*").alias(fan_out_col))
        with_fan_outs = materialize(
            salted_lookup_join(with_fan_outs, fan_outs, join_key)
        )
    min_index = (
        array_position(array(*fan_out_cols), array_min(array(*fan_out_cols))) - 1
    )
    branches = []
    for i, (pairs, join_key) in enumerate(zip(edge_dfs, join_keys)):
        to_expand = with_fan_outs.where(min_index == i).select(matches.columns)
        expanded = join_many_to_many(to_expand, pairs, join_key)
        candidates = expanded.where(~array_contains(array(*matches.columns), col(var)))
        branches.append(
            _filter_matches(candidates, [*edge_dfs[:i], *edge_dfs[i + 1 :]])
        )
    return materialize(union_by_name(branches))
