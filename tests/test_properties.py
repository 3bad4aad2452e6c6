"""Property-based tests of graph invariants."""

import math
from itertools import pairwise

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from graphweft import Graph
from graphweft.errors import NegativeCycleError
from graphweft.operators.shortest_paths import build_shortest_path_tree
from graphweft.plans.frames import create_bigint_df
from tests.support.compare import collect_by_id

property_test_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def edge_lists(min_weight):
    vertex = st.integers(0, 9)
    edge = st.tuples(vertex, vertex, st.integers(min_weight, 6))
    return st.lists(edge, min_size=12, max_size=30)


def make_edge_df(spark, edges):
    return create_bigint_df(spark, **dict(zip(("src", "dst", "weight"), zip(*edges))))


def bellman_ford(edges, source):
    """Return shortest distances from the source, or None if a negative cycle is reachable."""
    distances = {source: 0}
    for _ in range(len(edges) + 2):
        previous = dict(distances)
        for src, dst, weight in edges:
            if distances.get(src, math.inf) + weight < distances.get(dst, math.inf):
                distances[dst] = distances[src] + weight
        if distances == previous:
            return distances
    return None


@property_test_settings
@given(edge_lists(0))
def test_degree_sum_and_triplet_count_are_consistent_with_edge_count(spark, edges):
    graph = Graph.from_tables(
        create_bigint_df(spark, id=[1, 1], age=[2, 3]), make_edge_df(spark, edges)
    )
    assert sum(collect_by_id(graph.degrees()).values()) == 2 * len(edges)
    assert graph.triplets().count() == len(edges)


@property_test_settings
@given(edge_lists(0))
def test_every_route_is_a_valid_shortest_path(spark, edges):
    source = edges[0][0]
    routes = Graph.from_edges(make_edge_df(spark, edges)).shortest_paths(
        source, col("weight")
    )
    reached = {vertex: row for vertex, row in collect_by_id(routes).items() if row[1]}
    assert {vertex: row[0] for vertex, row in reached.items()} == bellman_ford(
        edges, source
    )
    for vertex, (distance, route) in reached.items():
        costs = (
            min(edge[2] for edge in edges if edge[:2] == hop) for hop in pairwise(route)
        )
        assert (route[0], route[-1], sum(costs)) == (source, vertex, distance)


@property_test_settings
@given(edge_lists(-3))
@example(
    [
        (0, 1, 1),
        (1, 2, 1),
        (2, 3, 1),
        (3, 1, -3),
        *((0, leaf, 1) for leaf in range(4, 999)),
    ]
)
@example([(0, 0, -1)])
def test_shortest_path_tree_raises_iff_negative_cycle_is_reachable(spark, edges):
    def compute_distances():
        sources = create_bigint_df(spark, id=[edges[0][0]])
        return collect_by_id(
            build_shortest_path_tree(
                make_edge_df(spark, edges), sources, col("weight")
            )["id", "distance"]
        )

    expected = bellman_ford(edges, edges[0][0])
    if expected is None:
        with pytest.raises(NegativeCycleError):
            compute_distances()
    else:
        assert compute_distances() == expected
