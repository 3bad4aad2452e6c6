"""Test the Graph API on a six-person network whose results can be verified by hand."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from graphweft import Graph
from graphweft.errors import CycleError, NegativeCycleError
from graphweft.functions.weights import weight_plus_one
from graphweft.jobs.followers import follower_report
from graphweft.jobs.ranking import pagerank_sorted
from graphweft.sources.tables import read_graph
from tests.support.compare import assert_same_rows, collect_by_id, collect_sorted_rows
from tests.support.networks import write_network

# The sample network: people as (id, name, age) and follows as (src, dst, weight).
PEOPLE = [
    (1, "Alice", 28),
    (2, "Bob", 27),
    (3, "Charlie", 65),
    (4, "David", 42),
    (5, "Ed", 55),
    (6, "Fran", 50),
]
FOLLOWS = [
    (2, 1, 7),
    (2, 4, 2),
    (3, 2, 4),
    (3, 6, 3),
    (4, 1, 1),
    (5, 2, 2),
    (5, 3, 8),
    (5, 6, 3),
]

UNREACHABLE = (math.inf, [])


@pytest.fixture(scope="module")
def sample(tmp_path_factory):
    return write_network(
        tmp_path_factory.mktemp("sample"), people=PEOPLE, follow_edges=FOLLOWS
    )


@pytest.fixture(scope="module")
def graph(spark, sample):
    return read_graph(spark, sample.dir)


@pytest.fixture
def graph_of(spark):
    schema = "src INT, dst INT, weight DOUBLE"
    return lambda *edges: Graph.from_edges(spark.createDataFrame(edges, schema))


def test_filters(graph):
    assert set(collect_by_id(graph.filter_vertices(col("age") > 30))) == {3, 4, 5, 6}
    assert_same_rows(graph.filter_edges("weight > 5"), [(2, 1, 7), (5, 3, 8)])
    names_df = graph.filter_triplets("edge.weight > 5").select("src.name", "dst.name")
    assert_same_rows(names_df, [("Bob", "Alice"), ("Ed", "Charlie")])


def test_maps_do_not_mutate_original_graph(graph):
    older_graph = graph.map_vertices(age=col("age") + 10)
    doubled_graph = graph.map_edges(weight=col("weight") * 2.0)
    assert_same_rows(
        older_graph.vertices, [(i, name, age + 10) for i, name, age in PEOPLE]
    )
    assert_same_rows(
        doubled_graph.edges, [(src, dst, 2.0 * weight) for src, dst, weight in FOLLOWS]
    )
    assert graph.project_vertices("name", seen=lit(0)).vertices.columns == [
        "id",
        "name",
        "seen",
    ]
    assert_same_rows(graph.vertices, PEOPLE)
    assert_same_rows(graph.reverse().reverse().edges, FOLLOWS)


def test_persist_caches_graph_without_changing_data(graph):
    cached = graph.persist()
    assert cached.edges.is_cached and collect_sorted_rows(
        cached.triplets()
    ) == collect_sorted_rows(graph.triplets())
    cached.unpersist()
    assert not graph.edges.is_cached


def test_key_columns_cannot_be_reassigned_or_dropped(graph):
    with pytest.raises(ValueError, match="cannot be assigned"):
        graph.map_vertices(ID=lit(1))
    with pytest.raises(ValueError, match="cannot be assigned"):
        graph.map_edges(dst=lit(1))
    with pytest.raises(ValueError, match="missing"):
        Graph(graph.vertices, graph.edges.drop("src"))


def test_subgraph_keeps_only_edges_with_both_endpoints(graph):
    subgraph = graph.subgraph("age >= 30")
    assert set(collect_by_id(subgraph.vertices)) == {3, 4, 5, 6}
    assert_same_rows(subgraph.edges, [(3, 6, 3), (5, 3, 8), (5, 6, 3)])
    assert_same_rows(graph.subgraph("age >= 30", "weight > 5").edges, [(5, 3, 8)])
    assert graph.subgraph(edges="weight > 5").vertices.count() == 6


def test_zero_degrees_are_omitted_unless_joined_to_vertices(graph):
    assert collect_by_id(graph.in_degrees()) == {1: 2, 2: 2, 3: 1, 4: 1, 6: 2}
    assert collect_by_id(graph.out_degrees()) == {2: 2, 3: 2, 4: 1, 5: 3}
    assert collect_by_id(graph.degrees()) == {1: 2, 2: 4, 3: 3, 4: 2, 5: 3, 6: 2}
    assert collect_by_id(graph.max_degrees()) == {
        "in": (1, 2),
        "out": (5, 3),
        "total": (2, 4),
    }
    vertices_by_id = collect_by_id(graph.with_degrees().vertices)
    assert (vertices_by_id[1], vertices_by_id[5]) == (
        ("Alice", 28, 2, 0),
        ("Ed", 55, 0, 3),
    )


def test_joins_keep_one_row_per_vertex_and_match_rows_with_null_values(spark, graph):
    updates_df = spark.createDataFrame(
        [(1, None), (2, 9), (2, 8), (77, 1)], "id LONG, age INT"
    )
    updated_graph = graph.join_vertices(updates_df, age=col("other.age"))
    assert collect_by_id(updated_graph.vertices.drop("name")) == {
        1: None,
        2: 8,
        3: 65,
        4: 42,
        5: 55,
        6: 50,
    }
    assert updated_graph.edges is graph.edges
    flagged_graph = graph.outer_join_vertices(
        updates_df, matched=col("other").isNotNull()
    )
    assert set(collect_by_id(flagged_graph.filter_vertices("matched"))) == {1, 2}


@pytest.mark.parametrize("update", [{"age": "'old'"}, {"age": "1L"}, {"height": "1"}])
def test_join_vertices_rejects_schema_changes(graph, update):
    with pytest.raises(TypeError):
        graph.join_vertices(
            graph.ids, **{name: expr(sql) for name, sql in update.items()}
        )


def test_from_tables_deduplicates_vertices_with_unorderable_properties(spark):
    rows = [(1, {"a": 2}), (1, {"a": 1}), (1, None)]
    vertices_df = spark.createDataFrame(rows, "id INT, tags MAP<STRING, INT>")
    graph = Graph.from_tables(
        vertices_df, spark.createDataFrame([(1, 2)], "src INT, dst INT")
    )
    assert collect_by_id(graph.vertices) == {1: {"a": 1}, 2: None}
    assert collect_sorted_rows(graph.triplets().select("src.tags", "dst.*")) == [
        ({"a": 1}, 2, None)
    ]


def test_aggregate_messages_sends_in_both_directions_and_skips_nulls(graph):
    totals_df = graph.aggregate_messages(
        F.sum("msg"),
        to_dst=expr("if(src.age > 50, edge.weight, NULL)"),
        to_src=lit(100),
    )
    assert collect_by_id(totals_df) == {2: 206, 3: 208, 4: 100, 5: 300, 6: 6}


def test_oldest_followers(spark, sample):
    assert collect_by_id(follower_report(spark, sample.dir).select("id", "line")) == {
        1: "David is the oldest follower of Alice.",
        2: "Charlie is the oldest follower of Bob.",
        3: "Ed is the oldest follower of Charlie.",
        4: "Bob is the oldest follower of David.",
        5: "Ed does not have any followers.",
        6: "Charlie is the oldest follower of Fran.",
    }


def test_pagerank_is_sorted_by_descending_rank(spark, sample):
    ids, ranks = zip(*pagerank_sorted(spark, sample.dir).collect())
    assert ids == (1, 2, 6, 4, 3, 5)
    expected = (1.792413, 0.996965, 0.996965, 0.968872, 0.699624, 0.545162)
    assert ranks == pytest.approx(expected, abs=5e-7)


def test_pagerank_is_one_for_all_vertices_without_edges(graph):
    ranks_df = graph.subgraph(edges="false").pagerank(0.001)
    assert collect_by_id(ranks_df) == pytest.approx(dict.fromkeys(range(1, 7), 1.0))
    with pytest.raises(ValueError, match="positive"):
        graph.pagerank(0)


def test_shortest_paths(graph):
    reachable = {1: (3.0, [2, 4, 1]), 2: (0.0, [2]), 4: (2.0, [2, 4])}
    expected = {**dict.fromkeys((3, 5, 6), UNREACHABLE), **reachable}
    assert collect_by_id(graph.shortest_paths(2, col("weight"))) == expected
    assert collect_by_id(graph.shortest_path(2, 5, col("weight"))) == {5: UNREACHABLE}
    assert collect_by_id(graph.shortest_path(5, 1, col("weight"))) == {
        1: (5.0, [5, 2, 4, 1])
    }
    assert collect_by_id(graph.shortest_paths(9, lit(1))) == dict.fromkeys(
        range(1, 7), UNREACHABLE
    )


def test_shortest_paths_breaks_ties_by_hop_count_then_ids(graph_of):
    edges = [
        (1, 10, 0.5),
        (1, 9, 0.5),
        (10, 4, 0.5),
        (9, 4, 0.5),
        (4, 5, 0.5),
        (1, 5, 1.5),
    ]
    paths = collect_by_id(graph_of(*edges).shortest_paths(1, col("weight")))
    assert (paths[4], paths[5]) == ((1.0, [1, 9, 4]), (1.5, [1, 5]))


def test_shortest_paths_handles_improvement_lost_to_float_rounding(graph_of):
    # In floating point, 0.1 + 0.7 is slightly less than 0.8, but adding 100 to both makes them equal.
    graph = graph_of((1, 3, 0.8), (1, 2, 0.1), (2, 3, 0.7), (3, 4, 100.0), (4, 5, 1.0))
    paths = collect_by_id(graph.shortest_paths(1, col("weight")))
    assert paths[3] == (0.1 + 0.7, [1, 2, 3])
    assert paths[5] == (101.8, [1, 2, 3, 4, 5])


def test_shortest_paths_raises_only_on_reachable_negative_cycle(graph_of):
    graph = graph_of(
        (1, 2, 1.0), (2, 3, -2.0), (3, 2, 1.0), (3, 4, -5.0), (4, 5, 0.0), (5, 4, 0.0)
    )
    with pytest.raises(NegativeCycleError, match="vertex 2"):
        graph.shortest_paths(1, col("weight"))
    assert collect_by_id(graph.shortest_paths(4, col("weight")))[5] == (0.0, [4, 5])


def test_shortest_paths_raises_on_null_edge_cost(graph_of):
    with pytest.raises(PySparkException, match="from 1 to 2 has no cost"):
        graph_of((1, 2, None)).shortest_paths(1, col("weight"))


def test_longest_paths(graph):
    by_cost_df = graph.longest_paths(weight_plus_one())
    by_hops_df = graph.longest_paths(lit(1))
    assert_same_rows(
        by_cost_df, [(i, n, 5, False) for i, n in enumerate([22, 14, 9, 17, 0, 13], 1)]
    )
    assert_same_rows(
        by_hops_df, [(i, n, 5, False) for i, n in enumerate([4, 2, 1, 3, 0, 2], 1)]
    )


def test_longest_paths_raises_on_cycle_unless_allowed(graph_of):
    graph = graph_of((0, 1, 0.5), (1, 2, 1.0), (2, 2, 1.0), (2, 3, 1.0))
    with pytest.raises(CycleError, match="2 vertices"):
        graph.longest_paths(col("weight"))
    assert collect_by_id(graph.longest_paths(col("weight"), allow_cycles=True)) == {
        0: (0.0, 0, False),
        1: (0.5, 0, False),
        2: (None, None, True),
        3: (None, None, True),
    }
