"""Tests for iteration over packed edges: correctness with hubs and multiple blocks, and cost."""

import random

import pytest
from pyspark import RDD

from graphweft.jobs import paths, ranking
from graphweft.operators.searches import relax
from graphweft.plans.iteration import PartitionedEdges
from graphweft.plans.packing import packed_edges
from graphweft.plans.settings import LOOP_ROWS_PER_TASK
from tests.support import brute_force
from tests.support.compare import assert_matches_sql, collect_by_id
from tests.support.networks import at, make_event
from tests.support.settings import sql_settings


@pytest.fixture
def web(spark, network_of, as_if_large):
    """Yield a three-block follow graph with hubs 2 and 3, a cycle, duplicates and a self-loop."""
    rng = random.Random(4)
    pairs = [(hub, dst) for hub in (2, 3) for dst in range(10, 40)]
    pairs += [(rng.randrange(10, 25), rng.randrange(25, 45)) for _ in range(50)]
    pairs += [(1, 2), (2, 3), (2, 3), (3, 3), (10, 2), (50, 51)]
    with sql_settings(spark, {LOOP_ROWS_PER_TASK: "200"}):
        yield network_of(
            follow_edges=[(*pair, rng.randrange(1, 9)) for pair in pairs],
            people=[(60, "Ola", 40)],
            follow_events=[
                make_event(1, 2, 3, at(), "unfollow"),
                make_event(2, 11, 50, at()),
            ],
            route_requests=[(1, 2, 40), (2, 1, 41), (3, 3, 2), (4, 2, 51), (5, 60, 60)],
        )


@pytest.fixture
def edges_as_rows(monkeypatch):
    """Record the edge count of each loop that uses row-level joins instead of packed edges."""
    original_lay_out = PartitionedEdges._lay_out
    edge_counts = []

    def lay_out_spy(self, edges, partitions):
        edge_counts.append(edges.count())
        original_lay_out(self, edges, partitions)

    monkeypatch.setattr(PartitionedEdges, "_lay_out", lay_out_spy)
    return edge_counts


@pytest.mark.usefixtures("as_if_large")
def test_hub_edges_are_split_across_blocks_and_partitioning_is_preserved(spark):
    star = spark.range(1, 401).selectExpr("0L AS src", "id AS dst")
    initial_state = spark.range(1).selectExpr("id", "0 AS hops", "true AS active")
    with sql_settings(spark, {LOOP_ROWS_PER_TASK: "500"}), packed_edges(
        star, initial_state
    ) as packed:
        block_sizes = (
            packed.blocks.values().map(lambda item: len(item[1].slots)).collect()
        )
        reached = relax(
            packed,
            initial_state,
            lambda source, _: {"hops": source["hops"] + 1},
            ["hops"],
        )
        assert collect_by_id(reached["id", "hops"]) == {
            vertex: min(vertex, 1) for vertex in range(401)
        }
        assert reached.rdd.getNumPartitions() == 4
    assert (len(block_sizes), sum(block_sizes)) == (4, 400) and max(block_sizes) < 130


def test_widest_paths_avoids_row_level_edge_joins(spark, web, edges_as_rows):
    assert_matches_sql(paths.widest_paths(spark, web.dir), paths.widest_paths, web)
    assert not edges_as_rows


def test_shortest_paths_refresh_limits_row_level_joins_to_previous_tree(
    spark, web, edges_as_rows
):
    job = paths.shortest_paths_refresh
    assert_matches_sql(job(spark, web.dir), job, web)
    assert sum(edges_as_rows) < len(web.ids)


def test_route_lookup_limits_row_level_joins_to_tight_edges(
    spark, network_of, as_if_large, edges_as_rows
):
    costly_edges = [(1, 3, cost) for cost in range(5, 45)]
    network = network_of(
        follow_edges=[(1, 2, 1), (2, 3, 1), (3, 1, 1), *costly_edges],
        route_requests=[(1, 1, 3), (2, 2, 1)],
    )
    distances = collect_by_id(
        paths.route_lookup(spark, network.dir)["request_id", "distance"]
    )
    assert distances == {1: 2, 2: 2} and max(edges_as_rows) == 4


def test_pagerank_report_avoids_row_level_edge_joins(spark, web, edges_as_rows):
    job = ranking.pagerank_report
    assert_matches_sql(job(spark, web.dir), job, web)
    assert not edges_as_rows


def test_pagerank_refresh_avoids_row_level_edge_joins(spark, web, edges_as_rows):
    pairs = [row[:2] for row in web.rows("follow_edges") if row[:2] != (2, 3)] + [
        (11, 50)
    ]
    normalized_ranks = brute_force.converged_ranks(web.ids, pairs, restart=web.ids)
    actual = collect_by_id(ranking.pagerank_refresh(spark, web.dir)["id", "rank"])
    assert actual == pytest.approx(
        {v: len(normalized_ranks) * normalized_ranks[v] for v in normalized_ranks},
        rel=0.014,
    )
    assert not edges_as_rows


def test_restartable_pagerank_logs_hubs_once_and_avoids_row_level_edge_joins(
    spark, web, edges_as_rows
):
    job = ranking.pagerank_restartable
    assert_matches_sql(job(spark, web.dir), job, web)
    assert not edges_as_rows


def test_weighted_pagerank_avoids_row_level_edge_joins(spark, web, edges_as_rows):
    job = ranking.weighted_pagerank
    assert_matches_sql(job(spark, web.dir), job, web)
    assert not edges_as_rows


def test_sorted_pagerank_avoids_row_level_edge_joins(spark, web, edges_as_rows):
    job = ranking.pagerank_sorted
    assert_matches_sql(job(spark, web.dir), job, web)
    assert not edges_as_rows


@pytest.mark.parametrize("heavy", [3, 300, 70_000, 2**24 + 1])
def test_weighted_pagerank_does_not_persist_every_iteration(
    spark, network_of, monkeypatch, heavy
):
    original_persist, persist_calls = RDD.persist, []
    monkeypatch.setattr(
        RDD, "persist", lambda *args: persist_calls.append(1) or original_persist(*args)
    )
    chain = network_of(follow_edges=[(i, i + 1, heavy) for i in range(9)] + [(0, 5, 1)])
    job = ranking.weighted_pagerank
    assert_matches_sql(job(spark, chain.dir), job, chain)
    block_persists = 1
    first_and_last_rank_persists = 2
    assert len(persist_calls) == block_persists + first_and_last_rank_persists
