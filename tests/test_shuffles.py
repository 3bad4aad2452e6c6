"""Tests for the shuffle contents and partition counts of the largest job shuffles."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import count

from graphweft.jobs import neighbours, upkeep
from graphweft.operators import degrees
from graphweft.operators.edges import aggregate_two_hop_pairs
from graphweft.operators.messages import BOTH_ENDS, _prepare_active_triplets
from graphweft.plans.checkpoints import checkpoint
from graphweft.plans.settings import LOOP_ROWS_PER_TASK
from graphweft.sources.tables import read_table
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.settings import sql_settings

FOLLOWS = [(i, (i + step) % 30) for i in range(30) for step in range(1, 6)]


@pytest.fixture
def ring(spark, network_of):
    """Yield a ring of 30 accounts that each follow the next five, with ten rows per task."""
    with sql_settings(spark, {LOOP_ROWS_PER_TASK: "100"}):
        yield network_of(follow_edges=[(*pair, 1) for pair in FOLLOWS])


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_last_repartition_count(df):
    return int(re.search(r"(\d+)\), REPARTITION_BY_NUM", get_executed_plan(df))[1])


@pytest.mark.usefixtures("as_if_large")
def test_two_hop_paths_are_repartitioned_by_row_count_before_aggregation(spark, ring):
    follows = read_table(spark, ring.dir, "follow_edges").drop("weight")
    pairs = aggregate_two_hop_pairs(follows, follows, [follows], count("is_path"))
    path_counts = Counter((a, d) for a, b in FOLLOWS for c, d in FOLLOWS if b == c)
    assert "partial_count" in get_executed_plan(pairs).partition("Exchange")[0]
    assert (
        get_last_repartition_count(pairs) == (path_counts.total() + len(FOLLOWS)) / 10
    )
    assert sorted(collect_sorted_rows(pairs)) == sorted(
        (*pair, path_counts[pair]) for pair in {*path_counts, *FOLLOWS}
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("direction", ["out", "either"])
def test_hub_does_not_cause_shuffle_of_inactive_vertices(spark, direction):
    star_edges = spark.range(1, 40).selectExpr("0L AS src", "id AS dst")
    with _prepare_active_triplets(star_edges, ["id"], direction, BOTH_ENDS) as (
        partitioned_edges,
        get_triplets,
    ):
        state = (
            partitioned_edges.adopt(spark.range(40))
            .repartition("id")
            .selectExpr("id", "id < 3 AS active")
        )
        active_triplets = get_triplets(checkpoint(state))
        assert sorted(
            collect_sorted_rows(active_triplets.select("src.id", "dst.id"))
        ) == [(0, i) for i in range(1, 40)]
        for exchange_subplan in get_executed_plan(active_triplets).split("Exchange")[
            1:
        ]:
            plan_above_scan, state_scan, _ = exchange_subplan.partition(
                "Scan ExistingRDD[id"
            )
            assert not state_scan or re.search(
                "Filter .*(active#|IN| = 0)", plan_above_scan
            )


def test_dense_degree_table_matches_degree_table(spark, monkeypatch):
    monkeypatch.setattr(degrees, "_IDS_PER_TALLY", 100)
    edges = spark.range(0, 25_000, 1, 2).selectExpr(
        "id % 7 AS src", "(id % 90 - 45) * 9000 AS dst"
    )
    dense_fn = degrees.dense_degree_table
    baseline_fn = degrees.degree_table
    assert set(collect_sorted_rows(dense_fn(edges, spark.range(9)))) == set(
        collect_sorted_rows(baseline_fn(edges, spark.range(9)))
    )
    assert "MapInArrow" in get_executed_plan(
        upkeep.lognormal_graph(spark, vertex_count=50)
    )


def test_no_shuffle_between_counting_and_ranking_candidates(spark, ring):
    recommendations = neighbours.follow_recommendations(spark, ring.dir)
    count_to_rank_plan = (
        get_executed_plan(recommendations)
        .partition("Window")[2]
        .partition("partial_count")[0]
    )
    assert "Exchange" not in count_to_rank_plan
    assert_matches_sql(recommendations, neighbours.follow_recommendations, ring)


def test_partition_count_scales_with_followee_pair_count(spark, ring):
    co_followed = neighbours.co_followed_accounts(spark, ring.dir)
    assert get_last_repartition_count(co_followed) == 30
    assert_matches_sql(co_followed, neighbours.co_followed_accounts, ring)
