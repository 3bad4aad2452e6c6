"""Tests for PageRank variants, HITS, crash recovery and influence propagation."""

import pytest

from graphweft.jobs import ranking
from graphweft.jobs.catalog import get_job_sql
from graphweft.jobs.upkeep import FOLLOW_CHANGES_MERGE_SQL
from graphweft.operators.pagerank import ResumablePageRank
from graphweft.sources.stored import VersionedTable
from graphweft.sources.tables import read_graph
from tests.support import brute_force
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_id,
    collect_sorted_rows,
)
from tests.support.networks import at, make_event, group_by_key


@pytest.fixture(params=["small", "untidy"])
def network(request):
    if request.param == "untidy":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def test_pagerank_refresh_approximates_converged_ranks(spark, network, out):
    pairs = [row[:2] for row in network.sql(FOLLOW_CHANGES_MERGE_SQL).fetchall()]
    ids = network.ids | {endpoint for pair in pairs for endpoint in pair}
    normalized_ranks = brute_force.converged_ranks(ids, pairs, restart=ids)
    expected = {
        vertex: (pytest.approx(rank * len(ids), rel=0.014), vertex not in network.ids)
        for vertex, rank in normalized_ranks.items()
    }
    assert collect_by_id(ranking.pagerank_refresh(spark, network.dir, out)) == expected
    ranks_table = VersionedTable(spark, f"{out}/ranks")
    assert (ranks_table.read(0).count(), ranks_table.read().count()) == (
        len(network.ids),
        len(ids),
    )


def test_personalized_pagerank_is_within_error_bound(spark, network):
    landmarks = network.rows("landmarks")
    sources = group_by_key(
        (topic, i) for i, topic in landmarks if topic is not None and i in network.ids
    )
    rows = collect_sorted_rows(ranking.personalized_pagerank(spark, network.dir))
    assert {topic for topic, _, _ in rows} == set(sources)
    for topic, restart_ids in sources.items():
        expected = brute_force.converged_ranks(network.ids, network.edges, restart_ids)
        scores = {
            vertex: score for row_topic, vertex, score in rows if row_topic == topic
        }
        assert all(
            score > 0 and expected[vertex] > 0 for vertex, score in scores.items()
        )
        assert (
            sum(abs(scores.get(vertex, 0) - expected[vertex]) for vertex in expected)
            <= 0.01
        )


def test_hubs_and_authorities_match_brute_force(spark, network):
    expected = brute_force.hubs_and_authorities(network, 10)
    assert_same_rows(ranking.hubs_and_authorities(spark, network.dir), expected)


def test_influence_cascade_matches_brute_force(spark, network):
    seeds = {vertex for vertex, _ in network.rows("landmarks")} & network.ids
    expected = brute_force.cascade(network, seeds)
    assert collect_by_id(ranking.influence_cascade(spark, network.dir)) == expected


@pytest.mark.usefixtures("as_if_large")
def test_seeds_are_selected_by_marginal_gain(spark, network_of):
    # Vertex 2 has the second-largest reach, but seed 1 already activates all of it.
    follows = [
        (2, 1),
        *((i, 2) for i in range(10, 20)),
        *((i, 3) for i in range(20, 25)),
    ]
    follows += [(30, 1), (30, 4), (31, 4)]
    network = network_of(
        follow_edges=[(*pair, 1) for pair in follows], people=[(1, "Ola", 40)]
    )
    seeds = collect_by_id(
        ranking.influence_maximization(spark, network.dir, count=3, error=0.02)
    )
    assert seeds == {
        1: (1, "Ola", pytest.approx(12.5, abs=0.05), pytest.approx(12.5, abs=0.05)),
        2: (3, None, 6.0, pytest.approx(18.5, abs=0.05)),
        3: (4, None, pytest.approx(2.5, abs=0.05), pytest.approx(21.0)),
    }


def test_influence_propagates_to_end_of_long_chain(spark, network_of):
    chain = [(i + 1, i, 1) for i in range(100)]
    star = [(i, 200, 1) for i in range(201, 209)]
    network = network_of(follow_edges=chain + star)
    seeds = ranking.influence_maximization(spark, network.dir, count=2)
    assert collect_by_id(seeds["place", "id", "gain"]) == {1: (0, 101), 2: (200, 9)}


def test_seed_list_is_padded_once_all_vertices_are_activated(spark, network_of):
    star = network_of(follow_edges=[(i, 99, 1) for i in range(1, 99)])
    seeds = collect_by_id(
        ranking.influence_maximization(spark, star.dir)["place", "id", "gain"]
    )
    assert seeds == {1: (99, 99)} | {
        position: (position - 1, 0) for position in range(2, 21)
    }


def test_second_refresh_retains_previously_applied_events(spark, network_of, out):
    edges = [(1, 2, 1), (2, 3, 1), (3, 1, 1), (1, 4, 1)]
    for event in (make_event(1, 3, 1, at(), "unfollow"), make_event(2, 4, 5, at())):
        network = network_of(follow_edges=edges, follow_events=[event])
        ranks = collect_by_id(
            ranking.pagerank_refresh(spark, network.dir, out)["id", "rank"]
        )
    ids = range(1, 6)
    normalized_ranks = brute_force.converged_ranks(
        ids, [(1, 2), (2, 3), (1, 4), (4, 5)], restart=ids
    )
    assert ranks == pytest.approx(
        {vertex: 5 * normalized_ranks[vertex] for vertex in ids}, rel=0.014
    )


def test_pagerank_resumes_after_crash_between_log_and_state_commits(
    spark, untidy, tmp_path
):
    run = ResumablePageRank(spark, str(tmp_path / "run"))
    graph = read_graph(spark, untidy.dir)
    run.start(graph.ids, graph.edges, 0.001)
    assert not run.advance(stop_after=3)
    assert not run.advance(stop_after=7)
    (commit_marker,) = (tmp_path / "run" / "state").glob("*7-full-*/_COMMITTED")
    commit_marker.unlink()
    assert run.log().count() == 3

    log = ranking.pagerank_restartable(
        spark, str(tmp_path / "no tables here"), str(tmp_path)
    )
    assert_matches_sql(log, ranking.pagerank_restartable, untidy)
    expected_ranks = untidy.sql(get_job_sql(ranking.pagerank)).fetchall()
    assert_same_rows(
        VersionedTable(spark, str(tmp_path / "ranks")).read(), expected_ranks
    )
    with pytest.raises(ValueError, match="holds a run"):
        run.start(graph.ids, graph.edges, 0.001)
