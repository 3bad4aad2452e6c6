"""Test disk usage, task sizing and results of iterative jobs on the large-graph code paths."""

from itertools import combinations
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from graphweft.jobs import paths, ranking, referrals
from graphweft.learning.embeddings import embed_vertices
from graphweft.plans.checkpoints import get_shared_dir
from graphweft.plans.iteration import pinned_edges
from graphweft.plans.settings import HOT_KEY_ROWS, LOOP_ROWS_PER_TASK
from graphweft.sources.tables import read_table
from tests.support import brute_force
from tests.support.compare import collect_by_id, collect_sorted_rows
from tests.support.settings import sql_settings


@pytest.fixture
def footprint(spark, monkeypatch):
    """Record metrics after each eager checkpoint.

    Tracks the number of shuffles and checkpoints on disk, and the checkpoint's own partition and
    row counts.
    """
    get_shared_dir(spark)
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    df_class = type(spark.range(1))

    def get_shuffle_ids():
        return set(tracker.shuffleStatuses().keys().mkString(" ").split())

    original_checkpoint = df_class.checkpoint
    tracked_shuffles = set()
    existing_files = set(checkpoint_dir.iterdir())
    metrics = SimpleNamespace(
        plans=[], shuffles=[], checkpoints=[], partitions=[], rows=[]
    )

    def checkpoint_with_metrics(df, eager=True):
        shuffles_before = get_shuffle_ids()
        checkpointed_df = original_checkpoint(df, eager)
        tracked_shuffles.update(get_shuffle_ids() - shuffles_before)
        # Keep references to the plans so an incidental garbage collection cannot trigger cleanup.
        metrics.plans.append(df)
        if eager:
            metrics.shuffles.append(len(get_shuffle_ids() & tracked_shuffles))
            metrics.checkpoints.append(
                len(set(checkpoint_dir.iterdir()) - existing_files)
            )
            metrics.partitions.append(
                checkpointed_df._jdf.queryExecution()
                .analyzed()
                .rdd()
                .getNumPartitions()
            )
            metrics.rows.append(len(checkpointed_df.collect()))
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_with_metrics)
    return metrics


@pytest.fixture
def broom(network_of):
    """Build a broom graph: twenty followers of account 0, plus a four-edge path starting at 0."""
    follower_edges = [(follower, 0, 1) for follower in range(10, 30)]
    edges = follower_edges + [(i, i + 1, 1) for i in range(4)]
    return network_of(
        follow_edges=edges, referral_edges=edges, landmarks=[(2, "music")]
    )


def override_rows_per_task(spark, rows_per_task):
    return sql_settings(spark, {LOOP_ROWS_PER_TASK: str(rows_per_task)})


def test_loop_retains_only_recent_checkpoints_and_shuffles(spark, footprint):
    def step(state_df):
        return pinned.leaving(state_df).selectExpr("dst AS id").distinct()

    with pinned_edges(
        spark.range(20).selectExpr("id AS src", "id + 1 AS dst")
    ) as pinned:
        state_df = pinned.repeat(spark.range(1), step, 16)
    assert collect_sorted_rows(state_df) == [(16,)]
    assert max(footprint.checkpoints) <= 3 and max(footprint.shuffles) <= 10


def test_personalized_pagerank_shares_messages_across_topics_and_cleans_up_shuffles(
    spark, network_of, footprint
):
    edges = [(i, j, 1) for i in range(6) for j in range(i + 1, 6)]
    landmarks = [(topic % 5, f"topic {topic}") for topic in range(10)]
    network = network_of(follow_edges=edges, landmarks=landmarks)
    with override_rows_per_task(spark, 25), sql_settings(spark, {HOT_KEY_ROWS: "400"}):
        rows = collect_sorted_rows(ranking.personalized_pagerank(spark, network.dir))
    for source, topic in landmarks:
        expected = brute_force.converged_ranks(network.ids, network.edges, {source})
        scores = {vertex: score for name, vertex, score in rows if name == topic}
        assert scores == pytest.approx(
            {v: expected[v] for v in range(source, 6)}, abs=1e-4
        )
    _topic_count, _edge_count, *state_row_counts = footprint.rows
    assert max(state_row_counts) <= 2 * len(network.ids)
    assert footprint.shuffles[-1] <= footprint.shuffles[-10] + 2


@pytest.mark.usefixtures("as_if_large")
def test_multi_pass_embeddings_match_single_pass(spark, broom, footprint):
    edges_df = read_table(spark, broom.dir, "follow_edges")
    with override_rows_per_task(spark, 10):
        actual = collect_by_id(embed_vertices(edges_df, 4, 2))
    setup_checkpoints, steps, passes = 2, 2, 2
    assert len(footprint.rows) == setup_checkpoints + steps * passes
    assert max(footprint.rows[setup_checkpoints:]) < len(broom.ids)
    assert actual == {
        v: pytest.approx(x)
        for v, x in collect_by_id(embed_vertices(edges_df, 4, 2)).items()
    }


@pytest.fixture
def two_cliques(network_of):
    pairs = [*combinations(range(5), 2), *combinations(range(10, 15), 2), (4, 10)]
    return network_of(follow_edges=[(*pair, 1) for pair in pairs])


@pytest.mark.usefixtures("as_if_large")
def test_referral_downline_scales_partitions_with_state_size(spark, broom, footprint):
    with override_rows_per_task(spark, 500):
        actual = collect_by_id(referrals.referral_downline(spark, broom.dir))
    assert (actual[10], actual[4]) == ((1, 5, 0, 5), (0, 0, 24, 0))
    assert footprint.partitions[-1] >= 8


@pytest.mark.usefixtures("as_if_large")
def test_landmark_hops_scales_partitions_with_state_size(spark, broom, footprint):
    with override_rows_per_task(spark, 100):
        actual = collect_by_id(paths.landmark_hops(spark, broom.dir))
    assert (len(actual), actual[10], actual[4]) == (25, (2, 3, None), (2, None, 2))
    assert footprint.partitions[-1] == 5
