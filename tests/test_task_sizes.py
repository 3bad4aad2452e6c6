"""Tests that connected components scales the task count, not the task size, with the graph."""

import pytest

from graphweft.jobs import streams
from graphweft.plans.iteration import PartitionedEdges
from graphweft.plans.settings import LOOP_ROWS_PER_TASK, SHUFFLE_PARTITIONS
from tests.support.compare import collect_by_id
from tests.support.networks import at, make_event
from tests.support.settings import sql_settings


@pytest.mark.parametrize("job, ids", [(streams.stream_components, 52)])
def test_components_partition_count_scales_with_graph_size(
    spark, network_of, monkeypatch, job, ids
):
    original_lay_out = PartitionedEdges._lay_out
    partition_counts = []

    def lay_out_spy(partitioned_edges, edges, count):
        partition_counts.append(
            int(
                partitioned_edges.hand_back(edges).sparkSession.conf.get(
                    SHUFFLE_PARTITIONS
                )
            )
        )
        original_lay_out(partitioned_edges, edges, count)

    monkeypatch.setattr(PartitionedEdges, "_lay_out", lay_out_spy)
    star_network = network_of(
        follow_edges=[(follower, 0, 1) for follower in range(1, 51)],
        follow_events=[make_event(1, 51, 7, at())],
    )
    with sql_settings(spark, {LOOP_ROWS_PER_TASK: "100", SHUFFLE_PARTITIONS: "2"}):
        result = job(spark, star_network.dir)
        assert (
            result.sparkSession is spark and spark.conf.get(SHUFFLE_PARTITIONS) == "2"
        )
    assert collect_by_id(result["id", "component"]) == dict.fromkeys(range(ids), 0)
    assert set(partition_counts) == {5}
