"""Tests that streaming jobs match batch results for any micro-batch split and recover from crashes."""

import pytest
from pyspark.errors import StreamingQueryException

from graphweft.jobs import streams
from graphweft.jobs.files import edge_list_load
from graphweft.sources import archives
from graphweft.sources.stored import VersionedTable
from tests.support import brute_force
from tests.support.buckets import corrupt_other_buckets
from tests.support.compare import assert_matches_sql, collect_by_id, collect_sorted_rows
from tests.support.networks import make_archive_rows, at, make_event
from tests.support.settings import sql_settings

EVENT_JOBS = [
    streams.stream_degree_changes,
    streams.stream_edge_state,
    streams.stream_trending,
    streams.stream_likes,
    streams.stream_follow_backs,
    streams.stream_follow_bursts,
]


@pytest.fixture(autouse=True)
def few_partitions_in_a_zone_that_changes_its_clocks(spark):
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "US/Pacific",
    }
    with sql_settings(spark, settings):
        yield


@pytest.fixture
def crash(monkeypatch):
    """Return a runner that makes a job fail right after its next commit to a versioned table."""
    original_commit = VersionedTable._commit

    def commit_and_fail(*args):
        original_commit(*args)
        raise RuntimeError("stopped by the test")

    def run(job):
        with monkeypatch.context() as patch:
            patch.setattr(VersionedTable, "_commit", commit_and_fail)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                job()

    return run


@pytest.fixture
def in_three_deliveries(spark, untidy, network_of, out, crash):
    """Return a runner that feeds a job the dirty events in three batches, crashing in the second."""

    def run(job):
        events = untidy.rows("follow_events")
        initial_tables = {"people": untidy.rows("people"), "follow_edges": untidy.edges}
        network = network_of(**initial_tables, follow_events=events[:100])
        job(spark, network.dir, out)
        network.deliver("follow_events", events[100:200])
        crash(lambda: job(spark, network.dir, out))
        network.deliver("follow_events", events[200:])
        return job(spark, network.dir, out)

    return run


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", [*EVENT_JOBS, streams.stream_oldest_follower])
def test_handles_late_events_duplicates_and_restarts(untidy, in_three_deliveries, job):
    result = in_three_deliveries(job)
    assert not result.isEmpty()
    assert_matches_sql(result, job, untidy)


def test_components_merge_as_follows_arrive(untidy, in_three_deliveries):
    new_edges = {
        (src, dst)
        for _, src, dst, event_type, *_ in untidy.rows("follow_events")
        if event_type == "follow"
    }
    initial_components = brute_force.components(untidy.ids, untidy.links)
    final_components = brute_force.components(
        untidy.ids.union(*new_edges), untidy.links | new_edges
    )
    expected = {
        vertex: (component, initial_components.get(vertex))
        for vertex, component in final_components.items()
    }
    assert collect_by_id(in_three_deliveries(streams.stream_components)) == expected


@pytest.mark.parametrize("job", EVENT_JOBS)
def test_long_watermark_delay_does_not_change_results(spark, small, job):
    assert_matches_sql(job(spark, small.dir, lateness="7 days"), job, small)


def test_drops_events_older_than_watermark(spark, network_of, out):
    network = network_of(follow_events=[make_event(1, 1, 2, at(days=20))])
    streams.stream_degree_changes(spark, network.dir, out, lateness="7 days")
    network.deliver(
        "follow_events",
        [make_event(2, 1, 3, at(days=1)), make_event(3, 1, 4, at(days=15))],
    )
    result = streams.stream_degree_changes(spark, network.dir, out, lateness="7 days")
    assert set(collect_by_id(result)) == {2, 4}


def test_late_event_merges_two_bursts(spark, network_of, out):
    minutes = [*range(10), *range(19, 29)]
    network = network_of(
        follow_events=[make_event(i, 1, i % 12, at(minutes=i)) for i in minutes]
    )
    assert streams.stream_follow_bursts(spark, network.dir, out).count() == 2
    network.deliver("follow_events", [make_event(99, 1, 0, at(minutes=14))])
    merged_bursts = streams.stream_follow_bursts(spark, network.dir, out)
    assert collect_sorted_rows(merged_bursts) == [(1, at(), at(minutes=28), 21, 12)]


def test_archived_edge_files_are_ingested_exactly_once_after_crash(
    spark, untidy, out, crash
):
    crash(lambda: streams.stream_edge_files(spark, untidy.dir, out))
    degrees = streams.stream_edge_files(spark, untidy.dir, out)
    assert_matches_sql(degrees, streams.stream_edge_files, untidy)
    edges = VersionedTable(spark, f"{out}/edges")
    assert edges.version == 3
    assert_matches_sql(edges.read(), edge_list_load, untidy)
    assert VersionedTable(spark, f"{out}/quarantine").read().count() == 12


def test_new_archive_files_are_ingested_after_crash_during_unpacking(
    spark, network_of, out, monkeypatch
):
    network = network_of()
    assert streams.stream_edge_files(spark, network.dir, out).isEmpty()
    network.deliver("edge_lines", make_archive_rows(first=["1 2"]))
    assert collect_by_id(streams.stream_edge_files(spark, network.dir, out)) == {
        1: (0, 1),
        2: (1, 0),
    }
    network.deliver(
        "edge_lines", make_archive_rows(**{"文" * 60: ["\ufeff1 2", "2 3"]})
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(archives, "move", None)
        streams.stream_edge_files(spark, network.dir, out)
    degrees = streams.stream_edge_files(spark, network.dir, out)
    assert collect_by_id(degrees) == {1: (0, 1), 2: (1, 1), 3: (1, 0)}
    rejected = VersionedTable(spark, f"{out}/quarantine").read()
    assert collect_sorted_rows(rejected) == [("文" * 60, "\ufeff1 2", "bad_id")]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.stream_oldest_follower, "oldest_followers"),
        (streams.stream_likes, "feed"),
        (streams.stream_follow_bursts, "activity"),
        (streams.stream_components, "components"),
    ],
)
def test_single_event_batch_reads_only_matching_buckets(
    spark, network_of, out, job, table
):
    network = network_of(
        people=[(i, "Ola", i) for i in range(100)],
        follow_edges=[(i, i, 1) for i in range(100)],
        follow_events=[make_event(i, i, i, at()) for i in range(100)],
    )
    job(spark, network.dir, out)
    assert corrupt_other_buckets(spark, out, [3, 4]) >= 14
    (network.folder / "people.parquet" / "part-0.parquet").write_text(
        "corrupted for the test"
    )
    network.deliver("follow_events", [make_event(100, 4, 3, at(), weight=9)])
    job(spark, network.dir, out)
    assert spark.read.parquet(f"{out}/{table}/0000000002-*").count() == 1


def test_ingests_new_edge_files_from_directory(spark, tmp_path, out):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    assert streams.stream_edge_files(
        spark, None, out, edge_dir=str(input_dir)
    ).isEmpty()
    for name in ("first.txt", "second.txt"):
        (input_dir / name).write_text("1 2\n2 2")
        degrees = streams.stream_edge_files(spark, None, out, edge_dir=str(input_dir))
    assert collect_by_id(degrees) == {1: (0, 2), 2: (4, 2)}
