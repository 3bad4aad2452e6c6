"""Tests for versioned tables and the jobs that build, merge into and purge stored graphs."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from graphweft.errors import ValidationError
from graphweft.jobs import paths, upkeep
from graphweft.operators.integrity import validate_graph
from graphweft.plans.frames import create_bigint_df
from graphweft.sources.stored import DELETED, VersionedTable
from tests.support.buckets import corrupt_other_buckets
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_id,
    collect_sorted_rows,
)
from tests.support.networks import at, make_event


@pytest.fixture
def values(spark):
    return lambda mapping: create_bigint_df(
        spark, id=list(mapping), value=list(mapping.values())
    )


def test_upserts_deletes_and_compaction(spark, out, values):
    table = VersionedTable(spark, out, ["id"], fold_after=2)
    table.upsert(values({1: 10, 2: 20}))
    table.upsert(values({2: 21, 3: 30}))
    table.upsert(values({1: 0, 3: 31}).withColumn(DELETED, col("id") == 1))
    assert collect_by_id(table.read()) == {2: 21, 3: 31} and table.superseded() == []
    with pytest.raises(ValueError, match="name its keys"):
        VersionedTable(spark, out).read()
    table.revise(values({2: 0, 3: 0}), values({1: 12, 3: 32}))
    assert (
        collect_by_id(table.read()) == {1: 12, 3: 32} and len(table.superseded()) == 3
    )
    assert collect_by_id(table.read(as_of=1)) == {1: 10, 2: 21, 3: 30}


def test_append_is_idempotent_per_version(spark, out, values):
    table = VersionedTable(spark, out)
    for version, value in [(1, 10), (2, 20), (2, 99)]:
        table.append(values({1: value}), version)
    assert_same_rows(table.read(), [(1, 10), (1, 20)])


def test_failed_write_preserves_previous_version(spark, out, values):
    table = VersionedTable(spark, out)
    table.replace(values({1: 10}))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(99).selectExpr(
                "id", "if(id < 98, id, raise_error('')) AS value"
            )
        )
    assert (table.version, collect_by_id(table.read())) == (0, {1: 10})
    table.replace(values({2: 20}))
    assert (table.version, collect_by_id(table.read())) == (1, {2: 20})


def test_reading_missing_table_requires_schema(spark, out):
    assert VersionedTable(spark, out, schema="id BIGINT").read().dtypes == [
        ("id", "bigint")
    ]
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, out).read()


@pytest.mark.parametrize("job", [upkeep.profile_upsert, upkeep.follow_changes_merge])
def test_change_log_merge_is_idempotent(spark, untidy, out, job):
    job(spark, untidy.dir, out)
    assert_matches_sql(job(spark, untidy.dir, out), job, untidy)


@pytest.mark.parametrize(
    ("job", "log"),
    [
        (upkeep.profile_upsert, "profile_updates"),
        (upkeep.follow_changes_merge, "follow_events"),
    ],
)
def test_change_log_merge_handles_out_of_order_batches(
    spark, untidy, network_of, out, job, log
):
    log_rows = untidy.rows(log)
    initial_tables = {"people": untidy.rows("people"), "follow_edges": untidy.edges}
    job(spark, network_of(**initial_tables, **{log: log_rows[::2]}).dir, out)
    assert_matches_sql(
        job(spark, network_of(**{log: log_rows[1::2]}).dir, out), job, untidy
    )


def test_rerun_overwrites_stored_graph(spark, untidy, network_of, out):
    upkeep.graph_from_tables(spark, untidy.dir, out)
    assert_same_rows(VersionedTable(spark, f"{out}/edges").read(), untidy.edges)
    vertices = upkeep.graph_from_tables(
        spark, network_of(follow_edges=[(1, 1, 3)]).dir, out
    )
    assert collect_sorted_rows(vertices) == [(1, None, None, 0, False)]
    assert collect_sorted_rows(VersionedTable(spark, f"{out}/edges").read()) == [
        (1, 1, 3)
    ]


@pytest.mark.parametrize("ids", [[1], [1, 2, 2], [1, 2, None]])
def test_inconsistent_graph_fails_validation(spark, ids):
    with pytest.raises(ValidationError):
        validate_graph(
            create_bigint_df(spark, id=ids), create_bigint_df(spark, src=[1], dst=[2])
        )


def test_purge_removes_only_deleted_accounts(spark, untidy, out):
    deleted_ids = set(
        collect_by_id(upkeep.purge_deleted_accounts(spark, untidy.dir, out))
    )
    assert deleted_ids
    for table, num_id_columns in [
        ("people", 1),
        ("follow_edges", 2),
        ("referral_edges", 2),
    ]:
        expected_rows = [
            row
            for row in untidy.rows(table)
            if deleted_ids.isdisjoint(row[:num_id_columns])
        ]
        assert_same_rows(spark.read.parquet(f"{out}/{table}"), expected_rows)


def test_changed_distances_are_merged_into_stored_table(spark, network_of, out):
    now = at()
    network = network_of(
        follow_edges=[(2, 3, 1), (3, 4, 1), (2, 4, 9), (3, 5, 1), (2, 6, 7), (2, 7, 1)],
        follow_events=[
            make_event(1, 2, 3, now, "unfollow"),
            make_event(2, 7, 6, now),
            make_event(3, 6, 8, now),
        ],
    )
    changed_df = paths.shortest_paths_refresh(spark, network.dir, out)
    assert set(collect_by_id(changed_df)) == {3, 4, 5, 6, 8}
    stored_df = (
        VersionedTable(spark, f"{out}/distances", ["id"])
        .read()
        .select("id", "distance")
    )
    assert collect_by_id(stored_df) == {2: 0, 4: 9, 6: 2, 7: 1, 8: 3}


def test_incremental_refresh_retains_earlier_events_after_crash(
    spark, network_of, out, monkeypatch
):
    def refresh(*events):
        edges = [(2, 3, 1), (3, 4, 1), (2, 4, 9), (2, 5, 1)]
        network = network_of(follow_edges=edges, follow_events=events)
        return collect_by_id(paths.shortest_paths_refresh(spark, network.dir, out))

    assert refresh(make_event(1, 3, 4, at(days=1), "unfollow")) == {4: (2, 9)}
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(paths, "repair_tree", None)
        refresh(make_event(2, 2, 5, at(days=2), weight=7))
    stale_event = make_event(4, 3, 4, at())
    assert refresh(make_event(3, 2, 3, at(days=3), weight=2), stale_event) == {
        3: (1, 2),
        5: (1, 7),
    }
    stored_df = (
        VersionedTable(spark, f"{out}/distances", ["id"])
        .read()
        .select("id", "distance")
    )
    assert collect_by_id(stored_df) == {2: 0, 3: 2, 4: 9, 5: 7}


def test_key_lookup_reads_only_matching_buckets(spark, out, values):
    table = VersionedTable(spark, out, ["id"], bucket_by="id")
    table.replace(values({}))
    assert table.rows_for(create_bigint_df(spark, id=[1])).columns == ["id", "value"]
    table.replace(values({i: i for i in range(200)}))
    table.upsert(values({7: 70, 8: 80}))
    assert collect_by_id(table.read()) == {i: i for i in range(200)} | {7: 70, 8: 80}
    assert corrupt_other_buckets(spark, out, [7, 9]) >= 14
    assert collect_by_id(table.rows_for(create_bigint_df(spark, id=[7, 9, 9]))) == {
        7: 70,
        9: 9,
    }
