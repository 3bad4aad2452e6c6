"""Tests for job output files and the command-line interface."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from graphweft import cli
from graphweft.jobs import followers, nodes, paths, ranking, referrals, upkeep, views
from graphweft.jobs.catalog import discover_jobs
from graphweft.jobs.degrees import in_degrees, out_degrees, outer_join_vertices
from graphweft.sources.nodes import select_nodes_by_label
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_id,
    collect_sorted_rows,
)
from tests.support.networks import at, make_event


def list_partition_values(path):
    return {
        entry.name.partition("=")[2] for entry in Path(path).iterdir() if entry.is_dir()
    }


def report(spark, path):
    return spark.read.json(path).first().asDict()


def test_overview_report_writes_sections_and_triplets(spark, untidy, out):
    result = views.graph_overview_report(spark, untidy.dir, out, age_limit=44)
    sections = {section for (section,) in collect_sorted_rows(result.select("section"))}
    assert list_partition_values(f"{out}/sections") == sections and len(sections) == 10
    min_by_section = collect_by_id(result.groupBy("section").min("value"))
    assert min_by_section["subgraph_vertex"] == 44 < min_by_section["over_44"]
    assert_matches_sql(spark.read.parquet(f"{out}/triplets"), views.triplets, untidy)


def test_follower_report_writes_users_and_sentences(spark, small, out):
    result = followers.follower_report(spark, small.dir, out)
    assert_matches_sql(spark.read.parquet(f"{out}/users"), outer_join_vertices, small)
    assert_same_rows(
        spark.read.text(f"{out}/sentences"), collect_sorted_rows(result.select("line"))
    )


def test_ranks_are_written_in_order(spark, untidy, out):
    ranking.pagerank_report(spark, untidy.dir, out, tolerance=0.05)
    part_files = sorted(Path(out, "ranks").glob("*.parquet"))
    positions = [
        position
        for file in part_files
        for position in pq.read_table(file)["place"].to_pylist()
    ]
    assert positions == list(range(1, len(untidy.ids) + 1))
    assert_matches_sql(spark.read.parquet(f"{out}/in_degrees"), in_degrees, untidy)
    assert_matches_sql(spark.read.parquet(f"{out}/out_degrees"), out_degrees, untidy)


def test_target_route_is_written_separately(spark, untidy, out):
    paths.shortest_path_report(spark, untidy.dir, out, source=70, target=72)
    assert collect_by_id(spark.read.parquet(f"{out}/target").select("id", "route")) == {
        72: [70, 71, 72]
    }
    assert spark.read.parquet(f"{out}/routes").count() == len(untidy.ids)


def test_cycle_reports_write_affected_vertex_count_and_cycle_edges(spark, untidy, out):
    referrals.longest_path_report(spark, untidy.dir, out)
    affected_df = referrals.referral_cycles(spark, untidy.dir, out)
    assert report(spark, f"{out}/cycles") == {"affected_vertices": affected_df.count()}
    cycle_edges = spark.read.parquet(f"{out}/cycle_edges").select("src", "dst")
    assert_same_rows(
        cycle_edges, [(44, 44), (91, 92), (92, 93), (93, 91), (95, 96), (96, 95)]
    )


def test_pregel_jobs_report_steps_and_convergence(spark, network_of, out):
    ring = [(1, 2, 1), (2, 3, 1), (3, 1, 1)]
    network = network_of(
        people=[(1, "Ola", 50)], follow_edges=ring, referral_edges=ring
    )
    referrals.pregel_oldest_upstream(spark, network.dir, f"{out}/settles")
    paths.pregel_round_limit(spark, network.dir, f"{out}/limited")
    assert report(spark, f"{out}/settles/run") == {"steps": 2, "converged": True}
    assert report(spark, f"{out}/limited/run") == {"steps": 5, "converged": False}


@pytest.mark.parametrize(
    ("as_of", "pairs"),
    [("2024-03-04T00:59:59+01:00", [(1, 2)]), ("2024-03-04", [(3, 4)])],
)
def test_follow_history_writes_point_in_time_snapshot(
    spark, network_of, out, as_of, pairs
):
    events = [make_event(1, 1, 2, at(), "unfollow"), make_event(2, 3, 4, at())]
    network = network_of(follow_edges=[(1, 2, 1)], follow_events=events)
    upkeep.follow_history(spark, network.dir, out, as_of=as_of)
    assert_same_rows(spark.read.parquet(f"{out}/pairs"), pairs)


def test_subgraph_extract_writes_vertices_and_edges(spark, untidy, out):
    vertices = views.subgraph_extract(spark, untidy.dir, out).select(
        "id", "name", "age"
    )
    assert_same_rows(
        spark.read.parquet(f"{out}/vertices"), collect_sorted_rows(vertices)
    )
    assert_matches_sql(spark.read.parquet(f"{out}/edges"), views.subgraph, untidy)


def test_outputs_are_partitioned_by_landmark_and_by_check(spark, untidy, out):
    paths.ego_networks(spark, untidy.dir, out)
    assert list_partition_values(f"{out}/networks") == {"2", "4", "10"}
    failed_checks = upkeep.graph_integrity_audit(spark, untidy.dir, out).where(
        "found > 0"
    )
    assert list_partition_values(f"{out}/offenders") == set(
        collect_by_id(failed_checks)
    )


@pytest.mark.usefixtures("as_if_large")
def test_follower_export_paginates_popular_account_in_order(spark, untidy):
    pages = followers.follower_list_export(spark, untidy.dir, page_size=10).where(
        "id = 1"
    )
    follower_ids = sorted(untidy.followers[1])
    offsets = range(0, len(follower_ids), 10)
    assert_same_rows(
        pages,
        [
            (1, i // 10 + 1, follower_ids[i : i + 10], len(follower_ids))
            for i in offsets
        ],
    )


def test_missing_node_property_is_null(spark):
    nodes_df = spark.createDataFrame(
        [("user", "Ana"), ("User", "Lee")], "label STRING, name STRING"
    )
    assert collect_sorted_rows(
        select_nodes_by_label(nodes_df, "user", ["sex", "name"], "label")
    ) == [(None, "Ana")]


def test_existing_output_is_not_overwritten(spark, untidy, out):
    nodes.user_nodes_export(spark, untidy.dir, out)
    with pytest.raises(FileExistsError, match="already exists"):
        nodes.user_nodes_export(spark, untidy.dir, out, label="org")
    assert_matches_sql(
        spark.read.parquet(f"{out}/nodes"), nodes.user_nodes_export, untidy
    )


def test_cli_has_subcommand_for_every_job():
    parser = cli.build_parser()
    for name in discover_jobs():
        assert parser.parse_args([name, "--data-dir", "tables"]).data_dir == "tables"


def test_cli_forwards_options_to_job(spark, untidy, out, capsys):
    io_args = ["--node-table", f"{untidy.dir}/graph_nodes.parquet", "--output-dir", out]
    export_args = [
        "--label",
        "org",
        "--properties",
        "id",
        "founded",
        "--save",
        f"{out}/copy",
    ]
    assert cli.main(["user_nodes_export", *io_args, *export_args]) == 0
    expected = [
        (node[0], None) for node in untidy.rows("graph_nodes") if "org" in node[1]
    ]
    assert_same_rows(spark.read.parquet(f"{out}/copy"), expected)
    assert "founded" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_cli_exits_nonzero_on_malformed_data(untidy, caplog):
    assert cli.main(["vertex_file_load", "--data-dir", untidy.dir, "--strict"]) == 1
    assert "7 malformed" in caplog.text
