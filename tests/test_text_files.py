"""Tests for loading, quarantining and exporting text files. The malformed lines are synthetic."""

from pathlib import Path

import pytest

from graphweft.errors import MalformedInputError
from graphweft.jobs import files
from graphweft.sources.archives import unpack_archive
from graphweft.sources.tables import read_table
from graphweft.sources.text_files import read_edge_list, read_lines, read_vertex_file
from tests.support.compare import assert_same_rows, collect_by_id, collect_sorted_rows
from tests.support.networks import make_archive_rows, group_by_key

# Edge list and vertex names for a sample multigraph. Neither has a trailing newline.
EDGE_LIST = "1 2\n2 2\n3 2\n4 2\n3 1\n2 2\n3 1\n2 2\n1 4"
NAMES = "1,Mike\n2,Nancy\n3,Selina\n4,Tom"


@pytest.fixture
def file_with(tmp_path):
    def write_file(name, text):
        (tmp_path / name).write_bytes(text.encode())
        return str(tmp_path / name)

    return write_file


def test_pagerank_from_files_counts_duplicate_edges_and_stops_at_tolerance(
    spark, file_with, out
):
    edges_path = file_with("edges.txt", EDGE_LIST)
    names_path = file_with("names.txt", NAMES)
    files.pagerank_named_from_files(
        spark, None, out, edge_dir=edges_path, names_dir=names_path, strict=True
    )
    ranks = collect_by_id(
        spark.read.parquet(f"{out}/named_ranks").select("name", "rank")
    )
    expected = {
        "Mike": 0.235300,
        "Nancy": 3.364313,
        "Selina": 0.150192,
        "Tom": 0.250194,
    }
    assert ranks == pytest.approx(expected, abs=5e-7)


def test_edge_list_accepts_comments_blank_lines_tabs_and_crlf(spark, file_with):
    edges = read_edge_list(
        spark, file_with("e.txt", "# from to\r\n\r\n1\t2 9\r\n -3  +04")
    )
    assert_same_rows(edges, [("e.txt", 1, 2, 1), ("e.txt", -3, 4, 1)])


def test_vertex_file_supports_multiple_typed_properties(spark, file_with, out):
    path = file_with("v.txt", "1,Ola,31,ignored\n2,Ru,\n3,Kit\n4,Lee,old")
    vertices = read_vertex_file(
        spark, path, "name STRING, age INT", quarantine=out, strict=False
    )
    assert_same_rows(vertices, [(1, "Ola", 31), (2, "Ru", None)])
    rejected = collect_by_id(spark.read.parquet(out).drop("file_name"))
    assert rejected == {"3,Kit": "too_few_fields", "4,Lee,old": "bad_value"}


def test_strict_load_quarantines_malformed_lines_then_fails(spark, file_with, out):
    edge_file = file_with("e.txt", "1 2\n3\nx 1")
    with pytest.raises(
        MalformedInputError, match="2 malformed .* in e.txt"
    ) as exc_info:
        files.edge_list_load(spark, None, out, edge_dir=edge_file, strict=True)
    quarantined = spark.read.parquet(str(exc_info.value).partition("listed in ")[2])
    assert_same_rows(
        quarantined, [("e.txt", "3", "too_few_fields"), ("e.txt", "x 1", "bad_id")]
    )
    assert not Path(out, "edges").exists()
    with pytest.raises(MalformedInputError, match="'id,name'"):
        read_vertex_file(spark, file_with("v.txt", "id,name\n1,Ola"))


def test_archive_unpacks_to_one_file_per_name_without_losing_lines(spark, untidy, out):
    edges = files.edge_list_load(spark, untidy.dir, out)
    lines_by_file = group_by_key(
        (name, (line_no, line)) for name, line_no, line in untidy.rows("edge_lines")
    )
    file_names = collect_by_id(
        spark.read.parquet(f"{out}/unpacked/*/names/*")["archived_file", "file_name"]
    )
    unpacked = [
        (file_names[path.parents[1].name.partition("=")[2]], path.read_bytes().decode())
        for path in Path(out, "unpacked").rglob("part-*.txt")
    ]
    expected = {
        name: "".join(f"{line}\n" for _, line in sorted(lines_by_file[name]))
        for name in lines_by_file
    }
    assert sorted(unpacked) == sorted(expected.items())
    skipped_count = 4
    rejected = spark.read.parquet(f"{out}/quarantine/edge_lines")
    assert edges.count() + rejected.count() + skipped_count == len(
        untidy.rows("edge_lines")
    )


def test_failed_load_can_be_retried_in_same_output_directory(spark, network_of, out):
    malformed_network, valid_network = (
        network_of(edge_lines=make_archive_rows(f=["1 2", line]))
        for line in ("3", "3 4")
    )
    with pytest.raises(MalformedInputError):
        files.edge_list_load(spark, malformed_network.dir, out, strict=True)
    edges = files.edge_list_load(spark, valid_network.dir, out, strict=True)
    assert_same_rows(edges, [("f", 1, 2, 1), ("f", 3, 4, 1)])
    published_dirs = {path.name for path in Path(out).glob("[!_]*")}
    assert published_dirs == {"edges", "quarantine", "unpacked"}


def test_loaders_and_audit_agree_on_byte_order_marks_and_unusual_file_names(
    spark, network_of, out
):
    file_names = ["文" * 60, "", "..", "x.gz"]
    network = network_of(
        edge_lines=make_archive_rows(
            **dict.fromkeys(file_names, ["\ufeff1 2", "3 4", "\ufeff5 6"])
        ),
        name_lines=make_archive_rows(
            **dict.fromkeys(file_names, ["\ufeff3,Bom", "4,\ufeffOla"])
        ),
    )
    edges = files.edge_list_load(spark, network.dir, f"{out}/edges")
    vertices = files.vertex_file_load(spark, network.dir, f"{out}/names")
    assert_same_rows(edges, [(name, 3, 4, 1) for name in file_names])
    assert_same_rows(vertices, [(4, "\ufeffOla")] * len(file_names))
    audit = files.input_file_audit(spark, network.dir)
    for source, loaded in (("edges", edges), ("names", vertices)):
        counts = collect_by_id(
            audit.where(audit.source == source).groupBy("outcome").sum("line_count")
        )
        rejected = spark.read.parquet(f"{out}/{source}/quarantine/*")
        assert counts == {"ok": loaded.count(), "bad_id": rejected.count()}


def test_part_files_load_as_single_source_file(spark, network_of, out):
    lines = [f"\ufeff{number}" for number in range(10)]
    archive_df = read_table(
        spark, network_of(edge_lines=make_archive_rows(long=lines)).dir, "edge_lines"
    )
    unpack_archive(archive_df, out, lines_per_part=4)
    assert len(list(Path(out).rglob("part-*.txt"))) == 3
    assert_same_rows(read_lines(spark, out), [("long", line) for line in lines])


def test_export_round_trip(spark, untidy, out):
    files.edge_list_export(spark, untidy.dir, out)
    loaded = read_edge_list(spark, f"{out}/edges").select("src", "dst")
    assert_same_rows(loaded, [edge[:2] for edge in untidy.edges])
    names = {
        name for _, name in collect_sorted_rows(read_vertex_file(spark, f"{out}/names"))
    }
    assert {"", "Line break ", 'Ru  "Jr."', "\U0001f331"} <= names
