"""Jobs that load, audit and export edge lists and vertex names as text files.

The load jobs read from ``edge_dir`` and ``names_dir``. If either is omitted, the files archived in
the data directory's ``edge_lines`` or ``name_lines`` table are unpacked under the output directory
and read from there. Malformed lines are written to a table under ``quarantine``. With ``strict``
they also fail the job, and the error message includes that table's path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from graphweft.graph import Graph
from graphweft.jobs.ranking import RANKS_SQL
from graphweft.jobs.sql import GRAPH_CTES
from graphweft.plans.checkpoints import materialize
from graphweft.plans.frames import union_by_name
from graphweft.plans.skew import salted_lookup_join
from graphweft.sources import text_files
from graphweft.sources.archives import unpack_archive
from graphweft.sources.output import OutputWriter
from graphweft.sources.tables import read_profiles, read_table

WITH_LINES = r"""
WITH RECURSIVE
edge_fields AS (SELECT *, regexp_extract_all(line, '[^ \t]+') AS f FROM edge_lines),
parsed_edges AS (
    SELECT file_name, line_no,
           if(regexp_full_match(f[1], '[+-]?[0-9]+'), try_cast(f[1] AS BIGINT), NULL) AS src,
           if(regexp_full_match(f[2], '[+-]?[0-9]+'), try_cast(f[2] AS BIGINT), NULL) AS dst,
           CASE WHEN len(f) = 0 OR f[1] LIKE '#%' THEN 'skipped'
                WHEN len(f) = 1 THEN 'too_few_fields'
                WHEN src IS NULL OR dst IS NULL THEN 'bad_id' ELSE 'ok' END AS outcome
    FROM edge_fields),
name_fields AS (SELECT *, string_split(line, ',') AS f FROM name_lines),
parsed_names AS (
    SELECT file_name, line_no, f[2] AS name,
           if(regexp_full_match(f[1], ' *[+-]?[0-9]+ *'), try_cast(f[1] AS BIGINT), NULL) AS id,
           CASE WHEN len(f) < 2 THEN 'too_few_fields' WHEN id IS NULL THEN 'bad_id' ELSE 'ok' END
               AS outcome
    FROM name_fields),
file_edges AS (SELECT file_name, src, dst, 1 AS weight FROM parsed_edges WHERE outcome = 'ok'),
file_vertices AS (SELECT DISTINCT unnest([src, dst]) AS id FROM file_edges),
file_names AS (SELECT id, name FROM parsed_names WHERE outcome = 'ok')
"""


def pagerank_named_from_files(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    *,
    edge_dir: str | None = None,
    names_dir: str | None = None,
    tolerance: float = 0.001,
    strict: bool = False,
) -> DataFrame:
    """Run PageRank on edge-list files and join the ranks to the names from vertex files.

    The ``named_ranks`` table has one row per valid name line whose id is a vertex.
    """
    with OutputWriter(spark, output_dir) as writer:
        edges = materialize(
            _edges(writer, data_dir, edge_dir, strict).select("src", "dst")
        )
        names = materialize(_load_names(writer, data_dir, names_dir, strict))
        ranks = Graph.from_edges(edges).pagerank(tolerance)
        writer.table("named_ranks", salted_lookup_join(names, ranks, "id"))
    return writer.read("named_ranks")


PAGERANK_NAMED_FROM_FILES_SQL = f"""{WITH_LINES},
{RANKS_SQL.format(vertices="file_vertices", edges="file_edges", tolerance=0.001)}
SELECT id, name, rank FROM file_names JOIN ranks USING (id)
"""


def edge_list_load(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    *,
    edge_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load edge-list files into the ``edges`` table, with the source file name and weight 1."""
    with OutputWriter(spark, output_dir) as writer:
        writer.table("edges", _edges(writer, data_dir, edge_dir, strict))
    return writer.read("edges")


EDGE_LIST_LOAD_SQL = f"{WITH_LINES} FROM file_edges"


def vertex_file_load(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    *,
    names_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load ``id,name`` files into the ``vertices`` table, one row per valid line."""
    with OutputWriter(spark, output_dir) as writer:
        writer.table("vertices", _load_names(writer, data_dir, names_dir, strict))
    return writer.read("vertices")


VERTEX_FILE_LOAD_SQL = f"{WITH_LINES} FROM file_names"


def join_vertices_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the vertices of the archived edge lists: ``attr`` is 2 if named, otherwise 1."""
    edges = text_files.extract_edges(_load_archived_edge_lines(spark, data_dir))
    named_ids = text_files.filter_valid_lines(
        _load_archived_name_lines(spark, data_dir)
    ).select("id")
    return (
        Graph.from_edges(edges, attr=1).join_vertices(named_ids, attr=lit(2)).vertices
    )


JOIN_VERTICES_NAMED_SQL = f"""{WITH_LINES}
SELECT id, if(id IN (SELECT id FROM file_names), 2, 1) AS attr FROM file_vertices
"""


def input_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit archived files before loading: line count and first line number per parse outcome."""
    edge_lines = _load_archived_edge_lines(spark, data_dir).withColumn(
        "source", lit("edges")
    )
    name_lines = _load_archived_name_lines(spark, data_dir).withColumn(
        "source", lit("names")
    )
    grouped = union_by_name([edge_lines, name_lines]).groupBy(
        "source", "file_name", "outcome"
    )
    return grouped.agg(
        count("*").alias("line_count"), F.min("line_no").alias("first_line_no")
    )


INPUT_FILE_AUDIT_SQL = f"""{WITH_LINES}
SELECT source, file_name, outcome, count(*) AS line_count, min(line_no) AS first_line_no
FROM (SELECT 'edges' AS source, * FROM parsed_edges
      UNION ALL BY NAME SELECT 'names' AS source, * FROM parsed_names)
GROUP BY ALL
"""


def edge_list_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the follower graph as text files in the ``edges`` and ``names`` directories.

    Weights are dropped. Both directories are validated by reloading them in strict mode, and the
    result contains the lines as read back.
    """
    edges = read_table(spark, data_dir, "follow_edges")
    named_profiles = read_profiles(spark, data_dir).where("name IS NOT NULL")
    with OutputWriter(spark, output_dir) as writer:
        writer.text("edges", edges.select(text_files.format_edge_line()))
        writer.text(
            "names", named_profiles.select(text_files.format_vertex_line(col("name")))
        )
        text_files.read_edge_list(spark, writer.path("edges"), strict=True)
        text_files.read_vertex_file(spark, writer.path("names"), strict=True)
    return union_by_name(
        text_files.read_lines(spark, writer.path(name)).select(
            lit(name).alias("folder"), "line"
        )
        for name in ("edges", "names")
    )


EDGE_LIST_EXPORT_SQL = rf"""{GRAPH_CTES}
SELECT 'edges' AS folder, src || ' ' || dst AS line FROM follow_edges
UNION ALL
SELECT 'names', id || ',' || regexp_replace(name, '[,\r\n]', ' ', 'g')
FROM profiles WHERE name IS NOT NULL
"""


def _load_archived_edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_files.parse_edge_lines(read_table(spark, data_dir, "edge_lines"))


def _load_archived_name_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_files.parse_vertex_lines(read_table(spark, data_dir, "name_lines"))


def _unpacked(writer: OutputWriter, data_dir: str | None, archive_table: str) -> str:
    unpack_dir = writer.new_path(f"unpacked/{archive_table}")
    unpack_archive(read_table(writer.spark, data_dir, archive_table), unpack_dir)
    return unpack_dir


def _edges(
    writer: OutputWriter, data_dir: str | None, input_dir: str | None, strict: bool
) -> DataFrame:
    input_dir = input_dir or _unpacked(writer, data_dir, "edge_lines")
    quarantine = writer.new_path("quarantine/edge_lines")
    return text_files.read_edge_list(
        writer.spark, input_dir, quarantine=quarantine, strict=strict
    )


def _load_names(
    writer: OutputWriter, data_dir: str | None, input_dir: str | None, strict: bool
) -> DataFrame:
    input_dir = input_dir or _unpacked(writer, data_dir, "name_lines")
    quarantine = writer.new_path("quarantine/name_lines")
    return text_files.read_vertex_file(
        writer.spark, input_dir, quarantine=quarantine, strict=strict
    )
