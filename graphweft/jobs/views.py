"""Jobs that filter, map, join and extract subgraphs from the follower graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from graphweft.functions.numbers import or_zero
from graphweft.functions.people import format_activity_line
from graphweft.graph import Graph
from graphweft.jobs.sql import GRAPH_CTES
from graphweft.operators.degrees import get_max_degrees
from graphweft.plans.checkpoints import materialize
from graphweft.plans.frames import union_by_name
from graphweft.sources.nodes import select_nodes_by_label
from graphweft.sources.output import OutputWriter
from graphweft.sources.tables import read_graph, read_table


def graph_overview_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    age_limit: int = 30,
    weight_above: int = 5,
    added_years: int = 10,
    weight_factor: int = 2,
) -> DataFrame:
    """Report the graph's filtered rows, maximum degrees, mapped properties and age subgraph.

    The result is written to ``sections``, partitioned by ``section``. Every edge is also written
    to ``triplets`` with the name and age of both endpoints. ``age_limit`` is an exclusive lower
    bound for the vertex filter and an inclusive one for the subgraph.
    """
    raw_graph = read_graph(spark, data_dir)
    users = materialize(raw_graph.with_degrees().vertices)
    graph = Graph(users.select("id", "name", "age"), raw_graph.edges)
    age = col("age")
    is_high_weight = col("weight") > weight_above
    both_meet_age_limit = (col("src_age") >= age_limit) & (col("dst_age") >= age_limit)
    vertex_cols = "id", "name", "age AS value"
    edge_cols = "src AS id", "dst AS other_id", "weight AS value"
    named_edge_cols = *edge_cols, "src_name AS name", "dst_name AS other_name"
    max_degree_cols = "'max_' || direction AS section", "id", "degree AS value"
    with OutputWriter(spark, output_dir) as output:
        all_triplets = output.table("triplets", _flatten_triplets(graph))
        sections = {
            f"over_{age_limit}": graph.filter_vertices(age > age_limit).selectExpr(
                *vertex_cols
            ),
            "aged": _increment_ages(graph, added_years).vertices.selectExpr(
                *vertex_cols
            ),
            "subgraph_vertex": graph.filter_vertices(age >= age_limit).selectExpr(
                *vertex_cols
            ),
            "heavy_edge": graph.filter_edges(is_high_weight).selectExpr(*edge_cols),
            "doubled": _scale_weights(graph, weight_factor).edges.selectExpr(
                *edge_cols
            ),
            "subgraph_edge": all_triplets.where(both_meet_age_limit).selectExpr(
                *edge_cols
            ),
            "likes": all_triplets.where(is_high_weight).selectExpr(*named_edge_cols),
        }
        section_dfs = [
            df.withColumn("section", lit(name)) for name, df in sections.items()
        ]
        section_dfs.append(get_max_degrees(users).selectExpr(*max_degree_cols))
        report = union_by_name(section_dfs).select(
            "section", "id", "other_id", "name", "other_name", "value"
        )
        output.table("sections", report, folder_per="section")
    return output.read("sections")


GRAPH_OVERVIEW_REPORT_SQL = f"""{GRAPH_CTES}
SELECT 'likes' AS section, src AS id, dst AS other_id, src_name AS name, dst_name AS other_name,
       weight::BIGINT AS value
FROM triplets WHERE weight > 5
UNION ALL SELECT 'over_30', id, NULL, name, NULL, age FROM vertices WHERE age > 30
UNION ALL SELECT 'aged', id, NULL, name, NULL, age::BIGINT + 10 FROM vertices
UNION ALL SELECT 'subgraph_vertex', id, NULL, name, NULL, age FROM vertices WHERE age >= 30
UNION ALL SELECT 'heavy_edge', src, dst, NULL, NULL, weight FROM follow_edges WHERE weight > 5
UNION ALL SELECT 'doubled', src, dst, NULL, NULL, weight::BIGINT * 2 FROM follow_edges
UNION ALL SELECT 'subgraph_edge', src, dst, NULL, NULL, weight FROM triplets
          WHERE src_age >= 30 AND dst_age >= 30
UNION ALL SELECT 'max_' || direction, id, NULL, NULL, NULL, degree FROM directed_degrees
          WHERE degree > 0
          QUALIFY row_number() OVER (PARTITION BY direction ORDER BY degree DESC, id) = 1
"""


def vertices_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every account once, including those that appear only as an edge endpoint."""
    return read_graph(spark, data_dir).vertices


VERTICES_SCAN_SQL = f"{GRAPH_CTES} FROM vertices"


def edges_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every follow, including duplicates and self-loops."""
    return read_graph(spark, data_dir).edges


EDGES_SCAN_SQL = "SELECT src, dst, weight FROM follow_edges"


def graph_from_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the vertices from the follow edges, each with a default attribute of 1."""
    return Graph.from_edges(
        read_table(spark, data_dir, "follow_edges"), attr=1
    ).vertices


GRAPH_FROM_EDGES_SQL = (
    "SELECT DISTINCT unnest([src, dst]) AS id, 1 AS attr FROM follow_edges"
)


def triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every follow with the name and age of both accounts."""
    return _flatten_triplets(read_graph(spark, data_dir))


TRIPLETS_SQL = f"{GRAPH_CTES} FROM triplets"


def filter_vertices(
    spark: SparkSession, data_dir: str, *, condition: str = "age > 30"
) -> DataFrame:
    """List the accounts that match a SQL condition."""
    return read_graph(spark, data_dir).filter_vertices(condition)


FILTER_VERTICES_SQL = f"{GRAPH_CTES} FROM vertices WHERE age > 30"


def filter_edges(
    spark: SparkSession, data_dir: str, *, condition: str = "weight > 5"
) -> DataFrame:
    """List the follows that match a SQL condition."""
    return read_graph(spark, data_dir).filter_edges(condition)


FILTER_EDGES_SQL = "SELECT src, dst, weight FROM follow_edges WHERE weight > 5"


def filter_triplets(
    spark: SparkSession, data_dir: str, *, condition: str = "edge.weight > 5"
) -> DataFrame:
    """Format an "A likes B" line for each triplet matching a SQL condition on src, edge and dst."""
    matching_triplets = read_graph(spark, data_dir).filter_triplets(condition)
    line = format_activity_line(col("src.name"), col("dst.name"))
    return matching_triplets.withColumn("line", line).selectExpr(
        "edge.*", "src.name AS src_name", "dst.name AS dst_name", "line"
    )


FILTER_TRIPLETS_SQL = f"""{GRAPH_CTES}
SELECT src, dst, weight, src_name, dst_name,
       coalesce(src_name, 'null') || ' likes ' || coalesce(dst_name, 'null') AS line
FROM triplets WHERE weight > 5
"""


def map_vertices(
    spark: SparkSession, data_dir: str, *, added_years: int = 10
) -> DataFrame:
    """List every account with its age increased by ``added_years``."""
    return _increment_ages(read_graph(spark, data_dir), added_years).vertices


MAP_VERTICES_SQL = (
    f"{GRAPH_CTES} SELECT id, name, age::BIGINT + 10 AS age FROM vertices"
)


def project_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every account to a user record with its degree counters initialized to zero."""
    zero = lit(0).cast("long")
    graph = read_graph(spark, data_dir)
    return graph.project_vertices(
        "name", "age", in_degree=zero, out_degree=zero
    ).vertices


PROJECT_VERTICES_SQL = f"""{GRAPH_CTES}
SELECT *, 0::BIGINT AS in_degree, 0::BIGINT AS out_degree FROM vertices
"""


def map_edges(
    spark: SparkSession, data_dir: str, *, weight_factor: int = 2
) -> DataFrame:
    """List every follow with its weight multiplied by ``weight_factor``."""
    return _scale_weights(read_graph(spark, data_dir), weight_factor).edges


MAP_EDGES_SQL = "SELECT src, dst, weight::BIGINT * 2 AS weight FROM follow_edges"


def join_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update name and age from each account's user node, leaving unmatched accounts unchanged."""
    nodes = read_table(spark, data_dir, "graph_nodes")
    users = select_nodes_by_label(nodes, "user", ["id", "name", "age"])
    graph = read_graph(spark, data_dir)
    return graph.join_vertices(
        users, name=col("other.name"), age=col("other.age")
    ).vertices


JOIN_VERTICES_SQL = f"""{GRAPH_CTES}
SELECT v.id, if(n.id IS NULL, v.name, n.name) AS name, if(n.id IS NULL, v.age, n.age) AS age
FROM vertices v LEFT JOIN graph_nodes n ON n.id = v.id AND list_contains(node_labels, 'user')
"""


def subgraph(
    spark: SparkSession, data_dir: str, *, condition: str = "age >= 30"
) -> DataFrame:
    """List the follows between accounts that both match a SQL condition."""
    return read_graph(spark, data_dir).subgraph(condition).edges


SUBGRAPH_SQL = f"""{GRAPH_CTES}
SELECT src, dst, weight FROM triplets WHERE src_age >= 30 AND dst_age >= 30
"""


def subgraph_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    condition: Column | str = "age >= 30",
) -> DataFrame:
    """Write the subgraph induced by the accounts matching a condition and count their cut edges.

    Writes the ``vertices`` and ``edges`` tables. Returns each member's degrees within the subgraph
    and ``cut_edges``, the number of its edges to or from accounts outside the subgraph.
    """
    full_graph = read_graph(spark, data_dir)
    with OutputWriter(spark, output_dir) as output:
        members = output.table("vertices", full_graph.filter_vertices(condition))
        output.table("edges", full_graph.edges_between(members))
    induced_subgraph = Graph(output.read("vertices"), output.read("edges"))
    degrees = induced_subgraph.with_degrees().vertices.join(
        full_graph.degrees(), "id", "left"
    )
    cut_edge_count = or_zero("degree") - col("in_degree") - col("out_degree")
    return degrees.withColumn("cut_edges", cut_edge_count).drop("degree")


SUBGRAPH_EXTRACT_SQL = f"""{GRAPH_CTES},
ends AS (
    SELECT unnest([src, dst]) AS id, unnest([false, true]) AS incoming,
           coalesce(src_age >= 30 AND dst_age >= 30, false) AS kept
    FROM triplets)
SELECT id, name, age, count(*) FILTER (kept AND incoming) AS in_degree,
       count(*) FILTER (kept AND NOT incoming) AS out_degree,
       count(*) FILTER (NOT kept) AS cut_edges
FROM vertices LEFT JOIN ends USING (id) WHERE age >= 30 GROUP BY ALL
"""


def _increment_ages(graph: Graph, years: int) -> Graph:
    return graph.map_vertices(age=col("age").cast("long") + years)


def _scale_weights(graph: Graph, factor: int) -> Graph:
    return graph.map_edges(weight=col("weight").cast("long") * factor)


def _flatten_triplets(graph: Graph) -> DataFrame:
    return graph.triplets().selectExpr(
        "src.id AS src",
        "src.name AS src_name",
        "src.age AS src_age",
        "edge.weight",
        "dst.id AS dst",
        "dst.name AS dst_name",
        "dst.age AS dst_age",
    )
