"""Jobs that compute per-account degrees and summary degree statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from graphweft.functions.numbers import correlation
from graphweft.functions.people import valid_age_or_null
from graphweft.jobs.sql import GRAPH_CTES
from graphweft.operators.degrees import (
    unpivot_degrees,
    degree_histogram,
    degree_quantiles,
    degree_table,
    count_relations,
)
from graphweft.operators.edges import links, join_endpoints
from graphweft.plans.checkpoints import materialize
from graphweft.plans.frames import union_by_name
from graphweft.sources.tables import read_graph, read_table

PERMILLES = (250, 500, 750, 900, 990, 999)


def degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's incoming, outgoing and total edges, omitting zero degrees."""
    edges = read_table(spark, data_dir, "follow_edges")
    return unpivot_degrees(degree_table(edges)).where("degree > 0")


DEGREES_SQL = f"{GRAPH_CTES} FROM directed_degrees WHERE degree > 0"


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming edges of each account that has any."""
    return read_graph(spark, data_dir).in_degrees()


IN_DEGREES_SQL = (
    "SELECT dst AS id, count(*) AS in_degree FROM follow_edges GROUP BY dst"
)


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the outgoing edges of each account that has any."""
    return read_graph(spark, data_dir).out_degrees()


OUT_DEGREES_SQL = (
    "SELECT src AS id, count(*) AS out_degree FROM follow_edges GROUP BY src"
)


def max_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts with the highest in-degree, out-degree and total degree."""
    return read_graph(spark, data_dir).max_degrees()


MAX_DEGREES_SQL = f"""{GRAPH_CTES}
SELECT direction, id, degree FROM directed_degrees WHERE degree > 0
QUALIFY row_number() OVER (PARTITION BY direction ORDER BY degree DESC, id) = 1
"""


def outer_join_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every account with its in-degree and out-degree, defaulting to 0."""
    return read_graph(spark, data_dir).with_degrees().vertices


OUTER_JOIN_VERTICES_SQL = f"{GRAPH_CTES} FROM vertices JOIN degrees USING (id)"


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts with each degree, and the fraction with at least that degree."""
    return degree_histogram(_load_degree_table(spark, data_dir))


DEGREE_DISTRIBUTION_SQL = f"""{GRAPH_CTES}
SELECT direction, degree, count(*) AS vertices,
       sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC)
           / (SELECT count(*) FROM degrees) AS share_at_least
FROM directed_degrees GROUP BY direction, degree
"""


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate degree percentiles, as thresholds for popular and highly active accounts."""
    return degree_quantiles(_load_degree_table(spark, data_dir), PERMILLES)


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the graph in one row: size, density, reciprocity and assortativity.

    Metrics are computed over links, i.e. distinct follow edges excluding self-loops. The degree
    correlation compares the source's followee count with the destination's follower count.
    """
    graph = read_graph(spark, data_dir)
    ages = graph.vertices.select("id", valid_age_or_null(col("age")).alias("age"))
    accounts = materialize(ages.join(count_relations(graph.edges), "id", "left"))
    size_metrics = accounts.selectExpr(
        "count(*) AS vertices",
        "coalesce(sum(followers), 0) AS links",
        "try_divide(coalesce(sum(followers), 0), count(*) * (count(*) - 1D)) AS density",
        "try_divide(sum(mutuals), sum(followers)) AS reciprocity",
    )
    assortativity = join_endpoints(links(graph.edges), accounts, graph.hubs).agg(
        correlation(col("src_age"), col("dst_age")).alias("age_correlation"),
        correlation(col("src_followees"), col("dst_followers")).alias(
            "degree_correlation"
        ),
    )
    metrics = union_by_name([size_metrics, assortativity])
    return metrics.agg(*(F.max(name).alias(name) for name in metrics.columns))


GRAPH_SUMMARY_SQL = f"""{GRAPH_CTES},
described AS (
    SELECT s.age AS src_age, d.age AS dst_age, back.src IS NOT NULL AS returned,
           count(*) OVER (PARTITION BY l.src) AS followees,
           count(*) OVER (PARTITION BY l.dst) AS followers
    FROM links l JOIN vertices s ON s.id = l.src JOIN vertices d ON d.id = l.dst
    LEFT JOIN links back ON back.src = l.dst AND back.dst = l.src)
SELECT (SELECT count(*) FROM vertices) AS vertices, count(*) AS links,
       count(*) / (SELECT nullif(count(*) * (count(*) - 1), 0) FROM vertices) AS density,
       avg(returned::INT) AS reciprocity,
       nullif(corr(src_age, dst_age)
              FILTER (src_age BETWEEN 1 AND 120 AND dst_age BETWEEN 1 AND 120), 'NaN')
           AS age_correlation,
       nullif(corr(followees, followers), 'NaN') AS degree_correlation
FROM described
"""


def _load_degree_table(spark: SparkSession, data_dir: str) -> DataFrame:
    known_ids = read_table(spark, data_dir, "people").select("id")
    return degree_table(read_table(spark, data_dir, "follow_edges"), known_ids)
