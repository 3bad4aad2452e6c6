"""Jobs over labelled nodes exported from a graph database. No database connection is needed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from graphweft.jobs.sql import GRAPH_CTES
from graphweft.sources.nodes import summarize_labels, select_nodes_by_label
from graphweft.sources.output import OutputWriter
from graphweft.sources.tables import read_profiles, read_table, table_path


def user_nodes_export(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    *,
    node_table: str | None = None,
    label: str = "user",
    properties: Sequence[str] = ("name", "age", "sex"),
) -> DataFrame:
    """Write the selected properties of all nodes with the given label to the ``nodes`` table.

    ``node_table`` is an optional path to a Parquet export that overrides the one in ``data_dir``.
    Properties missing from the export become null columns.
    """
    nodes = spark.read.parquet(node_table or table_path(data_dir, "graph_nodes"))
    return OutputWriter(spark, output_dir).table(
        "nodes", select_nodes_by_label(nodes, label, properties)
    )


USER_NODES_EXPORT_SQL = """
SELECT name, age, sex FROM graph_nodes WHERE list_contains(node_labels, 'user')
"""


def nodes_by_label(
    spark: SparkSession,
    data_dir: str,
    *,
    label: str = "user",
    properties: Sequence[str] = ("id", "name", "age", "sex"),
) -> DataFrame:
    """Return the selected properties of all nodes with the given label."""
    return select_nodes_by_label(
        read_table(spark, data_dir, "graph_nodes"), label, properties
    )


NODES_BY_LABEL_SQL = """
SELECT id, name, age, sex FROM graph_nodes WHERE list_contains(node_labels, 'user')
"""


def node_label_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nodes and the non-null values of each property per label."""
    return summarize_labels(
        read_table(spark, data_dir, "graph_nodes"), ["name", "age", "sex", "about"]
    )


NODE_LABEL_CENSUS_SQL = """
WITH tidy AS (SELECT *, list_distinct(node_labels) AS own FROM graph_nodes)
SELECT label, count(*) AS nodes, count(name) AS with_name, count(age) AS with_age,
       count(sex) AS with_sex, count(about) AS with_about
FROM (SELECT *, unnest(if(len(own) = 0, ['(none)'], own)) AS label FROM tidy) GROUP BY label
"""


def node_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the user nodes with the vertex table and return the mismatched accounts.

    ``status`` is ``only_people``, ``only_nodes`` or ``differs``.
    """
    profiles = read_profiles(spark, data_dir).selectExpr("*", "true AS listed")
    user_nodes = nodes_by_label(spark, data_dir).selectExpr(
        "id", "name AS node_name", "age AS node_age", "true AS exported"
    )
    status = """CASE WHEN exported IS NULL THEN 'only_people' WHEN listed IS NULL THEN 'only_nodes'
                     WHEN NOT (name <=> node_name AND age <=> node_age) THEN 'differs' END"""
    comparison = profiles.join(user_nodes, "id", "full").selectExpr(
        "id", f"{status} AS status", "name", "age", "node_name", "node_age"
    )
    return comparison.where("status IS NOT NULL")


NODE_STORE_RECONCILE_SQL = f"""{GRAPH_CTES}
SELECT coalesce(p.id, n.id) AS id,
       CASE WHEN n.id IS NULL THEN 'only_people' WHEN p.id IS NULL THEN 'only_nodes'
            ELSE 'differs' END AS status,
       p.name, p.age, n.name AS node_name, n.age AS node_age
FROM profiles p FULL JOIN ({NODES_BY_LABEL_SQL}) n ON n.id = p.id
WHERE p.id IS DISTINCT FROM n.id OR p.name IS DISTINCT FROM n.name OR p.age IS DISTINCT FROM n.age
"""
