"""Schemas and readers for the social network tables.

Each table is stored in the data directory as ``<name>.parquet``, either a file or a directory of
files. An edge from ``src`` to ``dst`` means that ``src`` follows, or referred, ``dst``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphweft.graph import Graph
from graphweft.plans.checkpoints import materialize
from graphweft.plans.filesystem import join_path
from graphweft.plans.ordering import min_per_key

SCHEMAS = {
    "people": "id BIGINT, name STRING, age INT",
    "follow_edges": "src BIGINT, dst BIGINT, weight INT",
    "referral_edges": "src BIGINT, dst BIGINT, weight INT",
    "edge_lines": "file_name STRING, line_no BIGINT, line STRING",
    "name_lines": "file_name STRING, line_no BIGINT, line STRING",
    "graph_nodes": (
        "id BIGINT, node_labels ARRAY<STRING>, name STRING, age INT, sex STRING, about STRING"
    ),
    "follow_events": (
        "event_id BIGINT, src BIGINT, dst BIGINT, kind STRING, weight INT, "
        "event_time TIMESTAMP_LTZ, logged_at TIMESTAMP_LTZ"
    ),
    "profile_updates": (
        "update_id BIGINT, id BIGINT, name STRING, age INT, deleted BOOLEAN, "
        "updated_at TIMESTAMP_LTZ"
    ),
    "route_requests": "request_id BIGINT, src BIGINT, dst BIGINT",
    "landmarks": "id BIGINT, topic STRING",
}


def table_path(data_dir: str | None, name: str) -> str:
    """Return the path of a table in the data directory."""
    if data_dir is None:
        raise ValueError(f"a data folder is needed to read {name}")
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str | None, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``people`` deduplicated by id, keeping the smallest name and age (nulls last)."""
    return min_per_key(read_table(spark, data_dir, "people"), "id")


def with_profiles(accounts: DataFrame, data_dir: str) -> DataFrame:
    """Add name and age to a small set of ids, deduplicating only the matching ``people`` rows."""
    accounts = materialize(accounts)
    profiles = read_profiles(accounts.sparkSession, data_dir).join(
        accounts, "id", "left_semi"
    )
    return accounts.join(profiles, "id", "left")


def read_graph(
    spark: SparkSession, data_dir: str, edge_table: str = "follow_edges"
) -> Graph:
    """Build a graph from ``people`` and the given edge table."""
    people = read_table(spark, data_dir, "people")
    return Graph.from_tables(people, read_table(spark, data_dir, edge_table))


def read_landmarks(spark: SparkSession, data_dir: str, graph: Graph) -> DataFrame:
    """Read the distinct ``(id, topic)`` landmarks that are vertices of ``graph``."""
    landmarks = read_table(spark, data_dir, "landmarks").distinct()
    # Unlike an inner join, a semi-join is pushed down below the deduplication of ids.
    return materialize(
        graph.ids.join(landmarks, "id", "left_semi").join(landmarks, "id")
    )
