"""Query labelled nodes from a graph database export or connector."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    col,
    count,
    explode_outer,
    lit,
)
from pyspark.sql.types import ArrayType

NO_LABEL = "(none)"


def select_nodes_by_label(
    nodes: DataFrame,
    label: str,
    properties: Sequence[str],
    label_column: str = "node_labels",
) -> DataFrame:
    """Select ``properties`` from the nodes that have a label exactly matching ``label``.

    The label column may hold a single label or an array. Properties can vary between nodes, so
    any property missing from the schema is returned as a null column.
    """
    if isinstance(nodes.schema[label_column].dataType, ArrayType):
        has_label = array_contains(label_column, label)
    else:
        has_label = col(label_column) == label
    missing_columns = {
        name: lit(None).cast("string")
        for name in properties
        if name not in nodes.columns
    }
    return nodes.where(has_label).withColumns(missing_columns).select(*properties)


def summarize_labels(
    nodes: DataFrame, properties: Sequence[str], label_column: str = "node_labels"
) -> DataFrame:
    """Count the nodes and the non-null values of each property per label."""
    labels = array_distinct(array_compact(label_column))
    exploded = nodes.select(explode_outer(labels).alias("label"), *properties)
    non_null_counts = (count(name).alias(f"with_{name}") for name in properties)
    return (
        exploded.fillna({"label": NO_LABEL})
        .groupBy("label")
        .agg(count("*").alias("nodes"), *non_null_counts)
    )
