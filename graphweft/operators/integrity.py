"""Data quality checks for raw vertex and edge tables, and validation of a built graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from graphweft.errors import ValidationError
from graphweft.operators.edges import get_endpoints, join_endpoints
from graphweft.plans.checkpoints import materialize
from graphweft.plans.frames import union_by_name
from graphweft.plans.ordering import min_per_key

CHECKS = (
    "repeated_ids",
    "conflicting_ids",
    "incomplete_rows",
    "isolated_ids",
    "unlisted_ids",
    "dangling_edges",
    "self_loops",
    "parallel_edges",
    "null_weights",
    "negative_weights",
)


def audit_vertices(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per vertex id or endpoint, with its ``source_rows`` count and conflict flag."""
    return _build_vertex_audit(vertices, edges).drop("connected")


def validate_graph(vertices: DataFrame, edges: DataFrame) -> None:
    """Raise ``ValidationError`` unless ids are unique and not null, and endpoints are vertices."""
    all_ids = union_by_name(
        [vertices.selectExpr("id", "true AS listed"), get_endpoints(edges)]
    )
    id_counts = all_ids.groupBy("id").agg(count("listed").alias("listings"))
    violation_counts = id_counts.selectExpr(
        "count_if(listings > 1)", "count_if(listings = 0 OR id IS NULL)"
    )
    num_duplicates, num_missing = violation_counts.first()
    if num_duplicates or num_missing:
        raise ValidationError(
            f"{num_duplicates} ids are repeated and {num_missing} are null or no vertex"
        )


def find_violations(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each id or row that fails a check, once per failed ``check_name``.

    ``offences`` is the row's contribution to the check's count: the number of extra edges for a
    duplicate ``(src, dst)`` pair, and 1 otherwise.
    """
    id_violations = _explode_failed_checks(
        _build_vertex_audit(vertices, edges),
        repeated_ids=expr("source_rows > 1"),
        conflicting_ids=col("conflicting"),
        isolated_ids=expr("connected IS NULL"),
        unlisted_ids=expr("source_rows = 0"),
    )
    id_violations = materialize(id_violations.select("id", "check_name"))
    unlisted_ids = id_violations.where("check_name = 'unlisted_ids'").selectExpr(
        "id", "true AS unlisted"
    )
    edge_violations = _explode_failed_checks(
        join_endpoints(edges, unlisted_ids, how="left"),
        dangling_edges=expr("src_unlisted OR dst_unlisted"),
        self_loops=expr("src = dst"),
        null_weights=expr("weight IS NULL"),
        negative_weights=expr("weight < 0"),
    ).drop("src_unlisted", "dst_unlisted")
    has_null = array_contains(array(*map(isnull, vertices.columns)), True)
    duplicate_counts = edges.groupBy("src", "dst").agg(
        (count("*") - 1).alias("offences")
    )
    violations = [
        id_violations,
        _explode_failed_checks(vertices, incomplete_rows=has_null),
        edge_violations,
        _explode_failed_checks(duplicate_counts, parallel_edges=expr("offences > 0")),
    ]
    return union_by_name(violations).fillna({"offences": 1})


def count_violations(violations: DataFrame) -> DataFrame:
    """Return ``(check_name, found)`` for every check, including those with no violations."""
    zero_counts = violations.sparkSession.range(1).select(
        explode(lit(list(CHECKS))).alias("check_name"), lit(0).alias("offences")
    )
    return (
        union_by_name([violations, zero_counts])
        .groupBy("check_name")
        .agg(F.sum("offences").alias("found"))
    )


def _build_vertex_audit(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    row = struct(*vertices.columns)
    conflicting = (F.min(row) != F.max(row)).alias("conflicting")
    deduplicated = min_per_key(
        vertices, "id", count("*").alias("source_rows"), conflicting
    )
    all_vertices = deduplicated.join(
        get_endpoints(edges).withColumn("connected", lit(True)), "id", "full"
    )
    return all_vertices.fillna({"source_rows": 0, "conflicting": False})


def _explode_failed_checks(df: DataFrame, **checks: Column) -> DataFrame:
    failed_checks = array(
        *(when(is_violation, name) for name, is_violation in checks.items())
    )
    return df.withColumn("check_name", explode(failed_checks)).where(
        "check_name IS NOT NULL"
    )
