"""Minimum spanning forest using Boruvka's algorithm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from graphweft.operators.edges import add_reverse_edges, ties, join_endpoints
from graphweft.plans.checkpoints import materialize
from graphweft.plans.frames import union_by_name
from graphweft.plans.skew import salted_lookup_join

# Two components and the minimum-weight original edge between them.
_COLUMNS = ("src", "dst", "tie")


def minimum_spanning_forest(edges: DataFrame, weight: Column) -> DataFrame:
    """Return the forest as undirected ``(a, b, weight)`` edges, breaking weight ties by ``(a, b)``.

    In each round, every component selects its minimum-weight edge to another component, and the
    selected edges are contracted. This at least halves the number of components. Only the
    minimum-weight edge between each pair of components is kept for the next round.
    """
    undirected = ties(edges, F.min(weight).alias("weight"))
    cross_edges = materialize(
        undirected.select("a", "b", struct("weight", "a", "b")).toDF(*_COLUMNS)
    )
    forest_edges = [cross_edges.select("tie").where(lit(False))]
    while not cross_edges.isEmpty():
        min_edge_agg = F.min(struct("tie", "dst")).alias("choice")
        per_component = add_reverse_edges(cross_edges).groupBy("src").agg(min_edge_agg)
        min_edges = materialize(per_component.select("src", "choice.*"))
        forest_edges.append(min_edges.select("tie"))
        contracted = join_endpoints(cross_edges, _find_roots(min_edges)).selectExpr(
            "src_root AS src", "dst_root AS dst", "tie"
        )
        remaining = ties(contracted, F.min("tie").alias("tie"))
        cross_edges = materialize(remaining.select("a", "b", "tie").toDF(*_COLUMNS))
    return union_by_name(forest_edges).select("tie.a", "tie.b", "tie.weight").distinct()


def _find_roots(min_edges: DataFrame) -> DataFrame:
    """Return ``(id, root)`` for each component, using pointer doubling.

    Following ``min_edges`` always ends at two components that point to each other; the one with
    the smaller id is the root.
    """
    parents = min_edges.selectExpr("src AS id", "dst AS root")
    grandparents = salted_lookup_join(parents, parents.toDF("root", "next"), "root")
    pointers = materialize(
        grandparents.selectExpr(
            "id", "if(next = id, least(id, root), next) AS root", "next = id AS final"
        )
    )
    while not pointers.where("NOT final").isEmpty():
        next_pointers = pointers.selectExpr("id AS root", "root AS next", "final")
        jumped = salted_lookup_join(pointers.drop("final"), next_pointers, "root")
        pointers = materialize(jumped.selectExpr("id", "next AS root", "final"))
    return pointers.drop("final")
