"""Vertex embeddings computed by smoothing random vectors over the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from graphweft.functions.randomness import uniform
from graphweft.operators.edges import to_undirected_edges
from graphweft.plans.checkpoints import materialize
from graphweft.plans.iteration import pinned_edges


def embed_vertices(
    edges: DataFrame, dimensions: int, steps: int, seed: int = 0
) -> DataFrame:
    """Return ``(id, embedding)`` with a unit vector for every vertex that has a neighbour.

    Each vertex starts with a random vector, which each of ``steps`` iterations replaces with the
    normalized sum of its own and its neighbours' vectors. This truncated power iteration gives a
    random projection of where short walks from the vertex end (as in FastRP, Chen et al.).
    """
    dim_columns = [f"x{dim}" for dim in range(dimensions)]
    squared_norm = " + ".join(f"{x} * {x}" for x in dim_columns)
    unit_exprs = [
        f"if(length > 0, {x} / length, {dimensions**-0.5}D) AS {x}" for x in dim_columns
    ]
    sums = [F.sum(x).alias(x) for x in dim_columns]

    def normalize(vectors: DataFrame) -> DataFrame:
        return vectors.selectExpr("*", f"sqrt({squared_norm}) AS length").selectExpr(
            "id", *unit_exprs
        )

    undirected_edges = materialize(to_undirected_edges(edges))
    random_columns = {x: uniform(seed, "id", lit(x)) - 0.5 for x in dim_columns}
    initial_state = normalize(
        undirected_edges.selectExpr("src AS id").distinct().withColumns(random_columns)
    )
    with pinned_edges(undirected_edges, load=dimensions / 2, in_passes=True) as pinned:

        def propagate(state: DataFrame) -> DataFrame:
            messages = pinned.leaving(state).selectExpr("dst AS id", *dim_columns)
            return normalize(state.union(messages).groupBy("id").agg(*sums))

        return pinned.repeat(initial_state, propagate, steps).select(
            "id", array(*dim_columns).alias("embedding")
        )
