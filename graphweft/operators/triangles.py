"""Triangle enumeration and triangle-based metrics.

Each undirected edge is oriented from its lower-degree endpoint to its higher-degree one. With m
edges, this bounds every vertex's out-degree by sqrt(2m), and each triangle is found exactly once,
as a two-hop path closed by a third edge. A hub's neighbour pairs are never enumerated.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit

from graphweft.functions.numbers import or_zero, pairs_among, ratio_or_zero
from graphweft.functions.randomness import uniform
from graphweft.operators.edges import ties, join_endpoints
from graphweft.plans.checkpoints import materialize
from graphweft.plans.frames import union_by_name
from graphweft.plans.skew import join_many_to_many

_MIN_SAMPLED_HITS = 1_000
_STANDARD_ERRORS = 5


class UndirectedGraph:
    """An undirected graph, preprocessed once for triangle counting."""

    def __init__(self, edges: DataFrame) -> None:
        undirected_edges = materialize(
            ties(edges).selectExpr("a AS src", "b AS dst", "ab", "ba")
        )
        endpoints = undirected_edges.select(explode(array("src", "dst")).alias("id"))
        self.degrees = endpoints.groupBy("id").agg(count("*").alias("neighbours"))
        orientation_expr = """if(src_neighbours <= dst_neighbours,
            struct(src AS low, dst AS high, src_neighbours AS low_degree,
                   dst_neighbours AS high_degree, ab AS up, ba AS down),
            struct(dst AS low, src AS high, dst_neighbours AS low_degree,
                   src_neighbours AS high_degree, ba AS up, ab AS down)) AS tie"""
        edges_with_degrees = join_endpoints(undirected_edges, self.degrees)
        self._ties = materialize(
            edges_with_degrees.selectExpr(orientation_expr).select("tie.*")
        )

    def triangles(self) -> DataFrame:
        """Return one row per triangle ``(u, v, w)``.

        ``u_degree``, ``v_degree`` and ``w_degree`` hold the vertex degrees. Six flags (``uv``,
        ``vu``, etc.) indicate whether an edge exists in each direction.
        """
        return self._triangles_from(self._ties)

    def clustering(self, ids: DataFrame) -> DataFrame:
        """Return local clustering coefficients as ``(id, neighbours, triangles, clustering)``."""
        triangle_vertices = self.triangles().selectExpr(
            "explode(array(u, v, w)) AS id", "1L AS triangles"
        )
        counts = (
            union_by_name([triangle_vertices, self.degrees, ids])
            .groupBy("id")
            .agg(
                F.sum("neighbours").alias("neighbours"),
                F.sum("triangles").alias("triangles"),
            )
        )
        coefficient = ratio_or_zero(col("triangles"), pairs_among(col("neighbours")))
        return counts.select(
            "id",
            or_zero("neighbours"),
            or_zero("triangles"),
            coefficient.alias("clustering"),
        )

    def overlap(self) -> DataFrame:
        """Return the ``common`` neighbour count, ``overlap`` and ``adamic_adar`` per edge ``a < b``.

        The overlap is the Jaccard similarity of the two neighbourhoods, excluding the endpoints.
        Adamic-Adar weights each common neighbour by 1 / ln(degree), so hubs contribute little.
        """
        triangle_edges = self.triangles().selectExpr(
            "stack(3, u, v, w_degree, v, w, u_degree, u, w, v_degree) AS (low, high, opposite)"
        )
        degree_sums = self._ties.selectExpr(
            "low", "high", "low_degree + high_degree - 2 AS room"
        )
        common_count = count("opposite")
        scores = (
            union_by_name([triangle_edges, degree_sums])
            .groupBy("low", "high")
            .agg(
                common_count.alias("common"),
                ratio_or_zero(common_count, F.max("room") - common_count).alias(
                    "overlap"
                ),
                expr("coalesce(sum(1 / ln(opposite)), 0D) AS adamic_adar"),
            )
        )
        return scores.selectExpr(
            "least(low, high) AS a",
            "greatest(low, high) AS b",
            "common",
            "overlap",
            "adamic_adar",
        )

    def rings(self) -> DataFrame:
        """Return ``(a, b, c, returned)`` for each directed 3-cycle, starting at its smallest id.

        ``returned`` is the number of reciprocated edges in the cycle.
        """
        both_directions = self.triangles().selectExpr(
            """stack(2, array(u, v, w, u, v), uv AND vw AND wu, int(vu) + int(wv) + int(uw),
                        array(u, w, v, u, w), uw AND wv AND vu, int(wu) + int(vw) + int(uv))
               AS (lap, closed, returned)"""
        )
        rotated = both_directions.where("closed").selectExpr(
            "slice(lap, int(array_position(lap, array_min(lap))), 3) AS ring",
            "returned",
        )
        return rotated.selectExpr(
            "ring[0] AS a", "ring[1] AS b", "ring[2] AS c", "returned"
        )

    def estimate_totals(
        self, count_error: float, clustering_error: float, seed: int = 0
    ) -> DataFrame:
        """Return one row with exact ``wedges`` and estimated ``triangles`` and ``mean_clustering``.

        Only triangles whose first edge is sampled are enumerated. The initial sample size follows
        from the two error bounds. The sample grows until its variance puts the count within the
        relative error ``count_error`` and the clustering within ``clustering_error``, at five
        standard errors. In the worst case it covers the whole graph.
        """
        degree_stats = self.degrees.selectExpr(
            "sum(neighbours) DIV 2 AS ties",
            "count_if(neighbours > 1) AS centres",
            "sum(neighbours * (neighbours - 1) DIV 2) AS wedges",
        ).first()
        # Sufficient if the standard deviation equals the mean for per-edge counts, and 0.5 for clustering.
        initial_sample_size = (
            _STANDARD_ERRORS * max(1 / count_error, 0.5 / clustering_error)
        ) ** 2
        rate = min(1.0, initial_sample_size / (degree_stats.ties or 1))
        while True:
            sample = self._sample_totals(rate, seed)
            margin_factor = _STANDARD_ERRORS * math.sqrt(1 - rate)
            if rate == 1 or (
                sample.hits >= _MIN_SAMPLED_HITS
                and margin_factor * sample.found_norm <= count_error * sample.found
                and margin_factor * sample.closure_norm
                <= clustering_error * degree_stats.centres * rate
            ):
                break
            rate = min(1.0, 8 * rate)
        mean_clustering = (
            min(1.0, sample.closure / rate / degree_stats.centres)
            if degree_stats.centres
            else None
        )
        return self._ties.sparkSession.range(1).select(
            lit(degree_stats.wedges or 0).cast("long").alias("wedges"),
            lit(round(sample.found / rate)).cast("long").alias("triangles"),
            lit(mean_clustering).cast("double").alias("mean_clustering"),
        )

    def _sample_totals(self, rate: float, seed: int) -> Row:
        sampled_triangles = self._triangles_from(
            self._ties.where(uniform(seed, "low", "high") < rate)
        )
        clustering_contribution = sum(
            1 / pairs_among(col(f"{vertex}_degree")) for vertex in "uvw"
        )
        per_edge = sampled_triangles.groupBy("u", "v").agg(
            count("*").alias("found"), F.sum(clustering_contribution).alias("closure")
        )
        totals = per_edge.selectExpr(
            "count(*) AS hits",
            "sum(found) AS found",
            "sqrt(sum(pow(found, 2))) AS found_norm",
            "sum(closure) AS closure",
            "sqrt(sum(pow(closure, 2))) AS closure_norm",
        )
        return totals.fillna(0).first()

    def _triangles_from(self, first_edges: DataFrame) -> DataFrame:
        def alias_endpoints(df: DataFrame, x: str, y: str) -> DataFrame:
            return df.toDF(x, y, f"{x}_degree", f"{y}_degree", x + y, y + x)

        second_edges = alias_endpoints(self._ties, "v", "w").drop(
            "v_degree", "w_degree"
        )
        paths = join_many_to_many(
            alias_endpoints(first_edges, "u", "v").drop("u_degree"), second_edges, "v"
        )
        return paths.join(alias_endpoints(self._ties, "u", "w"), ["u", "w"])
