"""Clustering of accounts by their follower, followee and mutual counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, count, lit, log1p, struct

from graphweft.operators.degrees import count_relations
from graphweft.plans.checkpoints import materialize

_COUNT_COLUMNS = ("followers", "followees", "mutuals")

Point = Sequence[float]


def assign_roles(
    ids: DataFrame, edges: DataFrame, num_roles: int, seed: int = 0
) -> DataFrame:
    """Return the output of ``count_relations`` with a ``role`` from k-means on the log counts.

    Points are deduplicated and weighted by frequency, which keeps the k-means input small
    regardless of graph size.
    """
    counts = materialize(count_relations(edges, ids))
    distinct_counts = counts.groupBy(*_COUNT_COLUMNS).count().orderBy(*_COUNT_COLUMNS)
    points = materialize(
        distinct_counts.withColumn("point", array(*map(log1p, _COUNT_COLUMNS)))
    )
    centroids = [row.point for row in points.take(num_roles + 1)]
    if len(centroids) > num_roles:
        k_means = KMeans(
            k=num_roles, weightCol="count", seed=seed, maxIter=20, tol=1e-2
        )
        model = k_means.fit(points.withColumn("features", array_to_vector("point")))
        centroids = _reseed_empty_clusters(
            points,
            [centroid.tolist() for centroid in model.clusterCenters()],
            num_roles,
        )
    return counts.withColumn(
        "role", _nearest_centroid(centroids)["role"] if centroids else lit(0)
    )


def compute_role_centroids(assignments: DataFrame) -> DataFrame:
    """Return each role's ``size`` and the mean log counts of its members."""
    means = (avg(log1p(name)).alias(f"log_{name}") for name in _COUNT_COLUMNS)
    return assignments.groupBy("role").agg(count("*").alias("size"), *means)


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    def squared_distance(centroid: Point) -> Column:
        return sum(
            (log1p(name) - x) ** 2 for name, x in zip(_COUNT_COLUMNS, centroid)
        ).alias("distance")

    candidates = (
        struct(squared_distance(centroid), lit(role).alias("role"))
        for role, centroid in enumerate(centroids)
    )
    return array_min(array(*candidates))


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Point], num_roles: int
) -> list[Point]:
    """Reseed each empty cluster at the point that is farthest from its nearest centroid."""
    while True:
        assignments = points.select(
            _nearest_centroid(centroids).alias("nearest"), "point"
        )
        farthest_point = F.max(struct("nearest.distance", "point"))
        farthest_by_role = dict(
            assignments.groupBy("nearest.role").agg(farthest_point).collect()
        )
        centroids = [centroids[role] for role in sorted(farthest_by_role)]
        if len(centroids) == num_roles:
            return centroids
        centroids.append(max(farthest_by_role.values()).point)
