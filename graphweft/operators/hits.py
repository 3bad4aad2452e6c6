"""Hub and authority scores (Kleinberg's HITS)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from graphweft.operators.edges import links, reverse
from graphweft.plans.checkpoints import checkpoint, cut_plan, materialize
from graphweft.plans.iteration import PartitionedEdges, pinned_edges
from graphweft.plans.skew import HotKeys

# Normalization preserves score ratios, so it only needs to run often enough to prevent overflow.
_NORMALIZATION_INTERVAL = 5


def hits(ids: DataFrame, edges: DataFrame, iterations: int) -> DataFrame:
    """Return ``(id, hub, authority)`` after ``iterations``, starting from uniform hub scores.

    A vertex's authority score is the sum of its followers' hub scores, and its hub score is the sum
    of its followees' authority scores. Each column sums to 1, or is all 0 if the graph has no edges
    other than self-loops.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    distinct_edges = materialize(links(edges))
    hot_keys = HotKeys.of(distinct_edges, "src", "dst")
    with pinned_edges(distinct_edges, hot=hot_keys) as forward_edges, pinned_edges(
        reverse(distinct_edges), hot=hot_keys
    ) as reverse_edges:
        hub = forward_edges.adopt(
            distinct_edges.selectExpr("src AS id", "1D AS score").distinct()
        )
        for iteration in range(1, iterations + 1):
            authority = _propagate_scores(forward_edges, hub)
            hub = _propagate_scores(reverse_edges, authority)
            if iteration % _NORMALIZATION_INTERVAL == 0 or iteration == iterations:
                hub = _normalize_scores(hub)
        authority = _normalize_scores(authority)
    return (
        ids.join(hub.withColumnRenamed("score", "hub"), "id", "left")
        .join(authority.withColumnRenamed("score", "authority"), "id", "left")
        .fillna(0.0, ["hub", "authority"])
    )


def _propagate_scores(
    partitioned_edges: PartitionedEdges, scores: DataFrame
) -> DataFrame:
    messages_by_dst = partitioned_edges.leaving(scores).groupBy(col("dst").alias("id"))
    return cut_plan(messages_by_dst.agg(F.sum("score").alias("score")))


def _normalize_scores(scores: DataFrame) -> DataFrame:
    scores = checkpoint(scores)
    total = scores.agg(F.sum("score")).first()[0]
    return scores.withColumn("score", col("score") / (total or 1.0))
