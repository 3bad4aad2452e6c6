"""Graph machine learning jobs. Supervised jobs write holdout metrics to the ``quality`` report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, coalesce, lit

from graphweft.learning.accounts import (
    evaluate_age_predictions,
    predict_ages,
    score_bots,
)
from graphweft.learning.embeddings import embed_vertices
from graphweft.learning.models import evaluate_roc_auc
from graphweft.learning.roles import assign_roles, compute_role_centroids
from graphweft.learning.ties import predict_links, predict_strength
from graphweft.operators.changes import filter_follow_events
from graphweft.sources.output import OutputWriter
from graphweft.sources.tables import read_graph, read_table


def age_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each account's age from its neighbours' ages, to impute null and invalid values."""
    graph = read_graph(spark, data_dir)
    predictions = predict_ages(graph.vertices, graph.edges)
    OutputWriter(spark, output_dir).report(
        "quality", **evaluate_age_predictions(predictions)
    )
    return predictions


def bot_detection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a bot classifier on graph features and moderator labels, and score every account."""
    graph = read_graph(spark, data_dir)
    is_bot = coalesce(array_contains("node_labels", "bot"), lit(False))
    labels = read_table(spark, data_dir, "graph_nodes").select(
        "id", is_bot.alias("is_bot")
    )
    scores = score_bots(graph.ids, graph.edges, labels)
    OutputWriter(spark, output_dir).report(
        "quality", **evaluate_roc_auc(scores, "is_bot")
    )
    return scores


def link_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict which two-hop neighbours an account will follow, using later follows as labels."""
    new_follows = filter_follow_events(read_table(spark, data_dir, "follow_events"))
    scores = predict_links(read_table(spark, data_dir, "follow_edges"), new_follows)
    OutputWriter(spark, output_dir).report(
        "quality", **evaluate_roc_auc(scores, "followed")
    )
    return scores


def strong_tie_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weight_above: int = 5,
) -> DataFrame:
    """Train a tie-strength classifier on weighted edges to score edges that have no weight."""
    scores = predict_strength(read_table(spark, data_dir, "follow_edges"), weight_above)
    OutputWriter(spark, output_dir).report(
        "quality", **evaluate_roc_auc(scores, "strong")
    )
    return scores


def structural_roles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    roles: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Cluster accounts into roles, such as lurker and celebrity, by their structural features.

    Writes each cluster's centroid and size to the ``roles`` table.
    """
    graph = read_graph(spark, data_dir)
    assignments = assign_roles(graph.ids, graph.edges, roles, seed)
    OutputWriter(spark, output_dir).table("roles", compute_role_centroids(assignments))
    return assignments


def vertex_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    dimensions: int = 16,
    steps: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Write account embeddings to the ``embeddings`` table; nearby accounts get similar vectors."""
    embeddings = embed_vertices(
        read_table(spark, data_dir, "follow_edges"), dimensions, steps, seed
    )
    return OutputWriter(spark, output_dir).table("embeddings", embeddings)
