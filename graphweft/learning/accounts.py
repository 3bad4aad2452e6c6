"""Account-level models: age prediction and bot detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    log1p,
    try_divide,
    when,
)

from graphweft.functions.people import OLDEST, YOUNGEST, valid_age_or_null
from graphweft.learning.models import (
    TEST,
    TRAIN,
    fit_logistic_regression,
    fit_ridge_regression,
    assign_fold,
    assign_split,
)
from graphweft.operators.degrees import count_relations
from graphweft.operators.edges import to_undirected_edges
from graphweft.operators.triangles import UndirectedGraph
from graphweft.plans.checkpoints import materialize
from graphweft.plans.skew import salted_lookup_join

# Accounts above this degree are followed for their popularity regardless of age, so they are
# excluded from the peer features.
_MAX_PEER_DEGREE = 50


def predict_ages(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Predict each vertex's age from the ages of its neighbours in the training set.

    Returns ``(id, split, known_age, predicted_age)``. One fold of the valid ages is held out from
    both feature computation and model fitting.
    """
    known_age = valid_age_or_null(col("age"))
    people = materialize(
        vertices.select(
            "id",
            assign_split(known_age, assign_fold("id") == 0),
            known_age.alias("known_age"),
        )
    )
    median_age = _median_train_age(people)
    undirected_edges = materialize(to_undirected_edges(edges))
    train_ages = people.where(col("split") == TRAIN).selectExpr(
        "id AS src", "known_age AS age"
    )
    neighbour_ages = salted_lookup_join(
        undirected_edges,
        train_ages.join(undirected_edges.groupBy("src").count(), "src"),
        "src",
    )
    age_offset = col("age") - median_age
    peer_offset = when(col("count") <= _MAX_PEER_DEGREE, age_offset)
    # An exact median keeps one counter per distinct value, so the valid age range bounds its state.
    feature_aggs = {
        "peer_median": F.median(peer_offset),
        "lone_voice": try_divide(F.median(peer_offset), count(peer_offset)),
        "peer_mean": avg(peer_offset),
        "mean": avg(age_offset),
    }
    neighbour_features = neighbour_ages.groupBy(col("dst").alias("id")).agg(
        *(agg_expr.alias(name) for name, agg_expr in feature_aggs.items())
    )
    features_df = materialize(
        people.join(neighbour_features, "id", "left").fillna(0.0, list(feature_aggs))
    )
    prediction = fit_ridge_regression(
        features_df,
        "known_age",
        [col(name) for name in feature_aggs],
        default=median_age,
    )
    clamped_prediction = greatest(lit(YOUNGEST), least(lit(OLDEST), prediction))
    return features_df.select(
        "id", "split", "known_age", clamped_prediction.alias("predicted_age")
    )


def evaluate_age_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Return the test-set mean absolute error of the model and a median-training-age baseline."""
    actual = col("known_age")
    metrics = predictions.where(col("split") == TEST).agg(
        count("*").alias("test_rows"),
        avg(F.abs(actual - col("predicted_age"))).alias("test_error"),
        avg(F.abs(actual - _median_train_age(predictions))).alias("baseline_error"),
    )
    return metrics.first().asDict()


def score_bots(ids: DataFrame, edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Score accounts with a bot classifier trained on the ``(id, is_bot)`` rows in ``labels``.

    Returns ``(id, split, is_bot, score)``. Bots follow many accounts, are rarely followed back and
    form dense clusters, so the features are degrees, reciprocity and triangles.
    """
    graph_features = count_relations(edges, ids).join(
        UndirectedGraph(edges).clustering(ids), "id"
    )
    labelled = graph_features.join(labels, "id", "left")
    features_df = materialize(
        labelled.select("*", assign_split(col("is_bot"), assign_fold("id") == 0))
    )
    features = [
        *map(log1p, ("followers", "followees", "mutuals", "triangles")),
        col("clustering"),
        col("mutuals") / (col("followees") + 1),
    ]
    score = fit_logistic_regression(features_df, "is_bot", features)
    return features_df.select("id", "split", "is_bot", score.alias("score"))


def _median_train_age(people: DataFrame) -> float:
    median = people.where(col("split") == TRAIN).agg(F.median("known_age")).first()[0]
    return (YOUNGEST + OLDEST) / 2 if median is None else median
