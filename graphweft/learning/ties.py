"""Link prediction and tie strength prediction for pairs of accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    log,
    log1p,
    when,
)

from graphweft.learning.models import (
    TRAIN,
    fit_logistic_regression,
    assign_fold,
    assign_split,
)
from graphweft.operators.degrees import degree_table
from graphweft.operators.edges import (
    reverse,
    ties,
    aggregate_two_hop_pairs,
    join_endpoints,
)
from graphweft.plans.checkpoints import materialize

# Pseudo-count for smoothing an account's strong-edge rate towards the global mean.
_PRIOR_EDGES = 3

# Direct link types are encoded in a single column to keep the path rows narrow.
_ALREADY, _FAN, _LATER = range(3)


def predict_links(edges: DataFrame, later_follows: DataFrame) -> DataFrame:
    """Return ``(src, dst, split, followed, score)`` for two-hop pairs with no existing follow.

    ``followed`` indicates whether the pair is in ``later_follows``. The features describe both
    endpoints and the intermediate accounts. They are carried on the path rows, so the large
    pair table is shuffled only once. One fold of the source accounts is held out.
    """
    links = materialize(_build_link_attributes(edges).drop("weight"))
    links_with_degrees = materialize(join_endpoints(links, degree_table(links)))
    first_hop = links_with_degrees.selectExpr(
        "src", "dst", "mutual AS first_mutual", "src_out_degree AS activity"
    )
    second_hop = links_with_degrees.selectExpr(
        "src",
        "dst",
        "mutual AS second_mutual",
        "src_in_degree + src_out_degree AS crowd",
        "dst_in_degree AS popularity",
    )
    direct_links = [
        links.selectExpr("src", "dst", f"{_ALREADY}Y AS link"),
        reverse(links.where("NOT mutual")).selectExpr("src", "dst", f"{_FAN}Y AS link"),
        later_follows.selectExpr("src", "dst", f"{_LATER}Y AS link").distinct(),
    ]
    pairs = aggregate_two_hop_pairs(
        first_hop,
        second_hop,
        direct_links,
        count("is_path").alias("paths"),
        expr("float(sum(1 / ln(2 + crowd))) AS closeness"),
        count_if("first_mutual").alias("first_mutual"),
        count_if("second_mutual").alias("second_mutual"),
        F.max("activity").alias("activity"),
        F.max("popularity").alias("popularity"),
        expr(f"count_if(link = {_FAN}) AS fan"),
        expr(f"count_if(link = {_ALREADY}) > 0 AS already"),
        expr(f"count_if(link = {_LATER}) > 0 AS followed"),
    )
    candidates = pairs.where("paths > 0 AND NOT already").drop("already")
    features_df = materialize(
        candidates.select("*", assign_split(col("followed"), assign_fold("src") == 0))
    )
    features = [
        *map(log, ("paths", "closeness")),
        *map(log1p, ("first_mutual", "second_mutual", "activity", "popularity", "fan")),
    ]
    score = fit_logistic_regression(features_df, "followed", features)
    return features_df.select("src", "dst", "split", "followed", score.alias("score"))


def predict_strength(edges: DataFrame, weight_threshold: int) -> DataFrame:
    """Predict whether each link's maximum weight exceeds ``weight_threshold``.

    Returns ``(src, dst, split, strong, score)``. The main features are each endpoint's rate of
    strong links among its *other* train links, so a link's own weight never leaks into its
    features. Links whose endpoints are in the same fold are held out.
    """
    labelled = _build_link_attributes(edges).withColumn(
        "strong", col("weight") > weight_threshold
    )
    split = assign_split(col("strong"), assign_fold("src") == assign_fold("dst"))
    labelled = labelled.drop("weight").select("*", split)
    train_label = when(col("split") == TRAIN, col("strong").cast("int"))
    links = materialize(labelled.withColumn("lesson", train_label))
    endpoints = links.selectExpr(
        "stack(2, src, true, dst, false) AS (id, outgoing)", "lesson"
    )
    account_stats = endpoints.groupBy("id").agg(
        *_link_strength_aggregates("out", "outgoing"),
        *_link_strength_aggregates("in", "NOT outgoing"),
    )
    features_df = materialize(join_endpoints(links, account_stats))
    global_rate = links.agg(avg("lesson")).first()[0] or 0.0

    def smoothed_strong_rate(prefix: str) -> Column:
        other_strong_count = col(f"{prefix}_strong") - coalesce("lesson", lit(0))
        other_train_count = col(f"{prefix}_taught") - col("lesson").isNotNull().cast(
            "int"
        )
        return (other_strong_count + _PRIOR_EDGES * global_rate) / (
            other_train_count + _PRIOR_EDGES
        )

    features = [
        smoothed_strong_rate("src_out"),
        smoothed_strong_rate("dst_in"),
        col("mutual"),
        *(
            log1p(f"{endpoint}_{direction}_links")
            for endpoint in ("src", "dst")
            for direction in ("in", "out")
        ),
    ]
    score = fit_logistic_regression(features_df, "strong", features)
    return features_df.select("src", "dst", "split", "strong", score.alias("score"))


def _build_link_attributes(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, weight, mutual)`` with each link's maximum weight and reciprocity flag."""
    pairs = ties(
        edges,
        expr("max(weight) FILTER (WHERE src < dst) AS weight_ab"),
        expr("max(weight) FILTER (WHERE src > dst) AS weight_ba"),
    )
    directed = pairs.selectExpr(
        "stack(2, a, b, weight_ab, ab, b, a, weight_ba, ba) AS (src, dst, weight, present)",
        "ab AND ba AS mutual",
    )
    return directed.where("present").drop("present")


def _link_strength_aggregates(prefix: str, condition: str) -> list[Column]:
    return [
        expr(f"count_if({condition}) AS {prefix}_links"),
        expr(f"count_if({condition} AND lesson IS NOT NULL) AS {prefix}_taught"),
        expr(f"count_if({condition} AND lesson = 1) AS {prefix}_strong"),
    ]
