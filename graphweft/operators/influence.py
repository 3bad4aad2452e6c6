"""Influence propagation from accounts to their followers, and influence maximization."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from graphweft.operators.cover import greedy_max_coverage
from graphweft.operators.edges import links, reverse
from graphweft.operators.traces import generate_random_walks
from graphweft.plans.checkpoints import materialize
from graphweft.plans.frames import create_bigint_df, union_by_name
from graphweft.plans.iteration import any_row, pinned_edges


def simulate_threshold_cascade(
    edges: DataFrame, seeds: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``(id, round_no, influencers)`` for every adopter, with ``seeds`` adopting at step 0.

    An account adopts once at least the fraction ``threshold`` of its followees have adopted.
    ``influencers`` counts those followees at the time of adoption. Each edge carries at most one
    message.
    """
    follows = materialize(links(edges))
    followee_counts = follows.groupBy(col("src").alias("id")).agg(
        count("*").alias("followees")
    )
    initial_state = followee_counts.join(
        seeds.selectExpr("id", "0 AS round_no"), "id", "full"
    ).selectExpr(
        "id",
        "followees",
        "round_no",
        "0L AS influencers",
        "round_no IS NOT NULL AS active",
    )
    merge_aggs = [
        *(
            F.max(name).alias(name)
            for name in ("followees", "round_no", "influencers", "now")
        ),
        count("now").alias("heard"),
    ]
    adoption_condition = (
        "round_no IS NULL AND heard > 0 AND "
        f"(influencers + heard) * {threshold.denominator} >= followees * {threshold.numerator}"
    )
    with pinned_edges(reverse(follows)) as pinned:

        def step(state: DataFrame) -> DataFrame:
            active_edges = pinned.leaving(state.where("active"))
            messages = active_edges.selectExpr("dst AS id", "round_no + 1 AS now")
            return (
                union_by_name([state, messages])
                .groupBy("id")
                .agg(*merge_aggs)
                .selectExpr(
                    "id",
                    "followees",
                    f"if({adoption_condition}, now, round_no) AS round_no",
                    "influencers + if(round_no IS NULL, heard, 0) AS influencers",
                    f"{adoption_condition} AS active",
                )
            )

        state = pinned.iterate(initial_state, step).state
    return state.where("round_no IS NOT NULL").select("id", "round_no", "influencers")


def select_best_seeds(
    ids: DataFrame, edges: DataFrame, num_seeds: int, error: float, seed: int = 0
) -> DataFrame:
    """Select ``num_seeds`` accounts to maximize the expected number of adopters.

    Uses the linear threshold model with equal weights, run to completion. In this model, an account
    adopts if and only if a random walk from it along follow edges reaches a seed (Kempe, Kleinberg
    and Tardos). Seeds are selected greedily by the number of newly covered walks, which is a
    (1 - 1/e) approximation of the maximum coverage. Every account starts ``1 / error ** 2`` walks,
    so the standard error of a gain is at most ``error`` times its square root.

    Returns ``(place, id, gain, adopters)``, where ``gain`` is a seed's expected marginal gain in
    adopters and ``adopters`` is the running total. Ties are broken by the smallest id, including
    when the marginal gain is zero.
    """
    walks_per_vertex = math.ceil(1 / error**2)
    walks = generate_random_walks(ids, edges, walks_per_vertex, seed)
    coverage_by_seed = greedy_max_coverage(walks, num_seeds)
    if len(coverage_by_seed) < num_seeds:
        unselected_ids = ids.where(~col("id").isin(list(coverage_by_seed))).orderBy(
            "id"
        )
        coverage_by_seed |= {
            row.id: 0 for row in unselected_ids.take(num_seeds - len(coverage_by_seed))
        }
    ranks = range(1, len(coverage_by_seed) + 1)
    seeds = create_bigint_df(
        ids.sparkSession,
        place=ranks,
        id=[*coverage_by_seed],
        traces=[*coverage_by_seed.values()],
    )
    gain = col("traces") / walks_per_vertex
    adopters = F.sum(gain).over(Window.orderBy("place"))
    return seeds.select(
        col("place").cast("int"), "id", gain.alias("gain"), adopters.alias("adopters")
    )
