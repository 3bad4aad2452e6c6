"""Distributed generators for random graphs of any size."""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    floor,
    get,
    lit,
    sequence,
    transform,
)

from graphweft.functions.randomness import uniform_int, standard_normal
from graphweft.graph import Graph

_VERTICES_PER_TASK = 100_000
_SAMPLING_FAILURE_PROBABILITY = 1e-24
_MIN_ACCEPTANCE_PROBABILITY = 1e-4


def generate_lognormal(
    spark: SparkSession,
    vertex_count: int,
    seed: int = 0,
    mu: float = 4.0,
    sigma: float = 1.3,
    tasks: int | None = None,
) -> Graph:
    """Generate a graph with ids 0 to ``vertex_count - 1`` and log-normal out-degrees.

    Each vertex resamples ``out_degree = floor(exp(mu + sigma * Z))`` until it is below the vertex
    count, then gets that many edges of weight 1 to uniformly sampled vertices. Duplicate edges and
    self-loops can occur. The result is deterministic for a given seed, regardless of ``tasks``.
    """
    tasks = tasks or max(
        spark.sparkContext.defaultParallelism, vertex_count // _VERTICES_PER_TASK
    )
    degree = _sample_out_degree(max(vertex_count, 1), seed, mu, sigma)
    vertices = spark.range(0, vertex_count, numPartitions=tasks).withColumn(
        "out_degree", degree
    )
    edge_slots = vertices.select(
        "id", explode(sequence(lit(0), "out_degree")).alias("slot")
    )
    edges = edge_slots.where("slot > 0").select(
        col("id").alias("src"),
        uniform_int(max(vertex_count, 1), seed, "id", "slot").alias("dst"),
        lit(1).alias("weight"),
    )
    return Graph(vertices, edges)


def _sample_out_degree(upper_bound: int, seed: int, mu: float, sigma: float) -> Column:
    reject_prob = NormalDist().cdf((mu - math.log(upper_bound)) / sigma)
    if reject_prob > 1 - _MIN_ACCEPTANCE_PROBABILITY:
        raise ValueError(
            f"hardly any draw with mu={mu} and sigma={sigma} is below {upper_bound}"
        )
    attempts = math.ceil(
        math.log(_SAMPLING_FAILURE_PROBABILITY) / math.log(max(reject_prob, 1e-12))
    )
    samples = transform(
        sequence(lit(1), lit(attempts)),
        lambda attempt: exp(mu + sigma * standard_normal(seed, "id", attempt)),
    )
    return floor(get(F.filter(samples, lambda sample: sample < upper_bound), 0))
