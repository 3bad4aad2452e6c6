"""Tests for vectorized random walks: parity with a sequential reference and avoiding per-step rows."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from graphweft.functions.randomness import seeded_hash, seeded_hash_arrays
from graphweft.jobs import ranking
from graphweft.operators.traces import generate_random_walks
from graphweft.plans.frames import create_bigint_df
from graphweft.plans.iteration import PartitionedEdges
from graphweft.plans.settings import LOOP_ROWS_PER_TASK
from graphweft.plans.squeezing import CompressedInts
from tests.support.compare import collect_by_id
from tests.support.settings import sql_settings

BOUNDARY_VALUES = [-(2**63), -1, 0, 1, 2**40, 2**63 - 1]


def reference_random_walk(followees, start, walk_index, seed):
    walk = [start]
    while candidates := sorted(followees[walk[-1]] - {walk[-1]}):
        hash_keys = (
            np.array([start]),
            np.array([walk_index], np.int32),
            np.array(walk[-1:]),
        )
        if (
            next_vertex := candidates[
                int(seeded_hash_arrays(seed, *hash_keys)[0]) % len(candidates)
            ]
        ) in walk:
            break
        walk.append(next_vertex)
    return tuple(walk)


def test_array_hash_matches_column_hash(spark):
    walk_indices = [-(2**31), -1, 0, 1, 9, 2**31 - 1]
    df = create_bigint_df(spark, id=BOUNDARY_VALUES, copy=walk_indices)
    expected = df.select(seeded_hash(-7, "id", col("copy").cast("int"))).collect()
    actual = seeded_hash_arrays(
        -7, np.array(BOUNDARY_VALUES), np.array(walk_indices, np.int32)
    )
    assert actual.tolist() == [value for (value,) in expected]


@pytest.mark.parametrize("values", [[], [0, 0], [255, 256], BOUNDARY_VALUES])
def test_int_compression_is_lossless(values):
    assert CompressedInts.of(np.array(values, np.int64)).values().tolist() == values


def test_walks_through_multi_block_hub_match_reference(spark):
    rng = random.Random(2)
    followees = defaultdict(set)
    pairs = [(5, followee) for followee in range(100, 400)] + [
        (i, i + 1) for i in range(40, 51)
    ]
    pairs += [
        (rng.choice(BOUNDARY_VALUES), rng.choice([5, 40, *BOUNDARY_VALUES]))
        for _ in range(30)
    ]
    for src, dst in pairs:
        followees[src].add(dst)
    start_ids, (sources, destinations) = [*BOUNDARY_VALUES, 5, 40, 41, 999], zip(*pairs)
    edges = create_bigint_df(spark, src=sources, dst=destinations)
    with sql_settings(spark, {LOOP_ROWS_PER_TASK: "260"}):
        walks = generate_random_walks(
            create_bigint_df(spark, id=start_ids), edges, 15, seed=3
        ).collect()
    expected = (
        reference_random_walk(followees, start, walk_index, 3)
        for start in start_ids
        for walk_index in range(1, 16)
    )
    assert Counter(tuple(row.trace) for row in walks) == Counter(expected)


def test_influence_maximization_avoids_one_row_per_walk_step(
    spark, network_of, monkeypatch
):
    monkeypatch.setattr(
        PartitionedEdges, "leaving", lambda *_: pytest.fail("traces travel as rows")
    )
    network = network_of(follow_edges=[(3, 2, 1), (2, 1, 1), (5, 4, 1)])
    seed_vertices = ranking.influence_maximization(spark, network.dir, count=2)
    assert collect_by_id(seed_vertices["place", "id", "gain"]) == {1: (1, 3), 2: (4, 2)}
