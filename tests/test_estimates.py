"""Test approximate results against exact brute-force results."""

import math
from statistics import NormalDist

import numpy as np
import pytest

from graphweft.jobs import degrees, upkeep
from graphweft.jobs.neighbours import TRIANGLE_COUNTS_SQL
from graphweft.jobs.sql import GRAPH_CTES
from graphweft.sources.generators import generate_lognormal
from tests.support.compare import collect_by_id, collect_sorted_rows
from tests.support.networks import at


@pytest.fixture(params=["medium", "untidy"])
def network(request):
    if request.param == "untidy":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def within(sizes, hops):
    return sizes[min(hops, len(sizes)) - 1]


def test_degree_quantiles(spark, network):
    query = f"{GRAPH_CTES} SELECT direction, list(degree) FROM directed_degrees GROUP BY ALL"
    observed = {
        direction: np.array(values)
        for direction, values in network.sql(query).fetchall()
    }
    rows = collect_sorted_rows(degrees.approx_degree_quantiles(spark, network.dir))
    assert {row[:2] for row in rows} == {
        (d, p) for d in observed for p in degrees.PERMILLES
    }
    for direction, permille, degree in rows:
        assert degree in observed[direction]
        assert np.mean(observed[direction] < degree) <= permille / 1000 + 0.0005
        assert np.mean(observed[direction] <= degree) >= permille / 1000 - 0.0005


@pytest.mark.parametrize("count", [40, 3000])
def test_generated_degrees_are_log_normal(spark, count, out):
    degrees_by_id = collect_by_id(
        upkeep.lognormal_graph(spark, output_dir=out, vertex_count=count, seed=5)
    )
    assert set(degrees_by_id) == set(range(count))
    assert collect_by_id(spark.read.parquet(f"{out}/vertices")) == {
        v: row[0] for v, row in degrees_by_id.items()
    }
    out_degrees, in_degrees = np.array(list(degrees_by_id.values())).T
    assert out_degrees.sum() == in_degrees.sum() and out_degrees.max() < count
    cdf = NormalDist(4, 1.3).cdf
    for degree in range(1, count):
        expected = cdf(math.log(degree)) / cdf(math.log(count))
        assert abs(np.mean(out_degrees < degree) - expected) <= 2.5 / math.sqrt(count)
    if count >= 500:
        assert in_degrees.var() == pytest.approx(in_degrees.mean(), rel=0.3)


def test_generated_graph_is_deterministic_per_seed(spark):
    baseline, same_seed, other_seed = (
        collect_sorted_rows(generate_lognormal(spark, 50, seed).edges)
        for seed in (1, 1, 2)
    )
    assert baseline == same_seed != other_seed
    for num_tasks in (1, 13):
        edges_df = generate_lognormal(spark, 50, 1, tasks=num_tasks).edges
        assert (edges_df.rdd.getNumPartitions(), collect_sorted_rows(edges_df)) == (
            num_tasks,
            baseline,
        )


@pytest.mark.parametrize(("count", "vertices"), [(0, []), (1, [(0, 0)])])
def test_empty_and_single_vertex_graphs_have_no_edges(spark, count, vertices):
    graph = generate_lognormal(spark, count)
    assert (collect_sorted_rows(graph.vertices), collect_sorted_rows(graph.edges)) == (
        vertices,
        [],
    )
