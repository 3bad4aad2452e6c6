"""Tests that compare the Pregel API with single-machine reference implementations."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from graphweft import Graph
from graphweft.jobs.referrals import pregel_directions
from graphweft.plans.frames import create_bigint_df
from tests.support.compare import collect_by_id

EDGES = [(1, 2), (1, 2), (2, 3), (3, 4), (4, 2), (4, 5), (5, 6), (7, 7), (8, 1)]

SEND_CONDITIONS = {
    "out": lambda src_active, dst_active: src_active,
    "in": lambda src_active, dst_active: dst_active,
    "either": lambda src_active, dst_active: src_active or dst_active,
    "both": lambda src_active, dst_active: src_active and dst_active,
}


def make_graph(spark, edges):
    src, dst = zip(*edges)
    return Graph.from_edges(create_bigint_df(spark, src=src, dst=dst)).map_vertices(
        value=col("id")
    )


def reference_pregel(direction, steps):
    values = {vertex: vertex + 10 for edge in EDGES for vertex in edge}
    active = set(values)
    for _ in range(steps):
        inbox = defaultdict(int)
        for src, dst in EDGES:
            if SEND_CONDITIONS[direction](src in active, dst in active):
                if values[src] % 3:
                    inbox[dst] += values[src]
                if values[dst] % 4 == 0:
                    inbox[src] += 1
        values = {
            vertex: value + inbox.get(vertex, 0) for vertex, value in values.items()
        }
        active = set(inbox)
    return {vertex: (values[vertex], vertex in active) for vertex in values}


@pytest.mark.parametrize("direction", SEND_CONDITIONS)
def test_pregel_matches_reference_for_each_active_direction(spark, direction):
    result = make_graph(spark, EDGES).pregel(
        initial_message=lit(10),
        to_dst=expr("if(src.value % 3 != 0, src.value, NULL)"),
        to_src=expr("if(dst.value % 4 = 0, 1, NULL)"),
        merge=F.sum("msg"),
        update={"value": expr("value + msg")},
        active_direction=direction,
        max_steps=4,
    )
    assert collect_by_id(result.state) == reference_pregel(direction, 4)


def propagate_min_labels(edges, run_name):
    """Return each vertex's label, received message count and last superstep with a message."""
    state = {vertex: (vertex, 0, 0) for edge in edges for vertex in edge}
    active, step = set(state), 0
    while active:
        inbox, step = defaultdict(list), step + 1
        for src, dst in edges:
            (min_label, _), (max_label, recipient) = sorted(
                (state[endpoint][0], endpoint) for endpoint in (src, dst)
            )
            can_send = SEND_CONDITIONS.get(run_name, SEND_CONDITIONS["in"])(
                src in active, dst in active
            )
            if (
                can_send
                and min_label < max_label
                and (run_name != "against" or recipient == src)
            ):
                inbox[recipient].append(min_label)
        state |= {
            v: (min(messages), state[v][1] + len(messages), step)
            for v, messages in inbox.items()
        }
        active = set(inbox)
    return state


def test_min_label_propagation_matches_reference_for_each_direction(
    spark, network_of, out
):
    edges = [*EDGES, (9, 8), (10, 9), (10, 6)]
    network = network_of(referral_edges=[(*edge, None) for edge in edges])
    result = pregel_directions(spark, network.dir, out)
    for run_name in ["against", *SEND_CONDITIONS]:
        expected = propagate_min_labels(edges, run_name)
        assert (
            collect_by_id(result.where(result.run == run_name).drop("run")) == expected
        )
        report = spark.read.json(f"{out}/runs/{run_name}").first()
        assert (report.steps, report.converged) == (
            max(row[2] for row in expected.values()),
            True,
        )


@pytest.mark.parametrize(
    ("max_steps", "steps", "converged"),
    [(None, 4, True), (5, 4, True), (2, 2, False), (0, 0, False)],
)
def test_message_recipient_stays_active_when_state_is_unchanged(
    spark, max_steps, steps, converged
):
    chain = make_graph(spark, [(i, i + 1) for i in range(4)])
    result = chain.pregel(
        to_dst=lit(0), merge=F.max("msg"), update={}, ends=["src"], max_steps=max_steps
    )
    assert (result.steps, result.converged) == (steps, converged)


@pytest.mark.parametrize(
    "mistake",
    [
        {"active_direction": "up"},
        {"update": {"id": None}},
        {"ends": ["edge"]},
        {"max_steps": -1},
    ],
)
def test_pregel_rejects_invalid_arguments(spark, mistake):
    valid_kwargs = {"to_dst": lit(0), "merge": F.max("msg"), "update": {}}
    with pytest.raises(ValueError):
        make_graph(spark, EDGES).pregel(**{**valid_kwargs, **mistake})
