"""Tests for model quality on held-out data and for label leakage."""

import numpy as np
import pytest

from graphweft.jobs import predictions
from graphweft.jobs.sql import GRAPH_CTES
from tests.support.brute_force import area_under_curve
from tests.support.compare import assert_same_rows, collect_by_id, collect_sorted_rows
from tests.support.networks import at, make_event, generate_dirty_tables


def expected_split(label, is_held_out):
    return "unknown" if label is None else "test" if is_held_out else "train"


def assert_model_quality(spark, output_dir, rows, at_least):
    assert all(0 <= score <= 1 for *_, score in rows)
    positives, negatives = (
        [
            score
            for *_, split, label, score in rows
            if split == "test" and label is target_label
        ]
        for target_label in (True, False)
    )
    auc = area_under_curve(positives, negatives)
    assert auc >= at_least
    assert spark.read.json(f"{output_dir}/quality").first().test_auc == pytest.approx(
        auc, abs=0.005
    )


def test_age_prediction_beats_median_baseline(spark, medium, out):
    rows = collect_by_id(predictions.age_prediction(spark, medium.dir, out))
    valid_age_expr = "if(age BETWEEN 1 AND 120, age, NULL)"
    known_ages = medium.sql(f"{GRAPH_CTES} SELECT id, {valid_age_expr} FROM vertices")
    expected = {
        v: (expected_split(age, v % 5 == 0), age) for v, age in known_ages.fetchall()
    }
    assert {vertex: row[:2] for vertex, row in rows.items()} == expected
    assert all(1 <= row[2] <= 120 for row in rows.values())
    median = np.median([age for split, age, _ in rows.values() if split == "train"])
    actual, predicted = np.array(
        [row[1:] for row in rows.values() if row[0] == "test"]
    ).T
    mae = np.abs(actual - predicted).mean()
    baseline_mae = np.abs(actual - median).mean()
    assert mae <= 0.85 * baseline_mae
    report = spark.read.json(f"{out}/quality").first()
    assert (report.test_error, report.baseline_error) == pytest.approx(
        (mae, baseline_mae)
    )


def test_bot_detection_meets_auc_threshold(spark, medium, out):
    rows = collect_sorted_rows(predictions.bot_detection(spark, medium.dir, out))
    is_bot = {node[0]: "bot" in node[1] for node in medium.rows("graph_nodes")}
    expected = {
        (v, expected_split(is_bot.get(v), v % 5 == 0), is_bot.get(v))
        for v in medium.ids
    }
    assert {row[:3] for row in rows} == expected and len(rows) == len(expected)
    assert_model_quality(spark, out, rows, at_least=0.85)


def test_link_prediction_meets_auc_threshold(spark, medium, out):
    rows = collect_sorted_rows(predictions.link_prediction(spark, medium.dir, out))
    future_follows = {
        row[1:3] for row in medium.rows("follow_events") if row[3] == "follow"
    }
    candidates = {
        (a, c) for a, b in medium.links for c in medium.followees[b] if c != a
    } - medium.links
    expected = {
        (*pair, expected_split(True, pair[0] % 5 == 0), pair in future_follows)
        for pair in candidates
    }
    assert {row[:4] for row in rows} == expected and len(rows) == len(expected)
    assert_model_quality(spark, out, rows, at_least=0.65)


def test_strong_tie_prediction_meets_auc_threshold(spark, medium, out):
    rows = collect_sorted_rows(
        predictions.strong_tie_prediction(spark, medium.dir, out)
    )
    labeled_edges = medium.sql(
        "SELECT src, dst, max(weight) > 5 FROM follow_edges GROUP BY src, dst"
    )
    expected = {
        (src, dst, expected_split(is_strong, (src - dst) % 5 == 0), is_strong)
        for src, dst, is_strong in labeled_edges.fetchall()
        if src != dst
    }
    assert {row[:4] for row in rows} == expected and len(rows) == len(expected)
    assert_model_quality(spark, out, rows, at_least=0.68)


def alter_held_out_labels(tables):
    def alter_age(i, age):
        return 77 if i % 5 == 0 else age

    def alter_weight(src, dst, weight):
        return 9 if (src - dst) % 5 == 0 else weight

    def alter_labels(i, labels):
        return ["bot"] if i % 5 == 0 else labels

    extra_follows = [make_event(1000 + i, 10, i, at()) for i in range(50)]
    return {
        "people": [(i, name, alter_age(i, age)) for i, name, age in tables["people"]],
        "follow_edges": [
            (*edge[:2], alter_weight(*edge)) for edge in tables["follow_edges"]
        ],
        "graph_nodes": [
            (i, alter_labels(i, labels), *rest)
            for i, labels, *rest in tables["graph_nodes"]
        ],
        "follow_events": tables["follow_events"] + extra_follows,
    }


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("job", "label"),
    [
        (predictions.age_prediction, "known_age"),
        (predictions.bot_detection, "is_bot"),
        (predictions.link_prediction, "followed"),
        (predictions.strong_tie_prediction, "strong"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, untidy, network_of, job, label
):
    altered = network_of(**alter_held_out_labels(generate_dirty_tables()))
    before, after = (
        {
            row[:-1]: row[-1]
            for row in collect_sorted_rows(job(spark, network.dir).drop("split", label))
        }
        for network in (untidy, altered)
    )
    assert len(set(before.values())) > 1
    assert after == pytest.approx(before, abs=1e-7)


def test_single_class_training_set_gives_constant_scores(spark, network_of):
    network = network_of(follow_edges=[(1, 2, 1), (2, 3, 2), (1, 6, 9), (3, 4, None)])
    scores = predictions.strong_tie_prediction(spark, network.dir).select("score")
    assert collect_sorted_rows(scores) == [(0.5,)] * 4


def test_structural_roles_explain_most_of_the_variance(spark, small, out):
    rows = collect_by_id(predictions.structural_roles(spark, small.dir, out))
    adjacency = {v: (small.followers[v], small.followees[v]) for v in small.ids}
    counts = {
        v: (len(followers), len(followees), len(followers & followees))
        for v, (followers, followees) in adjacency.items()
    }
    assert {vertex: row[:3] for vertex, row in rows.items()} == counts
    assert len(set(rows.values())) == len(set(counts.values()))
    table = np.array(list(rows.values()))
    points = np.log1p(table[:, :3])
    clusters = [points[table[:, 3] == role] for role in range(6)]
    inertia = sum(len(members) * members.var(axis=0).sum() for members in clusters)
    assert inertia <= 0.35 * len(points) * points.var(axis=0).sum()
    centroids = [
        (role, len(c), *c.mean(axis=0).tolist()) for role, c in enumerate(clusters)
    ]
    assert_same_rows(spark.read.parquet(f"{out}/roles"), centroids)


def test_each_distinct_point_gets_own_role_when_fewer_points_than_roles(
    spark, network_of
):
    network = network_of(follow_edges=[(1, 2, 1), (3, 4, 1)], people=[(5, None, None)])
    roles = collect_by_id(
        predictions.structural_roles(spark, network.dir).select("id", "role")
    )
    assert (
        roles[1] == roles[3]
        and roles[2] == roles[4]
        and set(roles.values()) == {0, 1, 2}
    )


def test_neighbours_have_similar_embeddings(spark, small):
    vectors = collect_by_id(predictions.vertex_embeddings(spark, small.dir))
    ids = sorted(vertex for vertex in small.ids if small.neighbours[vertex])
    assert sorted(vectors) == ids
    matrix = np.array([vectors[vertex] for vertex in ids])
    assert matrix.shape[1] == 16 and np.allclose(np.linalg.norm(matrix, axis=1), 1)
    sampled_pairs = np.random.default_rng(0).choice(ids, (20_000, 2)).tolist()
    negative_pairs = [
        (a, b) for a, b in sampled_pairs if a != b and b not in small.neighbours[a]
    ]
    positive_pairs = {tuple(sorted(link)) for link in small.links}
    positive_scores, negative_scores = (
        [np.dot(vectors[a], vectors[b]) for a, b in pairs]
        for pairs in (positive_pairs, negative_pairs)
    )
    assert area_under_curve(positive_scores, negative_scores) >= 0.8
