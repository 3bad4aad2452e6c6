"""Tests for the compression-based quality classifier: held-out accuracy and edge cases."""

import zlib

import numpy as np
import pytest

from graphweft.llm import jobs
from graphweft.llm.quality_classifier import fit_compression_classifier
from tests.llm.support import (
    assert_rows_pass_through,
    create_documents,
    create_df,
    create_edge_case_documents,
    random_prose,
    random_words,
    read_table_rows,
)
from tests.support.brute_force import area_under_curve
from tests.support.compare import collect_by_id

LABELS_SCHEMA = "doc_id LONG, label INT"


def generate_corrupted_text(seed, n_words):
    """Return synthetic low-quality text made of uppercase words with trailing symbols."""
    return " ".join(f"{word.upper()}$$$" for word in random_words(seed, n_words))


@pytest.fixture(scope="module")
def examples(spark):
    return create_documents(
        spark,
        [
            random_prose(i, 90) if i % 2 else generate_corrupted_text(i, 60)
            for i in range(60)
        ],
    )


@pytest.fixture(scope="module")
def model(spark, examples):
    labels = create_df(spark, LABELS_SCHEMA, [(i, i % 2) for i in range(58)])
    return fit_compression_classifier(examples, labels)


def test_held_out_scores_rank_well_and_are_calibrated(spark, medium):
    actual = collect_by_id(jobs.quality_scores(spark, medium.dir).drop("margin"))
    assert set(actual) == {
        row["doc_id"] for row in read_table_rows(medium.dir, "documents")
    }
    for doc_id, (held_out, score, predicted) in actual.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    labels = [
        row for row in read_table_rows(medium.dir, "labels") if actual[row["doc_id"]][0]
    ]
    y_true = np.array([row["quality"] for row in labels])
    scores = np.array([actual[row["doc_id"]][1] for row in labels])
    assert np.mean((scores >= 0.5) == y_true) > 0.96
    assert area_under_curve(scores[y_true == 1], scores[y_true == 0]) > 0.97
    assert np.mean((scores - y_true) ** 2) < 0.03


def test_long_text_is_classified_without_truncation(spark, model):
    texts = [
        random_prose(100, 500) + generate_corrupted_text(101, 100_000),
        generate_corrupted_text(102, 500) + random_prose(103, 100_000),
    ]
    assert collect_by_id(
        model.classify(create_documents(spark, texts))["doc_id", "predicted"]
    ) == {0: 0, 1: 1}


def test_ignores_invalid_and_duplicate_labels(spark, examples, model):
    ignored_labels = [(58, 0), (58, 1), (59, None), (None, 1), (999, 0), (1, 1), (2, 7)]
    labels = create_df(
        spark, LABELS_SCHEMA, [(i, i % 2) for i in range(58)] + ignored_labels
    )
    assert (
        fit_compression_classifier(examples.union(examples).repartition(3), labels)
        == model
    )


def test_edge_case_rows_pass_through_and_empty_texts_score_zero(spark, model):
    docs = create_edge_case_documents(spark)
    scored_df = model.classify(docs)
    assert_rows_pass_through(docs, scored_df)
    assert {row.score for row in scored_df.collect() if not row.text} == {0}
    assert_rows_pass_through(model.keep_good(docs), scored_df.where("predicted = 1"))
    assert model.classify(scored_df).columns == scored_df.columns


@pytest.mark.parametrize(("labels", "share"), [([], 0.5), ([(1, 1), (3, 1)], 0.75)])
def test_score_falls_back_to_prior_when_a_class_is_missing(
    spark, examples, labels, share
):
    model = fit_compression_classifier(
        examples, create_df(spark, LABELS_SCHEMA, labels)
    )
    assert model.classify(examples).first().score == pytest.approx(share)


def test_empty_input_returns_no_rows(spark):
    docs = create_documents(spark, [])
    assert (
        fit_compression_classifier(docs, create_df(spark, LABELS_SCHEMA, []))
        .classify(docs)
        .isEmpty()
    )
