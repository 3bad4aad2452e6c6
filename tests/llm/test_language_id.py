"""Tests for language identification: held-out accuracy and parity with unhashed naive Bayes."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from graphweft.llm import jobs
from graphweft.llm.language_id import NgramHasher, fit_language_model
from tests.llm.support import (
    assert_rows_pass_through,
    create_documents,
    create_df,
    create_edge_case_documents,
    read_table_rows,
)
from tests.support.compare import collect_by_id

LABELLED_SCHEMA = "lang STRING, text STRING"
# Training samples for two synthetic languages.
SAMPLES = [
    ("aa", "Lala mana, nala!"),
    ("aa", "mala"),
    ("oo", "toko röko 12 kola"),
    ("oo", None),
]


@pytest.fixture(scope="module")
def model(spark):
    training_df = create_df(spark, LABELLED_SCHEMA, [*SAMPLES, (None, "zzz")])
    return fit_language_model(training_df, NgramHasher(bits=20))


def ngrams(text):
    padded = "".join(c.lower() if c.isalpha() else " " for c in f" {text or ''} ")
    grams = (padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1))
    return [gram for gram in grams if gram.strip()]


def test_identifies_language_of_held_out_documents(spark, medium):
    actual = collect_by_id(jobs.document_languages(spark, medium.dir))
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(medium.dir, "documents")
    }
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        set(actual) == set(labels) and {i for i in actual if actual[i][0]} == held_out
    )
    assert np.mean([actual[doc_id][1] == labels[doc_id] for doc_id in held_out]) > 0.97
    assert all(0 <= score <= 1 for _, _, score in actual.values())


def test_posteriors_match_reference_naive_bayes(spark, model):
    counts_by_lang = {lang: Counter() for lang, _ in SAMPLES}
    for lang, text in SAMPLES:
        counts_by_lang[lang].update(ngrams(text))

    def reference_prediction(text):
        known_grams = [
            gram
            for gram in ngrams(text)
            if any(gram in counts for counts in counts_by_lang.values())
        ]
        likelihoods = {
            lang: math.prod(
                (counts[gram] + 0.1) / (counts.total() + 0.1 * 2**20)
                for gram in known_grams
            )
            for lang, counts in counts_by_lang.items()
        }
        best_lang = max(likelihoods, key=likelihoods.get)
        return best_lang, pytest.approx(
            likelihoods[best_lang] / sum(likelihoods.values()), abs=1e-5
        )

    texts = ["l", "ol", "Ö", "la ko", "zzz", "a1k"]
    actual = collect_by_id(
        model.identify(create_documents(spark, texts))["text", "lang_pred", "score"]
    )
    assert actual == {text: reference_prediction(text) for text in texts}
    assert actual["zzz"] == ("aa", 0.5)


def test_long_text_is_classified_without_truncation(spark, model):
    texts = ["lala " * 20_000 + "toko " * 200_000, "mana"]
    predictions_df = model.identify(create_documents(spark, texts))
    assert collect_by_id(predictions_df["doc_id", "lang_pred"]) == {0: "oo", 1: "aa"}


def test_texts_without_letters_are_undetermined(spark, model):
    docs = create_edge_case_documents(spark)
    predictions_df = model.identify(docs)
    assert_rows_pass_through(docs, predictions_df)
    for row in predictions_df.collect():
        assert (row.lang_pred == "und") == (row.score == 0) == (not ngrams(row.text))


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(create_df(spark, LABELLED_SCHEMA, []))
    assert model.identify(create_documents(spark, ["lala"])).first().lang_pred == "und"
    assert model.identify(create_documents(spark, [])).isEmpty()


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="more than 256 languages"):
        fit_language_model(
            spark.range(300).selectExpr("string(id) AS lang", "'a' AS text")
        )
