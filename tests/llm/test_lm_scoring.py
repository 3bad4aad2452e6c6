"""Tests for suffix tree scoring: exact unigram scores, context pruning and normalization."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from graphweft.llm import jobs, key_filter, lm_scoring
from graphweft.llm.lm_scoring import fit_suffix_tree
from graphweft.llm.suffix_tree import TokenBatch
from tests.llm.support import (
    create_documents,
    lower_ascii,
    create_edge_case_documents,
    read_table_rows,
    split_words,
)
from tests.support.compare import collect_by_id, collect_sorted_rows

END_TOKEN = ""
FILLERS = list("pqrs")


def tokenize_text(text):
    return [*split_words(lower_ascii(text)), END_TOKEN]


def get_context_token_pairs(text):
    """Return a (context, token) pair per token, with up to three preceding tokens as context."""
    tokens = (END_TOKEN, *tokenize_text(text))
    return [
        (tokens[max(0, end - 3) : end], tokens[end]) for end in range(1, len(tokens))
    ]


def reference_scores(training_texts, texts):
    """Score texts with a reference suffix tree built from unhashed tokens, one context at a time."""
    next_counts = defaultdict(Counter)
    for context, token in (
        pair for text in training_texts for pair in get_context_token_pairs(text)
    ):
        for start in range(len(context) + 1):
            next_counts[context[start:]][token] += 1
    total, retained_tokens = next_counts[()].total(), {}

    def get_frequent_tokens(context):
        return [token for token, count in next_counts[context].items() if count >= 5]

    def get_distribution(context, tokens):
        counts = [next_counts[context][token] for token in tokens]
        context_total = next_counts[context].total()
        return [
            count / context_total for count in (*counts, context_total - sum(counts))
        ]

    for context in next_counts.keys() - {()}:
        tokens = get_frequent_tokens(context)
        pairs = zip(
            get_distribution(context, tokens), get_distribution(context[1:], tokens)
        )
        weighted_kl = next_counts[context].total() * sum(
            p * math.log(p / q) for p, q in pairs if p
        )
        if weighted_kl > len(tokens) * math.log(total) / 2:
            retained_tokens |= {
                context[start:]: get_frequent_tokens(context[start:])
                for start in range(len(context))
            }

    def probability(context, token):
        if not context:
            return (next_counts[()][token] + 1) / (total + len(next_counts[()]) + 1)
        if token in (tokens := retained_tokens.get(context, [])):
            return (next_counts[context][token] - 0.75) / next_counts[context].total()
        leftover_mass, backoff_mass = (
            1 - sum(probability(c, t) for t in tokens) for c in (context, context[1:])
        )
        return probability(context[1:], token) * leftover_mass / backoff_mass

    return [
        sum(math.log10(probability(*pair)) for pair in get_context_token_pairs(text))
        for text in texts
    ]


@pytest.fixture(scope="module")
def texts():
    """Return texts of independent fillers in which "b" always follows "a x" and "d" follows "c x"."""
    rng = random.Random(2)
    phrases = [*FILLERS, *FILLERS, "a x b", "c x d"]
    return [
        " ".join(rng.choices(phrases, k=rng.randint(0, 60))) for _ in range(400)
    ] + ["rare"]


@pytest.fixture(scope="module")
def model(spark, texts):
    return fit_suffix_tree(create_documents(spark, texts))


@pytest.fixture(scope="module")
def chance(model, texts):
    """Return a function that computes P(token | context) under the fitted model."""
    counts = Counter(token for text in texts for token in tokenize_text(text))

    def probability(token, context):
        _, gains = model.tree.gains(TokenBatch.of(pa.array([f"{context} {token}"])))
        unigram_prob = (counts[token] + 1) / (counts.total() + len(counts) + 1)
        return unigram_prob * 10 ** gains[-1 if token == END_TOKEN else -2]

    return probability


@pytest.mark.parametrize(
    "context", ["", "p", "x", "a x", "p c x", "q r s", "rare", "unseen x"]
)
def test_next_token_probabilities_are_positive_and_sum_to_one(chance, context):
    vocabulary = [*FILLERS, *"abcdx", "rare", END_TOKEN, "unseen"]
    assert all(chance(token, context) > 0 for token in vocabulary)
    assert sum(chance(token, context) for token in vocabulary) == pytest.approx(1)


def test_longer_context_is_retained_only_if_it_changes_predictions(chance):
    assert chance("b", "unseen x") == pytest.approx(0.5, abs=0.05)
    assert chance("b", "a x") > 0.99 > 0.01 > chance("b", "c x")
    assert chance("b", "p a x") == chance("b", "q a x") == chance("b", "a x")
    assert chance("p", "q r s") == chance("p", "unseen s")


def test_score_equals_log_likelihood(spark, model, chance):
    tokens = tokenize_text(text := "P a X b rare unseen c x d")
    probabilities = (
        chance(token, " ".join(tokens[:position]))
        for position, token in enumerate(tokens)
    )
    scores = collect_by_id(
        model.score(create_documents(spark, [text, "p " * 300_000]))[
            "n_tokens", "score"
        ]
    )
    assert scores[len(tokens)] == pytest.approx(math.log10(math.prod(probabilities)))
    assert scores[300_001] == pytest.approx(
        300_000 * math.log10(chance("p", "p")), rel=1e-4
    )


@pytest.mark.usefixtures("as_if_large")
def test_job_computes_exact_unigram_baseline_and_beats_it_on_held_out_text(
    spark, medium
):
    texts = {
        row["doc_id"]: tokenize_text(row["text"])
        for row in read_table_rows(medium.dir, "documents")
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in texts[doc_id]
    )
    total = counts.total()
    smoothed_total = counts.total() + len(counts) + 1
    actual = collect_by_id(jobs.language_model_scores(spark, medium.dir))
    assert set(actual) == set(texts)
    for doc_id, tokens in texts.items():
        base_score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        expected = (
            doc_id in held_out,
            len(tokens),
            n_known,
            total,
            pytest.approx(base_score, rel=1e-11),
        )
        assert actual[doc_id][:5] == expected
    assert sum(actual[i][5] > actual[i][4] for i in held_out) > 0.8 * len(held_out)


def test_learns_phrase_seen_five_times_in_large_corpus(spark):
    model = fit_suffix_tree(
        create_documents(spark, ["p " * 100_000] * 30 + ["a b c"] * 5)
    )
    row = model.score(create_documents(spark, ["a b c"])).first()
    assert row.score == pytest.approx(math.log10(4.25 / 35 * (4.25 / 5) ** 3))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("room", "cells"), [(0, 1), (20, 1000)])
def test_scores_match_full_tree_regardless_of_broadcast_limit(
    spark, texts, monkeypatch, room, cells
):
    monkeypatch.setattr(key_filter, "_MAX_CELLS", cells)
    training_texts = texts + ["", "e f g h", "i f g j"] * 12
    eval_texts = [*training_texts, "e f g j", "unseen f g h a x d"]
    model = fit_suffix_tree(
        create_documents(spark, training_texts), broadcast_grams=room
    )
    assert len(model.tree.keys) <= room < model.grams.count()
    actual = collect_by_id(
        model.score(create_documents(spark, eval_texts))["doc_id", "score"]
    )
    assert actual == pytest.approx(
        dict(enumerate(reference_scores(training_texts, eval_texts))), rel=1e-9
    )


def test_scores_all_edge_case_rows(spark, model):
    docs = create_edge_case_documents(spark).selectExpr("*", "'mine' AS score")
    scored_df = model.score(docs, keep=["doc_id", "text", "row", "count", "score"])
    assert collect_sorted_rows(
        scored_df["doc_id", "row", "count"]
    ) == collect_sorted_rows(docs["doc_id", "row", "count"])
    for row in scored_df.collect():
        assert row.n_tokens == len(tokenize_text(row.text)) and row.score < 0


def test_empty_training_set_yields_empty_vocabulary(spark):
    model = fit_suffix_tree(create_documents(spark, []))
    assert collect_sorted_rows(model.score(create_documents(spark, ["a b"]))) == [
        (0, 3, 0, 0, 0.0, 0.0)
    ]
    assert model.score(create_documents(spark, [])).isEmpty()


def test_ngram_counts_stay_exact_as_bucket_count_grows(spark, texts, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_TOKENS_PER_BUCKET", 3)
    model = fit_suffix_tree(create_documents(spark, texts).repartition(3))
    actual = collect_by_id(
        model.score(create_documents(spark, texts))["doc_id", "score"]
    )
    assert actual == pytest.approx(
        dict(enumerate(reference_scores(texts, texts))), rel=1e-9
    )
