"""Tests for PII detection and redaction. All names, numbers, addresses and credentials are fake."""

import hashlib
import random
import re

import numpy as np
import pytest

from graphweft.llm import jobs
from graphweft.llm.label_model import estimate_reliabilities
from graphweft.llm.pii import fit_span_classifier
from tests.llm.support import (
    assert_rows_pass_through,
    create_documents,
    create_edge_case_documents,
    read_table_rows,
)
from tests.support.compare import collect_by_id


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    digits = extract_digits(text)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}

REDACTIONS = {
    "\U0001f331 Write to ola@mail.example.com, \ufeff10.0.0.7\ufeff!": (
        "\U0001f331 Write to [EMAIL], \ufeff[IP]\ufeff!"
    ),
    "\ufeff+1 (359) 555-3724 and 4111 1111 1111 1111": "\ufeff[PHONE] and [CARD]",
    "root@10.20.30.40 is one address": "[EMAIL] is one address",
    "Call (359) 555-3724, SSN 219-09-9999.": "Call [LOCALPHONE], SSN [SSN].",
    "Pay to DE89 3704 0044 0532 0130 00 now": "Pay to [IBAN] now",
    'password=422fe4d5cd6d42a173 and token = "9233A8ECF7C5B09FE59"': "[SECRET] and [SECRET]",
    "Dear Maria Garcia, ask Dr. Olsen.": "Dear [NAME], ask [NAME].",
    "My card is 4111 1111 1111 1112": "My card is [CARD]",
}
NON_PII_TEXTS = [
    "Order 4111111111111112 and 7086638319846192 of 1999",
    "Version 1.2.3.400, ticket 000-12-3456",
    "password=changeme or token: required",
    "Walk down George Street.",
]


def plain_spans(text):
    matches = (
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark, medium):
    return fit_span_classifier(jobs.read_corpus_table(spark, medium.dir, "documents"))


def test_estimates_reliabilities_from_unlabelled_votes():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    labels = rng.choice([-1, 1], (20_000, 1))
    is_correct = rng.random((20_000, 4)) < reliabilities
    has_vote = rng.random((20_000, 4)) < 0.7
    votes = np.where(is_correct, labels, -labels) * has_vote
    estimated = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == pytest.approx(reliabilities, abs=0.02)


def test_base_spans_match_reference_patterns(spark, model):
    rng = random.Random(4)
    fragments = [
        *"ab@@..--__+ ()é\n019",
        "\U0001f331",
        "255.",
        "256.",
        "0001.",
        "+49 ",
        "555",
        "x.y",
    ]
    fragments += [
        "4111111111111111",
        "30569309025904",
        "1.2.3.4",
        "a@b.c",
        "000000000000",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)]
    actual = collect_by_id(
        model.find(create_documents(spark, texts))["doc_id", "spans"]
    )
    base_spans = [
        [(s.kind, s.start, s.end) for s in actual[i] if s.base]
        for i in range(len(texts))
    ]
    assert {span[0] for spans in base_spans for span in spans} == set(REFERENCE_RULES)
    assert base_spans == list(map(plain_spans, texts))


def test_voting_adds_spans_without_false_positives(spark, model):
    redacted = collect_by_id(
        model.redact(create_documents(spark, [*REDACTIONS, *NON_PII_TEXTS]))
    )
    assert redacted == dict(enumerate([*REDACTIONS.values(), *NON_PII_TEXTS]))


def test_handles_long_character_runs_and_many_spans(spark, model):
    non_pii_texts = [
        "7" * 300_000,
        "a" * 300_000 + "@",
        "1 " * 150_000,
        "+1" + "(" * 300_000,
    ]
    non_pii_texts += ["token=" + "a" * 300_000, "Aa" * 150_000 + " Bb"]
    texts = [*non_pii_texts, "é a@b.cc " * 20_000, "a@b" + ".c" * 150_000]
    expected = [*non_pii_texts, "é [EMAIL] " * 20_000, "[EMAIL]"]
    assert collect_by_id(model.redact(create_documents(spark, texts))) == dict(
        enumerate(expected)
    )


def test_edge_case_rows_pass_through_without_python_udf_or_shuffle(
    spark, model, capsys
):
    docs = create_edge_case_documents(spark).selectExpr("*", "'mine' AS spans")
    assert_rows_pass_through(docs, model.redact(docs))
    assert all(row.spans == [] for row in model.find(docs).collect())
    model.redact(model.find(spark.range(9).selectExpr("string(id) AS text"))).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_empty_training_set_falls_back_to_majority_vote(spark):
    model = fit_span_classifier(create_documents(spark, []))
    assert model.find(create_documents(spark, [])).isEmpty()
    redacted = collect_by_id(
        model.redact(create_documents(spark, [*REDACTIONS, *NON_PII_TEXTS]))
    )
    assert redacted == dict(enumerate([*REDACTIONS.values(), *NON_PII_TEXTS]))


def test_job_counts_and_lists_base_spans(spark, medium):
    actual = collect_by_id(jobs.personal_data_spans(spark, medium.dir))
    for row in read_table_rows(medium.dir, "documents"):
        *counts, digest, spans = actual.pop(row["doc_id"])
        base_spans = [":".join(map(str, span)) for span in plain_spans(row["text"])]
        assert counts == [
            sum(span.startswith(kind) for span in base_spans)
            for kind in REFERENCE_RULES
        ]
        assert digest == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span and not span.startswith("secret")
        ] == base_spans
    assert not actual
