"""Tests for line-level cleaning. All navigation, boilerplate and noise samples are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from graphweft.llm import jobs
from graphweft.llm.line_rules import clean_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_rows_pass_through,
    create_documents,
    create_edge_case_documents,
    random_prose,
    random_words,
    read_table_rows,
    split_words,
)
from tests.support.compare import collect_by_id

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
FAILING_LINES = {
    "punctuation": [
        "A heading without an end",
        "See p. 4",
        "BUY!! NOW!!",
        "so### many$$$ signs.",
    ],
    "navigation": ["Start » News » Sports » Help.", "Read more..."],
    "boilerplate": ["All rights reserved.", "This site uses cookies."],
}


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    window_counts = Counter(windows)
    repeat_starts = [
        start for start, window in enumerate(windows) if window_counts[window] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(8)}
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(6)
    fragments = ["a ", "a ", "b\n", "b\n", "A\r\n", "\n", " \t"]
    fragments += ["é #<", "\U0001f331\v", "c d e f g h "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(500)]
    words_at_threshold = random_words(1, 15) * 2 + random_words(2, 70)
    texts += [" ".join(words_at_threshold), " ".join(words_at_threshold[:-1])]
    texts += [*EDGE_CASE_TEXTS, random_prose(3, 300_000) * 2]
    actual = collect_by_id(
        clean_lines(create_documents(spark, texts)).select(BASE_COLUMNS)
    )
    assert actual == {
        doc_id: reference_counts(text) for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize("rule", FAILING_LINES)
def test_removes_only_failing_lines(spark, rule):
    before = random_prose(1, 30)
    after = "\n" + random_prose(2, 30)
    row = clean_lines(
        create_documents(spark, ["\n".join([before, *FAILING_LINES[rule], after])])
    ).first()
    assert (row.clean_text, row.kept) == (f"{before}\n{after}", True)
    failure_counts = {name: row[f"n_{name}_lines"] for name in FAILING_LINES}
    assert failure_counts == dict.fromkeys(FAILING_LINES, 0) | {
        rule: len(FAILING_LINES[rule])
    }


def test_drops_document_only_if_more_than_half_is_removed(spark):
    sentence = " ".join(random_words(1, 20)) + "."
    unpunctuated = " ".join(random_words(2, 20))
    texts = [f"{sentence}\n{unpunctuated}{suffix}" for suffix in ("x", "xx")]
    cleaned_df = clean_lines(create_documents(spark, texts))
    actual = collect_by_id(cleaned_df["doc_id", "lost_share", "base_failed", "kept"])
    assert actual == {0: (0.5, False, True), 1: (82 / 163, False, False)}


def test_edge_case_rows_pass_through(spark):
    docs = create_edge_case_documents(spark)
    assert_rows_pass_through(docs, clean_lines(clean_lines(docs)))
    assert clean_lines(create_documents(spark, [])).isEmpty()
    assert clean_lines(create_documents(spark, [None])).first().clean_text == ""


def test_job_keeps_high_quality_and_drops_low_quality_documents(spark, medium):
    actual = collect_by_id(
        jobs.rule_verdicts(spark, medium.dir).select(*BASE_COLUMNS, "kept")
    )
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(medium.dir, "documents")
    }
    expected = {doc_id: reference_counts(text) for doc_id, text in texts.items()}
    assert {doc_id: row[:-1] for doc_id, row in actual.items()} == expected
    labels = read_table_rows(medium.dir, "labels")
    labelled = [(row["quality"], *actual[row["doc_id"]][-2:]) for row in labels]
    assert (
        np.mean([kept for is_good, failed, kept in labelled if is_good and not failed])
        > 0.98
    )
    assert np.mean([kept for is_good, _, kept in labelled if not is_good]) < 0.05
