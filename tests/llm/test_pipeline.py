"""End-to-end pipeline tests with injected cases. The email address and corrupted text are synthetic."""

import pytest

import corpus_pipeline
from graphweft.llm.jobs import TOKENIZER_FILE
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_df,
    random_prose,
    random_words,
    with_conflicting_columns,
)
from tests.llm.test_bpe import reference_round_trip
from tests.llm.test_quality_classifier import generate_corrupted_text

DOCUMENTS_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(texts, labels, items):
        rows = [(doc_id, text, None, None, None) for doc_id, text in texts]
        tables = {
            "documents": with_conflicting_columns(
                create_df(spark, DOCUMENTS_SCHEMA, rows), "score", "leaks", "spans"
            ),
            "labels": create_df(spark, "doc_id LONG, quality INT", labels),
            "benchmark": create_df(spark, "item_id LONG, text STRING", items),
        }
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return corpus_pipeline.run(spark, str(tmp_path)).collect()

    return run_pipeline


def test_applies_all_stages_and_keeps_clean_documents(run):
    clean = {doc_id: random_prose(doc_id, 200) for doc_id in range(30)} | {
        30: random_prose(30, 30_000)
    }
    item = " ".join(random_words(500, 25))
    rejected = {
        doc_id: generate_corrupted_text(doc_id, 150) for doc_id in range(40, 70)
    } | {70: None, 71: ""}
    duplicates = {80: clean[3], 81: f"{clean[4]} And more.", 5: clean[5]}
    injected = {
        90: f"{random_prose(90, 100)} {item}",
        91: f"{random_prose(91, 100)} ola@example.com",
    }
    injected[None] = clean[6]
    texts = [*clean.items(), *rejected.items(), *duplicates.items(), *injected.items()]
    labels = [(doc_id, int(doc_id < 40)) for doc_id in [*range(24), *range(40, 64)]]

    rows = run(texts, labels, [(1, item)])
    expected = clean | {91: f"{random_prose(91, 100)} [EMAIL]", None: clean[6]}
    assert (
        len(rows) == len(expected)
        and {row.doc_id: row.text for row in rows} == expected
    )
    for row in rows:
        assert row.token_ids == reference_round_trip(TOKENIZER_FILE, row.text)[0]
        assert (row.n_chars, row.n_tokens) == (len(row.text), len(row.token_ids))
        assert {
            row[name] for name in (*CONFLICTING_COLUMNS, "score", "leaks", "spans")
        } == {"mine"}


def test_empty_input_returns_no_rows(run):
    assert run([], [], []) == []
