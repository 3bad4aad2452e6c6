"""Tests that tree-merging encoded chunks matches tokenizing the full text in one call."""

import hashlib
import os
import random
import struct
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from graphweft.llm import jobs
from graphweft.llm.bpe import BytePairEncoder, EncodedChunk, merge_chunks, bisect_text
from graphweft.llm.tokenizer import Codec
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_rows_pass_through,
    create_documents,
    create_df,
    create_edge_case_documents,
    random_prose,
    random_words,
    read_table_rows,
)
from tests.support.compare import collect_by_id

TOKENIZER_FILES = [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"]
# Fragments whose normalization, pre-tokenization or BPE merges depend on the adjacent text.
FRAGMENTS = [" ", "  \n", "'", "'s", "ll", "!", "<|endoftext|>", "<|", "e", "12"]
FRAGMENTS += ["́", "̣"]
FRAGMENTS += [
    "\u1100",
    "\u1161",
    "\u11a8",
    "İ",
    "Σ",
    "\u00a0",
    "\x1c",
    "the",
    "\U0001f331",
    "中",
]


def get_tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def library(name):
    return Tokenizer.from_file(str(get_tokenizer_path(name)))


def reference_round_trip(name, text):
    ids = library(name).encode(text or "", add_special_tokens=False).ids
    return ids, library(name).decode(ids, skip_special_tokens=False)


def generate_adversarial_texts(count):
    rng = random.Random(5)
    yield from ("".join(random_words(1, 2000)), random_prose(2, 2000))
    yield from (f"a{fragment * (3001 // len(fragment))}b" for fragment in FRAGMENTS)
    yield "e" + "\u0301" * 2000 + "\u0323"
    for _ in range(count):
        fragments = rng.sample(FRAGMENTS, rng.randint(2, 8))
        yield "".join(
            rng.choice(fragments) * rng.choice([1, 1, 1, 2, 40]) for _ in range(200)
        )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_merged_chunks_match_full_text_encoding(name):
    codec = Codec(get_tokenizer_path(name).read_text("utf-8"))
    for text in generate_adversarial_texts(150):
        leaves = bisect_text(text, 700)
        ids = (row.values.to_numpy() for row in codec.encode(pa.array(leaves)))
        merged = merge_chunks(list(map(EncodedChunk, leaves, ids)), codec.encode_one)
        assert (merged.text, merged.ids.tolist()) == (
            text,
            reference_round_trip(name, text)[0],
        )


def test_merge_reencodes_only_windows_around_chunk_boundaries():
    codec = Codec(get_tokenizer_path(TOKENIZER_FILES[0]).read_text("utf-8"))
    reencoded = []
    full_text = "".join(random_words(1, 50_000))
    chunks = [
        EncodedChunk(leaf, codec.encode_one(leaf))
        for leaf in bisect_text(full_text, 30_000)
    ]
    merge_chunks(chunks, lambda text: reencoded.append(text) or codec.encode_one(text))
    assert len(chunks) == 8 and sum(map(len, reencoded)) < len(full_text) / 20


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encodes_and_decodes_long_and_edge_case_texts_on_spark(spark, name):
    texts = [*generate_adversarial_texts(10), *EDGE_CASE_TEXTS, random_prose(2, 2000)]
    encoder = BytePairEncoder(spark, get_tokenizer_path(name))
    encoded_df = encoder.encode(
        create_documents(spark, texts), and_decode=True, leaf_chars=600
    )
    expected = {
        doc_id: reference_round_trip(name, text) for doc_id, text in enumerate(texts)
    }
    assert collect_by_id(encoded_df["doc_id", "token_ids", "decoded"]) == expected
    ids_df = create_df(
        spark,
        "doc_id LONG, token_ids ARRAY<INT>",
        [(i, expected[i][0]) for i in expected],
    )
    assert collect_by_id(encoder.decode(ids_df)) == expected


def test_edge_case_rows_pass_through_and_unknown_ids_are_skipped(spark):
    docs = create_edge_case_documents(spark)
    encoder = jobs.load_default_encoder(spark)
    assert_rows_pass_through(docs, encoder.encode(encoder.encode(docs), leaf_chars=2))
    assert encoder.decode(encoder.encode(create_documents(spark, []))).isEmpty()
    rows = [(0, None), (1, [-1, None, 320, 10**6])]
    ids_df = create_df(spark, "doc_id LONG, token_ids ARRAY<LONG>", rows)
    assert collect_by_id(encoder.decode(ids_df)["doc_id", "decoded"]) == {
        0: "",
        1: "a</w>",
    }


def test_job_digests_match_reference_tokenizer(spark, medium):
    def compute_digests(text):
        ids, decoded = reference_round_trip(jobs.TOKENIZER_FILE, text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), decoded.encode()
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    expected = {
        row["doc_id"]: compute_digests(row["text"])
        for row in read_table_rows(medium.dir, "documents")
    }
    assert collect_by_id(jobs.token_digests(spark, medium.dir)) == expected
