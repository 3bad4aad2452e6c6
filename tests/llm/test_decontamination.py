"""Tests for benchmark leak detection against a brute-force comparison of every window."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from graphweft.llm import jobs
from graphweft.llm.decontamination import MatchConfig, decontaminate, find_leaks
from graphweft.llm.simhash import HammingIndex
from graphweft.llm.words import TokenizedTexts
from tests.llm.support import (
    assert_rows_pass_through,
    create_documents,
    create_df,
    create_edge_case_documents,
    random_words,
    read_table_rows,
)
from tests.support.compare import collect_by_id

ITEMS_SCHEMA = "item_id LONG, text STRING"


def collect_leaks(spark, texts, items, *args, **kwargs):
    leaks_df = find_leaks(
        create_documents(spark, texts),
        create_df(spark, ITEMS_SCHEMA, items),
        *args,
        **kwargs,
    )
    return [
        list(map(tuple, leaks))
        for _, leaks in sorted(collect_by_id(leaks_df["doc_id", "leaks"]).items())
    ]


def brute_force_leaks(text, items, config):
    def get_shingles(content):
        return TokenizedTexts.of(pa.array([content])).shingles(config.width)[0].tolist()

    doc_freqs = Counter(
        shingle for item in items for shingle in set(get_shingles(item))
    )

    def idf_weight(shingle):
        return round(8 * math.log2(1 + len(items) / (doc_freqs[shingle] or 1)))

    def fingerprint(shingles):
        return [
            sum(idf_weight(s) * (2 * (s >> bit & 1) - 1) for s in shingles) > 0
            for bit in range(64)
        ]

    text_shingles = get_shingles(text)
    for item_id, item_shingles in enumerate(map(get_shingles, items)):
        hits = []
        for start in range(max(len(text_shingles) - len(item_shingles), 0) + 1):
            window = text_shingles[start : start + len(item_shingles)]
            overlap = sum(
                map(idf_weight, (Counter(window) & Counter(item_shingles)).elements())
            )
            similarity = overlap / max(
                sum(map(idf_weight, window)), sum(map(idf_weight, item_shingles))
            )
            if similarity >= config.similarity:
                distance = sum(
                    a != b
                    for a, b in zip(fingerprint(window), fingerprint(item_shingles))
                )
                n_words = len(window) + config.width - 1
                hits.append((item_id, similarity, distance, start, n_words))
        if hits:
            yield max(hits, key=lambda hit: hit[1])


@pytest.mark.parametrize(("radius", "blocks"), [(15, 8), (3, 4), (9, 5), (0, 1)])
def test_hamming_index_finds_all_fingerprints_within_radius(radius, blocks):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(200)]
    bit_flips = (
        rng.sample(range(64), max(0, radius + rng.randint(-2, 1))) for _ in range(2000)
    )
    queries = [
        rng.choice(fingerprints) ^ sum(1 << bit for bit in bits) for bits in bit_flips
    ]
    actual = HammingIndex(np.uint64(fingerprints), radius, blocks).within_radius(
        np.uint64(queries)
    )
    all_pairs = product(enumerate(queries), enumerate(fingerprints))
    pairs = ((i, j, (a ^ b).bit_count()) for (i, a), (j, b) in all_pairs)
    assert list(zip(*actual)) == [pair for pair in pairs if pair[2] <= radius]


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(width=2, similarity=0.6, radius=11)]
)
def test_leaks_of_edited_items_match_brute_force(spark, matching):
    rng = random.Random(1)
    items = [" ".join(random_words(0, 8) + random_words(i, 9 * i)) for i in range(1, 8)]
    texts = []
    for seed in range(100, 160):
        words = rng.choice(items).split()
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = ["other"] * rng.randrange(2)
        texts.append(
            " ".join(
                random_words(seed, seed % 7) + words + random_words(-seed, seed % 5)
            )
        )
    texts += [" ".join(item.split()[:12] + random_words(99, 70)) for item in items]
    expected = [list(brute_force_leaks(text, items, matching)) for text in texts]
    assert [] in expected and any(leak[1] < 1 for leaks in expected for leak in leaks)
    assert collect_leaks(spark, texts, list(enumerate(items)), matching) == expected


def test_finds_edited_item_with_fingerprint_outside_radius(spark):
    items = [random_words(seed, 30) for seed in range(4)]
    texts = [
        " ".join([*item[:i], "other", *item[i + 1 :]])
        for item in items
        for i in range(30)
    ]
    items = [" ".join(item) for item in items]
    expected = [list(brute_force_leaks(text, items, MatchConfig())) for text in texts]
    assert all(expected) and any(leak[2] > MatchConfig().radius for (leak,) in expected)
    assert collect_leaks(spark, texts, list(enumerate(items))) == expected


def test_text_shorter_than_item_is_compared_as_single_window(spark):
    item = random_words(1, 38)
    texts = [" ".join(words) for words in (item[:-1], item[3:-3], item[:-7])]
    actual = collect_leaks(spark, texts, [(0, " ".join(item))])
    assert actual == [
        list(brute_force_leaks(text, [" ".join(item)], MatchConfig())) for text in texts
    ]
    assert [[leak[1] for leak in leaks] for leaks in actual] == [
        [33 / 34],
        [28 / 34],
        [],
    ]


def test_finds_item_at_any_offset_in_long_text_ignoring_case(spark):
    item = random_words(1, 20)
    starts = [0, 16_370, 16_384, 70_000]
    uppercase_words = [f"{word.upper()}," for word in item]
    texts = [" ".join(random_words(2, start) + uppercase_words) for start in starts]
    halves = [" ".join(item[:10]), " ".join(item[10:])]
    actual = collect_leaks(spark, texts + halves, [(9, " ".join(item))])
    assert actual == [[(9, 1.0, 0, start, 20)] for start in starts] + [[], []]


def test_benchmark_too_large_to_broadcast_is_searched_in_multiple_passes(spark):
    items = [" ".join(random_words(seed, 20)) for seed in range(12)]
    (leaks,) = collect_leaks(
        spark, [" ".join(items)], list(enumerate(items)), bytes_per_pass=500
    )
    assert [leak[0] for leak in leaks] == list(range(12))


def test_results_are_independent_of_pass_count(spark):
    items = [
        random_words(-1 - seed // 2, 9) + random_words(10 + seed, 30)
        for seed in range(8)
    ]
    texts = [
        " ".join([*item[:i], "other", *item[i + 1 :]])
        for item in items
        for i in (4, 20)
    ]
    texts += [" ".join(items[0][:6] + item[6:]) for item in items]
    items = [" ".join(item) for item in items]
    expected = [list(brute_force_leaks(text, items, MatchConfig())) for text in texts]
    assert all(expected)
    assert (
        collect_leaks(spark, texts, list(enumerate(items)), bytes_per_pass=600)
        == expected
    )


def test_handles_edge_case_documents_and_items(spark):
    docs = create_edge_case_documents(spark).selectExpr("*", "'mine' AS leaks")
    leaked_text = " ".join(random_words(0, 12))
    benchmark = create_df(
        spark,
        ITEMS_SCHEMA,
        [(1, None), (2, ""), (3, "one"), *[(None, leaked_text)] * 2],
    )
    assert_rows_pass_through(
        docs.where("doc_id IS NOT NULL"), decontaminate(docs, benchmark)
    )
    assert len(find_leaks(docs, benchmark).where("doc_id IS NULL").first().leaks) == 1
    assert_rows_pass_through(
        docs, decontaminate(docs, create_df(spark, ITEMS_SCHEMA, []))
    )
    assert decontaminate(create_documents(spark, []), benchmark).isEmpty()


def test_job_flags_documents_containing_benchmark_items(spark, medium):
    items = [row["text"] for row in read_table_rows(medium.dir, "benchmark")]
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(medium.dir, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert (
        collect_by_id(jobs.benchmark_leaks(spark, medium.dir)["doc_id", "contaminated"])
        == expected
    )
