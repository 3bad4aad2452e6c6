"""Tests for DivideSkip and the Jaccard join built on it, against an all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from graphweft.llm import jaccard_join, jobs
from graphweft.llm.divide_skip import InvertedIndex, merge_skip
from graphweft.llm.jaccard_join import JaccardJoin
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents,
    create_df,
    lower_ascii,
    random_words,
    query_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_by_id

many_examples = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)
small_sets = st.sets(st.integers(0, 14), min_size=1)


def brute_force_join(texts, join):
    def get_shingles(text):
        words = split_words(lower_ascii(text))
        starts = range(max(len(words) - join.width + 1, bool(words)))
        return {tuple(words[start : start + join.width]) for start in starts}

    shingle_sets = list(map(get_shingles, texts))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= join.threshold * len(a | b)
    ]
    component_ids = brute_force.components(range(len(shingle_sets)), edges)
    degrees = Counter(vertex for edge in edges for vertex in edge)
    return {
        i: (len(shingle_sets[i]), component_ids[i], degrees[i]) for i in component_ids
    }


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return words


@pytest.fixture(scope="module")
def corpus():
    """Return duplicates, a large near-threshold cluster, a chain of edits and shared-prefix texts."""
    rng = random.Random(3)
    cluster_base, prefix, chain_words = (random_words(seed, 120) for seed in range(3))
    texts = [
        apply_random_edits(cluster_base, rng.choice([1, 1, 1, 2, 2, 3, 5]), rng)
        for _ in range(90)
    ]
    texts += [chain_words := apply_random_edits(chain_words, 1, rng) for _ in range(25)]
    texts += [
        prefix + random_words(100 + i, rng.choice([5, 9, 14, 30, 90]))
        for i in range(40)
    ]
    texts += [random_words(4, 30)] * 60 + [
        random_words(5, 30_000 + n_extra) for n_extra in (0, 9)
    ]
    texts += [["ONE"], ["one", "two"], ["two", "one"], ["la"] * 9, ["la"] * 90]
    texts = [*(" ".join(words) for words in texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    return texts


@many_examples
@given(
    st.lists(st.tuples(small_sets, st.integers(1, 4))),
    st.integers(1, 9),
    st.integers(0, 9),
)
def test_merge_skip_finds_sets_meeting_min_weight(postings, min_weight, min_id):
    runs = [sorted(ids ^ {set_id + 1 for set_id in ids}) for ids, _ in postings]
    actual = merge_skip(runs, [weight for _, weight in postings], min_weight, min_id)
    weights = {
        n: sum(weight for ids, weight in postings if n in ids)
        for n in range(min_id, 15)
    }
    expected = [
        (set_id, weight) for set_id, weight in weights.items() if weight >= min_weight
    ]
    assert [
        (n, weight) for start, end, weight in actual for n in range(start, end)
    ] == expected


@many_examples
@given(
    st.lists(small_sets, min_size=1), small_sets, st.integers(1, 10), st.integers(0, 3)
)
def test_similarity_search_matches_brute_force(sets, query, tenths, min_id):
    index = InvertedIndex([np.array(sorted(elements)) for elements in sets])
    actual = index.similar(np.array(sorted(query)), Fraction(tenths, 10), min_id)
    similar_ids = [
        n for n, s in enumerate(sets) if 10 * len(s & query) >= tenths * len(s | query)
    ]
    assert actual.tolist() == [set_id for set_id in similar_ids if set_id >= min_id]


@pytest.mark.usefixtures("as_if_large")
def test_classes_and_link_counts_across_many_blocks(spark, corpus):
    join = JaccardJoin(4, Fraction(85, 100), block_sets=7)
    assert collect_by_id(
        join.classes(create_documents(spark, corpus))
    ) == brute_force_join(corpus, join)


def test_skips_self_join_for_already_connected_class(spark, corpus, monkeypatch):
    tiles = []
    related_tiles = jaccard_join._related_tiles
    monkeypatch.setattr(
        jaccard_join,
        "_related_tiles",
        lambda *args: tiles.append(related_tiles(*args)) or tiles[0],
    )
    join = JaccardJoin(block_sets=7)
    actual = collect_by_id(
        join.classes(create_documents(spark, corpus), count_links=False)
    )
    assert actual == {
        doc_id: row[:2] for doc_id, row in brute_force_join(corpus, join).items()
    }
    assert not tiles[0].where("host.connected").isEmpty()
    assert tiles[0].where("host.connected AND host = guest").isEmpty()


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(random_words(*args)) for args in [(1, 23), (1, 20), (2, 23), (2, 19)]
    ]
    actual = collect_by_id(JaccardJoin(4, 0.85).classes(create_documents(spark, texts)))
    assert actual == {0: (20, 0, 1), 1: (17, 0, 1), 2: (20, 2, 0), 3: (16, 3, 0)}


def test_deduplicate_keeps_one_row_per_class_with_duplicate_ids_and_rows(spark):
    text, second_text, third_text = (
        " ".join(random_words(seed, 80)) for seed in range(3)
    )
    rows = [
        (7, text),
        (5, f"{text} more"),
        (5, f"{text} more"),
        (8, second_text),
        (8, third_text),
    ]
    rows += [(1, None), (1, None), (2, ""), (None, text), (None, text)]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id LONG, text STRING", rows), "component_id"
    )
    deduplicated_df = JaccardJoin().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        1: 1,
        2: 1,
        5: 1,
        8: 1,
        None: 2,
    }


def test_empty_input_has_no_classes(spark):
    assert JaccardJoin().classes(create_documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, medium):
    expected = query_rows(medium.dir, jobs.NEAR_DUPLICATE_CLASSES_SQL)
    assert_same_rows(jobs.near_duplicate_classes(spark, medium.dir), expected)
