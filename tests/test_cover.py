"""Test greedy maximum coverage against a reference that recomputes all gains for each selection."""

import random
from collections import Counter

import pytest

from graphweft.operators.cover import greedy_max_coverage


def reference_greedy_cover(sets, k):
    selected = []
    while len(selected) < k and (gains := Counter(id_ for ids in sets for id_ in ids)):
        best_id = min(gains, key=lambda id_: (-gains[id_], id_))
        selected.append((best_id, gains[best_id]))
        sets = [ids for ids in sets if best_id not in ids]
    return selected


def run_greedy_cover(spark, sets, k):
    sets_df = spark.createDataFrame([(ids,) for ids in sets], "ids ARRAY<BIGINT>")
    return list(greedy_max_coverage(sets_df, k).items())


@pytest.mark.parametrize("ids, largest_set", [(12, 4), (60, 3), (60, 15)])
def test_matches_reference_implementation(spark, ids, largest_set):
    rng = random.Random(ids)
    candidate_ids = [-(2**63), *range(ids), 2**63 - 1]
    sets = [rng.sample(candidate_ids, rng.randint(0, largest_set)) for _ in range(300)]
    assert run_greedy_cover(spark, sets, 25) == reference_greedy_cover(sets, 25)


def test_second_selection_skips_redundant_ids(spark):
    sets = [list(range(40))] * 9 + [[1], [99], [99]]
    assert run_greedy_cover(spark, sets, 5) == [(1, 10), (99, 2)]


@pytest.mark.parametrize("sets", [[], [[], None]])
def test_selects_nothing_when_input_has_no_ids(spark, sets):
    assert run_greedy_cover(spark, sets, 3) == []


def test_second_selection_skips_over_a_thousand_redundant_ids(spark):
    sets = [list(range(1100))] * 3 + [[1], [1], [2], [5000], [5000]]
    assert run_greedy_cover(spark, sets, 5) == [(1, 5), (5000, 2), (2, 1)]
