"""Tests for hash lookup and sorting, using NumPy implementations as the reference."""

import numpy as np
import pytest

from graphweft.llm.arrays import HashIndex, find, argsort_hashes

INT64_LIMITS = np.iinfo(np.int64)
RANDOM_HASHES = np.random.default_rng(0).integers(
    INT64_LIMITS.min, INT64_LIMITS.max, 5000
)
HASHES = np.concatenate(
    [
        RANDOM_HASHES,
        np.arange(50, -50, -1),
        RANDOM_HASHES[:99],
        [INT64_LIMITS.max, INT64_LIMITS.min],
    ]
)


@pytest.mark.parametrize("known", [HASHES[:0], HASHES[:1], HASHES[::2], HASHES])
def test_hash_index_matches_binary_search(known):
    sorted_hashes = np.unique(known)
    assert np.array_equal(
        HashIndex(sorted_hashes).find(HASHES), find(sorted_hashes, HASHES)
    )


def test_argsort_orders_hashes_differing_only_in_low_bits():
    assert np.array_equal(argsort_hashes(HASHES), np.argsort(HASHES, kind="stable"))
