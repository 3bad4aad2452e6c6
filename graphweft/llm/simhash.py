"""64-bit SimHash fingerprints and an index for exact Hamming radius search."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np

from graphweft.llm.arrays import concat_ranges

FINGERPRINT_BITS = 64


def cumulative_votes(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute prefix sums of per-bit votes: ``+weight`` for a set bit, ``-weight`` otherwise.

    Row ``i`` covers the first ``i`` hashes, so the votes of any window are the difference of two rows.
    """
    bits = (
        np.unpackbits(features.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .view(np.int8)
    )
    votes = np.zeros((len(features) + 1, FINGERPRINT_BITS), np.int32)
    np.cumsum((2 * bits - 1) * weights.astype(np.int32)[:, None], axis=0, out=votes[1:])
    return votes


def compute_fingerprints(votes: np.ndarray) -> np.ndarray:
    """Return the fingerprint for each row of votes."""
    return np.packbits(votes > 0).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Fingerprints are split into ``num_blocks`` blocks. Two that differ in at most ``radius`` bits
    differ in at most ``radius // num_blocks`` bits of some block. Each block's table indexes a
    fingerprint under every value within that distance, so one lookup per block finds all matches.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, num_blocks: int) -> None:
        self._stored, self._radius = fingerprints, radius
        self._blocks = np.array_split(np.arange(FINGERPRINT_BITS), num_blocks)
        self._tables = []
        for bits, values in zip(self._blocks, self._block_values(fingerprints)):
            masks = _enumerate_bit_masks(len(bits), radius // num_blocks)
            keys = (values[:, None] ^ masks).ravel()
            order = np.argsort(keys, kind="stable")
            self._tables.append((keys[order], (order // len(masks)).astype(np.int32)))

    def within_radius(
        self, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, stored index and distance of every pair within the radius."""
        pairs = []
        for (keys, entries), values in zip(self._tables, self._block_values(queries)):
            starts = np.searchsorted(keys, values)
            sizes = np.searchsorted(keys, values, side="right") - starts
            query_idx = np.repeat(np.arange(len(queries)), sizes)
            stored_idx = entries[concat_ranges(starts, sizes)]
            is_match = (
                np.bitwise_count(queries[query_idx] ^ self._stored[stored_idx])
                <= self._radius
            )
            pairs.append(query_idx[is_match] * len(self._stored) + stored_idx[is_match])
        query_idx, stored_idx = np.divmod(
            np.unique(np.concatenate(pairs)), len(self._stored)
        )
        return (
            query_idx,
            stored_idx,
            np.bitwise_count(queries[query_idx] ^ self._stored[stored_idx]),
        )

    def _block_values(self, fingerprints: np.ndarray) -> Iterator[np.ndarray]:
        return (
            (fingerprints >> int(bits[0])) & ((1 << len(bits)) - 1)
            for bits in self._blocks
        )


def _enumerate_bit_masks(width: int, max_set_bits: int) -> np.ndarray:
    bit_sets = (
        bits
        for count in range(max_set_bits + 1)
        for bits in combinations(range(width), count)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64)
