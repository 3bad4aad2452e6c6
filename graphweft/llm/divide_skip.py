"""T-occurrence search over the inverted index of one block of shingle sets.

Implements DivideSkip (Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate
String Searches", 2008), with two optimizations for near-duplicates. Shingles that occur in the
same sets share one posting list, weighted by the number of such shingles. Posting lists are also
run-length encoded over consecutive set indices, so a list covering nearly every set stays small.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_right
from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from graphweft.llm.arrays import (
    sizes_to_offsets,
    find,
    splitmix64,
    offsets_to_segment_ids,
    concat_ranges,
)

# Coefficient from the paper: the cost of a probe relative to one merge step.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Inverted index over sets, each an array of distinct non-negative shingle hashes.

    Each posting list is a slice of ``_edges`` with alternating run starts and exclusive run ends.
    """

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self.sizes = np.array([len(shingles) for shingles in sets])
        self._stride = len(sets) + 1
        hashes = np.concatenate(sets)
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        set_ids = offsets_to_segment_ids(sizes_to_offsets(self.sizes))[order]
        starts = np.flatnonzero(np.diff(hashes, prepend=-1))
        self._shingles = hashes[starts]

        signatures = np.add.reduceat(splitmix64(set_ids.astype(np.uint64) + 1), starts)
        _, unique_idx, self._list_of = np.unique(
            signatures, return_index=True, return_inverse=True
        )
        self._lengths = np.diff(starts, append=len(set_ids))[unique_idx]
        postings = set_ids[concat_ranges(starts[unique_idx], self._lengths)]
        postings += (
            offsets_to_segment_ids(sizes_to_offsets(self._lengths)) * self._stride
        )
        self._edges = np.setxor1d(postings, postings + 1, assume_unique=True)
        self._rows = np.searchsorted(
            self._edges, np.arange(len(unique_idx) + 1) * self._stride
        )

    def similar(
        self, query: np.ndarray, threshold: Fraction, min_index: int = 0
    ) -> np.ndarray:
        """Return set indices >= ``min_index`` with Jaccard similarity >= ``threshold``."""
        num = threshold.numerator
        denom = threshold.denominator
        min_overlaps = -(-num * (len(query) + self.sizes) // (num + denom))
        is_candidate = min_overlaps <= np.minimum(len(query), self.sizes)
        is_candidate[:min_index] = False
        if not is_candidate.any():
            return np.flatnonzero(is_candidate)
        overlaps = self.occurrences(
            query, int(min_overlaps[is_candidate].min()), min_index
        )
        return np.flatnonzero(is_candidate & (overlaps >= min_overlaps))

    def occurrences(
        self, query: np.ndarray, min_overlap: int, min_index: int = 0
    ) -> np.ndarray:
        """Return the number of shingles each set shares with ``query``.

        Sets below ``min_overlap`` or before ``min_index`` may be reported as 0.
        """
        indices = find(self._shingles, query)
        list_ids, weights = np.unique(
            self._list_of[indices[indices >= 0]], return_counts=True
        )
        deltas = np.zeros(self._stride, np.int64)
        if weights.sum() < min_overlap:
            return deltas[:-1]
        longest_first = np.argsort(-self._lengths[list_ids], kind="stable")
        list_ids, weights = list_ids[longest_first], weights[longest_first]
        budget = min_overlap / (_PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1)
        n_long = np.searchsorted(
            np.cumsum(weights), min(budget, min_overlap - 1), side="right"
        )

        short_lists = [self._runs(list_id) for list_id in list_ids[n_long:]]
        min_short_weight = min_overlap - int(weights[:n_long].sum())
        if ranges := merge_skip(
            short_lists, weights[n_long:].tolist(), min_short_weight, min_index
        ):
            starts, ends, counts = np.array(ranges).T
            deltas[starts] += counts
            deltas[ends] -= counts
            candidates = np.setxor1d(starts, ends, assume_unique=True)
            deltas += self._probe(list_ids[:n_long], weights[:n_long], candidates)
        return np.cumsum(deltas)[:-1]

    def _runs(self, list_id: int) -> list[int]:
        return (
            self._edges[self._rows[list_id] : self._rows[list_id + 1]] % self._stride
        ).tolist()

    def _probe(
        self, list_ids: np.ndarray, weights: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Binary-search the long posting lists for the runs in ``candidates``.

        Return a difference array: the change in matched weight from each set to the next.
        """
        starts = (list_ids[:, None] * self._stride + candidates[::2]).ravel()
        ends = (list_ids[:, None] * self._stride + candidates[1::2]).ravel()
        first_runs = np.searchsorted(self._edges, starts, side="right") // 2
        n_runs = (np.searchsorted(self._edges, ends) + 1) // 2 - first_runs
        runs = concat_ranges(first_runs, n_runs)
        run_weights = np.repeat(np.repeat(weights, len(candidates) // 2), n_runs)
        run_starts = (
            np.maximum(self._edges[2 * runs], np.repeat(starts, n_runs)) % self._stride
        )
        run_ends = (
            np.minimum(self._edges[2 * runs + 1], np.repeat(ends, n_runs))
            % self._stride
        )
        increments = np.bincount(run_starts, run_weights, self._stride)
        return (increments - np.bincount(run_ends, run_weights, self._stride)).astype(
            np.int64
        )


def merge_skip(
    posting_lists: Sequence[list[int]],
    weights: Sequence[int],
    min_weight: int,
    min_index: int = 0,
) -> list[tuple[int, int, int]]:
    """Return ``(start, end, weight)`` ranges of sets whose lists total at least ``min_weight``.

    A min-heap yields run boundaries in order. Whenever no run is open, the lists at the top of the
    heap whose combined weight is below ``min_weight`` skip ahead to the start of the next list.
    """
    heap: list[tuple[int, int, int]] = []

    def seek(list_id: int, position: int) -> None:
        boundaries = posting_lists[list_id]
        cursor = bisect_right(boundaries, position) // 2 * 2
        if cursor < len(boundaries):
            heapq.heappush(heap, (max(boundaries[cursor], position), list_id, cursor))

    for list_id in range(len(posting_lists)):
        seek(list_id, min_index)
    ranges, weight = [], 0
    while heap:
        if not weight:
            skipped_ids, remaining = [], min_weight
            while heap and weights[heap[0][1]] < remaining:
                skipped_ids.append(heapq.heappop(heap)[1])
                remaining -= weights[skipped_ids[-1]]
            if not heap:
                break
            target = heap[0][0]
            for list_id in skipped_ids:
                seek(list_id, target)
        position = heap[0][0]
        while heap and heap[0][0] == position:
            _, list_id, cursor = heap[0]
            weight += -weights[list_id] if cursor % 2 else weights[list_id]
            if cursor + 1 < len(posting_lists[list_id]):
                heapq.heapreplace(
                    heap, (posting_lists[list_id][cursor + 1], list_id, cursor + 1)
                )
            else:
                heapq.heappop(heap)
        if weight >= min_weight:
            ranges.append((position, heap[0][0], weight))
    return ranges
