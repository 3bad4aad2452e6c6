"""NumPy and Arrow array utilities shared by the operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each position."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer or Boolean values in each segment. Empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values)[bounds])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def find(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in an ascending array, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(queries), -1)
    indices = np.searchsorted(sorted_values, queries)
    return np.where(sorted_values.take(indices, mode="clip") == queries, indices, -1)


class HashIndex:
    """A version of ``find`` for uniformly distributed 64-bit hashes, bucketed by leading bits."""

    def __init__(self, sorted_hashes: np.ndarray) -> None:
        self._bits = len(sorted_hashes).bit_length() + 1
        self._ordered = np.append(sorted_hashes, np.iinfo(np.int64).max)
        bucket_sizes = np.bincount(
            self._range_of(sorted_hashes), minlength=1 << self._bits
        )
        self._starts = sizes_to_offsets(bucket_sizes).astype(np.int32)

    def find(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of each query hash in the sorted array, or -1 if it is missing."""
        indices = self._starts[self._range_of(queries)].astype(np.intp)
        candidates = self._ordered[indices]
        pending = np.flatnonzero(candidates < queries)
        while len(pending):
            indices[pending] += 1
            candidates[pending] = self._ordered[indices[pending]]
            pending = pending[candidates[pending] < queries[pending]]
        return np.where(
            (candidates == queries) & (indices < len(self._ordered) - 1), indices, -1
        )

    def _range_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self._bits)) + (1 << (self._bits - 1))


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that sort an array of 64-bit hashes.

    ``sort`` is several times faster than ``argsort``, so indices are packed into the low bits. A
    second sort, fast on nearly sorted input, orders the few hashes that differ only in those bits.
    """
    index_mask = (1 << len(hashes).bit_length()) - 1
    order = np.sort(hashes & ~index_mask | np.arange(len(hashes))) & index_mask
    return order[np.argsort(hashes[order], kind="stable")]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_numpy_mask(values: pa.BooleanArray) -> np.ndarray:
    """Convert an Arrow Boolean array without nulls to a NumPy mask."""
    return values.to_numpy(zero_copy_only=False)
