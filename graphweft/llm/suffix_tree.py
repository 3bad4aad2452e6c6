"""Matches a batch of texts against the states of a probabilistic suffix tree.

The tree (Ron, Singer and Tishby, "The Power of Amnesia", 1996) is a set of token n-grams. An
n-gram's key is a 64-bit hash of the keys of two shorter n-grams: its context (all but the last
token) and its suffix (all but the first).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from graphweft.llm.arrays import HashIndex, sizes_to_offsets, splitmix64, concat_ranges
from graphweft.llm.key_filter import BlockedBloomFilter
from graphweft.llm.words import TokenizedTexts

# Sentinel hash for the end-of-text token.
END_TOKEN = 0


def gram_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Hash context and suffix keys into n-gram keys. Two end tokens do not hash to ``END_TOKEN``."""
    combined = (
        contexts.view(np.uint64) * 0x9E3779B97F4A7C15 + suffixes.view(np.uint64) + 1
    )
    return splitmix64(combined).view(np.int64)


@dataclass(frozen=True)
class TokenBatch:
    """Tokenized texts, each with a leading ``END_TOKEN`` (context only) and a trailing one."""

    hashes: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray
    counted: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenBatch:
        """Lowercase ASCII letters and split the texts on ASCII whitespace."""
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        hashes = np.append(words.spelling_hashes().view(np.int64), END_TOKEN)
        offsets = sizes_to_offsets(words.counts + 2)
        codes = np.full(offsets[-1], len(hashes) - 1)
        is_counted = np.ones(offsets[-1], bool)
        codes[concat_ranges(offsets[:-1] + 1, words.counts)] = words.codes
        is_counted[offsets[:-1]] = False
        return cls(hashes, codes, offsets, is_counted)

    def grams(self, max_order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per order, the key of the n-gram ending at each token and whether it fits its text."""
        keys = self.hashes[self.codes]
        in_bounds = np.ones(len(self.codes), bool)
        yield keys, in_bounds
        for _ in range(1, max_order):
            keys = gram_keys(np.roll(keys, 1), keys)
            in_bounds = np.roll(in_bounds, 1) & self.counted
            yield keys, in_bounds


@dataclass(frozen=True)
class SuffixTree:
    """The tree's most frequent n-grams, sorted by key, and a Bloom filter of all its non-unigrams.

    A token's log10 probability given a retained context is its log10 probability given the
    context's suffix, plus the context's ``backoff``. A frequent successor also adds the ``lift`` of
    the n-gram it completes.
    """

    depth: int
    keys: np.ndarray
    counts: np.ndarray
    lift: np.ndarray
    backoff: np.ndarray
    longer: BlockedBloomFilter

    @cached_property
    def index(self) -> HashIndex:
        """Hash index for looking up n-grams in ``keys``."""
        return HashIndex(self.keys)

    def gains(self, tokens: TokenBatch) -> tuple[np.ma.MaskedArray, np.ndarray]:
        """Return each token's unresolved n-gram keys and the resolved n-grams' gain over the root.

        A token's probability is conditioned on the longest retained context before it. Every suffix
        of a retained context is also retained, so the log-probability deltas along its path sum to
        that value.
        """
        gains = np.zeros(len(tokens.codes))
        lookup_keys = np.empty((self.depth + 1, len(gains)), np.int64)
        is_resolved = np.ones(lookup_keys.shape, bool)
        positions = np.arange(len(gains))
        indices = self.index.find(tokens.hashes)[tokens.codes]
        has_next = np.roll(tokens.counted, -1)
        for level, (keys, in_bounds) in enumerate(tokens.grams(self.depth + 1)):
            if level:
                positions = positions[
                    in_bounds[positions] & self.longer.may_hold(keys[positions])
                ]
                indices = self.index.find(keys[positions])
            found = indices >= 0
            is_context = found & has_next[positions]
            gains[positions[found]] += self.lift[indices[found]]
            gains[positions[is_context] + 1] += self.backoff[indices[is_context]]
            # The trailing END_TOKEN is looked up instead of the leading one and supplies its backoff.
            (
                lookup_keys[level],
                is_resolved[level, positions[~found & tokens.counted[positions]]],
            ) = (keys, False)
        return np.ma.MaskedArray(lookup_keys.T, is_resolved.T), gains
