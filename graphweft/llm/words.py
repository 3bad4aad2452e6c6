"""Word tokenization and shingling for batches of texts, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from graphweft.llm.arrays import sizes_to_offsets, splitmix64, concat_ranges


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: text ``i`` is ``spellings[codes[bounds[i]:bounds[i + 1]]]``."""

    spellings: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace (space and U+0009 to U+000D). Texts must not be null."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        words = cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.offsets.to_numpy(),
        )
        return words.respelled(words.spellings)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def respelled(self, vocabulary: pa.Array) -> TokenizedTexts:
        """Return a copy with ``spellings`` replaced by ``vocabulary``, dropping empty words."""
        is_nonempty = (pc.binary_length(vocabulary).to_numpy() > 0)[self.codes]
        return TokenizedTexts(
            vocabulary,
            self.codes[is_nonempty],
            sizes_to_offsets(is_nonempty)[self.bounds],
        )

    def spelling_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, stable across batches."""
        encoded = self.spellings.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )

    def shingles(
        self, width: int, *, short_texts: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all ``width``-word shingles, in order, and per-text offsets.

        With ``short_texts``, a non-empty text with fewer than ``width`` words yields one shingle.
        """
        hashes = self.spelling_hashes()[self.codes]
        counts = self.counts
        sizes = np.maximum(counts - width + 1, (counts > 0) & short_texts)
        offsets = sizes_to_offsets(sizes)
        shingles = np.empty(offsets[-1], np.uint64)
        rolling_hashes = splitmix64(hashes)
        for length in range(1, width):
            short_idx = np.flatnonzero((counts == length) & short_texts)
            shingles[offsets[short_idx]] = rolling_hashes[self.bounds[short_idx]]
            rolling_hashes = splitmix64(rolling_hashes[:-1] + hashes[length:])
        full_sizes = np.where(counts >= width, sizes, 0)
        shingles[concat_ranges(offsets[:-1], full_sizes)] = rolling_hashes[
            concat_ranges(self.bounds[:-1], full_sizes)
        ]
        return shingles, offsets
