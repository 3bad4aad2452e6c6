"""Bloom filter cascade: exact set membership over a known universe, in a few bits per member.

Level 0 stores the member keys. Level 1 stores level 0's false positives from the rest of the
universe, level 2 the members that are false positives of level 1, and so on until a level has
none (Larisch et al., "CRLite", 2017). Keys are 16-byte digests in a ``key`` column.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col

from graphweft.llm.arrays import splitmix64
from graphweft.llm.runtime import make_batch_udf, ship_library, stage_table

# These give each level a false positive rate of about 1 in 2,000.
_BITS_PER_KEY = 16
_NUM_PROBES = 11


@dataclass(frozen=True)
class BloomCascade:
    """A Bloom filter cascade, with each level's bit array stored as 64-bit words."""

    levels: list[np.ndarray]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, max_bytes: int
    ) -> BloomCascade | None:
        """Build a cascade that is exact for every key in ``members`` and ``universe``.

        Duplicate keys are allowed. The universe is scanned once, and only keys that pass level 0
        are shuffled. Executors set the bits and the finished levels are collected to the driver.
        Returns ``None`` if the levels would exceed ``max_bytes``.
        """
        ship_library(members.sparkSession)
        included = stage_table(members.select("key").distinct())
        excluded = universe.select("key")
        levels = []
        while count := included.count():
            size = count * _BITS_PER_KEY // 64 + 1
            if 8 * (size + sum(map(len, levels))) > max_bytes:
                return None
            levels.append(_build_bloom_filter(included, size, len(levels)))
            positives = _filter_by_bloom(
                excluded, levels[-1], len(levels) - 1
            ).distinct()
            included, excluded = (
                stage_table(positives.join(included, "key", "left_anti")),
                included,
            )
        return cls(levels)

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Test each key for membership. The result may be wrong for keys outside the universe."""
        key_halves = _split_keys(keys)
        is_member = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for level, words in enumerate(self.levels):
            candidates = candidates[
                _might_contain(key_halves[candidates], words, level)
            ]
            is_member[candidates] = level % 2 == 0
        return is_member


def _split_keys(keys: pa.Array) -> np.ndarray:
    return np.frombuffer(
        b"".join(keys.to_numpy(zero_copy_only=False)), np.uint64
    ).reshape(-1, 2)


def _probe_positions(
    key_halves: np.ndarray, size: int, level: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask of each key's probes in a level of ``size`` words."""
    base_hash = splitmix64(splitmix64(key_halves[:, :1] + level) ^ key_halves[:, 1:])
    positions = splitmix64(base_hash + np.arange(_NUM_PROBES, dtype=np.uint64))
    return ((positions >> 6) % size).astype(np.int64), np.uint64(1) << (positions & 63)


def _might_contain(key_halves: np.ndarray, words: np.ndarray, level: int) -> np.ndarray:
    word_indices, bit_masks = _probe_positions(key_halves, len(words), level)
    return (words[word_indices] & bit_masks).all(axis=1)


def _build_bloom_filter(keys: DataFrame, size: int, level: int) -> np.ndarray:
    words = np.zeros(size, np.int64)
    nonzero_words = (
        keys.mapInArrow(
            partial(_emit_probe_bits, len(words), level), "place LONG, bits LONG"
        )
        .groupBy("place")
        .agg(bit_or("bits").alias("bits"))
        .toArrow()
    )
    words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint64)


def _emit_probe_bits(
    size: int, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word_indices, bit_masks = _probe_positions(
            _split_keys(batch["key"]), size, level
        )
        yield pa.record_batch(
            {"place": word_indices.ravel(), "bits": bit_masks.ravel().view(np.int64)}
        )


def _filter_by_bloom(keys: DataFrame, words: np.ndarray, level: int) -> DataFrame:
    broadcast_words = keys.sparkSession.sparkContext.broadcast(words)

    def probe_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            _might_contain(_split_keys(batch), broadcast_words.value, level)
        )

    return keys.where(
        make_batch_udf(keys.sparkSession, probe_batch, "BOOLEAN")(col("key"))
    )
