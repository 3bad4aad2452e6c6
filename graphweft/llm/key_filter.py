"""A size-bounded Bloom filter for dropping most non-matching keys before a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_KEYS_PER_CELL = 4
_MAX_CELLS = 4 << 20
_BIT_SHIFTS = (0, 6, 12)
_CELL_SHIFT = 18


@dataclass(frozen=True)
class BlockedBloomFilter:
    """Each key sets three bits in one 64-bit cell. Saturation only adds false positives."""

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, key: str) -> BlockedBloomFilter:
        """Build a filter from a column of 64-bit hashes. ``df`` is scanned twice."""
        cells = np.zeros(min(df.count() // _KEYS_PER_CELL + 1, _MAX_CELLS), np.int64)
        cell_index = expr(
            f"pmod(shiftright({key}, {_CELL_SHIFT}), {len(cells)})"
        ).alias("cell")
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({key}, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        cell_masks = (
            df.groupBy(cell_index).agg(expr(f"bit_or({mask_sql}) AS bits")).toArrow()
        )
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(cells)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a membership mask for ``keys``, with false positives but no false negatives."""
        # NumPy's floor division by a scalar is much faster than its modulo.
        indices = keys >> _CELL_SHIFT
        indices -= indices // len(self.cells) * len(self.cells)
        cells = self.cells[indices]
        all_bits_set = np.ones(len(keys), np.int64)
        for shift in _BIT_SHIFTS:
            all_bits_set &= cells >> ((keys >> shift) & 63)
        return all_bits_set.astype(bool)
