"""Lossless compression for the integer arrays exchanged between tasks."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_CODEC = "zstd"


class CompressedInts(NamedTuple):
    """``length`` 64-bit integers, stored as their ``width`` low-order bytes. The rest are zero."""

    length: int
    width: int
    content: bytes

    @classmethod
    def of(cls, values: np.ndarray) -> CompressedInts:
        """Compress ``values``, splitting them into byte planes so low-entropy bytes shrink well."""
        words = np.ascontiguousarray(values, "<i8").view("<u8")
        width = (int(words.max(initial=1)).bit_length() + 7) // 8
        planes = words.view(np.uint8).reshape(-1, 8)[:, :width].T.copy()
        return cls(len(words), width, pa.compress(planes.ravel(), _CODEC, asbytes=True))

    def values(self) -> np.ndarray:
        """Decompress and return the original integers."""
        planes = pa.decompress(self.content, self.length * self.width, _CODEC)
        planes = np.frombuffer(planes, np.uint8).reshape(self.width, self.length)
        words = np.zeros((self.length, 8), np.uint8)
        for byte_index, plane in enumerate(planes):
            words[:, byte_index] = plane
        return words.view("<i8").ravel()
