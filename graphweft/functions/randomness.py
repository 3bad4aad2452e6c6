"""Random draws made from hashes, so that they do not depend on partitioning or task retries."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

_FRACTION_BITS = 52

# The constants of XXH64, and the seed with which ``xxhash64`` begins.
_PRIME_1 = 0x9E3779B185EBCA87
_PRIME_2 = 0xC2B2AE3D27D4EB4F
_PRIME_3 = 0x165667B19E3779F9
_PRIME_4 = 0x85EBCA77C2B2AE63
_PRIME_5 = 0x27D4EB2F165667C5
_FIRST_SEED = 42
_HASH_CHUNK_SIZE = 8192


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """A random 64-bit number per key. Different values of one 64-bit key never collide."""
    return xxhash64(lit(seed).cast("long"), *keys)


def seeded_hash_arrays(seed: int, *keys: np.ndarray) -> np.ndarray:
    """The numbers that ``scramble`` gives, for keys in arrays of 32-bit or 64-bit integers."""
    start = _xxh64(np.array([seed], np.int64), np.array([_FIRST_SEED], np.uint64))
    hashes = np.repeat(start, len(keys[0]))
    for first in range(0, len(hashes), _HASH_CHUNK_SIZE):
        part = slice(first, first + _HASH_CHUNK_SIZE)
        for key in keys:
            hashes[part] = _xxh64(key[part], hashes[part])
    return hashes.view(np.int64)


def uniform(seed: int, *keys: Column | str) -> Column:
    """A uniform draw strictly between 0 and 1 per key."""
    bits = shiftrightunsigned(seeded_hash(seed, *keys), 64 - _FRACTION_BITS)
    return (bits + 0.5) / float(2**_FRACTION_BITS)


def uniform_int(bound: int, seed: int, *keys: Column | str) -> Column:
    """A uniform integer from 0 to ``bound - 1`` per key."""
    return pmod(seeded_hash(seed, *keys), lit(bound))


def standard_normal(seed: int, *keys: Column | str) -> Column:
    """A standard normal draw per key, by the Box-Muller transform."""
    radius = sqrt(-2 * log(uniform(seed, *keys, lit("radius"))))
    return radius * cos(2 * math.pi * uniform(seed, *keys, lit("angle")))


def _xxh64(values: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    hashes = seeds + (_PRIME_5 + values.itemsize)
    if values.itemsize == 4:
        hashes ^= values.view(np.uint32).astype(np.uint64) * _PRIME_1
        hashes = _rotate_left(hashes, 23) * _PRIME_2 + _PRIME_3
    else:
        hashes ^= _rotate_left(values.view(np.uint64) * _PRIME_2, 31) * _PRIME_1
        hashes = _rotate_left(hashes, 27) * _PRIME_1 + _PRIME_4
    hashes = (hashes ^ hashes >> 33) * _PRIME_2
    hashes = (hashes ^ hashes >> 29) * _PRIME_3
    return hashes ^ hashes >> 32


def _rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
    return words << bits | words >> 64 - bits
