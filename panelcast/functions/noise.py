"""Random numbers drawn from a row's key.

Unlike `rand` and `randn`, they don't depend on how the rows are ordered or partitioned, so a task that
runs again after an executor is lost draws the same values.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, xxhash64

# The constants of the XXH64 hash, and the seed that `xxhash64` documents.
_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_HASH_SEED = np.array([42], np.uint64)


def row_hash(key: Sequence[str], seed: int) -> Column:
    """64 random bits for each value of the key."""
    return xxhash64(lit(seed), *key)


def normal_draw(bits: str, stream: str, deviation: float = 1.0) -> Column:
    """A normal draw around 0 from the `row_hash` in column `bits`. Differently named streams are independent.

    The two halves of a hash are the uniform numbers of the Box-Muller transform.
    """
    mixed = f"xxhash64(`{bits}`, {zlib.crc32(stream.encode())}L)"
    radius = f"(shiftrightunsigned({mixed}, 32) + 0.5D) / 4294967296D"
    turn = f"({mixed} & 4294967295L) / 4294967296D"
    return expr(
        f"{float(deviation)!r}D * sqrt(-2 * ln({radius})) * cos(2 * pi() * {turn})"
    )


def normal_draws(
    bits: np.ndarray, streams: Iterable[str], deviation: float = 1.0
) -> Iterator[np.ndarray]:
    """Each stream's `normal_draw` for an array of `row_hash` values, so that a task needs no column for each."""
    hashed = _xxh64(bits.view(np.uint64), _HASH_SEED)
    for stream in streams:
        mixed = _xxh64(np.array([zlib.crc32(stream.encode())], np.uint64), hashed)
        radius = ((mixed >> 32) + 0.5) * 2.0**-32
        turn = (mixed & 0xFFFFFFFF) * 2.0**-32
        yield deviation * np.sqrt(-2 * np.log(radius)) * np.cos(2 * np.pi * turn)


def _xxh64(words: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """XXH64 of eight bytes."""
    first, second, third, fourth, fifth = _PRIMES
    lane = words * second
    state = (seeds + fifth + 8) ^ ((lane << 31 | lane >> 33) * first)
    state = (state << 27 | state >> 37) * first + fourth
    state = (state ^ state >> 33) * second
    state = (state ^ state >> 29) * third
    return state ^ state >> 32
