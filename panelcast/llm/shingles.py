"""Word shingle sets and their MinHash sketches for near-duplicate detection."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.batches import EncodedWords, to_list_array, to_struct

SKETCH_SCHEMA = (
    "n_shingles long, fingerprint binary, buckets array<long>, signature binary"
)
_PARITY_BYTES = 256
_HASH_BLOCK_SIZE = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH. Texts are near-duplicates if the Jaccard similarity of their shingle sets is at least `threshold`.

    A shingle set holds the 64-bit hashes of a text's distinct n-grams of `shingle_words` ASCII-lowercased words. A
    shorter text has one shingle, and a text without words has none. Two sets with similarity s share no bucket with
    probability (1 - s ** band_rows) ** bands: by default 6e-5 at 0.8, and 3e-7 at 0.85. Lower thresholds need fewer
    rows per band.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError("threshold must be in (0, 1], and the sizes at least 1")

    @property
    def n_hashes(self) -> int:
        return self.bands * self.band_rows

    @property
    def min_agreement(self) -> float:
        """Minimum number of matching MinHash values for a pair: six standard deviations below the mean at `threshold`."""
        return self.n_hashes * self.threshold - 6 * math.sqrt(
            self.n_hashes * self.threshold * (1 - self.threshold)
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = EncodedWords.of(pc.ascii_lower(texts))
        hashes = pd.util.hash_array(
            words.distinct.to_numpy(zero_copy_only=False), categorize=False
        )[words.codes]
        counts = words.counts()
        ends = np.cumsum(counts)
        remaining = ends[words.rows] - np.arange(len(hashes))
        shingles = np.zeros_like(hashes)
        for offset in range(self.shingle_words):
            shingles = (
                shingles + np.roll(hashes, -offset) * (remaining > offset)
            ) * _HASH_MULTIPLIER
        sizes = np.maximum(counts - self.shingle_words + 1, counts > 0)
        return [
            _distinct(shingles[start : start + size])
            for start, size in zip(ends - counts, sizes, strict=True)
        ]

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's shingle count, shingle set fingerprint, LSH buckets (one per band) and signature.

        The signature is a parity bitmap of the shingle set, followed by the lowest byte of each MinHash value.
        """
        shingle_sets = self.shingle_sets(texts)
        minhashes = np.array(
            [self._minima(shingles) for shingles in shingle_sets]
        ).reshape(len(shingle_sets), self.n_hashes)
        buckets = (
            (minhashes * self._coefficients[2])
            .reshape(-1, self.band_rows)
            .sum(axis=1)
            .view(np.int64)
        )
        signatures = [
            _parity_bitmap(s) + row.tobytes()
            for s, row in zip(shingle_sets, minhashes.astype(np.uint8), strict=True)
        ]
        return to_struct(
            n_shingles=pa.array(map(len, shingle_sets), pa.int64()),
            fingerprint=pa.array(
                [hashlib.blake2b(s, digest_size=16).digest() for s in shingle_sets],
                pa.binary(),
            ),
            buckets=to_list_array(buckets, np.full(len(shingle_sets), self.bands)),
            signature=pa.array(signatures, pa.binary()),
        )

    def unpack(self, signatures: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Split signatures into parity bitmaps and MinHash bytes, with one row per signature."""
        data = np.frombuffer(
            b"".join(signatures.to_numpy(zero_copy_only=False)), np.uint8
        )
        rows = data.reshape(-1, _PARITY_BYTES + self.n_hashes)
        return rows[:, :_PARITY_BYTES].view(np.uint64), rows[:, _PARITY_BYTES:]

    def similarities(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Compute the Jaccard similarity of the full shingle sets, for pairs of texts that contain words."""
        pairs = list(
            zip(self.shingle_sets(left), self.shingle_sets(right), strict=True)
        )
        intersection_sizes = np.array(
            [len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs]
        )
        return intersection_sizes / np.maximum(
            np.array([len(a) + len(b) for a, b in pairs]) - intersection_sizes, 1
        )

    @cached_property
    def _coefficients(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Multipliers and offsets of the multiply-add hash functions, and the weights that hash a band to its bucket."""
        rng = np.random.default_rng(self.seed)
        multipliers, offsets, weights = rng.integers(
            2**64, size=(3, self.n_hashes), dtype=np.uint64
        )
        return multipliers.astype(np.uint32) | 1, offsets.astype(np.uint32), weights | 1

    def _minima(self, shingles: np.ndarray) -> np.ndarray:
        multipliers, offsets, _ = self._coefficients
        keys = (shingles >> 32).astype(np.uint32)
        minhashes = np.full(self.n_hashes, 2**32 - 1, np.uint32)
        for start in range(0, len(keys), _HASH_BLOCK_SIZE):
            hashed = keys[start : start + _HASH_BLOCK_SIZE, None] * multipliers
            hashed += offsets
            np.minimum(minhashes, hashed.min(axis=0), out=minhashes)
        return minhashes


def jaccard_upper_bound(
    bits_a: np.ndarray, bits_b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray
) -> np.ndarray:
    """Return a guaranteed upper bound on each pair's similarity. Each differing bit implies a shingle in only one set."""
    hamming_distance = np.bitwise_count(bits_a ^ bits_b).sum(axis=1, dtype=np.int64)
    min_symmetric_diff = np.maximum(hamming_distance, np.abs(sizes_a - sizes_b))
    return (sizes_a + sizes_b - min_symmetric_diff) / (
        sizes_a + sizes_b + min_symmetric_diff
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def _parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap in which each shingle flips one bit."""
    n_bits = 8 * _PARITY_BYTES
    return np.packbits(
        np.bincount((shingles >> 16).astype(np.intp) % n_bits, minlength=n_bits) & 1
    ).tobytes()
