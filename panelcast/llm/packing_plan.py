"""Build a sequence packing plan from a histogram of piece lengths.

Runtime and plan size depend on the sequence capacity, not on the number of pieces.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_MAX_COMPLEMENT = 3


class PackingPattern(NamedTuple):
    """A combination of piece lengths used by `repeats` sequences."""

    lengths: tuple[int, ...]
    repeats: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that use every piece exactly once.

    Pieces are processed longest first, filling the remaining space exactly with up to three other pieces. Each
    pattern is repeated as often as the available counts allow. Pieces with no exact fit are packed last, using
    best-fit decreasing.
    """
    inventory = _PieceInventory(counts, capacity)
    patterns, residual = [], {}
    while longest := inventory.longest(capacity):
        lengths = inventory.draw_full_sequence()
        if lengths is None:
            residual[longest] = inventory.count(longest)
            inventory.add(longest, -residual[longest])
            continue
        required_counts = Counter(lengths)
        extra_repeats = min(
            inventory.count(length) // required
            for length, required in required_counts.items()
        )
        for length, required in required_counts.items():
            inventory.add(length, -required * extra_repeats)
        patterns.append(PackingPattern(tuple(lengths), 1 + extra_repeats))
    return patterns + best_fit_decreasing(residual, capacity)


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack pieces using best-fit decreasing, filling all sequences that share a pattern in a single step."""
    bins = [(capacity, PackingPattern((), sum(counts.values())))]
    for length, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            space, pattern = bins.pop(
                bisect.bisect_left(bins, length, key=lambda entry: entry[0])
            )
            per_bin = min(space // length, n_remaining)
            n_filled = min(pattern.repeats, n_remaining // per_bin)
            n_remaining -= per_bin * n_filled
            bisect.insort(
                bins,
                (
                    space - per_bin * length,
                    PackingPattern(pattern.lengths + (length,) * per_bin, n_filled),
                ),
            )
            if n_filled < pattern.repeats:
                bisect.insort(
                    bins,
                    (
                        space,
                        PackingPattern(pattern.lengths, pattern.repeats - n_filled),
                    ),
                )
    return [pattern for _, pattern in bins if pattern.lengths]


class _PieceInventory:
    """Counts of unassigned pieces by length, with a lookup table of reachable length sums.

    `_ways[k, s]` is the number of ways to write s as a sum of k available lengths. The table is indexed directly by
    the sum and is updated whenever a length's count changes to or from zero.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_MAX_COMPLEMENT + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.add(length, count)

    def count(self, length: int) -> int:
        return int(self._counts[length])

    def longest(self, limit: int) -> int:
        """Return the largest available length up to `limit`, or 0 if there is none."""
        return int(np.flatnonzero(self._counts[: limit + 1]).max(initial=0))

    def add(self, length: int, delta: int) -> None:
        prev_count = self._counts[length]
        self._counts[length] += delta
        if delta and not prev_count:
            for n_pieces in range(1, _MAX_COMPLEMENT + 1):
                self._ways[n_pieces, length:] += self._ways[n_pieces - 1, :-length]
        elif delta and not self._counts[length]:
            for n_pieces in range(_MAX_COMPLEMENT, 0, -1):
                self._ways[n_pieces, length:] -= self._ways[n_pieces - 1, :-length]

    def draw_full_sequence(self) -> list[int] | None:
        """Remove the longest piece plus others that exactly fill a sequence, and return their lengths.

        Greedily adds the longest piece that fits until the remaining space can be filled exactly. If that fails,
        returns None and leaves the inventory unchanged.
        """
        selected, space = [], self._capacity
        while length := self.longest(space):
            self.add(length, -1)
            selected.append(length)
            space -= length
            for n_pieces in range(_MAX_COMPLEMENT + 1):
                if (complement := self._draw(space, n_pieces)) is not None:
                    return selected + complement
        for length in selected:
            self.add(length, 1)
        return None

    def _draw(self, space: int, n_pieces: int) -> list[int] | None:
        """Remove and return `n_pieces` lengths that sum to `space`, or return None if there are none.

        Even splits are tried first, to save short pieces for small gaps.
        """
        if not self._ways[n_pieces, space]:
            return None
        if n_pieces == 0:
            return []
        candidates = np.flatnonzero(
            (self._counts[: space + 1] > 0) & (self._ways[n_pieces - 1, space::-1] > 0)
        )
        for length in candidates[
            np.argsort(np.abs(candidates * n_pieces - space), kind="stable")
        ].tolist():
            self.add(length, -1)
            if (rest := self._draw(space - length, n_pieces - 1)) is not None:
                return [length, *rest]
            self.add(length, 1)
        return None
