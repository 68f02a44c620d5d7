"""Plan the bin packing of pieces into sequences, using only a histogram of piece lengths.

Each step repeats a pattern as often as the counts allow, so the running time and plan size depend
on the sequence capacity rather than the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout shared by `repeats` sequences, each with `uses[length]` pieces of each length."""

    uses: Counter
    repeats: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that use exactly `counts[length]` pieces of each length.

    The longest remaining piece starts a sequence, and the remaining gap is filled exactly with up
    to three pieces. Lengths with no exact fill are packed last, using best-fit decreasing.
    """
    inventory = _PieceInventory(counts, capacity)
    patterns, residual = [], {}
    while first_length := inventory.longest(capacity):
        if piece_counts := inventory.exact_fill(first_length):
            repeats = min(
                inventory.count(length) // per_sequence
                for length, per_sequence in piece_counts.items()
            )
            patterns.append(PackingPattern(piece_counts, repeats))
            for length, per_sequence in piece_counts.items():
                inventory.consume(length, per_sequence * repeats)
        else:
            residual[first_length] = inventory.count(first_length)
            inventory.consume(first_length, residual[first_length])
    return patterns + best_fit_decreasing(residual, capacity)


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack pieces using best-fit decreasing, processing sequences with the same layout together."""
    by_gap: list[tuple[int, PackingPattern]] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(by_gap, length, key=_get_gap)
            fits_existing = index < len(by_gap)
            gap, pattern = (
                by_gap.pop(index)
                if fits_existing
                else (capacity, PackingPattern(Counter(), remaining))
            )
            per_sequence = min(gap // length, remaining)
            repeats = min(pattern.repeats, remaining // per_sequence)
            extended = PackingPattern(
                pattern.uses + Counter({length: per_sequence}), repeats
            )
            insort(by_gap, (gap - per_sequence * length, extended), key=_get_gap)
            if fits_existing and repeats < pattern.repeats:
                insort(
                    by_gap,
                    (gap, PackingPattern(pattern.uses, pattern.repeats - repeats)),
                    key=_get_gap,
                )
            remaining -= per_sequence * repeats
    return [pattern for _, pattern in by_gap]


def _get_gap(entry: tuple[int, PackingPattern]) -> int:
    return entry[0]


class _PieceInventory:
    """Remaining piece counts, with an index of the sums reachable from their lengths.

    `_ways[k][total]` counts the ordered `k`-tuples of available lengths that sum to `total`.
    Indexing by sum lets an unreachable gap be rejected in constant time.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self._capacity = capacity
        self._left = np.zeros(capacity + 1, np.int64)
        self._left[list(counts)] = list(counts.values())
        self._ways = [(np.arange(capacity + 1) == 0).astype(np.int64)]
        for _ in range(3):
            self._ways.append(
                np.convolve(self._ways[-1], self._left > 0)[: capacity + 1]
            )

    def count(self, length: int) -> int:
        return int(self._left[length])

    def longest(self, limit: int) -> int:
        return _find_longest_available(self._left, limit)

    def consume(self, length: int, num_pieces: int) -> None:
        self._left[length] -= num_pieces
        if self._left[length]:
            return
        # This length is exhausted, so subtract the tuples that contain it one, two or three times.
        for size, coefficients in ((1, [1]), (2, [2, 1]), (3, [3, 3, 1])):
            for occurrences, coefficient in enumerate(coefficients, start=1):
                ways_view = self._ways[size][occurrences * length :]
                ways_view -= (
                    coefficient * self._ways[size - occurrences][: len(ways_view)]
                )

    def exact_fill(self, first_length: int) -> Counter | None:
        """Return piece counts that exactly fill a sequence starting with `first_length`, or None.

        Greedily adds the longest piece that fits until at most three pieces can fill the gap.
        """
        remaining = self._left.copy()
        piece_counts = Counter()
        gap = self._capacity
        length = first_length
        while length:
            remaining[length] -= 1
            piece_counts[length] += 1
            gap -= length
            for num_pieces in range(4):
                if (
                    complement := self._complement(remaining, gap, num_pieces)
                ) is not None:
                    return piece_counts + Counter(complement)
            length = _find_longest_available(remaining, gap)
        return None

    def _complement(
        self, remaining: np.ndarray, gap: int, num_pieces: int
    ) -> list[int] | None:
        """Return the lengths of `num_pieces` available pieces that sum to `gap`, or None.

        Short pieces are saved where possible because they are the easiest to fit later.
        """
        if not self._ways[num_pieces][gap]:
            return None
        if num_pieces == 0:
            return []
        min_lengths = np.arange(gap // num_pieces, 0, -1)
        for length in min_lengths[
            (remaining[min_lengths] > 0)
            & (self._ways[num_pieces - 1][gap - min_lengths] > 0)
        ]:
            remaining[length] -= 1
            other_lengths = self._complement(remaining, gap - length, num_pieces - 1)
            remaining[length] += 1
            if other_lengths is not None:
                return [int(length), *other_lengths]
        return None


def _find_longest_available(remaining: np.ndarray, limit: int) -> int:
    """Return the longest available piece length up to `limit`, or 0 if there is none."""
    return int(np.flatnonzero(remaining[: limit + 1]).max(initial=0))
