"""Plan the bin packing of pieces into sequences using only the histogram of piece lengths.

The histogram has at most ``capacity`` entries regardless of corpus size, so one global plan covers
all pieces. This avoids leaving partially filled sequences at the end of each partition.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """The piece counts by length for one sequence, and the number of sequences that use them."""

    pieces: Counter[int]
    sequences: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns using exactly ``counts[length]`` pieces of each length, 1 to ``capacity``.

    Lengths that sum to ``capacity`` are paired first, which is always optimal. Each further
    sequence starts with the longest remaining piece. Its gap is filled with one, two or three
    pieces that sum to it exactly; if there are none, the best-fitting piece is added and the search
    repeats for the remaining gap. Each pattern is repeated while enough pieces remain.

    A piece longer than half the capacity needs a new sequence anyway, so it is always paired with
    the best fit. Filling its gap with short pieces would force that best fit to start another one.
    """
    unplaced = _UnplacedPieceIndex(counts, capacity)
    plan = []
    for length in range(capacity - 1, (capacity - 1) // 2, -1):
        if unplaced.supplies(pair := Counter([length, capacity - length])):
            plan.append(unplaced.consume(pair))
    while longest := unplaced.best_fit(capacity, Counter()):
        pieces = Counter([longest])
        gap = capacity - longest
        while gap and (best_length := unplaced.best_fit(gap, pieces)):
            use_best_fit = 2 * longest > capacity and pieces.total() == 1
            added_lengths = (
                [best_length]
                if use_best_fit
                else unplaced.complement(gap, pieces) or [best_length]
            )
            pieces.update(added_lengths)
            gap -= sum(added_lengths)
        plan.append(unplaced.consume(pieces))
    return plan


class _UnplacedPieceIndex:
    """Unplaced pieces, indexed by the sums of one, two and three of their lengths."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self._counts = np.zeros(capacity + 1, np.int64)
        self._counts[list(counts)] = list(counts.values())
        # _ways[k][total] is the number of ordered k-tuples of available lengths that sum to total.
        is_available = (self._counts > 0).astype(np.int64)
        self._ways = [(np.arange(capacity + 1) == 0).astype(np.int64), is_available]
        for _ in range(2):
            self._ways.append(np.convolve(self._ways[-1], is_available)[: capacity + 1])

    def supplies(self, pieces: Counter[int]) -> int:
        """Return how many sequences with this pattern can be built from the unplaced pieces."""
        return int(
            min(self._counts[length] // count for length, count in pieces.items())
        )

    def consume(self, pieces: Counter[int]) -> PackingPattern:
        """Remove ``pieces`` as many times as possible and return the resulting pattern."""
        n_sequences = self.supplies(pieces)
        for length, count in pieces.items():
            self._counts[length] -= count * n_sequences
            if not self._counts[length]:
                self._unindex(length)
        return PackingPattern(pieces, n_sequences)

    def best_fit(self, gap: int, reserved: Counter[int]) -> int:
        """Return the largest length up to ``gap``, excluding ``reserved`` pieces, or 0 if none."""
        return int(np.flatnonzero(self._left(reserved)[: gap + 1]).max(initial=0))

    def complement(self, gap: int, reserved: Counter[int]) -> list[int] | None:
        """Find the fewest pieces (at most three) that sum to ``gap``, excluding ``reserved``."""
        remaining = self._left(reserved)
        if remaining[gap]:
            return [gap]
        if pair := self._pair(gap, remaining):
            return pair
        if self._ways[3][gap]:
            candidates = np.arange(gap // 3, 0, -1)
            for length in candidates[
                (remaining[candidates] > 0) & (self._ways[2][gap - candidates] > 0)
            ].tolist():
                if pair := self._pair(
                    gap - length, self._left(reserved + Counter([length]))
                ):
                    return [length, *pair]
        return None

    def _pair(self, gap: int, remaining: np.ndarray) -> list[int] | None:
        """Find the most balanced pair of lengths that sums to ``gap``.

        Short pieces are the easiest to place, so they are saved for last.
        """
        if not self._ways[2][gap]:
            return None
        shorter = np.arange(gap // 2, 0, -1)
        feasible = shorter[
            (remaining[shorter] > (2 * shorter == gap)) & (remaining[gap - shorter] > 0)
        ]
        return [int(feasible[0]), gap - int(feasible[0])] if len(feasible) else None

    def _left(self, reserved: Counter[int]) -> np.ndarray:
        remaining = self._counts.copy()
        for length, count in reserved.items():
            remaining[length] -= count
        return remaining

    def _unindex(self, length: int) -> None:
        """Subtract the tuples containing ``length``, using the binomial expansion of each power."""
        size = len(self._counts)
        for k, coefficients in ((1, [1]), (2, [2, 1]), (3, [3, 3, 1])):
            for multiplicity, coefficient in enumerate(coefficients, 1):
                if (shift := multiplicity * length) < size:
                    self._ways[k][shift:] -= (
                        coefficient * self._ways[k - multiplicity][: size - shift]
                    )
