"""Bin packing on a length histogram, using large-item matching and best-fit decreasing.

A sequence holds at most two pieces longer than a third of its capacity. These are paired greedily:
the longest remaining piece with the longest one that still fits. Shorter pieces are then placed,
longest first, into the smallest gap that fits them. Sequences with the same contents so far are
processed as a single run, so the cost does not grow with the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Consecutive equal-length pieces assigned to consecutive sequences, ``per_sequence`` each."""

    length: int
    first_number: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    sequences: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign ``histogram[length]`` pieces of each length to sequences numbered from 0."""
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have between 1 and {capacity} tokens")
    packer = _Packer(histogram, capacity)
    packer.match(sorted(length for length in histogram if 3 * length > capacity))
    for length in sorted(histogram, reverse=True):
        packer.best_fit(length)
    return packer.placements


class _Packer:
    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.histogram = histogram
        self.capacity = capacity
        self.left = Counter(histogram)
        self.opened = 0
        self.by_gap: list[_SequenceRun] = []
        self.placements: list[Placement] = []

    def match(self, large_lengths: list[int]) -> None:
        """Greedily pair large pieces, giving each unmatched piece its own sequence.

        ``large_lengths`` must be sorted in ascending order.
        """
        while large_lengths:
            longest = large_lengths[-1]
            candidates = large_lengths[
                : bisect_right(large_lengths, self.capacity - longest)
            ][-2:]
            eligible = [
                length
                for length in candidates
                if length != longest or self.left[longest] > 1
            ]
            lengths = [longest, *eligible[-1:]]
            run = self._open(
                min(self.left[size] // lengths.count(size) for size in lengths)
            )
            for length in lengths:
                run = self._place(run, length, 1)
                if not self.left[length]:
                    large_lengths.remove(length)
            insort(self.by_gap, run)

    def best_fit(self, length: int) -> None:
        """Place the remaining pieces of ``length`` into the smallest gaps that fit them.

        The best-fit gap remains the best fit until it is too small for another piece.
        """
        while self.left[length]:
            best_index = bisect_left(self.by_gap, (length,))
            gap = (
                self.by_gap[best_index].gap
                if best_index < len(self.by_gap)
                else self.capacity
            )
            per_sequence = min(gap // length, self.left[length])
            num_sequences = self.left[length] // per_sequence
            run = (
                self.by_gap.pop(best_index)
                if best_index < len(self.by_gap)
                else self._open(num_sequences)
            )
            if run.sequences > num_sequences:
                insort(
                    self.by_gap,
                    _SequenceRun(
                        gap, run.first + num_sequences, run.sequences - num_sequences
                    ),
                )
                run = run._replace(sequences=num_sequences)
            insort(self.by_gap, self._place(run, length, per_sequence))

    def _open(self, num_sequences: int) -> _SequenceRun:
        self.opened += num_sequences
        return _SequenceRun(self.capacity, self.opened - num_sequences, num_sequences)

    def _place(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        first_number = self.histogram[length] - self.left[length]
        num_pieces = per_sequence * run.sequences
        offset = self.capacity - run.gap
        self.placements.append(
            Placement(length, first_number, num_pieces, run.first, per_sequence, offset)
        )
        self.left[length] -= num_pieces
        return run._replace(gap=run.gap - per_sequence * length)
