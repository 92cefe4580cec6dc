"""Bin-packing planner based on linear grouping (Fernandez de la Vega and Lueker, 1981).

The planner operates on a histogram of piece lengths and on runs of identically packed sequences. Plan size and
planning cost therefore depend on the capacity and the number of groups, not on the number of pieces.
"""

import bisect
from collections import Counter, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from eventclass.llm.packing.configurations import optimise_configurations


class Placement(NamedTuple):
    """Assigns ``pieces`` of one length, starting at ``first_rank``, to consecutive sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


class _Run(NamedTuple):
    """A range of consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int

    def split(self, count: int) -> tuple["_Run", "_Run"]:
        return _Run(self.room, self.first, count), _Run(
            self.room, self.first + count, self.count - count
        )


def plan_packing(
    histogram: Mapping[int, int], capacity: int, num_groups: int, small_share: float
) -> list[Placement]:
    """Plan placements for ``histogram[length]`` pieces of each length from 1 to ``capacity``.

    Pieces longer than ``small_share * capacity`` are large. They are split into ``num_groups`` equal-count groups,
    rounded up to their group's maximum length, and packed using optimal configurations. Best fit then places the rest:
    small pieces, leftovers from fractional configurations, and pieces too long to share a sequence with a large piece.
    """
    plan = _PackingPlan(histogram, capacity)
    cutoff = int(capacity * small_share)
    groups = _split_into_equal_groups(
        {
            length: n
            for length, n in histogram.items()
            if cutoff < length < capacity - cutoff
        },
        num_groups,
    )
    if groups:
        sizes = np.array([group[0][0] for group in groups])
        demands = np.array([sum(count for _, count in group) for group in groups])
        for configuration, num_bins in zip(
            *optimise_configurations(sizes, demands, capacity), strict=True
        ):
            used_groups = np.flatnonzero(configuration)
            count = min(
                int(num_bins + 0.5),
                int((demands[used_groups] // configuration[used_groups]).min()),
            )
            demands -= count * configuration
            plan.substitute(
                [groups[i] for i in np.repeat(used_groups, configuration[used_groups])],
                count,
            )
    for length in sorted(histogram, reverse=True):
        plan.best_fit(length)
    return plan.placements


def _split_into_equal_groups(
    histogram: Mapping[int, int], num_groups: int
) -> list[deque[tuple[int, int]]]:
    """Split the histogram into equal-count groups of (length, count) pairs, in descending order of length."""
    group_size = -(-sum(histogram.values()) // num_groups)
    groups, free_slots = [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                groups.append(deque())
                free_slots = group_size
            assigned = min(count, free_slots)
            groups[-1].append((length, assigned))
            count = count - assigned
            free_slots = free_slots - assigned
    return groups


class _PackingPlan:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._placed: Counter[int] = Counter()
        self._sequences = 0
        self._by_room: list[_Run] = []

    def substitute(self, slots: list[deque[tuple[int, int]]], count: int) -> None:
        """Open ``count`` sequences and fill each slot with a piece from its group, using the unrounded length."""
        runs = [self._open(count)]
        for group in slots:
            filled_runs = []
            for pending_run in runs:
                while pending_run.count:
                    length, available = group.popleft()
                    run, pending_run = pending_run.split(
                        min(available, pending_run.count)
                    )
                    filled_runs.append(self._put(run, length, 1))
                    if available > run.count:
                        group.appendleft((length, available - run.count))
            runs = filled_runs
        self._shelve(*runs)

    def best_fit(self, length: int) -> None:
        """Place each remaining piece of ``length`` in the fullest sequence it fits, opening a new one if needed."""
        while remaining := self._histogram[length] - self._placed[length]:
            best_index = bisect.bisect_left(self._by_room, (length,))
            if best_index < len(self._by_room):
                pending_run = self._by_room.pop(best_index)
            else:
                pending_run = self._open(
                    max(1, remaining // (self._capacity // length))
                )
            per_sequence = min(pending_run.room // length, remaining)
            run, pending_run = pending_run.split(
                min(pending_run.count, remaining // per_sequence)
            )
            self._shelve(self._put(run, length, per_sequence), pending_run)

    def _open(self, count: int) -> _Run:
        self._sequences += count
        return _Run(self._capacity, self._sequences - count, count)

    def _put(self, run: _Run, length: int, per_sequence: int) -> _Run:
        num_pieces = run.count * per_sequence
        offset = self._capacity - run.room
        self.placements.append(
            Placement(
                length,
                self._placed[length],
                num_pieces,
                per_sequence,
                run.first,
                offset,
            )
        )
        self._placed[length] += num_pieces
        return run._replace(room=run.room - per_sequence * length)

    def _shelve(self, *runs: _Run) -> None:
        for run in runs:
            if run.room and run.count:
                bisect.insort(self._by_room, run)
