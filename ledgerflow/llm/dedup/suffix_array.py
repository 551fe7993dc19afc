"""Non-recursive suffix array construction by Lyndon prefix grouping (Baier, 2016).

A suffix's Lyndon prefix extends up to the next smaller suffix. Phase one groups suffixes by Lyndon
prefix. It starts by grouping on the first byte and processes groups in descending order: the
current group's prefix is complete, and is appended to the prefix of each member's previous smaller
suffix, which moves into a new, higher group. Phase two visits the groups in ascending order and
sorts each one by the suffix that follows the prefix, whose rank is already known.

A single text cannot be vectorized with NumPy, because each group depends on the previous ones.
Instead, texts are sorted in batches, with each step processing the next group of every text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from ledgerflow.llm.common.arrays import (
    mark_run_starts,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
)


class _Step(NamedTuple):
    """The suffixes of one finalized group per text."""

    members: np.ndarray
    # The suffix array positions that the members occupy.
    slots: np.ndarray
    # Primary sort key: the group's first slot plus the number of immediate repeats of the prefix.
    tier: np.ndarray
    # The next smaller suffix after those repeats.
    follower: np.ndarray


def suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build the suffix array of each text ``data[offsets[i]:offsets[i + 1]]``.

    Each array occupies the same range in the output as its text does in ``data``. Entries are
    positions in ``data``. A suffix sorts before any longer one that starts with it.
    """
    # Prepend a sentinel to each text. It is the fallback previous smaller suffix for that text, and
    # terminates the preceding text.
    symbols = np.insert(data.astype(np.int64) + 1, offsets[:-1], 0)
    bounds = offsets + np.arange(len(offsets))
    text_indices = lengths_to_parent_indices(np.diff(bounds))

    suffixes = np.zeros(len(symbols), np.int64)
    ranks = np.zeros(len(symbols) + 1, np.int64)
    for step in reversed(_group_by_lyndon_prefix(text_indices * 257 + symbols, bounds)):
        sorted_members = step.members[
            np.argsort(step.tier * len(ranks) + ranks[step.follower])
        ]
        suffixes[step.slots] = sorted_members
        ranks[sorted_members] = step.slots
    return np.delete(suffixes - text_indices - 1, bounds[:-1])


def _group_by_lyndon_prefix(
    first_symbols: np.ndarray, bounds: np.ndarray
) -> list[_Step]:
    groups = _Groups(first_symbols)
    # Doubly linked list of unprocessed suffixes. After a group is unlinked, ``prev_suffix`` of the
    # first member in each run is the previous smaller suffix of the whole run.
    prev_suffix = np.arange(-1, len(first_symbols))
    next_suffix = np.arange(1, len(first_symbols) + 2)
    text_starts = bounds[:-1] + 1
    group_ends = bounds[1:]
    steps = []
    while (is_active := group_ends > text_starts).any():
        text_starts = text_starts[is_active]
        group_ends = group_ends[is_active]
        group_starts = groups.ending_at[group_ends]
        members = groups.members(group_starts)

        is_run_start = np.ones(len(members), bool)
        is_run_start[1:] = prev_suffix[members[1:]] != members[:-1]
        run_starts, run_lengths = find_runs(is_run_start)
        run_ends = run_starts + run_lengths - 1
        prev_smaller = prev_suffix[members[run_starts]]
        next_smaller = next_suffix[members[run_ends]]
        next_suffix[prev_smaller], prev_suffix[next_smaller] = (
            next_smaller,
            prev_smaller,
        )
        groups.move_up(prev_smaller, run_lengths)

        sizes = group_ends - group_starts
        sort_keys = (
            np.repeat(group_starts, sizes)
            + np.repeat(run_ends, run_lengths)
            - np.arange(len(members))
        )
        steps.append(
            _Step(
                members,
                concat_ranges(group_starts, sizes),
                sort_keys,
                np.repeat(next_smaller, run_lengths),
            )
        )
        group_ends = group_starts
    return steps


class _Groups:
    """An ordered partition of the suffixes. A group's id is its first slot in the suffix array.

    Each group stores its initial member list. Deletion is lazy: suffixes that have moved to another
    group are skipped when the list is read, which happens only once.
    """

    def __init__(self, keys: np.ndarray) -> None:
        num_suffixes = len(keys)
        self.of_suffix, self.size, self.list_start, self.list_size = np.zeros(
            (4, num_suffixes), np.int64
        )
        self.ending_at = np.zeros(num_suffixes + 1, np.int64)
        self.lists = np.zeros(2 * num_suffixes, np.int64)
        self.listed = 0
        order = np.argsort(keys, kind="stable")
        starts, sizes = find_runs(mark_run_starts(keys[order]))
        self._create(starts, order, starts, sizes)

    def members(self, group_ids: np.ndarray) -> np.ndarray:
        """Return the suffixes in the given groups, in text order within each group."""
        sizes = self.list_size[group_ids]
        initial_members = self.lists[concat_ranges(self.list_start[group_ids], sizes)]
        return initial_members[
            self.of_suffix[initial_members] == np.repeat(group_ids, sizes)
        ]

    def move_up(self, suffixes: np.ndarray, repeat_counts: np.ndarray) -> None:
        """Split ``suffixes`` into new groups just above their old ones, ordered by repeat count."""
        keys = self.of_suffix[suffixes] * len(self.ending_at) + repeat_counts
        order = np.argsort(keys, kind="stable")
        suffixes = suffixes[order]
        old_ids = self.of_suffix[suffixes]
        run_starts, moved_counts = find_runs(mark_run_starts(old_ids))
        old_ids = old_ids[run_starts]
        self.size[old_ids] -= moved_counts
        ends = old_ids + self.size[old_ids]
        self.ending_at[ends[ends > old_ids]] = old_ids[ends > old_ids]
        starts, sizes = find_runs(mark_run_starts(keys[order]))
        self._create(concat_ranges(ends, moved_counts)[starts], suffixes, starts, sizes)

    def _create(
        self,
        group_ids: np.ndarray,
        suffixes: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self.of_suffix[suffixes] = np.repeat(group_ids, sizes)
        self.size[group_ids] = self.list_size[group_ids] = sizes
        self.ending_at[group_ids + sizes] = group_ids
        self.list_start[group_ids] = self.listed + starts
        self.lists[self.listed : self.listed + len(suffixes)] = suffixes
        self.listed += len(suffixes)
