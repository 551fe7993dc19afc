"""Longest common subsequence (LCS) of two lists of lines in linear memory (Hirschberg, 1975)."""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence

import numpy as np


def find_lcs_indices(
    lines: Sequence[Hashable], other_lines: Sequence[Hashable]
) -> list[int]:
    """Return the indices in ``lines`` of a longest common subsequence with ``other_lines``."""
    line_ids = {
        line: line_id for line_id, line in enumerate(set(lines) & set(other_lines))
    }
    shared_indices = [index for index, line in enumerate(lines) if line in line_ids]
    left = [line_ids[lines[index]] for index in shared_indices]
    right = [line_ids[line] for line in other_lines if line in line_ids]
    return [shared_indices[match] for match in _align(left, right, 0)]


def _align(left: list[int], right: list[int], offset: int) -> Iterator[int]:
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    yield from range(offset, offset + prefix_len)
    offset += prefix_len
    left = left[prefix_len : len(left) - suffix_len]
    right = right[prefix_len : len(right) - suffix_len]
    if len(left) == 1 and left[0] in right:
        yield offset
    elif len(left) > 1 and right:
        mid = len(left) // 2
        forward_lengths = _compute_lcs_lengths(left[:mid], right)
        backward_lengths = _compute_lcs_lengths(left[mid:][::-1], right[::-1])
        split = int(np.argmax(forward_lengths + backward_lengths[::-1]))
        yield from _align(left[:mid], right[:split], offset)
        yield from _align(left[mid:], right[split:], offset + mid)
    yield from range(offset + len(left), offset + len(left) + suffix_len)


def _common_prefix_length(left: list[int], right: list[int]) -> int:
    mismatches = (
        index
        for index, (left_id, right_id) in enumerate(zip(left, right))
        if left_id != right_id
    )
    return next(mismatches, min(len(left), len(right)))


def _compute_lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    right_ids = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for left_id in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right_ids == left_id))
        )
    return lengths
