"""Vectorized NumPy helpers for batches of variable-length items."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Process this many elements at a time, so that temporary arrays stay in the CPU cache.
CACHE_ITEMS = 1 << 16

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each item's start offset in the flattened array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent item's index for each element of the flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first row is always marked."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return (
        starts,
        np.concatenate([starts[1:], [len(is_run_start)]])[: len(starts)] - starts,
    )


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values in order of first appearance, returning codes and distinct values."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def group_minimum(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value of each group, given zero-based group ids."""
    minimums = np.full(group_ids.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minimums, group_ids, values)
    return minimums


def find_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the ascending ``sorted_array``, or -1 if it is missing."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)


def reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. The last two halves may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_ngrams(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` values."""

    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left ^ (left >> 29)) * GOLDEN_RATIO_64 + right

    hashes = np.empty(max(0, len(values) - width + 1), np.uint64)
    for start in range(0, len(hashes), CACHE_ITEMS):
        batch = values[start : start + CACHE_ITEMS + width - 1].astype(np.uint64)
        hashes[start : start + CACHE_ITEMS] = mix64(
            reduce_sliding_windows(batch, width, combine)
        )
    return hashes


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    block_counts = np.maximum((lengths + 7) >> 3, 1)
    hashes = np.empty(len(starts), np.uint64)
    for batch in iter_batch_slices(block_counts, CACHE_ITEMS):
        n_blocks = block_counts[batch]
        offsets = lengths_to_offsets(n_blocks)
        block_indices = concat_ranges(0, n_blocks)
        blocks = uint64_view[np.repeat(starts[batch], n_blocks) + 8 * block_indices]
        blocks[offsets[1:] - 1] &= _LOW_BYTE_MASKS[lengths[batch] - 8 * (n_blocks - 1)]
        sums = np.add.reduceat(
            mix64(blocks + block_indices.view(np.uint64) * GOLDEN_RATIO_64),
            offsets[:-1],
        )
        hashes[batch] = mix64(sums + lengths[batch].view(np.uint64))
    return hashes


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from a data buffer and its offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def get_binary_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of an array of non-null strings."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def gather_spans(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Concatenate the given spans of ``values``. Spans may overlap."""
    parts = [
        values[concat_ranges(starts[batch], lengths[batch])]
        for batch in iter_batch_slices(lengths, CACHE_ITEMS)
    ]
    return np.concatenate([values[:0], *parts])


class StringSpans(NamedTuple):
    """Possibly overlapping spans of a shared buffer."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def joined(self, indices: np.ndarray) -> np.ndarray:
        return gather_spans(
            self.data, self.starts[indices], self.ends[indices] - self.starts[indices]
        )


def substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.LargeBinaryArray:
    return binary_array(
        gather_spans(data, starts, ends - starts), lengths_to_offsets(ends - starts)
    )


def factorize_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Give byte-identical spans the same zero-based code. Only spans that share a hash are copied."""
    codes, _ = factorize(hash_spans(data, starts, ends))
    candidates = np.flatnonzero(np.bincount(codes)[codes] > 1)
    codes[candidates] = (
        len(codes)
        + factorize(substrings(data, starts[candidates], ends[candidates]))[0]
    )
    return (np.cumsum(np.bincount(codes) > 0) - 1)[codes]


def encode_byte_planes(rows: Sequence[np.ndarray]) -> bytes:
    """Encode rows of 64-bit integers as byte planes for better compression.

    The first row is delta-encoded, which suits ids. Bytes of equal significance are stored
    together, so the many zero bytes compress to almost nothing.
    """
    values = np.stack(rows, dtype=np.int64, casting="unsafe")
    values[0, 1:] = np.diff(values[0])
    return (
        values.view(np.uint8).reshape(len(values), -1, 8).transpose(0, 2, 1).tobytes()
    )


def decode_byte_planes(planes: bytes, n_rows: int) -> np.ndarray:
    value_bytes = (
        np.frombuffer(planes, np.uint8).reshape(n_rows, 8, -1).transpose(0, 2, 1)
    )
    values = value_bytes.copy().view(np.int64)[:, :, 0]
    np.cumsum(values[0], out=values[0])
    return values
