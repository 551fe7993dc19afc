"""Super-k-mers: runs of consecutive windows that share a minimiser.

A window is ``k`` consecutive tokens of a document, and its minimiser is the ``m``-gram in it with
the smallest hash. Identical windows have the same minimiser at the same offset, so grouping by
minimiser co-locates them. Adjacent windows usually share a minimiser, and are stored as a single
string that contains each token once (Deorowicz et al., 2015).

An oversized group is split in two by minimiser offset. The windows in each half share a token range
longer than the minimiser, their *seed*, which becomes the new grouping key. After a few splits the
seed is the whole window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from ledgerflow.llm.common.arrays import (
    CACHE_ITEMS,
    StringSpans,
    mark_run_starts,
    factorize_spans,
    gather_spans,
    hash_ngrams,
    group_minimum,
    mix64,
    lengths_to_offsets,
    find_runs,
    reduce_sliding_windows,
    hash_spans,
)
from ledgerflow.llm.common.texts import TextChunk

SPACE_BYTE = 0x20


@dataclass(frozen=True)
class Windowing:
    """Window length (``size``) and ``minimiser`` length in tokens, which are words or bytes."""

    size: int
    minimiser: int
    of_words: bool

    def __post_init__(self) -> None:
        if not 0 < self.minimiser <= self.size <= CACHE_ITEMS:
            raise ValueError(f"need 0 < minimiser <= window <= {CACHE_ITEMS}")

    @property
    def offsets(self) -> int:
        """Number of possible minimiser offsets within a window."""
        return self.size - self.minimiser + 1

    @property
    def last_level(self) -> int:
        """Maximum split level, at which every row holds a single window."""
        return (self.offsets - 1).bit_length()

    @property
    def mean_windows(self) -> float:
        return (self.offsets + 1) / 2

    @property
    def mean_tokens(self) -> float:
        return self.mean_windows + self.size - 1


@dataclass(frozen=True)
class Tokens:
    """A contiguous buffer of tokens: single bytes, or words each terminated by one space."""

    data: np.ndarray
    bounds: np.ndarray | None

    @staticmethod
    def read(data: np.ndarray, windowing: Windowing) -> Tokens:
        if not windowing.of_words:
            return Tokens(data, None)
        return Tokens(
            data, np.concatenate([[0], np.flatnonzero(data == SPACE_BYTE) + 1])
        )

    @staticmethod
    def of_texts(chunk: TextChunk, windowing: Windowing) -> tuple[Tokens, np.ndarray]:
        """Return the tokens of all texts and the token offset of each text."""
        if not windowing.of_words:
            return Tokens(chunk.data, None), chunk.offsets
        starts, ends, offsets = chunk.words()
        bounds = lengths_to_offsets(ends - starts + 1)
        data = gather_spans(
            np.append(chunk.data, np.uint8(SPACE_BYTE)), starts, ends - starts + 1
        )
        data[bounds[1:] - 1] = SPACE_BYTE
        return Tokens(data, bounds), offsets

    def values(self) -> np.ndarray:
        """Return one integer per token: the byte value or the word hash."""
        if self.bounds is None:
            return self.data
        return hash_spans(self.data, self.bounds[:-1], self.bounds[1:])

    def byte_position(self, token_indices: np.ndarray) -> np.ndarray:
        return token_indices if self.bounds is None else self.bounds[token_indices]


@dataclass(frozen=True)
class Spans:
    """Token ranges ``[start, end)`` within documents."""

    doc_id: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def merged(self) -> Spans:
        """Merge overlapping and adjacent spans, sorted by document and start."""
        order = np.lexsort((self.start, self.doc_id))
        doc_id = self.doc_id[order]
        start = self.start[order]
        end = self.end[order]
        # Shift each document past all earlier ones so a single running maximum works for them all.
        shift = np.cumsum(mark_run_starts(doc_id)) * (end.max(initial=0) + 1)
        max_end = np.maximum.accumulate(end + shift)
        first, lengths = find_runs(start + shift > np.concatenate([[-1], max_end])[:-1])
        return Spans(
            doc_id[first], start[first], (max_end - shift)[first + lengths - 1]
        )

    def columns(self) -> list[np.ndarray]:
        return [self.doc_id, self.start, self.end]


@dataclass(frozen=True)
class SuperKmers:
    """A columnar table of super-k-mers whose text is stored in ``tokens``."""

    windowing: Windowing
    tokens: Tokens
    # Index of the first token in ``tokens``.
    at: np.ndarray
    doc_id: np.ndarray
    # Offset of the first token from the start of its document.
    start: np.ndarray
    windows: np.ndarray
    # Offset of the minimiser in the first window.
    anchor: np.ndarray
    # Number of times the row's group has been split.
    level: np.ndarray
    # Number of occurrences of its text that the row represents.
    copies: np.ndarray

    @staticmethod
    def of_texts(chunk: TextChunk, windowing: Windowing) -> SuperKmers:
        """Build super-k-mers that cover every window of every text exactly once."""
        tokens, offsets = Tokens.of_texts(chunk, windowing)
        anchors, is_run_start = _minimisers(tokens.values(), windowing)
        window_ends = np.maximum(offsets[1:] - windowing.size + 1, offsets[:-1])
        for bounds in (offsets, window_ends):
            is_run_start[bounds[bounds < len(is_run_start)]] = True
        starts, windows = find_runs(is_run_start)
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts < window_ends[text_idx]
        starts = starts[in_bounds]
        windows = windows[in_bounds]
        text_idx = text_idx[in_bounds]
        doc_id = chunk.ids.to_numpy()[text_idx]
        anchor = anchors[starts].astype(np.int64)
        columns = [
            doc_id,
            starts - offsets[text_idx],
            windows,
            anchor,
            np.zeros_like(starts),
            np.ones_like(starts),
        ]
        return SuperKmers(windowing, tokens, starts, *columns)

    @staticmethod
    def restore(
        windowing: Windowing, columns: Sequence, text: np.ndarray
    ) -> SuperKmers:
        """Rebuild a table from its :meth:`columns` and its concatenated :meth:`strings`."""
        table = SuperKmers(
            windowing, Tokens.read(text, windowing), columns[0], *columns
        )
        return replace(table, at=lengths_to_offsets(table.lengths)[:-1])

    def __len__(self) -> int:
        return len(self.at)

    def __getitem__(self, rows: np.ndarray | slice) -> SuperKmers:
        columns = (column[rows] for column in self.columns())
        return SuperKmers(self.windowing, self.tokens, self.at[rows], *columns)

    @property
    def lengths(self) -> np.ndarray:
        return self.windows + self.windowing.size - 1

    def columns(self) -> list[np.ndarray]:
        return [
            self.doc_id,
            self.start,
            self.windows,
            self.anchor,
            self.level,
            self.copies,
        ]

    def strings(self) -> StringSpans:
        position = self.tokens.byte_position
        return StringSpans(
            self.tokens.data, position(self.at), position(self.at + self.lengths)
        )

    def keys(self) -> np.ndarray:
        """Return the hash of each row's seed. Rows containing identical windows get the same key."""
        range_idx = self._part()
        minimiser_start = self.at + self.anchor
        seed_start = minimiser_start - self._lowest_offset(range_idx, self.level)
        seed_end = (
            minimiser_start
            - (self._lowest_offset(range_idx + 1, self.level) - 1)
            + self.windowing.size
        )
        position = self.tokens.byte_position
        seed_hashes = hash_spans(
            self.tokens.data, position(seed_start), position(seed_end)
        )
        return mix64(seed_hashes + ((1 << self.level) + range_idx).view(np.uint64))

    def divisible(self) -> np.ndarray:
        return self.level < self.windowing.last_level

    def halved(self, mask: np.ndarray) -> SuperKmers:
        """Move the rows in ``mask`` to the next level, splitting those that span both halves."""
        midpoint = self._lowest_offset(2 * self._part() + 1, self.level + 1)
        head_windows = np.where(
            mask, np.clip(self.anchor - midpoint + 1, 0, self.windows), self.windows
        )
        windows = np.stack([head_windows, self.windows - head_windows], axis=1).ravel()
        nonempty_idx = np.flatnonzero(windows)
        source_idx = nonempty_idx >> 1
        rows = self[source_idx]
        shift = head_windows[source_idx] * (nonempty_idx & 1)
        return replace(
            rows,
            at=rows.at + shift,
            start=rows.start + shift,
            windows=windows[nonempty_idx],
            anchor=rows.anchor - shift,
            level=rows.level + mask[source_idx],
        )

    def without_copies(self) -> tuple[SuperKmers, np.ndarray, Spans]:
        """Drop rows whose entire text also occurs in a document with a smaller id.

        Returns the retained rows, a factorized code for each one's text, and the spans of the
        duplicates. The first retained row of each text carries the total ``copies`` for that text.
        """
        codes = factorize_spans(*self.strings())
        keep_mask = self.doc_id == group_minimum(codes, self.doc_id)[codes]
        retained = self[keep_mask]
        duplicates = self[~keep_mask]
        copies = np.zeros(len(retained), np.int64)
        copies[group_minimum(codes[keep_mask], np.arange(len(retained)))] = np.bincount(
            codes, self.copies
        )
        duplicate_spans = Spans(
            duplicates.doc_id, duplicates.start, duplicates.start + duplicates.lengths
        )
        return replace(retained, copies=copies), codes[keep_mask], duplicate_spans

    def later_windows(self, first_doc_id: np.ndarray) -> Spans:
        """Return the spans of windows that also occur in an earlier document.

        ``first_doc_id`` holds the smallest id of a document containing each window, flattened in
        row order.
        """
        offsets = lengths_to_offsets(self.windows)
        is_duplicate = first_doc_id < np.repeat(self.doc_id, self.windows)
        is_run_start = mark_run_starts(is_duplicate)
        is_run_start[offsets[:-1]] = True
        run_starts, counts = find_runs(is_run_start)
        run_starts, counts = (
            run_starts[is_duplicate[run_starts]],
            counts[is_duplicate[run_starts]],
        )
        row_idx = np.searchsorted(offsets, run_starts, "right") - 1
        start = self.start[row_idx] + run_starts - offsets[row_idx]
        return Spans(
            self.doc_id[row_idx], start, start + counts + self.windowing.size - 1
        )

    def _part(self) -> np.ndarray:
        """Return which of the ``2 ** level`` offset ranges contains each row's minimiser."""
        return (self.anchor << self.level) // self.windowing.offsets

    def _lowest_offset(self, range_idx: np.ndarray, level: np.ndarray) -> np.ndarray:
        return -(-range_idx * self.windowing.offsets >> level)


def _minimisers(
    values: np.ndarray, windowing: Windowing
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimiser offset and a mask of windows where the minimiser changes."""
    anchors = np.empty(max(0, len(values) - windowing.size + 1), np.int32)
    position_mask = np.uint64(2 * CACHE_ITEMS - 1)
    positions = np.arange(2 * CACHE_ITEMS, dtype=np.uint64)
    for start in range(0, len(anchors), CACHE_ITEMS):
        batch = values[start : start + CACHE_ITEMS + windowing.size - 1]
        hashes = _minimiser_hashes(batch, windowing.minimiser)
        # Pack the position into the low bits so the minimum also gives the argmin (leftmost on ties).
        packed = hashes & ~position_mask | positions[: len(hashes)]
        minima = reduce_sliding_windows(packed, windowing.offsets, np.minimum)
        anchors[start : start + CACHE_ITEMS] = (minima & position_mask) - positions[
            : len(minima)
        ]
    is_run_start = np.ones(len(anchors), bool)
    is_run_start[1:] = anchors[1:] + 1 != anchors[:-1]
    return anchors, is_run_start


def _minimiser_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each ``width``-gram, giving lower hashes to those whose smallest bigram is centred.

    These open syncmers (Edgar, 2021) are well spaced, which yields fewer, longer super-k-mers.
    """
    bigram_width = min(2, width)
    hashes = hash_ngrams(values, width)
    bigram_hashes = hash_ngrams(values, bigram_width).astype(np.uint16)
    minima = reduce_sliding_windows(bigram_hashes, width - bigram_width + 1, np.minimum)
    off_centre = bigram_hashes[(width - bigram_width) // 2 :][: len(hashes)] != minima
    return hashes >> 1 | off_centre.astype(np.uint64) << 63
