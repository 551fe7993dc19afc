"""Deduplicate byte substrings across documents using suffix arrays (Lee et al., 2022).

A corpus-wide suffix array is too large for a single machine, and is unnecessary: suffixes that
share their first 50 bytes also share a minimiser and seed. Texts are therefore split into
super-k-mers and grouped by seed, and each group is concatenated to build its own suffix array, in
which identical windows are adjacent. Exact duplicate super-k-mers are resolved without suffix
sorting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from ledgerflow.llm.common.arrays import (
    get_binary_buffers,
    mark_run_starts,
    factorize,
    gather_spans,
    group_minimum,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    iter_batch_slices,
    substrings,
)
from ledgerflow.llm.dedup.suffix_array import suffix_arrays
from ledgerflow.llm.dedup.superkmers import Spans, SuperKmers, Windowing
from ledgerflow.llm.dedup.window_buckets import remove_repeated_spans

WINDOW_BYTES = 50
MINIMISER_BYTES = 12
# Split groups with more distinct strings than this, since batched sorting is fastest on short texts.
MAX_GROUP_STRINGS = 48
SORT_BATCH_SIZE = 1 << 19


def remove_repeated_bytes(
    docs: DataFrame, window: int = WINDOW_BYTES, minimiser: int = MINIMISER_BYTES
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs under a smaller ``doc_id``.

    Returns one row per input row, with ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed
    ``spans`` and the remaining bytes in ``kept``. A span boundary can split a multi-byte character,
    so ``text`` is ``kept`` decoded with U+FFFD replacing invalid sequences. Substrings are matched
    against the original input and never cross document boundaries. Repeats within a single document
    do not count as duplicates.

    Null text is treated as empty. Texts shorter than a window and rows with a null ID are left
    unchanged. Rows sharing an ID are treated as copies of one document and have the same spans
    removed. Other columns are ignored. ``minimiser`` trades shuffle volume against group size and
    does not affect the result.
    """
    return remove_repeated_spans(
        docs, Windowing(window, minimiser, of_words=False), _find_repeated_spans
    ).select(
        "doc_id",
        make_valid_utf8(col("kept").cast("string")).alias("text"),
        col("n_tokens").alias("n_bytes"),
        "n_removed",
        "spans",
        "kept",
    )


def _find_repeated_spans(rows: SuperKmers) -> Iterator[Spans]:
    # Split once up front: unrelated texts often share a short minimiser, but rarely the next longer seed.
    rows = rows.halved((rows.level == 0) & rows.divisible())
    while len(rows):
        group_ids, _ = factorize(rows.keys())
        has_multiple_docs = (
            np.bincount(
                group_ids,
                rows.doc_id > group_minimum(group_ids, rows.doc_id)[group_ids],
            )
            > 0
        )
        rows, string_ids, duplicate_spans = rows[
            has_multiple_docs[group_ids]
        ].without_copies()
        yield duplicate_spans

        distinct_rows = rows[group_minimum(string_ids, np.arange(len(rows)))]
        group_ids, _ = factorize(distinct_rows.keys())
        group_sizes = np.bincount(group_ids)[group_ids]
        needs_split = (group_sizes > MAX_GROUP_STRINGS) & distinct_rows.divisible()
        is_ready = (group_sizes > 1) & ~needs_split

        sorted_indices = np.flatnonzero(is_ready)[
            np.argsort(group_ids[is_ready], kind="stable")
        ]
        min_doc_ids = _min_doc_id_per_window(
            distinct_rows[sorted_indices], group_ids[sorted_indices]
        )
        window_offsets = np.zeros(len(distinct_rows), np.int64)
        window_offsets[sorted_indices] = lengths_to_offsets(
            distinct_rows.windows[sorted_indices]
        )[:-1]
        ready_rows = rows[is_ready[string_ids]]
        ready_min_ids = gather_spans(
            min_doc_ids,
            window_offsets[string_ids[is_ready[string_ids]]],
            ready_rows.windows,
        )
        yield ready_rows.later_windows(ready_min_ids)

        rows = rows[needs_split[string_ids]]
        rows = rows.halved(rows.divisible())


def _min_doc_id_per_window(rows: SuperKmers, group_ids: np.ndarray) -> np.ndarray:
    """Return the smallest ``doc_id`` containing each window's bytes, ordered by row and position."""
    group_offsets = np.append(np.flatnonzero(mark_run_starts(group_ids)), len(rows))
    batch_results = [np.zeros(0, np.int64)]
    for batch_slice in iter_batch_slices(
        np.diff(lengths_to_offsets(rows.lengths)[group_offsets]), SORT_BATCH_SIZE
    ):
        bounds = group_offsets[batch_slice.start : batch_slice.stop + 1]
        batch = rows[bounds[0] : bounds[-1]]
        data, offsets = get_binary_buffers(substrings(*batch.strings()))
        suffixes = suffix_arrays(data, offsets[bounds - bounds[0]])

        offset_to_window = np.full(len(data), -1)
        offset_to_window[concat_ranges(offsets[:-1], batch.windows)] = np.arange(
            batch.windows.sum()
        )
        suffixes = suffixes[offset_to_window[suffixes] >= 0]
        prefixes = sliding_window_view(data, rows.windowing.size)[suffixes]
        run_starts, run_lengths = find_runs(
            np.append(True, (prefixes[1:] != prefixes[:-1]).any(axis=1))
        )
        window_indices = offset_to_window[suffixes]
        doc_ids = np.repeat(batch.doc_id, batch.windows)
        doc_ids[window_indices] = np.repeat(
            np.minimum.reduceat(doc_ids[window_indices], run_starts), run_lengths
        )
        batch_results.append(doc_ids)
    return np.concatenate(batch_results)
