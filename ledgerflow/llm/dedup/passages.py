"""Find and remove word-level passages that repeat across documents.

Sliding windows are packed into super-k-mers and shuffled into buckets by minimiser. Each bucket
sorts its windows by their words, so identical windows are adjacent and can be counted. Hashes are
used only for partitioning, never to test windows for equality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerflow.llm.common.arrays import (
    binary_array,
    get_binary_buffers,
    factorize,
    group_minimum,
    concat_ranges,
    reduce_sliding_windows,
    substrings,
)
from ledgerflow.llm.dedup.superkmers import Spans, SuperKmers, Tokens, Windowing
from ledgerflow.llm.dedup.window_buckets import remove_repeated_spans, map_buckets

WINDOW_WORDS = 50
MINIMISER_WORDS = 6


def remove_repeated_passages(
    docs_df: DataFrame,
    window_size: int = WINDOW_WORDS,
    minimiser_size: int = MINIMISER_WORDS,
) -> DataFrame:
    """Remove all words in windows that also occur in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and
    the removed word ``spans``. Each word is removed with its trailing whitespace. Windows are
    matched against the original input, and repeats within a single document are ignored.

    Null text is treated as empty. Texts shorter than a window and rows with a null id are unchanged.
    Rows sharing an id are treated as duplicates of one document and have the same spans removed.
    Other columns are ignored. ``minimiser_size`` trades shuffle volume against group size and does
    not affect the result.
    """

    def find_duplicate_spans(superkmers: SuperKmers) -> Iterator[Spans]:
        counts = _count_windows(superkmers)
        yield counts.copies
        yield counts.rows.later_windows(counts.first_doc_id[counts.ranks])

    return remove_repeated_spans(
        docs_df,
        Windowing(window_size, minimiser_size, of_words=True),
        find_duplicate_spans,
    ).select(
        "doc_id",
        col("kept").cast("string").alias("text"),
        col("n_tokens").alias("n_words"),
        "n_removed",
        "spans",
    )


def find_repeated_windows(
    docs_df: DataFrame,
    min_count: int = 2,
    window_size: int = WINDOW_WORDS,
    minimiser_size: int = MINIMISER_WORDS,
) -> DataFrame:
    """Return the windows that occur at least ``min_count`` times.

    The output columns are ``words``, ``occurrences`` and ``first_doc_id``. Occurrences are counted
    both within and across documents. Rows with a null id are excluded.
    """

    def find_frequent_windows(superkmers: SuperKmers, _: Spans) -> pa.Table:
        counts = _count_windows(superkmers, min_count)
        is_frequent = counts.occurrences >= min_count
        starts = group_minimum(
            counts.ranks, concat_ranges(counts.rows.at, counts.rows.windows)
        )[is_frequent]
        bounds = superkmers.tokens.bounds
        words = substrings(
            superkmers.tokens.data, bounds[starts], bounds[starts + window_size] - 1
        )
        return pa.table(
            {
                "words": words.cast(pa.binary()),
                "occurrences": counts.occurrences[is_frequent],
                "first_doc_id": counts.first_doc_id[is_frequent],
            }
        )

    schema = "words binary, occurrences long, first_doc_id long"
    windows_df = map_buckets(
        docs_df,
        Windowing(window_size, minimiser_size, of_words=True),
        find_frequent_windows,
        schema,
    )
    return windows_df.withColumn("words", col("words").cast("string"))


@dataclass(frozen=True)
class _WindowCounts:
    rows: SuperKmers
    copies: Spans
    # Each window's index into the sorted distinct windows, flattened in row order.
    ranks: np.ndarray
    # One entry per distinct window.
    occurrences: np.ndarray
    first_doc_id: np.ndarray


def _count_windows(superkmers: SuperKmers, min_count: int = 2) -> _WindowCounts:
    """Sort and count a bucket's windows, skipping minimisers seen fewer than ``min_count`` times."""
    group_ids, _ = factorize(superkmers.keys())
    is_frequent = np.bincount(group_ids, superkmers.copies)[group_ids] >= min_count
    superkmers, string_ids, duplicate_spans = superkmers[is_frequent].without_copies()

    distinct = superkmers[group_minimum(string_ids, np.arange(len(superkmers)))]
    data, offsets = get_binary_buffers(substrings(*distinct.strings()))
    bounds = Tokens.read(data, superkmers.windowing).bounds
    word_ids, _ = factorize(binary_array(data, bounds))
    sort_keys = reduce_sliding_windows(word_ids, superkmers.windowing.size, _rank_pairs)
    word_offsets = np.searchsorted(bounds, offsets)[string_ids]
    _, ranks = np.unique(
        sort_keys[concat_ranges(word_offsets, superkmers.windows)], return_inverse=True
    )
    occurrences = np.bincount(
        ranks, np.repeat(superkmers.copies, superkmers.windows)
    ).astype(np.int64)
    min_doc_ids = group_minimum(ranks, np.repeat(superkmers.doc_id, superkmers.windows))
    return _WindowCounts(superkmers, duplicate_spans, ranks, occurrences, min_doc_ids)


def _rank_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dense-rank ``(left, right)`` rank pairs, which also orders the concatenated strings."""
    return np.unique(left << 32 | right, return_inverse=True)[1]
