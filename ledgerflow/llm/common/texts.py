"""Text and word tokenization helpers for Spark columns and for arrays within a task.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage
return. Null text is treated as empty.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    split,
)

from ledgerflow.llm.common.arrays import (
    binary_array,
    get_binary_buffers,
    iter_batch_slices,
)

CHUNK_BYTES = 4 << 20


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def split_words(text: Column) -> Column:
    # In Java regexes, \s matches exactly the six word delimiters.
    return array_remove(split(text, r"\s"), "")


def select_text_bytes(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` as UTF-8 bytes, so that no other column can interfere."""
    return docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )


def select_valid_text_bytes(docs: DataFrame) -> DataFrame:
    """Like :func:`select_text_bytes`, but replace invalid UTF-8 sequences with U+FFFD."""
    return select_text_bytes(
        docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    )


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """Return the row count and the total text size in bytes."""
    n_rows, total_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    return n_rows, total_bytes or 0


@dataclass(frozen=True)
class TextChunk:
    """Complete texts in a contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    ids: pa.Array
    data: np.ndarray
    offsets: np.ndarray

    def strings(self) -> list[str]:
        return binary_array(self.data, self.offsets).cast(pa.large_string()).to_pylist()

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word starts and ends in ``data``, and each text's offset into those arrays."""
        in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[TextChunk]:
    """Split :func:`select_text_bytes` batches into chunks of up to ``limit`` bytes, or one longer text."""
    for batch in batches:
        data, offsets = get_binary_buffers(batch["text"])
        for row_slice in iter_batch_slices(np.diff(offsets), limit):
            bounds = offsets[row_slice.start : row_slice.stop + 1]
            yield TextChunk(
                batch["doc_id"][row_slice],
                data[bounds[0] : bounds[-1]],
                bounds - bounds[0],
            )


def map_chunks(
    texts: DataFrame,
    func: Callable[[TextChunk], Iterable[pa.RecordBatch]],
    schema: str,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to the output of :func:`select_text_bytes`, one chunk at a time."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, limit):
            yield from func(chunk)
        # Smaller chunks free too little memory to justify the cost of reallocating it from the OS.
        if limit >= CHUNK_BYTES:
            _release_memory()

    return texts.mapInArrow(process_partition, schema)


def _release_memory() -> None:
    """Release freed memory to the OS. Idle Python workers would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
