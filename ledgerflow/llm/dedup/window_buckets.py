"""Spark stages of passage deduplication: co-locate identical windows, then remove duplicates.

Every super-k-mer is shuffled once, to the bucket of its minimiser. Two measures prevent bucket skew
when a passage occurs in a large share of the documents. Identical super-k-mers are deduplicated
map-side, and minimisers that are hot keys are replaced by longer seeds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, collect_list, shiftleft, zip_with

from ledgerflow.llm.common.arrays import (
    binary_array,
    find_sorted,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    iter_batch_slices,
)
from ledgerflow.llm.common.columns import array_sum
from ledgerflow.llm.common.exchange import (
    BLOCKS_SCHEMA,
    BUCKET_BYTES,
    Exchange,
    estimate_hot_keys,
    unpack_numbers,
    unpack_text,
)
from ledgerflow.llm.common.texts import (
    CHUNK_BYTES,
    TextChunk,
    corpus_size,
    select_text_bytes,
    map_chunks,
)
from ledgerflow.llm.dedup.superkmers import Spans, SuperKmers, Windowing

SPANS_SCHEMA = "doc_id long, start long, end long"
DEDUPED_TEXTS_SCHEMA = (
    "doc_id long, n_tokens long, starts array<long>, ends array<long>, kept binary"
)
# Approximate length of a word including its trailing space. Only used to size buckets.
WORD_BYTES = 6
# A group below this share of a full bucket is not worth splitting, however small the buckets are.
MIN_HOT_KEY_SHARE = 1 / 16


def map_buckets(
    docs: DataFrame,
    windowing: Windowing,
    func: Callable[[SuperKmers, Spans], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each bucket's super-k-mers and the duplicate spans found map-side."""
    spark = docs.sparkSession
    texts = select_text_bytes(docs).filter(col("doc_id").isNotNull())
    total_bytes = corpus_size(texts)[1] * windowing.mean_tokens / windowing.mean_windows
    exchange = Exchange.for_size(spark, total_bytes)
    bucket_bytes = BUCKET_BYTES.get(spark)
    hot_key_bytes = max(
        total_bytes / exchange.buckets / 2, bucket_bytes * MIN_HOT_KEY_SHARE
    )
    row_bytes = windowing.mean_tokens * (WORD_BYTES if windowing.of_words else 1)

    def iter_keys_by_level(chunk: TextChunk) -> Iterator[np.ndarray]:
        superkmers = SuperKmers.of_texts(chunk, windowing)
        for start in range(0, len(superkmers), 4096):
            rows = superkmers[start : start + 4096]
            for _ in range(windowing.last_level):
                yield rows.keys()
                rows = rows.halved(rows.divisible())

    hot_keys = estimate_hot_keys(
        texts, iter_keys_by_level, ceil(hot_key_bytes / row_bytes)
    )

    def partition_chunk(chunk: TextChunk) -> Iterator[pa.RecordBatch]:
        return partition_rows(SuperKmers.of_texts(chunk, windowing), exchange)

    def repartition_rows(
        columns: Sequence, text: np.ndarray, stage: Exchange
    ) -> Iterator[pa.RecordBatch]:
        return partition_rows(SuperKmers.restore(windowing, columns, text), stage)

    def partition_rows(rows: SuperKmers, stage: Exchange) -> Iterator[pa.RecordBatch]:
        while len(rows):
            rows, _, duplicate_spans = rows.without_copies()
            keys = rows.keys()
            duplicate_spans = duplicate_spans.merged()
            # Known duplicate spans are only passed through, so they can go to any bucket.
            passthrough_keys = np.full(
                len(duplicate_spans.doc_id), mix64(rows.doc_id[:1])
            )
            yield stage.pack(passthrough_keys, duplicate_spans.columns())

            needs_split = (find_sorted(hot_keys.value, keys) >= 0) & rows.divisible()
            ready_rows = rows[~needs_split]
            rows = rows[needs_split].halved(needs_split[needs_split])
            yield stage.pack(
                keys[~needs_split], ready_rows.columns(), ready_rows.strings()
            )

    def process_bucket(blocks: pa.Table) -> pa.Table:
        kmer_blocks = blocks.filter(blocks["text"].is_valid())
        span_blocks = blocks.filter(blocks["text"].is_null())
        rows = SuperKmers.restore(
            windowing, unpack_numbers(kmer_blocks, 6), unpack_text(kmer_blocks)
        )
        return func(rows, Spans(*unpack_numbers(span_blocks, 3)))

    blocks = map_chunks(texts, partition_chunk, BLOCKS_SCHEMA, limit=bucket_bytes // 3)
    return exchange.deliver(blocks, repartition_rows).applyInArrow(
        process_bucket, schema
    )


def remove_repeated_spans(
    docs: DataFrame,
    windowing: Windowing,
    find_spans: Callable[[SuperKmers], Iterable[Spans]],
) -> DataFrame:
    """Remove from each text the spans that ``find_spans`` finds in the buckets.

    Returns one row per input row: ``doc_id``, ``n_tokens``, the merged ``spans`` that were removed,
    their total length ``n_removed``, and the remaining bytes in ``kept``.
    """

    def collect_bucket_spans(rows: SuperKmers, duplicate_spans: Spans) -> pa.Table:
        new_spans = [spans.merged().columns() for spans in find_spans(rows)]
        return pa.table(
            list(np.hstack([duplicate_spans.columns(), *new_spans])),
            ["doc_id", "start", "end"],
        )

    # A document has fewer spans than tokens, so each collected list is bounded by document length.
    spans = (
        map_buckets(docs, windowing, collect_bucket_spans, SPANS_SCHEMA)
        .groupBy("doc_id")
        .agg(collect_list(shiftleft("start", 32) + col("end")).alias("spans"))
    )
    texts = map_chunks(
        select_text_bytes(docs), _compress, "doc_id long, size long, text binary"
    )

    def remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["size"].to_numpy(), CHUNK_BYTES):
                yield _remove_spans_from_batch(batch[batch_slice], windowing)

    span_lengths = zip_with("starts", "ends", lambda start, end: end - start)
    return (
        texts.join(spans, "doc_id", "left")
        .mapInArrow(remove_spans, DEDUPED_TEXTS_SCHEMA)
        .select(
            "doc_id",
            "n_tokens",
            arrays_zip(col("starts").alias("start"), col("ends").alias("end")).alias(
                "spans"
            ),
            array_sum(span_lengths).alias("n_removed"),
            "kept",
        )
    )


def _compress(chunk: TextChunk) -> Iterator[pa.RecordBatch]:
    """Compress texts before the span join, which saves far more than shuffle compression alone."""
    compress = zstandard.ZstdCompressor(level=1).compress
    texts = [
        compress(text) for text in binary_array(chunk.data, chunk.offsets).to_pylist()
    ]
    yield pa.record_batch(
        {"doc_id": chunk.ids, "size": np.diff(chunk.offsets), "text": texts}
    )


def _remove_spans_from_batch(
    batch: pa.RecordBatch, windowing: Windowing
) -> pa.RecordBatch:
    data = unpack_text(batch)
    chunk = TextChunk(
        batch["doc_id"], data, lengths_to_offsets(batch["size"].to_numpy())
    )
    packed = batch["spans"].flatten().to_numpy()
    counts = batch["spans"].value_lengths().fill_null(0).to_numpy()
    spans = Spans(lengths_to_parent_indices(counts), packed >> 32, packed & 0xFFFFFFFF)
    row_idx, start, end = spans.merged().columns()

    if windowing.of_words:
        word_starts, _, token_offsets = chunk.words()
        bounds = np.append(word_starts, len(data))
        byte_start, byte_end = (
            bounds.take(token_offsets[row_idx] + pos, mode="clip")
            for pos in (start, end)
        )
    else:
        token_offsets = chunk.offsets
        byte_start, byte_end = (
            token_offsets[row_idx] + start,
            token_offsets[row_idx] + end,
        )
    byte_start, byte_end = (
        np.minimum(pos, chunk.offsets[row_idx + 1]) for pos in (byte_start, byte_end)
    )

    split_points = np.concatenate(
        [[0], np.stack([byte_start, byte_end], axis=1).ravel(), [len(data)]]
    )
    kept_bytes = data[
        np.repeat(np.arange(len(split_points) - 1) % 2 == 0, np.diff(split_points))
    ]
    span_offsets = np.searchsorted(row_idx, np.arange(len(batch) + 1))
    kept_offsets = (
        chunk.offsets - lengths_to_offsets(byte_end - byte_start)[span_offsets]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(token_offsets),
            "starts": pa.ListArray.from_arrays(span_offsets, start),
            "ends": pa.ListArray.from_arrays(span_offsets, end),
            "kept": binary_array(kept_bytes, kept_offsets).cast(pa.binary()),
        }
    )
