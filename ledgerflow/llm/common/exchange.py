"""Shuffle large numbers of small records as compressed blocks.

A corpus has about as many shingles or fragments as words, and as Spark rows they would be several
times larger than the text. Instead, each task packs all its records for a bucket into one row,
Spark shuffles those rows, and each bucket is unpacked and processed in memory. The number of
buckets grows with the input; their size does not.

With very many buckets, a task would have only one or two records for each. In that case the buckets
form a square grid and records are shuffled in two stages: first to the target grid row, then to the
target bucket within it. This limits each task's fan-out to the square root of the bucket count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from ledgerflow.llm.common.arrays import (
    StringSpans,
    mark_run_starts,
    decode_byte_planes,
    mix64,
    find_runs,
    encode_byte_planes,
)
from ledgerflow.llm.common.columns import get_shuffle_partitions
from ledgerflow.llm.common.texts import TextChunk, map_chunks
from ledgerflow.scaling.hot_keys import SAMPLE_SEED, sample_fraction
from ledgerflow.session import Setting

# Target uncompressed size of a bucket. A task needs about ten times as much memory.
BUCKET_BYTES = Setting("spark.ledgerflow.llm.bucketBytes", 24 << 20)
# Maximum number of buckets for a single-stage shuffle.
DIRECT_BUCKETS = Setting("spark.ledgerflow.llm.directBuckets", 1 << 14)
MAX_HOT_KEYS = 1 << 20
BLOCKS_SCHEMA = "bucket int, width int, numbers binary, text binary"


@dataclass(frozen=True)
class Exchange:
    """A shuffle into ``buckets`` buckets, arranged in a grid with ``row_length`` buckets per row."""

    buckets: int
    row_length: int

    @staticmethod
    def for_size(spark: SparkSession, total_bytes: float) -> Exchange:
        """Size an exchange for ``total_bytes`` uncompressed, with an equal bucket count per partition."""
        n_partitions = get_shuffle_partitions(spark)
        n_buckets = n_partitions * max(
            1, ceil(total_bytes / BUCKET_BYTES.get(spark) / n_partitions)
        )
        return Exchange(
            n_buckets, isqrt(n_buckets) if n_buckets > DIRECT_BUCKETS.get(spark) else 1
        )

    def pack(
        self,
        keys: np.ndarray,
        columns: Sequence[np.ndarray],
        strings: StringSpans | None = None,
    ) -> pa.RecordBatch:
        """Pack records of 64-bit ``columns`` and an optional string into compressed blocks.

        Each record is assigned to a bucket by its non-negative key, which should be a hash.
        """
        bucket_ids = (keys % self.buckets).astype(np.int64)
        if self.row_length == 1:
            return _pack(bucket_ids, columns, strings)
        grid_column = (
            int(mix64(np.array([columns[0].sum() + bucket_ids.sum()]))[0])
            % self.row_length
        )
        return _pack(
            bucket_ids - bucket_ids % self.row_length + grid_column,
            [*columns, bucket_ids],
            strings,
        )

    def deliver(self, blocks: DataFrame, repack: Repack | None = None) -> GroupedData:
        """Shuffle the blocks produced by :meth:`pack` and group them by target bucket.

        In a two-stage shuffle, records with strings are passed to ``repack`` between the stages, as
        columns and text. It can combine colocated records before packing them for the given exchange.
        """
        final_exchange = Exchange(self.buckets, 1)

        def repack_blocks(bucket_blocks: pa.Table) -> pa.Table:
            *columns, bucket_ids = unpack_numbers(
                bucket_blocks, bucket_blocks["width"][0].as_py()
            )
            if bucket_blocks["text"].null_count:
                return pa.table(final_exchange.pack(bucket_ids, columns))
            return pa.Table.from_batches(
                repack(columns, unpack_text(bucket_blocks), final_exchange)
            )

        if self.row_length > 1:
            blocks = group_by_bucket(blocks, "width").applyInArrow(
                repack_blocks, BLOCKS_SCHEMA
            )
        return group_by_bucket(blocks)


Repack = Callable[
    [Sequence[np.ndarray], np.ndarray, Exchange], Iterable[pa.RecordBatch]
]


def unpack_numbers(blocks: pa.Table, n_columns: int) -> np.ndarray:
    """Decode the numeric data of all blocks into an array with one row per packed column."""
    decompress = zstandard.ZstdDecompressor().decompress
    parts = [
        decode_byte_planes(decompress(packed), n_columns)
        for packed in blocks["numbers"].to_pylist()
    ]
    return np.hstack([np.zeros((n_columns, 0), np.int64), *parts])


def unpack_text(blocks: pa.Table) -> np.ndarray:
    """Return the concatenated strings of all blocks, in the same order as :func:`unpack_numbers`."""
    decompress = zstandard.ZstdDecompressor().decompress
    return np.frombuffer(
        b"".join(map(decompress, blocks["text"].to_pylist())), np.uint8
    )


def group_by_bucket(df: DataFrame, *extra_keys: str) -> GroupedData:
    """Group by ``bucket``, assigning buckets to partitions round-robin for less skew than hashing."""
    n_partitions = get_shuffle_partitions(df.sparkSession)
    return df.repartitionById(n_partitions, "bucket").groupBy("bucket", *extra_keys)


def estimate_hot_keys(
    texts: DataFrame,
    extract_keys: Callable[[TextChunk], Iterator[np.ndarray]],
    min_count: int,
) -> Broadcast:
    """Broadcast the sorted 64-bit keys that occur about ``min_count`` times or more in ``texts``.

    Counts are estimated from a sample, and only the ``MAX_HOT_KEYS`` most frequent keys are kept,
    which caps the broadcast at 8 MB. The list determines how records are distributed across buckets
    and has no effect on results.
    """

    def count_keys(chunk: TextChunk) -> Iterator[pa.RecordBatch]:
        for keys in extract_keys(chunk):
            unique_keys, counts = np.unique(keys.view(np.int64), return_counts=True)
            yield pa.record_batch({"key": unique_keys, "count": counts})

    fraction = sample_fraction(min_count)
    hot_key_counts = (
        map_chunks(
            texts.sample(fraction, SAMPLE_SEED), count_keys, "key long, count long"
        )
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= min_count * fraction)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = hot_key_counts.toArrow()["key"].to_numpy().view(np.uint64)
    return texts.sparkSession.sparkContext.broadcast(np.sort(hot_keys))


def _pack(
    bucket_ids: np.ndarray, columns: Sequence[np.ndarray], strings: StringSpans | None
) -> pa.RecordBatch:
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    starts, lengths = find_runs(mark_run_starts(bucket_ids[order]))
    compress = zstandard.ZstdCompressor().compress
    packed_numbers, packed_texts = [], []
    for start, stop in zip(starts, starts + lengths):
        indices = order[start:stop]
        packed_numbers.append(
            compress(encode_byte_planes([column[indices] for column in columns]))
        )
        packed_texts.append(
            None if strings is None else compress(strings.joined(indices))
        )
    return pa.record_batch(
        {
            "bucket": pa.array(bucket_ids[order[starts]], pa.int32()),
            "width": pa.array([len(columns)] * len(starts), pa.int32()),
            "numbers": pa.array(packed_numbers, pa.binary()),
            "text": pa.array(packed_texts, pa.binary()),
        }
    )
