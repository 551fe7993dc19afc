"""Pack tokenized documents into as few fixed-length sequences as possible.

Pieces of equal length are interchangeable, so packing is planned on the length histogram, which has
at most ``capacity`` rows for any corpus. Each piece is then assigned a placement by its index among
the pieces of the same length. The result is equivalent to running the algorithm once globally
rather than once per partition.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    from_json,
    lit,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from ledgerflow.llm.common.arrays import (
    binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from ledgerflow.llm.common.columns import get_shuffle_partitions, unpack_row, pack_row
from ledgerflow.llm.common.texts import TextChunk, select_valid_text_bytes, map_chunks
from ledgerflow.llm.training.byte_bpe import ByteBpe
from ledgerflow.llm.training.packing_plan import Placement, plan_packing
from ledgerflow.scaling.scratch import materialize

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: Path, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    The first piece holds the remainder and all later pieces are full. ``start`` is the piece's
    token offset in the document, and ``ids`` holds little-endian uint32 values. A null or empty
    text yields only ``end_id``, and invalid UTF-8 bytes are read as U+FFFD. Duplicate rows and rows
    with null ids get their own pieces. Other columns are ignored.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(
        ByteBpe(Path(tokenizer_path).read_text("utf-8"))
    )

    def tokenize_chunk(chunk: TextChunk) -> Iterator[pa.RecordBatch]:
        ids, offsets = encoder.value.encode(chunk)
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_index = lengths_to_parent_indices(piece_counts)
        piece_index = concat_ranges(0, piece_counts)
        end = (
            doc_lengths[doc_index]
            - (piece_counts[doc_index] - 1 - piece_index) * capacity
        )
        length = np.minimum(end, capacity)
        yield pa.record_batch(
            {
                "doc_id": chunk.ids.take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": end - length,
                "length": length,
                "ids": binary_array(
                    ids.view(np.uint8), 4 * lengths_to_offsets(length)
                ).cast(pa.binary()),
            }
        )

    return map_chunks(select_valid_text_bytes(docs), tokenize_chunk, PIECES_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each :func:`tokenize_into_pieces` row a ``sequence_id`` and a contiguous ``offset``.

    Only ``doc_id``, ``piece`` and ``length`` are required. Other columns pass through, except that
    existing ``sequence_id`` and ``offset`` columns are overwritten. Pieces of equal length are
    ordered by a hash of ``doc_id`` and ``piece``, so the result does not depend on input
    partitioning or row order.
    """
    piece_hash = xxhash64("doc_id", "piece").alias("identity")
    materialized = materialize(
        pieces.select(pack_row(), "length", piece_hash), "pieces", bulky=True
    ).rows
    histogram = dict(materialized.groupBy("length").count().take(capacity + 1))
    placements = [
        placement._asdict() for placement in plan_packing(histogram, capacity)
    ]
    plan_schema = pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
    plan = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist(placements, plan_schema)
    )

    index_in_placement = col("number") - col("first_number")
    # Safe to broadcast: the plan has O(capacity * log(capacity)) rows.
    placed = (
        _number_within_length(materialized, histogram)
        .join(broadcast(plan), "length")
        .filter((index_in_placement >= 0) & (index_in_placement < col("pieces")))
    )
    return unpack_row(
        placed,
        sequence_id=col("first_sequence")
        + expr("(number - first_number) div per_sequence"),
        offset=col("offset") + index_in_placement % col("per_sequence") * col("length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def _number_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Number each length's pieces from 0, splitting frequent lengths into blocks to avoid skew."""
    rows_per_block = (
        sum(histogram.values()) // (4 * get_shuffle_partitions(pieces.sparkSession)) + 1
    )
    lengths = range(max(histogram, default=0) + 1)
    block_bits = [
        (histogram.get(length, 0) // rows_per_block).bit_length() for length in lengths
    ]
    shift = 63 - from_json(lit(json.dumps(block_bits)), "array<int>")[col("length")]
    with_block = pieces.withColumn(
        "block", call_function("shiftright", col("identity"), shift)
    )

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("block"))
    blocks = with_block.groupBy("length", "block").count()
    blocks = blocks.select(
        "length", "block", (running_count - col("count")).alias("earlier")
    )
    index_in_block = (
        row_number().over(Window.partitionBy("length", "block").orderBy("identity")) - 1
    )
    # Safe to broadcast: there are at most two blocks per length plus sixteen per partition.
    with_offsets = with_block.join(broadcast(blocks), ["length", "block"])
    return with_offsets.withColumn("number", index_in_block + col("earlier"))
