"""SentencePiece encoding, sampling and decoding of a corpus, without a shuffle.

Null texts are treated as empty, and invalid UTF-8 bytes as U+FFFD. Every input row is encoded, even
if its id is null or duplicated. Columns other than the documented ones are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from ledgerflow.llm.common.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    get_binary_buffers,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from ledgerflow.llm.common.texts import TextChunk, select_valid_text_bytes, map_chunks
from ledgerflow.llm.training.gumbel_search import sample_top_segmentations
from ledgerflow.llm.training.lattice import Lattice
from ledgerflow.llm.training.piece_vocabulary import PieceVocabulary

SAMPLES_SCHEMA_TEMPLATE = (
    "doc_id long, sample int, ids {}, log_probability double, log_inclusion double, "
    "round_trip boolean"
)
# A lattice uses about 50 times the memory of its text. At this chunk size the allocator reuses that
# memory for the next lattice instead of requesting new pages from the OS.
LATTICE_BYTES = 1 << 20


def encode_pieces(docs: DataFrame, model_path: Path) -> DataFrame:
    """Return ``doc_id`` and the ``ids`` of the model's deterministic segmentation."""
    vocabulary = _broadcast_vocabulary(docs, model_path)

    def encode(chunk: TextChunk) -> Iterator[pa.RecordBatch]:
        ids = vocabulary.value.processor.encode(chunk.strings(), num_threads=1)
        yield pa.record_batch(
            {"doc_id": chunk.ids, "ids": pa.array(ids, pa.list_(pa.int32()))}
        )

    return map_chunks(
        select_valid_text_bytes(docs),
        encode,
        "doc_id long, ids array<int>",
        LATTICE_BYTES,
    )


def sample_segmentations(
    docs: DataFrame,
    model_path: Path,
    num_samples: int,
    alpha: float = 0.5,
    seed: int = 0,
    packed: bool = False,
) -> DataFrame:
    """Sample distinct segmentations of each full text, without replacement.

    Returns one row per ``doc_id`` and ``sample``, numbered from 0 in sampling order. A text with
    fewer than ``num_samples`` segmentations yields all of them; an empty text yields one with empty
    ``ids``. A small ``alpha`` flattens the distribution. Weighting the rows by
    ``exp(log_probability - log_inclusion)`` gives unbiased estimates over all segmentations.
    ``round_trip`` indicates whether the ids decode to the original text, which holds unless the
    model's normalization changes it.

    Samples depend only on the text, ``doc_id`` and ``seed``, so task retries and duplicate rows
    produce the same results. A null id is treated as 0.

    ``ids`` is an array or, if ``packed`` is set, a binary value of little-endian 16-bit integers
    (32-bit for more than 65536 pieces), which Spark stores several times faster.
    """
    if num_samples < 1:
        raise ValueError(f"there must be at least one sample, not {num_samples}")
    vocabulary = _broadcast_vocabulary(docs, model_path)

    def sample(chunk: TextChunk) -> Iterator[pa.RecordBatch]:
        yield sample_chunk(vocabulary.value, chunk, num_samples, alpha, seed, packed)

    schema = SAMPLES_SCHEMA_TEMPLATE.format("binary" if packed else "array<int>")
    return map_chunks(select_valid_text_bytes(docs), sample, schema, LATTICE_BYTES)


def decode_pieces(encoded: DataFrame, model_path: Path) -> DataFrame:
    """Decode ``ids`` (array or packed binary) into a ``text`` column, replacing any existing one.

    ``text`` is null where ``ids`` is null. Control pieces are skipped. Null elements and
    out-of-vocabulary ids decode as the unknown piece.
    """
    vocabulary = _broadcast_vocabulary(encoded, model_path)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        if pa.types.is_binary(ids.type):
            data, offsets = get_binary_buffers(ids.fill_null(b""))
            id_type = vocabulary.value.id_type
            flat_ids = data.view(id_type)
            offsets = offsets // id_type.itemsize
        else:
            flat_ids = ids.flatten().fill_null(-1).to_numpy()
            offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        texts = vocabulary.value.decode(flat_ids, offsets)
        return pa.array(texts, pa.string(), mask=ids.is_null())

    return encoded.withColumn("text", decode("ids"))


def sample_chunk(
    vocabulary: PieceVocabulary,
    chunk: TextChunk,
    num_samples: int,
    alpha: float,
    seed: int,
    packed: bool = False,
) -> pa.RecordBatch:
    """Compute the :func:`sample_segmentations` rows for one chunk."""
    texts = chunk.strings()
    normalized = pa.array(map(vocabulary.normalised, texts), pa.large_binary())
    lattice = Lattice(vocabulary, *get_binary_buffers(normalized), alpha)
    row_keys = mix64(mix64(chunk.ids.fill_null(0).to_numpy()) + np.uint64(seed % 2**64))
    seeds = mix64(
        row_keys
        + np.arange(1, num_samples + 2, dtype=np.uint64)[:, None] * GOLDEN_RATIO_64
    )
    paths = [lattice.random_paths(path_seeds) for path_seeds in seeds[1:]]
    samples_by_doc = [
        sample_top_segmentations(lattice, *row, paths)
        for row in enumerate(seeds[0].tolist())
    ]

    counts = np.array(list(map(len, samples_by_doc)))
    edges, log_probability, log_inclusion = zip(
        *(sample for samples in samples_by_doc for sample in samples)
    )
    ids = lattice.piece[np.concatenate(edges)]
    offsets = lengths_to_offsets(np.array(list(map(len, edges))))
    decoded = vocabulary.decode(ids, offsets)
    if packed:
        data = ids.astype(vocabulary.id_type)
        ids_column = binary_array(data.view(np.uint8), offsets * data.itemsize).cast(
            pa.binary()
        )
    else:
        ids_column = pa.ListArray.from_arrays(offsets, ids)
    return pa.record_batch(
        {
            "doc_id": chunk.ids.take(lengths_to_parent_indices(counts)),
            "sample": concat_ranges(0, counts).astype(np.int32),
            "ids": ids_column,
            "log_probability": pa.array(log_probability, pa.float64()),
            "log_inclusion": pa.array(log_inclusion, pa.float64()),
            "round_trip": [
                text == texts[row]
                for text, row in zip(decoded, lengths_to_parent_indices(counts))
            ],
        }
    )


def _broadcast_vocabulary(df: DataFrame, model_path: Path) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(
        PieceVocabulary(Path(model_path).read_bytes())
    )
