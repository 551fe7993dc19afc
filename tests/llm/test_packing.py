from __future__ import annotations

from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerflow.llm.common.arrays import get_binary_buffers
from ledgerflow.llm.common.texts import TextChunk
from ledgerflow.llm.training import byte_bpe
from ledgerflow.llm.training.byte_bpe import ByteBpe
from ledgerflow.llm.training.packing import (
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from ledgerflow.llm.training.packing_plan import plan_packing
from ledgerflow.llm.training.tokenizer_files import resolve_tokenizer_path
from tests.helpers import frame, settings
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

BYTE_BPE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x1c",
    "\x85",
    "'s",
    "'",
    "<|endoftext|>",
]
EDGE_CASE_FRAGMENTS += [
    "the",
    "Unbelievable",
    "2024",
    "é",
    "ё",
    "²",
    "\u0301",
    "日本",
    "😀",
    "...",
    "x" * 300,
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_BPE)))


@pytest.fixture(scope="module")
def encoder():
    return ByteBpe(resolve_tokenizer_path(BYTE_BPE).read_text("utf-8"))


@search_settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(
        TextChunk(pa.nulls(len(texts)), *get_binary_buffers(pa.array(texts)))
    )
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def encode_text(encoder, text):
    return encoder.encode(
        TextChunk(pa.nulls(1), *get_binary_buffers(pa.array([text])))
    )[0].tolist()


def test_word_cache_is_reused_across_chunks(tokenizer, encoder):
    new_encoder = ByteBpe(encoder.definition)
    text = " three four one"
    encode_text(new_encoder, " one two three")
    with patch.object(
        new_encoder, "_encode_plain", wraps=new_encoder._encode_plain
    ) as encode_spy:
        assert (
            encode_text(new_encoder, text)
            == tokenizer.encode(text, add_special_tokens=False).ids
        )
    assert encode_spy.call_args.args[0].to_pylist() == [" four"]


@pytest.mark.parametrize("slots", [1, 64])
def test_full_word_cache_stays_bounded_and_preserves_token_ids(
    tokenizer, encoder, slots
):
    new_encoder = ByteBpe(encoder.definition)
    with patch.multiple(byte_bpe, MEMORY_SLOTS=slots, MEMORY_BYTES=2000):
        for text in (generate_text(n, 30) for n in range(50)):
            assert (
                encode_text(new_encoder, text)
                == tokenizer.encode(text, add_special_tokens=False).ids
            )
            assert new_encoder._memory.nbytes < 4000


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="tokenizer"):
        ByteBpe(resolve_tokenizer_path("word_bpe_49k.json").read_text("utf-8"))


def reference_packing(lengths, capacity):
    large = sorted(length for length in lengths if 3 * length > capacity)
    sequences = []
    while large:
        sequences.append([large.pop()])
        if candidates := [
            length for length in large if length + sequences[-1][0] <= capacity
        ]:
            large.remove(candidates[-1])
            sequences[-1].append(candidates[-1])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        eligible = [
            sequence for sequence in sequences if sum(sequence) + length <= capacity
        ]
        if eligible:
            max(eligible, key=sum).append(length)
        else:
            sequences.append([length])
    return sorted(map(sum, sequences))


def validated_sequence_lengths(placements, capacity):
    """Return sorted sequence lengths, asserting that pieces fit contiguously from offset 0."""
    ends = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == ends[sequence] and offset + length <= capacity
        ends[sequence] += length
    return sorted(ends.values())


@search_settings(max_examples=500, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_plan_matches_reference_packing(histogram):
    pieces = [
        (step, n) for step in plan_packing(histogram, 30) for n in range(step.pieces)
    ]
    piece_keys = sorted((step.length, step.first_number + n) for step, n in pieces)
    assert piece_keys == sorted(
        (length, n) for length in histogram for n in range(histogram[length])
    )
    placements = [
        (
            step.first_sequence + sequence,
            step.offset + position * step.length,
            step.length,
        )
        for step, n in pieces
        for sequence, position in [divmod(n, step.per_sequence)]
    ]
    assert validated_sequence_lengths(placements, 30) == reference_packing(
        list(Counter(histogram).elements()), 30
    )


def test_plan_size_is_bounded_for_large_piece_counts():
    histogram = {length: 10**10 // length + length for length in range(1, 1025)}
    assert len(plan_packing(histogram, 1024)) < 10_000
    with pytest.raises(ValueError, match="between 1 and 1024"):
        plan_packing({1025: 1}, 1024)


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    texts = (
        [generate_text(n, n % 40) for n in range(200)]
        + ["same"] * 100
        + [generate_text("long", 30_000)]
    )
    rows = [
        *enumerate(texts + [" a" * count for count in (62, 63, 64, 127)]),
        *edge_case_documents(),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    packed_df = pack_pieces(
        tokenize_into_pieces(docs, resolve_tokenizer_path(BYTE_BPE), 64, end_id=2), 64
    )
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    pieces = packed_df.collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[doc_id, piece, start, ids[start:end].tobytes()] += 1
    assert expected == Counter(
        (
            p.doc_id,
            p.piece,
            p.start,
            sequences[p.sequence_id][4 * p.offset :][: 4 * p.length],
        )
        for p in pieces
    )
    placements = [(p.sequence_id, p.offset, p.length) for p in pieces]
    assert validated_sequence_lengths(placements, 64) == reference_packing(
        [p.length for p in pieces], 64
    )


def test_packing_is_independent_of_partitioning(spark):
    rows = [(n, 0, 1 + n * n % 7) for n in range(500)]
    pieces_df = frame(spark, "doc_id long, piece int, length long", rows)
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        expected = set(pack_pieces(pieces_df, 10).collect())
    assert set(pack_pieces(pieces_df.repartition(5), 10).collect()) == expected


def test_empty_input_returns_no_sequences(spark):
    pieces_df = tokenize_into_pieces(
        documents(spark, []), resolve_tokenizer_path(BYTE_BPE), 64, end_id=2
    )
    assert pack_pieces(pieces_df, 64).isEmpty()
