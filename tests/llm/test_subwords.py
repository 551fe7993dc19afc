from __future__ import annotations

from collections import Counter
from math import exp

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from ledgerflow.llm.common.arrays import get_binary_buffers
from ledgerflow.llm.common.texts import TextChunk
from ledgerflow.llm.training.piece_vocabulary import PieceVocabulary
from ledgerflow.llm.training.subwords import (
    decode_pieces,
    encode_pieces,
    sample_chunk,
    sample_segmentations,
)
from ledgerflow.llm.training.tokenizer_files import resolve_tokenizer_path
from tests.helpers import assert_rows_equal, frame
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

ALPHA = 0.2


@pytest.fixture(scope="module")
def model():
    return resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary(model):
    return PieceVocabulary(model.read_bytes())


def get_segmentation_probabilities(vocabulary, text):
    """Return the probability of each segmentation by exhaustive enumeration."""
    processor = vocabulary.processor

    def enumerate_segmentations(suffix):
        if not suffix:
            yield ()
        for end in range(1, len(suffix) + 1):
            ids = (processor.piece_to_id(suffix[:end]),)
            if processor.is_unknown(ids[0]) and end == 1:
                ids = tuple(
                    processor.piece_to_id(f"<0x{byte:02X}>")
                    for byte in suffix[0].encode()
                )
            if not (processor.is_unknown(ids[0]) or processor.is_control(ids[0])):
                yield from (
                    ids + tail_ids for tail_ids in enumerate_segmentations(suffix[end:])
                )

    weights = {
        ids: exp(ALPHA * vocabulary.log_probabilities[list(ids)].sum())
        for ids in enumerate_segmentations(processor.normalize(text))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def draw(vocabulary, texts, num_samples):
    chunk = TextChunk(pa.array(range(len(texts))), *get_binary_buffers(pa.array(texts)))
    return sample_chunk(vocabulary, chunk, num_samples, ALPHA, seed=0).to_pylist()


@pytest.mark.parametrize(
    "text", ["", "a", "there", "to  be\n", "<s>", "é\U0001f9ff ёж"]
)
def test_oversampling_returns_each_segmentation_once(vocabulary, text):
    expected = get_segmentation_probabilities(vocabulary, text)
    rows = draw(vocabulary, [text], len(expected) + 2)
    assert len(rows) == len(expected)
    actual = {tuple(row["ids"]): exp(row["log_probability"]) for row in rows}
    assert actual == pytest.approx(expected)
    assert {row["log_inclusion"] for row in rows} == {0}


def test_samples_without_replacement_with_unbiased_weights(vocabulary):
    probs = get_segmentation_probabilities(vocabulary, "in the")
    num_trials = 20_000
    rows = draw(vocabulary, ["in the"] * num_trials, 2)
    sampled_ids = [tuple(row["ids"]) for row in rows]
    pair_counts = Counter(zip(sampled_ids[::2], sampled_ids[1::2]))
    expected = {
        (a, b): num_trials * probs[a] * probs[b] / (1 - probs[a])
        for a in probs
        for b in probs
        if a != b
    }
    assert pair_counts.keys() <= expected.keys()
    assert all(
        abs(pair_counts[pair] - mean) < 5 * (mean + 1) ** 0.5
        for pair, mean in expected.items()
    )

    estimated_probs = Counter()
    for row in draw(vocabulary, ["in the"] * 4000, 5):
        estimated_probs[tuple(row["ids"])] += (
            exp(row["log_probability"] - row["log_inclusion"]) / 4000
        )
    assert {ids: estimated_probs[ids] for ids in probs} == pytest.approx(
        probs, abs=0.015
    )


@search_settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=8))
def test_decode_matches_sentencepiece(vocabulary, ids):
    decoded = vocabulary.decode(np.array(ids, np.int32), np.array([0, len(ids)]))
    assert decoded == [vocabulary.processor.decode(ids)]


def test_samples_are_distinct_lossless_and_seeded_by_row_key(spark, model):
    rows = [
        *edge_case_documents(),
        (1, generate_text("long", 100_000)),
        (2, "same text"),
        (3, "same text"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))

    def collect_samples(df, seed):
        encoded_df = sample_segmentations(df, model, 4, ALPHA, seed)
        decoded_rows = decode_pieces(encoded_df, model).collect()
        assert all(row.round_trip for row in decoded_rows)
        return {
            (row.doc_id, row.text, row["sample"]): tuple(row.ids)
            for row in decoded_rows
        }

    baseline = collect_samples(docs_df, 0)
    assert {key[:2] for key in baseline} == {
        (doc_id, text or "") for doc_id, text in rows
    }
    assert len({(key[:2], ids) for key, ids in baseline.items()}) == len(baseline)
    assert any(
        baseline[2, "same text", n] != baseline[3, "same text", n] for n in range(4)
    )
    assert (
        collect_samples(docs_df.repartition(1), 0)
        == baseline
        != collect_samples(docs_df, 1)
    )


def test_packed_and_unpacked_samples_have_same_ids_and_text(spark, model):
    def collect_samples(packed):
        sampled_df = sample_segmentations(
            documents(spark, edge_case_documents()), model, 2, packed=packed
        )
        rows = decode_pieces(sampled_df, model).select("text", "ids").collect()
        return {
            (text, *(np.frombuffer(ids, "<u2") if packed else ids))
            for text, ids in rows
        }

    assert collect_samples(packed=True) == collect_samples(packed=False)


def test_encode_decode_round_trip(spark, model, vocabulary):
    decoded_df = decode_pieces(
        encode_pieces(documents(spark, edge_case_documents()), model), model
    )
    assert all(
        row.ids == vocabulary.processor.encode(row.text) for row in decoded_df.collect()
    )
    assert_rows_equal(
        decoded_df.drop("ids"),
        [(doc_id, text or "") for doc_id, text in edge_case_documents()],
    )


def test_handles_nulls_out_of_vocabulary_ids_and_empty_input(spark, model):
    encoded_df = frame(
        spark, "ids array<int>", [(None,), ([],), ([None],), ([99_999],)]
    )
    assert_rows_equal(
        decode_pieces(encoded_df, model).select("text"), zip([None, "", " ⁇ ", " ⁇ "])
    )
    assert sample_segmentations(documents(spark, []), model, 2).isEmpty()
