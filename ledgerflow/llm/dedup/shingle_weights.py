"""Represent each document as a set of word shingles with TF-IDF weights.

A shingle that occurs ``tf`` times in a text and appears in ``df`` of ``n`` rows has weight
``(1 + ln tf) * (1 + ln(1 + ln(n / df)))``. The extra logarithm dampens the IDF. Without it, the text
shared by a large group of near-duplicates would weigh so little relative to their edits that the
largest groups would go undetected.

Document frequencies are computed over all rows. Shingles are shuffled into buckets for counting,
and only those found in multiple rows are shuffled back. A document's remaining shingles cannot
match anything, so they are replaced by one placeholder feature with their total weight, which
preserves all similarities.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, min_by, when

from ledgerflow.llm.common.arrays import (
    mark_run_starts,
    factorize,
    find_sorted,
    gather_spans,
    hash_ngrams,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_runs,
    hash_spans,
)
from ledgerflow.llm.common.exchange import (
    BLOCKS_SCHEMA,
    Exchange,
    group_by_bucket,
    estimate_hot_keys,
    unpack_numbers,
)
from ledgerflow.llm.common.texts import TextChunk, map_chunks
from ledgerflow.llm.dedup.weighted_minhash import (
    WEIGHT_UNIT,
    BandedSampler,
    WeightedSet,
)
from ledgerflow.scaling.scratch import materialize
from ledgerflow.session import HOT_KEY_ROWS

# Number of low hash bits that identify a shingle within its bucket. The high bits select the bucket.
FINGERPRINT_BITS = 40
POSTING_BYTES = 32
DOCUMENT_STATS_SCHEMA = (
    "doc_id long, digest binary, home long, mass long, heavy long, count long"
)
SIGNATURES_SCHEMA = (
    "doc_id long, weighted binary, features int, rarity double, bands array<long>"
)


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of each text in a chunk, grouped by text."""

    text: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    # Digest of each text's word sequence.
    digests: list[bytes]

    @staticmethod
    def of(chunk: TextChunk, shingle_words: int) -> Shingles:
        starts, ends, offsets = chunk.words()
        word_hashes = hash_spans(chunk.data, starts, ends)
        num_shingles = np.maximum(np.diff(offsets) - shingle_words + 1, 0)
        text_indices = lengths_to_parent_indices(num_shingles)
        hashes = gather_spans(
            hash_ngrams(word_hashes, shingle_words), offsets[:-1], num_shingles
        )
        for start, stop in pairwise(lengths_to_offsets(num_shingles).tolist()):
            hashes[start:stop].sort()
        run_starts, counts = find_runs(mark_run_starts(text_indices, hashes))
        digests = [
            hashlib.sha256(word_hashes[a:b]).digest()[:16]
            for a, b in pairwise(offsets.tolist())
        ]
        return Shingles(text_indices[run_starts], hashes[run_starts], counts, digests)


@dataclass(frozen=True)
class CorpusStats:
    """Corpus statistics collected in a single pass before the shingle shuffle."""

    texts: DataFrame
    width: int
    # Per row: doc_id, digest, ``home`` (partition key hashed from the id), ``mass`` (sum of TF weights).
    documents: DataFrame
    rows: int
    postings: int
    # Hot shingles (too frequent for a single bucket) and their exact document frequencies.
    heavy: Broadcast
    heavy_frequencies: Broadcast


def compute_corpus_stats(texts_df: DataFrame, shingle_words: int) -> CorpusStats:
    """Compute corpus statistics from rows containing a non-null ``doc_id`` and the text bytes."""
    spark = texts_df.sparkSession

    def hash_shingles(chunk: TextChunk) -> Iterator[np.ndarray]:
        yield Shingles.of(chunk, shingle_words).hashes

    hot_shingles = estimate_hot_keys(texts_df, hash_shingles, HOT_KEY_ROWS.get(spark))

    def compute_chunk_stats(chunk: TextChunk) -> Iterator[pa.RecordBatch]:
        shingles = Shingles.of(chunk, shingle_words)
        num_rows = len(chunk.ids)
        doc_stats = {
            "doc_id": chunk.ids,
            "digest": shingles.digests,
            "home": _doc_partition_key(chunk.ids.to_numpy()),
            "mass": np.bincount(shingles.text, _tf(shingles.counts), num_rows).astype(
                np.int64
            ),
            "heavy": pa.nulls(num_rows, pa.int64()),
            "count": np.bincount(shingles.text, minlength=num_rows),
        }
        indices = find_sorted(hot_shingles.value, shingles.hashes)
        hot_indices, counts = np.unique(indices[indices >= 0], return_counts=True)
        tables = [
            pa.table(doc_stats),
            pa.table({"heavy": hot_indices, "count": counts}),
        ]
        yield from pa.concat_tables(tables, promote_options="default").to_batches()

    is_document = col("heavy").isNull()
    stats = materialize(
        map_chunks(texts_df, compute_chunk_stats, DOCUMENT_STATS_SCHEMA),
        "census",
        documents=count_if(is_document),
        postings=F.sum(when(is_document, col("count"))),
    )
    # Safe to collect: one row per hot shingle, and their number is bounded.
    hot_totals = stats.rows.filter(~is_document).groupBy("heavy").sum("count").toArrow()
    doc_freqs = np.zeros(len(hot_shingles.value) + 1, np.int64)
    doc_freqs[hot_totals[0].to_numpy()] = hot_totals[1].to_numpy()
    return CorpusStats(
        texts_df,
        shingle_words,
        stats.rows.filter(is_document).drop("heavy", "count"),
        stats.metrics["documents"],
        stats.metrics["postings"] or 0,
        hot_shingles,
        spark.sparkContext.broadcast(doc_freqs),
    )


def compute_signatures(
    stats: CorpusStats, threshold: float, sampler: BandedSampler
) -> DataFrame:
    """Compute the ``weighted`` set and LSH ``bands`` of the lowest-id document per word sequence.

    A document is skipped if its shared shingles account for less than ``threshold`` of its weight,
    since it cannot reach that similarity with any other document. ``rarity`` is its mean IDF.
    """
    exchange = Exchange.for_size(
        stats.texts.sparkSession, stats.postings * POSTING_BYTES
    )
    corpus_rows = stats.rows
    distinct_docs_df = (
        stats.documents.groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), min_by("home", "doc_id"), F.max("mass"))
        .toDF("digest", "doc_id", "home", "mass")
        .select(
            (col("home") % exchange.buckets).cast("int").alias("bucket"),
            "doc_id",
            "mass",
        )
    )

    def compute_bucket_signatures(blocks: pa.Table, documents: pa.Table) -> pa.Table:
        results = list(
            _build_weighted_sets(
                unpack_numbers(blocks, 4), documents, corpus_rows, threshold
            )
        )
        doc_ids, weighted_sets, mean_idfs = zip(*results) if results else ((), (), ())
        return pa.table(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "weighted": pa.array(
                    [ws.packed() for ws in weighted_sets], pa.binary()
                ),
                "features": pa.array(
                    [len(ws.features) for ws in weighted_sets], pa.int32()
                ),
                "rarity": pa.array(mean_idfs, pa.float64()),
                "bands": pa.array(
                    list(map(sampler.band_keys, weighted_sets)), pa.list_(pa.int64())
                ),
            }
        )

    shared_postings = exchange.deliver(_shared_shingles(stats, exchange))
    return shared_postings.cogroup(group_by_bucket(distinct_docs_df)).applyInArrow(
        compute_bucket_signatures, SIGNATURES_SCHEMA
    )


def _shared_shingles(stats: CorpusStats, exchange: Exchange) -> DataFrame:
    """Return blocks of (doc_id, fingerprint, tf, df) postings with ``df > 1``, keyed by document."""
    shingle_words = stats.width
    hot_shingles = stats.heavy
    hot_doc_freqs = stats.heavy_frequencies

    def emit_postings(chunk: TextChunk) -> Iterator[pa.RecordBatch]:
        shingles = Shingles.of(chunk, shingle_words)
        doc_ids = chunk.ids.to_numpy()[shingles.text]
        known_freqs = hot_doc_freqs.value[
            find_sorted(hot_shingles.value, shingles.hashes)
        ]
        partition_keys = (shingles.hashes >> FINGERPRINT_BITS).view(np.int64)
        # Salt hot shingles by document. They are already counted, so any bucket can forward them.
        partition_keys[known_freqs > 0] += _doc_partition_key(doc_ids[known_freqs > 0])
        fingerprints = shingles.hashes & (1 << FINGERPRINT_BITS) - 1
        yield exchange.pack(
            partition_keys, [doc_ids, fingerprints, shingles.counts, known_freqs]
        )

    def find_shared_postings(blocks: pa.Table) -> pa.Table:
        postings = unpack_numbers(blocks, 4)
        _, fingerprints, _, doc_freqs = postings
        codes, _ = factorize(fingerprints[doc_freqs == 0])
        doc_freqs[doc_freqs == 0] = np.bincount(codes)[codes]
        shared_postings = postings[:, doc_freqs > 1]
        return pa.table(
            exchange.pack(_doc_partition_key(shared_postings[0]), shared_postings)
        )

    return exchange.deliver(
        map_chunks(stats.texts, emit_postings, BLOCKS_SCHEMA)
    ).applyInArrow(find_shared_postings, BLOCKS_SCHEMA)


def _build_weighted_sets(
    postings: np.ndarray, documents: pa.Table, corpus_rows: int, threshold: float
) -> Iterator[tuple[int, WeightedSet, float]]:
    postings = postings[:, np.argsort(postings[0], kind="stable")]
    doc_ids = documents["doc_id"].to_numpy()
    tf_totals = documents["mass"].to_numpy()
    starts, stops = (
        np.searchsorted(postings[0], doc_ids, side) for side in ("left", "right")
    )
    tf_weights = _tf(postings[2])
    weights = np.rint(tf_weights * _idf(postings[3], corpus_rows)).astype(np.int64)
    # Unshared shingles have the highest IDF, so the shared fraction by TF alone is an upper bound.
    cumulative_tf = lengths_to_offsets(tf_weights)
    is_candidate = (tf_totals > 0) & (
        cumulative_tf[stops] - cumulative_tf[starts] + 1 >= threshold * tf_totals
    )
    # Negative placeholder ids cannot collide with fingerprints, which are non-negative.
    placeholder_ids = -1 - _doc_partition_key(doc_ids)
    for row in np.flatnonzero(is_candidate):
        features, first_indices = np.unique(
            postings[1, starts[row] : stops[row]], return_index=True
        )
        first_indices += starts[row]
        unshared_weight = round(
            (tf_totals[row] - tf_weights[first_indices].sum()) * _idf(1, corpus_rows)
        )
        weighted_set = WeightedSet(features, weights[first_indices])
        if unshared_weight > 0:
            weighted_set = WeightedSet(
                *map(np.append, (placeholder_ids[row], unshared_weight), weighted_set)
            )
        total_weight = weighted_set.weights.sum()
        if weights[first_indices].sum() / total_weight >= threshold:
            yield doc_ids[row], weighted_set, total_weight / tf_totals[row]


def _tf(counts: np.ndarray) -> np.ndarray:
    weights = np.full(len(counts), WEIGHT_UNIT)
    weights[counts > 1] = np.rint((1 + np.log(counts[counts > 1])) * WEIGHT_UNIT)
    return weights


def _idf(doc_freq: np.ndarray | int, corpus_rows: int) -> np.ndarray:
    return 1 + np.log1p(np.log(np.maximum(corpus_rows / doc_freq, 1)))


def _doc_partition_key(doc_ids: np.ndarray) -> np.ndarray:
    return (mix64(np.ascontiguousarray(doc_ids)) >> 2).view(np.int64)
