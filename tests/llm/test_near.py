from __future__ import annotations

from collections import Counter
from itertools import combinations
from math import log

import numpy as np
import pytest

from ledgerflow.llm.dedup.near import drop_near_duplicates, cluster_near_duplicates
from ledgerflow.llm.dedup.weighted_minhash import (
    WEIGHT_UNIT,
    BandedSampler,
    WeightedSet,
    pairwise_weighted_jaccard,
    weighted_jaccard,
)
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    has_conflicting_columns_intact,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def build_corpus():
    """Build many variants around the similarity threshold, an edit chain, and partial overlaps."""
    original = generate_text("original", 150)
    chain = [generate_text("chain", 150)]
    for step in range(8):
        chain.append(apply_random_edits(chain[-1], 2, step))
    variants = [apply_random_edits(original, 1 + n % 4, n) for n in range(170)]
    texts = (
        [original] * 4
        + variants
        + [apply_random_edits(text, 1, -1) for text in variants[:12]]
        + chain
    )
    texts += [
        f"{generate_text('shared', 80)} {generate_text(n, 70)}" for n in range(20)
    ]
    texts += [original.replace(" ", "\n"), "ha " * 40, "ha " * 50, "ha " * 4000, "one"]
    return [*enumerate(texts), *edge_case_documents()]


def brute_force_near_dedup(rows, threshold=0.8):
    tokenized = [
        (doc_id, tuple((text or "").encode().split()))
        for doc_id, text in rows
        if doc_id is not None
    ]
    shingle_counts = [
        Counter(zip(*(words[n:] for n in range(5)))) for _, words in tokenized
    ]
    doc_freq = Counter(shingle for counts in shingle_counts for shingle in counts)
    weights = [
        Counter(
            {
                s: (1 + log(n)) * (1 + log(1 + log(len(tokenized) / doc_freq[s])))
                for s, n in c.items()
            }
        )
        for c in shingle_counts
    ]
    labels = {doc_id: doc_id for doc_id, _ in tokenized}
    for (left_doc, left), (right_doc, right) in combinations(
        zip(tokenized, weights), 2
    ):
        low, high = sorted((labels[left_doc[0]], labels[right_doc[0]]))
        overlap = (left & right).total() if low != high else 0
        if (
            left_doc[1] == right_doc[1]
            or overlap
            and overlap >= threshold * (left | right).total()
        ):
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    sizes = Counter(labels[doc_id] for doc_id, _ in tokenized)
    return [
        (n, labels.get(n), sizes.get(labels.get(n), 1), labels.get(n) == n)
        for n, _ in rows
    ]


def test_clusters_match_brute_force(spark, at_any_size):
    docs = with_conflicting_columns(documents(spark, build_corpus()))
    assert_rows_equal(
        cluster_near_duplicates(docs), brute_force_near_dedup(build_corpus())
    )


def test_finds_duplicate_pairs_not_involving_bucket_representative(spark):
    """With one sample per band, texts that share a passage collide without being duplicates."""
    texts = [f"{generate_text('shared', 300)} {generate_text(n, 60)}" for n in range(6)]
    rows = list(enumerate(texts + [apply_random_edits(text, 1, 0) for text in texts]))
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), sampler=BandedSampler(bands=3, rows=1)
    )
    assert_rows_equal(
        clusters_df.select("doc_id", "class_id"), [(n, n % 6) for n in range(12)]
    )


def test_deduplicates_long_documents_and_preserves_columns(spark):
    long_text = generate_text("long", 100_000)
    rows = [
        (2, long_text),
        (1, apply_random_edits(long_text, 300, 0)),
        (3, generate_text("other", 50)),
        (None, long_text),
    ]
    deduped_df = drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert_rows_equal(deduped_df.select("doc_id", "text"), rows[1:])
    assert has_conflicting_columns_intact(deduped_df)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("factor", [1, 1.25, 3])
def test_minhash_collision_rate_approximates_weighted_jaccard(factor):
    weights = np.random.default_rng(0).integers(WEIGHT_UNIT, 9 * WEIGHT_UNIT, 700)
    left = WeightedSet(np.arange(650), weights[:650])
    right = WeightedSet(np.arange(50, 700), (weights[50:] * factor).astype(np.int64))
    intersection_weight = weights[50:650].sum()
    expected = intersection_weight / (weights[:50].sum() + right.weights.sum())
    assert weighted_jaccard(left, right) == pytest.approx(expected)
    assert next(pairwise_weighted_jaccard([left], [right, left])) == pytest.approx(
        [expected, 1]
    )
    sampler = BandedSampler(bands=500, rows=4)
    collision_rate = np.mean(sampler.samples(left) == sampler.samples(right))
    assert collision_rate == pytest.approx(expected, abs=0.04)
