"""Likelihood-ratio quality filtering, using only Spark's built-in functions.

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets is fitted on trusted
documents and another on the whole corpus (Xie et al., 2023). A document's score is the mean
log-likelihood ratio of its n-grams under the trusted model versus the raw model. No text is
shuffled.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import punctuation, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    ln,
    ltrim,
    octet_length,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from ledgerflow.functions.logic import record
from ledgerflow.llm.common.columns import array_sum, unpack_row, pack_row, evaluate_once
from ledgerflow.llm.common.texts import text_or_empty, split_words
from ledgerflow.scaling.scratch import materialize

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = "#*$%&|<>"
# Tokenize punctuation separately: it is a strong low-quality signal that would be lost inside words.
# Java regexes test an explicit character list in one step, but named classes one at a time.
TERM = rf"[^{re.escape(whitespace + punctuation)}]++|\p{{Punct}}++"

# Weights are integer millionths of a nat, so that sums do not depend on the order of addition.
WEIGHT_UNIT = 1_000_000
# The combined weight of all duplicates of a text is capped at one in this many rows.
COPY_SHARE = 10_000
# Fixed-point scale for counts: one occurrence equals this many units.
COUNT_UNIT = 1 << 16


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log-likelihood ratios and the minimum score required to keep a document.

    Most of a raw corpus resembles the trusted text, so good documents score slightly above or
    below zero. The default threshold rejects a document when its average n-gram is over a third
    more likely under the raw model than under the trusted model.
    """

    weights: Sequence[int]
    threshold: float = -0.3

    def score(self, text: Column) -> Column:
        """Return the log-likelihood ratio in nats per n-gram, or zero for a text without words."""
        weights = from_json(lit(json.dumps(list(self.weights))), "array<long>")

        def score_terms(terms: Column) -> Column:
            def sum_ngram_weights(term: Column, index: Column) -> Column:
                unigram_bucket, bigram_bucket = ngram_buckets(
                    term, get(terms, index + 1), len(self.weights)
                )
                return weights[unigram_bucket] + weights[bigram_bucket]

            total = array_sum(transform(terms, sum_ngram_weights))
            return total / greatest(2 * size(terms), lit(1)) / WEIGHT_UNIT

        return evaluate_once(extract_terms(text), score_terms)


def fit_quality_model(
    docs: DataFrame,
    trusted_ids: DataFrame,
    *,
    buckets: int = 1 << 14,
    prior_count: float = 4.0,
    max_trusted: int = 200_000,
) -> QualityModel:
    """Fit a model from the n-gram counts of all ``docs`` and of those listed in ``trusted_ids``.

    The trusted model is fitted on at most ``max_trusted`` documents, sampled by ``doc_id`` hash,
    which bounds the size of the id broadcast. The raw model covers every row. Both are smoothed
    with the same proportion of a uniform prior, equivalent to ``prior_count`` trusted n-grams per
    bucket. If there are no trusted n-grams, all weights are zero and the model rejects nothing.

    Heavily duplicated texts are downweighted. They would otherwise bias the raw model towards
    themselves and be rejected regardless of their quality.
    """
    trusted_sample = (
        trusted_ids.select(col("doc_id").cast("long"))
        .distinct()
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_trusted)
        .withColumn("trusted", lit(1))
    )
    next_terms = F.slice("terms", 2, size("terms")).alias("following")
    bucket_ids = F.array(*ngram_buckets(col("terms"), col("following"), buckets))
    bucket_counts = (
        _with_weights(docs)
        .join(broadcast(trusted_sample), "doc_id", "left")
        .select("weight", "trusted", extract_terms(text_or_empty()).alias("terms"))
        .select("weight", "trusted", inline(arrays_zip("terms", next_terms)))
        .select("weight", "trusted", explode(bucket_ids).alias("bucket"))
        .groupBy("bucket")
        .agg(F.sum(zeroifnull("trusted") * col("weight")), F.sum("weight"))
        .toDF("bucket", "trusted", "raw")
    )
    materialized = materialize(
        bucket_counts, "ngram-counts", share=F.sum("trusted") / F.sum("raw")
    )
    expected = col("raw") * (materialized.metrics["share"] or 0.0)
    prior = prior_count * COUNT_UNIT
    log_ratio = ln((col("trusted") + prior) / (expected + prior))
    # Collects at most one row per bucket.
    weights = dict(
        materialized.rows.select(
            "bucket", F.round(log_ratio * WEIGHT_UNIT).cast("long")
        ).collect()
    )
    return QualityModel([weights.get(bucket, 0) for bucket in range(buckets)])


def assess_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, quality metrics, a ``score`` and a ``kept`` flag for each input row.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters in ``SYMBOLS``,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words in 8-word windows that occur more than once. ``base_failed`` flags texts with fewer than
    20 words or over 30% repeated words, including null and empty texts. Any other text is kept if
    its score is at least the threshold. Rows are evaluated on their text alone, so duplicate rows
    and rows with null ids each get a result. Other columns are ignored.
    """
    return docs.select("doc_id", _build_quality_columns(model))


def filter_by_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that :func:`assess_quality` flags as ``kept``, with all columns unchanged."""
    text = text_or_empty()
    passes_filter = evaluate_once(split_words(text), _passes_base_rules) & (
        model.score(text) >= model.threshold
    )
    # Use a generator so that Spark evaluates the predicate once and does not inline it into other filters.
    kept_flag = explode(F.array(passes_filter)).alias("kept")
    return unpack_row(docs.select(pack_row(), kept_flag).filter("kept"))


def extract_terms(text: Column) -> Column:
    return regexp_extract_all(text, lit(TERM), 0)


def ngram_buckets(
    term: Column, next_term: Column, buckets: int
) -> tuple[Column, Column]:
    """Return a term's unigram and bigram buckets. The last term is paired with an empty string."""
    bigram_hash = F.hash(term, coalesce(next_term, lit("")))
    return pmod(F.hash(term), buckets), pmod(bigram_hash, buckets)


def _with_weights(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` with a ``weight`` that is reduced for heavily duplicated texts."""
    hashed_docs = docs.select("doc_id", "text", xxhash64("text").alias("hash"))
    max_copies = docs.count() // COPY_SHARE + 1
    frequent_hashes = (
        hashed_docs.groupBy("hash").count().filter(col("count") > max_copies)
    )
    reduced_weight = ceil(lit(max_copies * COUNT_UNIT) / col("count"))
    # Safe to broadcast: fewer than COPY_SHARE texts can exceed max_copies.
    joined_docs = hashed_docs.join(
        broadcast(materialize(frequent_hashes, "copied-texts").rows), "hash", "left"
    )
    return joined_docs.withColumn("weight", coalesce(reduced_weight, lit(COUNT_UNIT)))


def _build_quality_columns(model: QualityModel) -> Column:
    """Build the result columns as a generator, so that downstream filters do not recompute them."""
    text = text_or_empty()

    def compute_metrics(words: Column) -> Column:
        return record(
            n_words=size(words).cast("long"),
            word_chars=length(concat_ws("", words)).cast("long"),
            n_repeat_words=_repeated_words(words).cast("long"),
            score=model.score(text),
        )

    def apply_rules(metrics: Column) -> Column:
        is_repetitive = _is_repetitive(metrics.n_repeat_words, metrics.n_words)
        base_failed = (metrics.n_words < MIN_WORDS) | is_repetitive
        return record(
            n_words=metrics.n_words,
            word_chars=metrics.word_chars,
            n_symbols=_count_symbols(text).cast("long"),
            n_dup_lines=_count_repeated_lines(text).cast("long"),
            n_repeat_words=metrics.n_repeat_words,
            base_failed=base_failed,
            kept=~base_failed & (metrics.score >= model.threshold),
            score=metrics.score,
        )

    return inline(
        F.array(
            evaluate_once(
                evaluate_once(split_words(text), compute_metrics), apply_rules
            )
        )
    )


def _is_repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    return 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words


def _passes_base_rules(words: Column) -> Column:
    """Check length and repetition, counting windows only if there are enough duplicate bigrams to fail.

    Every word in a repeated window except the last starts a repeated bigram, and at least half of
    those bigrams duplicate an earlier one. This gives an upper bound on the words the windows cover.
    """
    n_words = size(words).cast("long")
    bigram_hashes = transform(
        words, lambda word, index: xxhash64(word, get(words, index + 1))
    )
    upper_bound = ceil(
        _count_repeats(bigram_hashes) / (REPEAT_WINDOW - 1) * 2 * REPEAT_WINDOW
    )
    return (
        when(n_words < MIN_WORDS, False)
        .when(~_is_repetitive(upper_bound, n_words), True)
        .otherwise(~_is_repetitive(_repeated_words(words), n_words))
    )


def _count_symbols(text: Column) -> Column:
    return octet_length(text) - octet_length(regexp_replace(text, f"[{SYMBOLS}]+", ""))


def _count_repeated_lines(text: Column) -> Column:
    trim_chars = lit(whitespace)
    return _count_repeats(
        F.filter(split(text, "\n"), lambda line: ltrim(line, trim_chars) != "")
    )


def _count_repeats(values: Column) -> Column:
    return evaluate_once(
        values, lambda array: size(array) - size(array_distinct(array))
    )


def _repeated_words(words: Column) -> Column:
    """Count the words in repeated windows. A hash prefilter lets most texts skip sorting the windows."""
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)

    def build_window(start: Column) -> Column:
        window_text = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return record(words=window_text, start=start)

    def find_duplicate_starts(windows: Column) -> Column:
        def get_starts_if_equal(left: Column, right: Column) -> Column:
            return when(left.words == right.words, F.array(left.start, right.start))

        return sort_array(
            flatten(array_compact(_combine_adjacent(windows, get_starts_if_equal)))
        )

    def count_covered_words(duplicate_starts: Column) -> Column:
        steps = _combine_adjacent(
            duplicate_starts, lambda left, right: least(right - left, width)
        )
        return array_sum(steps) + when(size(duplicate_starts) > 0, width).otherwise(0)

    width = lit(REPEAT_WINDOW)
    sorted_windows = sort_array(transform(starts, build_window))
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(_count_repeats(_window_hashes(words)) == 0, 0)
        .otherwise(
            evaluate_once(
                evaluate_once(sorted_windows, find_duplicate_starts),
                count_covered_words,
            )
        )
    )


def _window_hashes(prefixes: Column, prefix_length: int = 1) -> Column:
    """Hash the window at each word, given ``prefixes`` that cover its first ``prefix_length`` words."""
    step = min(prefix_length, REPEAT_WINDOW - prefix_length)
    if not step:
        return prefixes
    extended = transform(
        prefixes, lambda prefix, index: xxhash64(prefix, get(prefixes, index + step))
    )
    return evaluate_once(
        extended, lambda hashes: _window_hashes(hashes, prefix_length + step)
    )


def _combine_adjacent(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``combine`` to each pair of adjacent values."""
    n_pairs = greatest(size(values) - 1, lit(0))
    return zip_with(F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), combine)
