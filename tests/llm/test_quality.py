from __future__ import annotations

import re
from collections import Counter
from math import log
from unittest.mock import patch

import pytest
from pyspark.sql.functions import avg, col, lit, raise_error, regexp_extract_all

from ledgerflow.llm.cleaning import quality
from ledgerflow.llm.cleaning.quality import (
    QualityModel,
    assess_quality,
    fit_quality_model,
    filter_by_quality,
)
from ledgerflow.llm.queries import read_corpus_table
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    documents,
    has_conflicting_columns_intact,
    edge_case_documents,
    generate_text,
    uses_python_workers,
    with_conflicting_columns,
)

NEUTRAL_MODEL = QualityModel([0])


def expected_quality_metrics(doc_id, text):
    words = (text or "").encode().split()
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    windows = list(zip(*(words[n:] for n in range(8))))
    counts = Counter(windows)
    repeated = {
        i + n
        for i, window in enumerate(windows)
        if counts[window] > 1
        for n in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    word_chars = len(b"".join(words).decode())
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        word_chars,
        n_symbols,
        n_dup_lines,
        len(repeated),
        failed,
        not failed,
        0.0,
    )


def test_metrics_match_brute_force(spark):
    passage = generate_text("nine", 9)
    texts = [
        generate_text(0, 19),
        generate_text(0, 20),
        "a " * 8,
        "a " * 9,
        "a b c " * 9,
        "#a* $%\n\n \n \n&|<>\n&|<>",
    ]
    texts += [
        f"{passage} {generate_text(1, filler_words)}\n{passage}"
        for filler_words in (41, 42)
    ]
    texts += [
        "x\r\nx\nx\n x",
        generate_text("long", 150_000),
        f"{generate_text('long', 50_000)} " * 2,
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    assessed_df = assess_quality(
        with_conflicting_columns(documents(spark, rows)), NEUTRAL_MODEL
    )
    assert_rows_equal(assessed_df, [expected_quality_metrics(*row) for row in rows])
    assert not uses_python_workers(assessed_df)


def test_score_is_mean_multinomial_log_likelihood_ratio(spark):
    rows = [(1, "a b a"), (2, "a c"), (3, "c c c ! c"), (4, None)]

    def ngrams(text):
        terms = (text or "").split()
        return [*terms, *zip(terms, [*terms[1:], ""])]

    def probability(ngram, counts, pseudo_count):
        return (counts[ngram] + pseudo_count) / (counts.total() + 4096 * pseudo_count)

    trusted = Counter(ngrams("a b a"))
    raw = Counter(n for _, text in rows for n in ngrams(text))
    scale = raw.total() / trusted.total()
    log_ratios = {
        n: log(probability(n, trusted, 0.5) / probability(n, raw, 0.5 * scale))
        for n in raw
    }
    expected = {
        n: sum(map(log_ratios.get, ngrams(t))) / max(len(ngrams(t)), 1) for n, t in rows
    }

    docs = documents(spark, rows)
    model = fit_quality_model(
        docs, docs.filter("doc_id = 1"), buckets=4096, prior_count=0.5
    )
    scores_df = assess_quality(docs, model).select("doc_id", "score")
    assert dict(scores_df.collect()) == pytest.approx(expected, abs=1e-6)


def test_predicts_held_out_labels(spark, medium_dir):
    docs, labels_df = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 2 == 1
    model = fit_quality_model(
        docs, labels_df.filter(~is_held_out & (col("quality") == 1))
    )
    assessed_df = assess_quality(docs, model).filter("NOT base_failed")
    assessed_df = assessed_df.join(labels_df.filter(is_held_out), "doc_id")
    pass_rates = dict(
        assessed_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_filter_preserves_all_columns(spark):
    # The spam documents are synthetic.
    spam_rows = [
        (100 + n, generate_text(n, 200).replace(" ", " $$$ ")) for n in range(5)
    ]
    clean_rows = [(n, generate_text(n, 200)) for n in range(60)]
    docs = with_conflicting_columns(
        documents(spark, [*clean_rows, *spam_rows, (None, None)])
    )
    filtered_df = filter_by_quality(
        docs, fit_quality_model(docs, docs.filter("doc_id < 30"))
    )
    assert_rows_equal(filtered_df.select("doc_id", "text"), clean_rows)
    assert has_conflicting_columns_intact(filtered_df)


def test_filter_matches_brute_force_around_repetition_threshold(spark):
    texts = [
        f"{generate_text('twice', num_words)} {generate_text(1, filler_words)}\n{generate_text('twice', num_words)}"
        for num_words in (7, 8, 9, 30)
        for filler_words in range(1, 150)
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    expected = [row for row in rows if expected_quality_metrics(*row)[-2]]
    assert_rows_equal(
        filter_by_quality(documents(spark, rows), NEUTRAL_MODEL), expected
    )


def test_filter_skips_window_comparison_when_few_bigrams_repeat(spark):
    rows = [(1, " ".join(map(str, [*range(200), *range(10)])))]
    with patch.object(quality, "_repeated_words", return_value=raise_error("compared")):
        assert_rows_equal(
            filter_by_quality(documents(spark, rows), NEUTRAL_MODEL), rows
        )


def test_terms_split_only_on_ascii_whitespace_and_punctuation(spark):
    docs = documents(
        spark, [(1, "".join(f"a{chr(code) * 2}" for code in range(0x3100)))]
    )
    expected_terms = regexp_extract_all("text", lit(r"[^\s\p{Punct}]+|\p{Punct}+"), 0)
    assert_rows_equal(
        docs.select(quality.extract_terms(col("text")) == expected_terms), [(True,)]
    )


def test_filter_keeps_clean_text_whose_duplicates_dominate_corpus(spark):
    rows = [(n, generate_text(n if n < 100 else "copied", 200)) for n in range(400)]
    docs = documents(spark, rows)
    assert_rows_equal(
        filter_by_quality(docs, fit_quality_model(docs, docs.filter("doc_id < 50"))),
        rows,
    )


@pytest.mark.parametrize("rows", [[], [(1, generate_text(0, 30))]])
def test_only_base_rules_apply_without_trusted_documents(spark, rows):
    docs = documents(spark, rows)
    assert_rows_equal(
        filter_by_quality(docs, fit_quality_model(docs, docs.limit(0))), rows
    )
