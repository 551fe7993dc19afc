"""End-to-end tests for the corpus operators and pipeline."""

from __future__ import annotations

import html
import re

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from ledgerflow.llm import queries, queries_sql
from ledgerflow.llm.__main__ import REPORTS, main
from ledgerflow.scaling.scratch import materialize
from tests.helpers import assert_rows_equal, frame
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    edge_case_documents,
    generate_text,
    run_corpus_sql,
    with_conflicting_columns,
)

EXPECTED_SCHEMAS = {
    queries.near_duplicates: "doc_id long, class_id long, class_size long, kept boolean",
    queries.quality_verdicts: (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, kept boolean, score double"
    ),
    queries.exact_copies: (
        "doc_id long, keep_id long, group_size long, kept boolean, text_sha256 string"
    ),
    queries.surrogate_texts: "doc_id long, text string, n_replaced int",
    queries.repeated_passages: "doc_id long, n_words long, n_removed long, kept_sha256 string",
    queries.page_texts: "page_id long, url string, text string, n_chars long",
    queries.packed_sequences: (
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, "
        "offset long"
    ),
    queries.shuffled_shards: (
        "doc_id long, size long, text_crc32 long, law string, shard int, slot long, grown_shard int"
    ),
    queries.repeated_bytes: (
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    ),
    queries.sampled_segmentations: (
        "doc_id long, sample int, ids binary, log_probability double, log_inclusion double, "
        "round_trip boolean"
    ),
}
REFERENCE_SQL = {
    queries.quality_verdicts: queries_sql.QUALITY_MEASURES_SQL,
    queries.exact_copies: queries_sql.EXACT_DUPLICATES_SQL,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES_SQL,
}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_report_matches_schema_source_keys_and_reference_sql(spark, small_dir, query):
    result_df = query(spark, small_dir)
    assert result_df.dtypes == frame(spark, EXPECTED_SCHEMAS[query], []).dtypes
    key = result_df.columns[0]
    source_df = queries.read_corpus_table(
        spark, small_dir, "pages" if key == "page_id" else "documents"
    )
    assert_rows_equal(result_df.select(key).distinct(), source_df.select(key).collect())
    if query in REFERENCE_SQL:
        expected = run_corpus_sql(small_dir, REFERENCE_SQL[query])
        assert_rows_equal(result_df.select(*expected[0]), expected)


def test_cli_exposes_all_reports():
    assert set(REPORTS.values()) == set(EXPECTED_SCHEMAS)


def test_page_texts_match_article_content(spark, medium_dir, tmp_path):
    def extract_article(page_html):
        blocks = re.split(
            "</?(?:h1|p)>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = queries.read_corpus_table(spark, medium_dir, "pages").collect()
    main(["page_texts", "--data", medium_dir, "--output", str(tmp_path / "texts")])
    extracted_df = spark.read.parquet(str(tmp_path / "texts")).select("page_id", "text")
    assert_rows_equal(
        extracted_df, [(page.page_id, extract_article(page.html)) for page in pages]
    )


def write_tables(spark, data_dir, rows, trusted_ids):
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    with_conflicting_columns(docs).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = frame(
        spark,
        "doc_id long, quality int, toxic int",
        [(n, 1, None) for n in trusted_ids],
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 200)) for n in range(40)]
    # The spam text, person name and IP address are synthetic.
    dirty_rows = [
        (100, generate_text(100, 900).replace(" ", " $$$ ")),
        (101, clean_rows[1][1].replace(" ", "\n")),
        (102, apply_random_edits(clean_rows[2][1], 1, 0)),
        (103, f"{generate_text(103, 200)} Mrs. Featherstonehaugh at 192.0.2.1"),
    ]
    data_dir = write_tables(
        spark, tmp_path, [*clean_rows, *dirty_rows, *edge_case_documents()], range(20)
    )
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    expected_extra_ids = [
        [-7, -7, None, 2**63 - 1, 101, 102, 103],
        [-7, 102, 103],
        [-7, 103],
        [-7, 103],
    ]

    docs = queries.read_corpus_table(spark, data_dir)
    for (name, stage), extra_ids in zip(
        cleaning_stages, expected_extra_ids, strict=True
    ):
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, data_dir), name).rows
        assert docs.dtypes == input_dtypes
        assert_rows_equal(docs.select("doc_id"), zip([*range(40), *extra_ids]))
    assert_rows_equal(
        docs.filter("doc_id BETWEEN 0 AND 99").select("doc_id", "text"), clean_rows
    )
    assert docs.filter(
        "n_chars <> length(text) OR text RLIKE 'Feather|192.0.2.1'"
    ).isEmpty()
    assert pack(spark, docs, data_dir).select("doc_id").distinct().count() == 42


@pytest.mark.parametrize(
    ("rows", "pieces"), [([], 0), ([(1, generate_text(1, 30))] * 2, 1)]
)
def test_pipeline_handles_empty_and_minimal_input(spark, tmp_path, rows, pieces):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows, [])).count()
        == pieces
    )
