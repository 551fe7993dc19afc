from __future__ import annotations

import re
from collections import defaultdict
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from ledgerflow.llm.dedup.exact import DedupStream, drop_exact_duplicates, sha256
from tests.helpers import LARGE_SCALE_CONF, assert_rows_equal, settings
from tests.llm.corpora import (
    documents,
    has_conflicting_columns_intact,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

INPUT_BATCHES = [
    [
        (10, "a b"),
        (11, "a\tb"),
        (12, "a c"),
        (13, " a b"),
        *((n, "common") for n in range(20, 40)),
    ],
    [(5, "a \r\n b"), (14, "a d"), (15, "a  d"), (16, "A b"), *edge_case_documents()],
    [(1, "a\x0bd"), (17, "a\u00a0b"), (18, "a b "), (40, "common")],
]


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    return [
        (n, ids[0], len(ids), not i)
        for ids in groups.values()
        for i, n in enumerate(ids)
    ]


def get_dedup_decisions(stream):
    return stream.decisions().select("doc_id", "keep_id", "group_size", "kept")


def deliver(stream, rows):
    documents(stream.spark, rows).write.parquet(stream.landing, mode="append")
    query = stream.start()
    query.awaitTermination()
    return query


def length_only(text):
    return length(text).cast("string").cast("binary")


@pytest.mark.parametrize(
    ("digest", "conf"), [(sha256, {}), (length_only, LARGE_SCALE_CONF)]
)
def test_dedup_is_exact_across_batches_and_restarts(spark, tmp_path, digest, conf):
    def create_stream():
        return DedupStream(
            spark, str(tmp_path / "landed here"), str(tmp_path / "state"), digest
        )

    original_check_hits = DedupStream._check_hits

    def fail_before_commit(*args):
        original_check_hits(*args)
        raise RuntimeError("stopped")

    with settings(spark, conf):
        deliver(create_stream(), INPUT_BATCHES[0])
        with patch.object(DedupStream, "_check_hits", fail_before_commit):
            with pytest.raises(StreamingQueryException, match="stopped"):
                deliver(create_stream(), INPUT_BATCHES[1])
        deliver(create_stream(), INPUT_BATCHES[2])
        assert_rows_equal(
            get_dedup_decisions(create_stream()),
            brute_force_exact_dedup(sum(INPUT_BATCHES, [])),
        )


def test_state_store_references_first_document_per_digest_without_text(spark, tmp_path):
    stream = DedupStream(spark, str(tmp_path / "landing"), str(tmp_path / "state"))
    deliver(stream, [(7, "text")])
    (operator,) = deliver(stream, [(3, "text")]).lastProgress.stateOperators
    assert "rocksdbSstFileSize" in operator.customMetrics

    (entry,) = spark.read.format("statestore").load(stream.checkpoint).collect()
    (_, doc_id, file, row_index), occurrence_count = entry.value
    assert (doc_id, occurrence_count) == (7, 2)
    assert spark.read.parquet(file).collect()[row_index].text == "text"


def test_drop_exact_duplicates_preserves_all_columns(spark):
    long_text = generate_text("long", 300_000)
    rows = [
        (3, long_text),
        (2, long_text),
        (4, long_text + "!"),
        *edge_case_documents(),
    ]
    deduped_df = drop_exact_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert_rows_equal(
        deduped_df.select("doc_id"),
        [row[:1] for row in brute_force_exact_dedup(rows) if row[3]],
    )
    assert has_conflicting_columns_intact(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
