"""Queries that apply the corpus operators to whole tables, as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet``, ``labels.parquet`` and ``pages.parquet``. Where an
operator rewrites or stores texts, its report returns their digests, which are compact enough to
compare across runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    octet_length,
    sha2,
    size,
)

from ledgerflow.llm.cleaning.page_differencing import extract_main_text
from ledgerflow.llm.cleaning.pii import replace_personal_data
from ledgerflow.llm.cleaning.quality import (
    QualityModel,
    assess_quality,
    fit_quality_model,
)
from ledgerflow.llm.common.texts import text_or_empty, split_words
from ledgerflow.llm.dedup.exact import DedupStream
from ledgerflow.llm.dedup.near import cluster_near_duplicates
from ledgerflow.llm.dedup.passages import remove_repeated_passages
from ledgerflow.llm.dedup.repeated_bytes import remove_repeated_bytes
from ledgerflow.llm.training.packing import pack_pieces, tokenize_into_pieces
from ledgerflow.llm.training.sharding import write_shards
from ledgerflow.llm.training.subwords import sample_segmentations
from ledgerflow.llm.training.tokenizer_files import resolve_tokenizer_path
from ledgerflow.scaling.scratch import scratch_path

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
BYTE_BPE = "byte_bpe_50k.json"
SENTENCEPIECE = "piece_bpe_32k.model"
SEGMENTATIONS = 3
SHARDS = 24
# Set this for any corpus shared externally: surrogates generated with the default are traceable.
SURROGATE_SECRET = "spark.ledgerflow.llm.surrogateSecret"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_labelled_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality model, using the documents labelled as good as the trusted set."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(col("quality") == 1))


def get_surrogate_secret(spark: SparkSession) -> str:
    return spark.conf.get(SURROGATE_SECRET, "not secret")


def build_checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces of at most 1024 tokens, each with a checksum of its ids."""
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(BYTE_BPE), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, marking one per cluster to keep."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its score, and whether it passes the quality filter."""
    docs = read_corpus_table(spark, data_dir)
    return assess_quality(docs, fit_labelled_quality_model(docs, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming exact deduplication and map each document to its canonical document."""
    # Use a glob pattern, since a streaming source otherwise rejects a path to a single file.
    source_glob = f"{data_dir}/{{documents.parquet}}"
    stream = DedupStream(
        spark, source_glob, scratch_path(spark, "dedup-state")
    ).catch_up()
    text_sha256 = lower(F.hex("digest")).alias("text_sha256")
    return stream.decisions().select(
        "doc_id", "keep_id", "group_size", "kept", text_sha256
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by synthetic surrogates."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return replace_personal_data(docs, get_surrogate_secret(spark))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document as 50-word passages seen in earlier documents."""
    deduped = remove_repeated_passages(read_corpus_table(spark, data_dir))
    kept_sha256 = sha2(concat_ws(" ", split_words(col("text"))), 256).alias(
        "kept_sha256"
    )
    return deduped.select("doc_id", "n_words", "n_removed", kept_sha256)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = build_checksummed_pieces(read_corpus_table(spark, data_dir))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as 24 shuffled shards and list the records in the files.

    ``size`` is a record's length including an 8-byte id. Shards are balanced by ``rows``, so
    ``grown_shard`` is null: adding a shard redistributes all rows.
    """
    shards = write_shards(
        read_corpus_table(spark, data_dir), scratch_path(spark, "shards"), SHARDS
    )
    return shards.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes removed per document as 50-byte substrings seen in earlier documents."""
    return remove_repeated_bytes(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per document, each verified by decoding.

    ``ids`` holds all token ids of a sample, packed as little-endian unsigned 16-bit integers.
    """
    docs = read_corpus_table(spark, data_dir)
    return sample_segmentations(
        docs, resolve_tokenizer_path(SENTENCEPIECE), SEGMENTATIONS, packed=True
    )
