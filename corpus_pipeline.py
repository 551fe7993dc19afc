"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Every result is materialized to the cluster's
shared storage, so losing an executor only requires recomputing part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from ledgerflow.llm.cleaning.pii import replace_personal_data
from ledgerflow.llm.cleaning.quality import filter_by_quality
from ledgerflow.llm.common.columns import ROW_COLUMN, unpack_row, pack_row
from ledgerflow.llm.dedup.exact import drop_exact_duplicates
from ledgerflow.llm.dedup.near import drop_near_duplicates
from ledgerflow.llm.queries import (
    SEQUENCE_TOKENS,
    build_checksummed_pieces,
    fit_labelled_quality_model,
    read_corpus_table,
    get_surrogate_secret,
)
from ledgerflow.llm.training.packing import pack_pieces
from ledgerflow.scaling.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or scored low by the quality model."""
    return filter_by_quality(docs, fit_labelled_quality_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the first."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` for modified texts."""
    pseudonymized_df = replace_personal_data(
        docs.select(pack_row(), "text"), get_surrogate_secret(spark)
    )
    column_updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        column_updates["n_chars"] = when(col("n_replaced") > 0, text_length).otherwise(
            col(ROW_COLUMN).n_chars
        )
    return unpack_row(pseudonymized_df, **column_updates)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the resulting pieces, with their ids, into sequences."""
    return pack_pieces(build_checksummed_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("pii", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name).rows
    return docs
