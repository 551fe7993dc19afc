"""Streaming exact deduplication of documents.

Texts are duplicates if they match after collapsing each whitespace run to a single space; null text
is treated as empty. For each digest, the on-disk state stores the id and locator (file, row index)
of the first document seen, with no expiry. When a digest recurs, both texts are read back and
compared byte for byte, so a hash collision never produces a false duplicate.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    raise_error,
    regexp_replace,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerflow.functions.logic import record
from ledgerflow.llm.common.columns import unpack_row, pack_row
from ledgerflow.llm.common.texts import text_or_empty
from ledgerflow.scaling.hot_keys import find_hot_keys
from ledgerflow.scaling.joins import broadcast_if_small, lookup_join
from ledgerflow.scaling.scratch import materialize, scratch_path
from ledgerflow.sources.folders import empty_dataframe
from ledgerflow.streaming.query import start_query
from ledgerflow.streaming.tables import BatchLog

# Matches any whitespace run except a single space, which is already normalized.
IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<!\x20))"
DOCUMENTS_SCHEMA = "doc_id long, text string"
LOCATOR_COLUMNS = ["file", "row_index"]
# Maximum number of paths to list in the filter that lets Spark prune files on read.
MAX_NAMED_FILES = 10_000
CATCH_UP_BATCHES = 3


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


class DedupStream:
    """Deduplicates documents from Parquet files in ``landing``, storing state in ``state_dir``.

    Input files must not be moved or deleted, because locators reference them. The ``digest``
    function does not affect the duplicate groups; a weak one only causes more comparisons.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        state_dir: str,
        digest: Callable[[Column], Column] = sha256,
    ) -> None:
        def create_log(name: str, columns_ddl: str) -> BatchLog:
            schema = StructType.fromDDL(f"file string, row_index long, {columns_ddl}")
            return BatchLog(spark, f"{state_dir}/{name}", schema, LOCATOR_COLUMNS)

        self.spark = spark
        self.landing = landing
        self.checkpoint = f"{state_dir}/checkpoint"
        self.digest = digest
        # One row per document (null sightings), plus one per state entry updated in the batch.
        self._events = create_log(
            "events", "digest binary, doc_id long, sightings long"
        )
        self._collisions = create_log("collisions", "variant string")

    def start(
        self,
        trigger_interval: str | None = None,
        max_files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Resume from the checkpoint, stopping once caught up unless ``trigger_interval`` is set."""
        reader = self.spark.readStream.schema(DOCUMENTS_SCHEMA)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        source_df = reader.parquet(self.landing)
        incoming_df = source_df.select(
            *_locator_columns(source_df),
            self.digest(_normalize_text()).alias("digest"),
            "doc_id",
        )
        # Order by batch timestamp first, so a digest's first-seen document never changes.
        first_seen = F.min(struct("arrived", "doc_id", *LOCATOR_COLUMNS)).alias(
            "holder"
        )
        state_df = (
            incoming_df.withColumn("arrived", current_timestamp())
            .groupBy("digest")
            .agg(first_seen, count("*").alias("sightings"))
            .select(
                "holder.file",
                "holder.row_index",
                "digest",
                "holder.doc_id",
                "sightings",
            )
        )
        events_df = state_df.unionByName(incoming_df, allowMissingColumns=True)
        return start_query(
            events_df, self._check_hits, self.checkpoint, "update", trigger_interval
        )

    def catch_up(self, max_batches: int = CATCH_UP_BATCHES) -> DedupStream:
        """Process all available files in at most ``max_batches`` checkpointed micro-batches."""
        num_files = len(self._landed().inputFiles())
        self.start(max_files_per_batch=ceil(num_files / max_batches)).awaitTermination()
        return self

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` per processed row.

        Each duplicate group keeps the row with the smallest id, regardless of arrival order. Null
        ids sort last, and ties are broken by file order. ``file`` and ``row_index`` locate the
        source row.
        """
        finished_batches = self._collisions.finished_batches()
        docs_df = self._events.read(before=finished_batches).filter(
            col("sightings").isNull()
        )
        members_df = docs_df.join(
            self._collisions.read(before=finished_batches), LOCATOR_COLUMNS, "left"
        )
        members_df = members_df.withColumn("group", struct("digest", "variant"))
        sort_key = struct(
            col("doc_id").isNull().alias("unnamed"), "doc_id", *LOCATOR_COLUMNS
        )
        group_stats = record(first=F.min(sort_key), size=count("*")).alias("of")
        groups_df = members_df.groupBy("group").agg(group_stats)
        duplicate_groups = materialize(groups_df.filter(col("of.size") > 1), "copies")
        joined_df = lookup_join(
            members_df,
            duplicate_groups.rows,
            ["group"],
            dimension_rows=duplicate_groups.count,
            salt_by=LOCATOR_COLUMNS,
        )
        min_sort_key = coalesce("of.first", sort_key)
        return joined_df.select(
            "doc_id",
            min_sort_key["doc_id"].alias("keep_id"),
            coalesce("of.size", lit(1)).alias("group_size"),
            (min_sort_key == sort_key).alias("kept"),
            "digest",
            *LOCATOR_COLUMNS,
        )

    def kept_rows(self, schema: StructType) -> DataFrame:
        """Read the landing directory with ``schema``, excluding known duplicates."""
        duplicates = materialize(
            self.decisions().filter(~col("kept")).select(*LOCATOR_COLUMNS), "dropped"
        )
        source_df = self.spark.read.schema(schema).parquet(self.landing)
        packed_df = source_df.select(pack_row(), *_locator_columns(source_df))
        duplicates_df = broadcast_if_small(duplicates.rows, duplicates.count)
        return unpack_row(packed_df.join(duplicates_df, LOCATOR_COLUMNS, "left_anti"))

    def _check_hits(self, batch_df: DataFrame, batch_id: int) -> None:
        """Log the batch and its collisions: texts that differ from their digest's first-seen text."""
        is_repeated = col("sightings") > 1
        events = self._events.write(batch_id, batch_df, held=count_if(is_repeated))
        if not events.metrics["held"]:
            self._collisions.write(
                batch_id, empty_dataframe(self.spark, self._collisions.schema)
            )
            return
        first_seen_df = events.rows.filter(is_repeated).select(
            "digest", *LOCATOR_COLUMNS
        )
        incoming_df = events.rows.filter(col("sightings").isNull()).select(
            "digest", *LOCATOR_COLUMNS
        )
        hot_keys = find_hot_keys(incoming_df, ["digest"])
        first_locators_df = first_seen_df.select(
            "digest", struct(*LOCATOR_COLUMNS).alias("held_at")
        )
        matches = lookup_join(
            incoming_df,
            first_locators_df,
            ["digest"],
            "inner",
            hot=hot_keys,
            salt_by=LOCATOR_COLUMNS,
        )
        matches = materialize(
            matches.filter(struct(*LOCATOR_COLUMNS) != col("held_at")), "hits"
        )

        first_texts_df = self._fetch(
            first_seen_df, events.metrics["held"], "held"
        ).drop(*LOCATOR_COLUMNS)
        new_texts_df = self._fetch(
            matches.rows.drop("held_at"), matches.count, "variant"
        )
        pairs_df = lookup_join(
            new_texts_df,
            first_texts_df,
            ["digest"],
            hot=hot_keys,
            salt_by=LOCATOR_COLUMNS,
        )
        first_text = coalesce(
            "held", raise_error(f"a file has vanished from {self.landing}")
        )
        self._collisions.write(batch_id, pairs_df.filter(col("variant") != first_text))

    def _fetch(
        self, locators_df: DataFrame, num_locators: int, output_col: str
    ) -> DataFrame:
        """Look up the normalized text for each locator and add it as ``output_col``."""
        source_df = self._landed()
        texts_df = source_df.select(*_locator_columns(source_df), "text")
        files = locators_df.select("file").distinct().take(MAX_NAMED_FILES + 1)
        if len(files) <= MAX_NAMED_FILES:
            texts_df = texts_df.filter(col("file").isin([row.file for row in files]))
        joined_df = texts_df.join(
            broadcast_if_small(locators_df, num_locators), LOCATOR_COLUMNS
        )
        return joined_df.select(
            *locators_df.columns, _normalize_text().alias(output_col)
        )

    def _landed(self) -> DataFrame:
        return self.spark.read.schema(DOCUMENTS_SCHEMA).parquet(self.landing)


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Keep one row per duplicate group, as selected by :meth:`DedupStream.decisions`.

    The input is staged in the shared directory and streamed from there. All columns are preserved.
    """
    spark = docs_df.sparkSession
    casts = {"doc_id": col("doc_id").cast("long"), "text": col("text").cast("string")}
    staged = materialize(docs_df.withColumns(casts), "landing", bulky=True)
    stream = DedupStream(spark, staged.path, scratch_path(spark, "dedup-state"))
    return stream.catch_up().kept_rows(staged.schema)


def _normalize_text() -> Column:
    return regexp_replace(text_or_empty(), IRREGULAR_WHITESPACE_PATTERN, " ")


def _locator_columns(source_df: DataFrame) -> list[Column]:
    metadata = source_df.metadataColumn("_metadata")
    return [
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("row_index"),
    ]
