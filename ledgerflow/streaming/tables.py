"""Tables with idempotent micro-batch writes.

``foreachBatch`` may retry a batch after a failure. Batch n reads only the output of earlier batches
and overwrites only its own folders, so retries are idempotent. Every batch writes to every table
of its job, so batch IDs are contiguous and old folders need not be listed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, rank, row_number
from pyspark.sql.types import StructType

from ledgerflow.scaling.joins import join_null_safe, sparse_join
from ledgerflow.session import SNAPSHOT_BATCHES
from ledgerflow.sources import folders
from ledgerflow.sources.folders import WriteResult
from ledgerflow.sources.schemas import LONG, build_schema

BATCH = "batch"
INITIAL_BATCH = -1


@dataclass(frozen=True)
class BatchFolders:
    """A Parquet dataset with one ``batch=<id>`` partition per micro-batch."""

    spark: SparkSession
    path: str
    schema: StructType

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH}={batch_id}"

    def write(self, batch_id: int, rows: DataFrame, **metrics: Column) -> WriteResult:
        return folders.write_folder(
            rows.to(self.schema), self.folder(batch_id), metrics=metrics
        )

    def read(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the batch ID partition column."""
        schema = build_schema(self.schema, **{BATCH: LONG})
        if not batch_ids:
            return folders.empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, batch_ids))

    def finished_from(self, start_id: int, before: int | None) -> list[int]:
        """Return the IDs of consecutive completed batches, starting at ``start_id``."""
        return list(
            takewhile(lambda n: n != before and self._is_finished(n), count(start_id))
        )

    def last(self, before: int | None = None) -> list[int]:
        """Return a list containing the latest completed batch ID, or an empty list if none."""
        all_ids = sorted(
            map(int, folders.partition_values(self.spark, self.path, BATCH))
        )
        batch_ids = [n for n in all_ids if before is None or n < before]
        while batch_ids and not self._is_finished(batch_ids[-1]):
            batch_ids.pop()
        return batch_ids[-1:]

    def _is_finished(self, batch_id: int) -> bool:
        return folders.is_complete(self.spark, self.folder(batch_id))


class BatchLog:
    """An append-only table with tiered compaction.

    Recent batches are periodically compacted into one segment sorted by ``sort_columns``, together
    with any preceding segments that span no more batches. A read therefore opens only a few recent
    batches and a number of segments logarithmic in the total batch count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        sort_columns: Sequence[str],
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.order = list(sort_columns)
        self._batches = BatchFolders(spark, f"{path}/batches", schema)
        self._folds = f"{path}/folds"

    def write(self, batch_id: int, rows: DataFrame, **metrics: Column) -> WriteResult:
        write_result = self._batches.write(batch_id, rows, **metrics)
        segments = self._folded(before=batch_id)
        span = range(segments[-1].stop if segments else 0, batch_id + 1)
        if len(span) >= SNAPSHOT_BATCHES.get(self.spark):
            paths = list(map(self._batches.folder, span))
            while segments and len(segments[-1]) <= len(span):
                paths.append(self._fold_folder(segments[-1]))
                span = range(segments.pop().start, span.stop)
            merged = folders.read_folders(self.spark, self.schema, paths)
            folders.write_folder(merged.orderBy(*self.order), self._fold_folder(span))
        return write_result

    def read(self, before: int | None = None) -> DataFrame:
        segments, uncompacted_ids = self._parts(before)
        paths = [
            *map(self._fold_folder, segments),
            *map(self._batches.folder, uncompacted_ids),
        ]
        return folders.read_folders(self.spark, self.schema, paths)

    def finished_batches(self) -> int:
        segments, uncompacted_ids = self._parts(None)
        return sum(map(len, segments)) + len(uncompacted_ids)

    def unseen(self, incoming: WriteResult, key: str, batch_id: int) -> DataFrame:
        """Return the rows of ``incoming`` whose key does not appear in an earlier batch.

        ``incoming`` must have been written with :func:`key_range_metrics`. Only the key column is
        scanned, and only within the batch's key range. For a sequence number, this lets Parquet
        statistics skip all history older than the batch's oldest late-arriving record.
        """
        existing_keys = (
            self.read(before=batch_id).filter(in_key_range(incoming, key)).select(key)
        )
        return incoming.rows.join(existing_keys, key, "left_anti")

    def _parts(self, before: int | None) -> tuple[list[range], list[int]]:
        segments = self._folded(before)
        return segments, self._batches.finished_from(
            segments[-1].stop if segments else 0, before
        )

    def _folded(self, before: int | None) -> list[range]:
        """Return the batch ranges of the widest completed segments, contiguous from batch 0."""
        names = folders.partition_values(self.spark, self._folds, "span")
        spans = [range(*map(int, name.split("_"))) for name in names]
        segments = [range(0)]
        for span in sorted(spans, key=lambda span: (span.start, -span.stop)):
            is_eligible = span.start == segments[-1].stop and (
                before is None or span.stop <= before
            )
            if is_eligible and folders.is_complete(self.spark, self._fold_folder(span)):
                segments.append(span)
        return segments[1:]

    def _fold_folder(self, span: range) -> str:
        return f"{self._folds}/span={span.start}_{span.stop}"


class UpsertTable:
    """A merge-on-read table with one row per key, where each batch writes only its changed keys.

    Changes are periodically compacted into a full snapshot sorted by key, after which older folders
    are no longer read. Set ``null_keys`` to match keys with null-safe equality.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        *,
        null_keys: bool = False,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self.null_keys = null_keys
        self._changes = BatchFolders(spark, f"{path}/changes", schema)
        self._snapshots = BatchFolders(spark, f"{path}/snapshots", schema)

    def seed(self, build_snapshot: Callable[[], DataFrame]) -> None:
        """Write the initial snapshot unless a snapshot already exists."""
        if not self._snapshots.last():
            self._snapshots.write(
                INITIAL_BATCH, build_snapshot().sortWithinPartitions(*self.keys)
            )

    def upsert(self, batch_id: int, rows: DataFrame, **metrics: Column) -> WriteResult:
        """Insert ``rows``, replacing any existing rows with the same keys."""
        write_result = self._changes.write(batch_id, rows, **metrics)
        snapshot_ids = self._snapshots.last(before=batch_id)
        if batch_id - max(snapshot_ids, default=INITIAL_BATCH) >= SNAPSHOT_BATCHES.get(
            self.spark
        ):
            merged = self._read(snapshot_ids, batch_id + 1)
            self._snapshots.write(batch_id, merged.sortWithinPartitions(*self.keys))
        return write_result

    def add(self, batch_id: int, deltas: DataFrame) -> WriteResult:
        """Add ``deltas``, one row per key, to a table whose non-key columns are all sums.

        ``deltas`` is evaluated twice, so it should be cheap, such as sums over a stored batch.
        """
        existing = self.read(batch_id, matching=deltas.select(*self.keys))
        sums = [
            F.sum(name).alias(name)
            for name in existing.columns
            if name not in self.keys
        ]
        return self.upsert(
            batch_id, existing.unionByName(deltas).groupBy(*self.keys).agg(*sums)
        )

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the table state prior to batch ``before``, or the current state by default.

        ``matching`` holds distinct values of some key columns, and ``where`` is a key predicate
        pushed down to the scans. Both filters are applied before row versions are resolved.
        """
        return self._read(self._snapshots.last(before), before, matching, where)

    def first_changes(self) -> DataFrame | None:
        """Return the earliest change for each key, or None once batches have been compacted."""
        if max(self._snapshots.last(), default=INITIAL_BATCH) > INITIAL_BATCH:
            return None
        changes = self._changes.read(self._changes.finished_from(0, None))
        batch_rank = rank().over(Window.partitionBy(*self.keys).orderBy(BATCH))
        earliest = changes.withColumn("_turn", batch_rank).filter(col("_turn") == 1)
        return earliest.select(*self.schema.names)

    def _read(
        self,
        snapshot_ids: list[int],
        before: int | None,
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Merge the latest change for each changed key with the snapshot rows for all other keys.

        A snapshot is much larger than a batch, so a sparse join avoids shuffling most of it.
        """
        batch_ids = self._changes.finished_from(
            max(snapshot_ids, default=INITIAL_BATCH) + 1, before
        )
        snapshot = self._snapshots.read(snapshot_ids)
        changes = self._changes.read(batch_ids)
        if where is not None:
            snapshot = snapshot.filter(where)
            changes = changes.filter(where)
        if matching is not None:
            matched = self._join(
                snapshot.union(changes),
                matching,
                "left_semi",
                sparse=bool(snapshot_ids),
            )
            return self._newest(matched, snapshot_ids, batch_ids)
        sparse = bool(snapshot_ids and batch_ids)
        unchanged = self._join(
            snapshot, changes.select(*self.keys), "left_anti", sparse=sparse
        )
        return unchanged.select(*self.schema.names).union(
            self._newest(changes, [], batch_ids)
        )

    def _newest(
        self, rows: DataFrame, snapshot_ids: list[int], batch_ids: list[int]
    ) -> DataFrame:
        """Return the latest version of each key across a snapshot and its subsequent batches.

        Duplicate keys are preserved within the snapshot, or when there is only one change batch.
        With multiple batches, changes are deduplicated to one row per key.
        """
        recency_window = Window.partitionBy(*self.keys).orderBy(desc(BATCH))
        rows = rows.withColumns(
            {
                "_age": rank().over(recency_window),
                "_row": row_number().over(recency_window),
            }
        )
        if snapshot_ids and batch_ids:
            rows = rows.filter(col("_age") == 1)
        if len(batch_ids) > 1:
            rows = rows.filter((col("_row") == 1) | col(BATCH).isin(snapshot_ids))
        return rows.select(*self.schema.names)

    def _join(
        self, rows: DataFrame, keys: DataFrame, how: str, sparse: bool = False
    ) -> DataFrame:
        if sparse:
            return sparse_join(rows, keys, keys.columns, how, null_safe=self.null_keys)
        if self.null_keys:
            return join_null_safe(rows, keys, keys.columns, how)
        return rows.join(keys, keys.columns, how)


def key_range_metrics(*keys: str) -> dict[str, Column]:
    """Build write metrics that capture the minimum and maximum of each key column."""
    return {key: array(F.min(key), F.max(key)) for key in keys}


def in_key_range(write_result: WriteResult, key: str) -> Column:
    return col(key).between(*write_result.metrics[key])
