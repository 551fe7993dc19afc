"""Base classes for streaming jobs: file ingestion, checkpointing and micro-batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerflow.errors import ConcurrentTableUpdateError
from ledgerflow.plans.audit_log import LogEntry, failures_logged, append_log_entries
from ledgerflow.sources.folders import WriteResult
from ledgerflow.sources.tables import read_stream
from ledgerflow.sources.warehouse import Revision, Warehouse
from ledgerflow.streaming.query import start_query
from ledgerflow.streaming.tables import (
    BatchFolders,
    BatchLog,
    UpsertTable,
    key_range_metrics,
)


class StreamJob(ABC):
    """A job that streams one source table. Its tables and checkpoint share a warehouse directory."""

    name: ClassVar[str]
    source: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark

    def path(self, name: str) -> str:
        return self.warehouse.path(f"streams/{self.name}/{name}")

    def batch_log(
        self, name: str, schema: StructType, order_by: Sequence[str]
    ) -> BatchLog:
        return BatchLog(self.spark, self.path(name), schema, order_by)

    def upsert_table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        *,
        null_keys: bool = False,
    ) -> UpsertTable:
        return UpsertTable(
            self.spark, self.path(name), schema, keys, null_keys=null_keys
        )

    def receive(self, batch_df: DataFrame, batch_id: int, *keys: str) -> WriteResult:
        """Stage a micro-batch so its source files are read once, and collect each key's range."""
        staging = BatchFolders(self.spark, self.path("received"), batch_df.schema)
        return staging.write(batch_id, batch_df, **key_range_metrics(*keys))

    def seed(self) -> None:
        """Write the initial state, if any, for the first micro-batch."""

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming plan. Filters and projections here are pushed down to the scan."""

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the stored tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the maintained table."""

    def start(
        self,
        landing_dir: str,
        trigger_interval: str | None = None,
        max_files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start streaming Parquet files from ``landing_dir``, resuming from the checkpoint.

        The query stops after processing all available data unless ``trigger_interval`` is set.
        """
        with failures_logged(self.warehouse, f"{self.name} stream"):
            self.seed()
            stream_df = read_stream(
                self.spark, landing_dir, self.source, max_files_per_batch
            )
            return start_query(
                self.transform(stream_df),
                self._apply_logged,
                self.path("checkpoint"),
                self.output_mode,
                trigger_interval,
            )

    def _apply_logged(self, batch_df: DataFrame, batch_id: int) -> None:
        with failures_logged(self.warehouse, f"{self.name} stream, batch {batch_id}"):
            self.apply_batch(batch_df, batch_id)


class MaintenanceStream(StreamJob):
    """A stream that starts from a batch-maintained table and can publish a new version of it.

    Its state and checkpoint are scoped to the table version it started from. Once :meth:`publish`
    or a batch job writes a newer version, the next stream starts from that version and reprocesses
    its landing directory, skipping changes already reflected in the table.
    """

    table: ClassVar[str]

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        with failures_logged(warehouse, f"{self.name} stream"):
            self.base = warehouse.versioned(self.table).revise("stream")
        self.epoch = f"from-version-{len(self.base.earlier_loads)}"

    def path(self, name: str) -> str:
        return super().path(f"{self.epoch}/{name}")

    @abstractmethod
    def store(self, revision: Revision) -> None:
        """Write the stream's results as the next version of its table."""

    def publish(self) -> None:
        """Publish the stopped stream's state as the current version for batch jobs and reports."""
        with failures_logged(self.warehouse, f"{self.name} stream, publishing"):
            if self.warehouse.versioned(self.table).loads() != self.base.earlier_loads:
                raise ConcurrentTableUpdateError(
                    f"{self.table} has changed; start the stream again first"
                )
            self.store(self.base)

    def log_batch(self, batch_id: int, write_result: WriteResult) -> None:
        """Record a write's ``ins_row``, ``upd_row`` and ``del_row`` metrics in the audit log."""
        counts = {
            name: write_result.metrics[name]
            for name in ("ins_row", "upd_row", "del_row")
        }
        entry = LogEntry(f"{self.name} stream, batch {batch_id}", **counts)
        append_log_entries(
            self.warehouse, [entry], f"{self.name}-{self.epoch}-{batch_id}"
        )
