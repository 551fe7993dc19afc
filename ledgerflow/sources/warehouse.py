"""Warehouse tables maintained by the jobs.

Tables are plain Parquet, and every kind of write can be retried after a failure without duplicating
rows. There are no cross-table transactions, and each table expects a single writer at a time; only
appends may run concurrently.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import count
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

from ledgerflow.sources import folders
from ledgerflow.sources.folders import WriteResult, read_folders, write_folder
from ledgerflow.sources.schemas import (
    OUTPUT_SCHEMAS,
    SOURCE_SCHEMAS,
    TEXT,
    build_schema,
)
from ledgerflow.sources.tables import Sources, read_table, table_path

LOAD_ID_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")
UPDATED_SOURCES = ("emp", "emp_orders_detail")


@dataclass(frozen=True)
class Table:
    """A report, log or reject table, stored as a directory that any Parquet reader can open."""

    spark: SparkSession
    path: str
    schema: StructType

    def exists(self) -> bool:
        return folders.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return read_folders(
            self.spark, self.schema, [self.path] if self.exists() else []
        )

    def loads(self) -> list[str]:
        return folders.partition_values(self.spark, self.path, "load")

    def read_loads(self, load_ids: Sequence[str]) -> DataFrame:
        """Read the rows appended under any of ``load_ids``.

        Use this to compare two states of a table. Within a query, Spark treats all reads of the
        same directory as the same data.
        """
        existing_ids = set(self.loads())
        paths = [
            f"{self.path}/load={load_id}"
            for load_id in load_ids
            if load_id in existing_ids
        ]
        return read_folders(self.spark, self.schema, paths)

    def replace(self, rows: DataFrame) -> WriteResult:
        """Overwrite the entire table."""
        return write_folder(rows.to(self.schema), self.path)

    def append(
        self, rows: DataFrame, load_id: str | None = None, **metrics: Column
    ) -> WriteResult:
        """Append rows. Reusing a ``load_id`` overwrites that load's partition."""
        mode = "overwrite" if load_id else "append"
        load_id = _validate_load_id(load_id or f"run-{uuid4().hex}")
        partition_path = f"{self.path}/load={load_id}"
        return write_folder(
            rows.to(self.schema), partition_path, mode=mode, metrics=metrics
        )

    def append_loads(self, rows: DataFrame) -> None:
        """Like :meth:`append`, but take each row's load ID from its ``load`` column."""
        loads_df = rows.to(build_schema(self.schema, load=TEXT))
        write_folder(
            loads_df, self.path, partition_by=["load"], partition_overwrite="dynamic"
        )

    def replace_dates(
        self, rows: DataFrame, column: str, days: Sequence[date]
    ) -> tuple[int, int]:
        """Overwrite the partitions for ``days`` and return the deleted and inserted row counts.

        New files are staged before old ones are deleted, so a failed computation changes nothing.
        Dynamic partition overwrite only replaces partitions that receive rows, so the remaining
        requested partitions are emptied afterwards.
        """
        partitions = set(folders.partition_values(self.spark, self.path, column))
        existing_paths = {
            day: f"{self.path}/{column}={day}" for day in days if str(day) in partitions
        }
        deleted_count = (
            read_folders(self.spark, self.schema, [*existing_paths.values()]).count()
            if existing_paths
            else 0
        )
        write_result = write_folder(
            rows.to(self.schema),
            self.path,
            partition_by=[column],
            partition_overwrite="dynamic",
            metrics={"days": collect_set(column)} if existing_paths else None,
        )
        for day, partition_path in existing_paths.items():
            if day not in write_result.metrics["days"]:
                write_folder(
                    folders.empty_dataframe(self.spark, self.schema).drop(column),
                    partition_path,
                )
        return deleted_count, write_result.count


@dataclass(frozen=True)
class Revision:
    """An update to a :class:`VersionedTable`, holding its base snapshot and output path."""

    load_id: str
    earlier_loads: list[str]
    before: DataFrame
    path: str
    schema: StructType

    def store(self, rows: DataFrame, **metrics: Column) -> WriteResult:
        return write_folder(rows.to(self.schema), self.path, metrics=metrics)


@dataclass(frozen=True)
class VersionedTable:
    """A table updated by jobs. Parquet cannot be overwritten while being read, so each snapshot has
    its own ``version=<number>_<load id>`` directory. The latest complete version is current.

    ``initial`` returns the table's contents before the first version is written.
    """

    spark: SparkSession
    path: str
    schema: StructType
    initial: Callable[[], DataFrame]

    def exists(self) -> bool:
        return bool(self._versions())

    def read(self) -> DataFrame:
        return self._state_after(self._versions())

    def loads(self) -> list[str]:
        """Return the load ID of each complete version, oldest first."""
        return [load for _, load in self._versions()]

    def current_folder(self) -> str | None:
        versions = self._versions()
        return self._folder(*versions[-1]) if versions else None

    def revise(self, job: str, load_id: str | None = None) -> Revision:
        """Start the next version. Reusing a ``load_id`` reruns that load from its base snapshot.

        The default ID is numbered from the completed runs of ``job``. Retries of an incomplete run
        get the same ID, even if other jobs update the table in between.
        """
        versions = self._versions()
        version_by_load = {load: number for number, load in versions}
        unused_ids = (
            f"{job}-{run}" for run in count(1) if f"{job}-{run}" not in version_by_load
        )
        load_id = _validate_load_id(load_id or next(unused_ids))
        number = version_by_load.get(
            load_id, max(version_by_load.values(), default=0) + 1
        )
        prior_versions = [version for version in versions if version[0] < number]
        return Revision(
            load_id,
            earlier_loads=[load for _, load in prior_versions],
            before=self._state_after(prior_versions),
            path=self._folder(number, load_id),
            schema=self.schema,
        )

    def _versions(self) -> list[tuple[int, str]]:
        values = folders.partition_values(self.spark, self.path, "version")
        versions = sorted(
            (int(number), load) for number, load in (v.split("_", 1) for v in values)
        )
        return [
            version
            for version in versions
            if folders.is_complete(self.spark, self._folder(*version))
        ]

    def _state_after(self, versions: list[tuple[int, str]]) -> DataFrame:
        if not versions:
            return self.initial()
        return read_folders(self.spark, self.schema, [self._folder(*versions[-1])])

    def _folder(self, number: int, load_id: str) -> str:
        return f"{self.path}/version={number:06d}_{load_id}"


@dataclass(frozen=True)
class Warehouse:
    """Access to the source tables in ``data_dir`` and the output tables under ``root``.

    ``user`` and ``today`` are recorded in the audit log and default to the session's user and date.
    """

    spark: SparkSession
    data_dir: Sources
    root: str
    user: str | None = None
    today: date | None = None

    def source(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str) -> Table:
        return Table(self.spark, self.path(name), OUTPUT_SCHEMAS[name])

    def versioned(self, name: str) -> VersionedTable:
        """Return the versioned table initialized from the source table of the same name."""
        return VersionedTable(
            self.spark, self.path(name), OUTPUT_SCHEMAS[name], lambda: self.source(name)
        )

    def as_sources(self) -> Sources:
        """Return source paths for reports, using the latest versions of staff and order lines."""
        current_paths = {
            name: self.versioned(name).current_folder() for name in UPDATED_SOURCES
        }
        return {
            name: current_paths.get(name) or table_path(self.data_dir, name)
            for name in SOURCE_SCHEMAS
        }


def _validate_load_id(load_id: str) -> str:
    if not LOAD_ID_PATTERN.fullmatch(load_id):
        raise ValueError(f"a load id names a folder and cannot be {load_id!r}")
    return load_id
