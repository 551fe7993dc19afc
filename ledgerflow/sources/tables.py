"""Readers for source tables, each stored as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerflow.functions.logic import explode_records, record
from ledgerflow.sources.folders import empty_dataframe
from ledgerflow.sources.schemas import SOURCE_SCHEMAS

# Either the directory containing the source tables or a mapping of table name to path.
Sources = str | Mapping[str, str]


def table_path(data_dir: Sources, name: str) -> str:
    return (
        data_dir[name]
        if isinstance(data_dir, Mapping)
        else f"{data_dir}/{name}.parquet"
    )


def read_table(spark: SparkSession, data_dir: Sources, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: Sources, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_stream(
    spark: SparkSession,
    landing_dir: str,
    name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` using the schema of source table ``name``."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(landing_dir)


def literal_dataframe(
    spark: SparkSession, schema: StructType, rows: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Build a small metadata DataFrame without starting Python workers. Missing fields are null."""
    if not rows:
        return empty_dataframe(spark, schema)
    records = (record(**{name: row.get(name) for name in schema.names}) for row in rows)
    return (
        spark.range(0, 1, numPartitions=1).select(explode_records(records)).to(schema)
    )
