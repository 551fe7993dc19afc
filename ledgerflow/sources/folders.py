"""Read and write Parquet directories on any file system that Spark supports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"


@dataclass
class WriteResult:
    """The output path, schema and observed metrics of a completed write."""

    spark: SparkSession
    path: str
    schema: StructType
    metrics: dict[str, Any]

    @property
    def count(self) -> int:
        return self.metrics["count"]

    @cached_property
    def rows(self) -> DataFrame:
        return read_folders(self.spark, self.schema, [self.path])


def write_folder(
    df: DataFrame,
    path: str,
    *,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    partition_overwrite: str = "static",
    compression: str | None = None,
    metrics: Mapping[str, Column] | None = None,
) -> WriteResult:
    """Write ``df`` as Parquet, collecting the row count and ``metrics`` in the same pass."""
    observation = Observation()
    metric_cols = [value.alias(name) for name, value in (metrics or {}).items()]
    (
        df.observe(observation, F.count("*").alias("count"), *metric_cols)
        .write.option("partitionOverwriteMode", partition_overwrite)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .parquet(
            path,
            mode=mode,
            partitionBy=list(partition_by) or None,
            compression=compression,
        )
    )
    return WriteResult(df.sparkSession, path, df.schema, observation.get)


def read_folders(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Read ``paths`` with the given schema, or return an empty DataFrame if there are none."""
    if not paths:
        return empty_dataframe(spark, schema)
    quoted_names = ("`{}`".format(name.replace("`", "``")) for name in schema.names)
    return spark.read.schema(schema).parquet(*paths).select(*quoted_names)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_struct = lit(None).cast(schema).alias("row")
    return spark.range(1).select(null_struct).select("row.*").filter(lit(False))


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains the success marker of a completed write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the values of the ``column=value`` partition directories directly under ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    prefix = f"{column}="
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path``, since PySpark has no directory listing API."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
