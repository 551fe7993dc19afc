"""Materialize intermediate results in the cluster's shared checkpoint directory.

Materialized data survives executor loss, truncates the lineage of iterative jobs and gives the
optimizer accurate size statistics for downstream reads.
"""

from __future__ import annotations

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from ledgerflow.sources.folders import WriteResult, write_folder

CHECKPOINT_DIR = "spark.checkpoint.dir"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    app_id = spark.sparkContext.applicationId
    return f"{_shared_scratch_dir(spark).rstrip('/')}/ledgerflow-{app_id}/{label}-{uuid4().hex}"


def materialize(
    rows: DataFrame, label: str, *, bulky: bool = False, **metrics: Column
) -> WriteResult:
    """Write ``rows`` to scratch storage for reuse, aggregating ``metrics`` in the same pass.

    Set ``bulky`` for data about as large as the job's input, where stronger compression pays off.
    """
    path = scratch_path(rows.sparkSession, label)
    codec = "zstd" if bulky else None
    return write_folder(
        rows, path, mode="errorifexists", compression=codec, metrics=metrics
    )


def _shared_scratch_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    return _local_scratch_dir()


@cache
def _local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="ledgerflow-")
