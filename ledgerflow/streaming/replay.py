"""Replay a stored table through a streaming job to backfill its state."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerflow.functions.dates import timestamp_ntz_literal
from ledgerflow.streaming.job import StreamJob

DEFAULT_DELIVERY_COUNT = 3


def split_by_arrival(rows: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split the rows into ``num_splits`` consecutive, equal-width ranges of ``loaded_at``.

    The first range has no lower bound and includes null timestamps, and the last has no upper
    bound, so every row falls in exactly one split regardless of the boundaries.
    """
    loaded_at = col("loaded_at")
    min_ts, max_ts = rows.agg(F.min(loaded_at), F.max(loaded_at)).first()
    if min_ts is None:
        return [rows]
    bounds = (
        timestamp_ntz_literal(min_ts + (max_ts - min_ts) * n / num_splits)
        for n in range(1, num_splits)
    )
    bound_checks = [
        lit(True),
        *(loaded_at.isNotNull() & (loaded_at >= bound) for bound in bounds),
        lit(False),
    ]
    return [
        rows.filter(gte_lower & ~gte_upper)
        for gte_lower, gte_upper in pairwise(bound_checks)
    ]


def replay_source(
    job: StreamJob,
    num_deliveries: int = DEFAULT_DELIVERY_COUNT,
    rows: DataFrame | None = None,
) -> DataFrame:
    """Replay ``rows`` (default: the job's source) in arrival order and return the job's result.

    The job processes each delivery and stops, then resumes from its checkpoint for the next.
    More files can later be written to the same landing directory, ``job.path("landing")``.
    """
    landing_dir = job.path("landing")
    rows = job.warehouse.source(job.source) if rows is None else rows
    mode = "errorifexists"
    for delivery in split_by_arrival(rows, num_deliveries):
        delivery.write.parquet(landing_dir, mode=mode)
        mode = "append"
        job.start(landing_dir).awaitTermination()
    return job.result()
