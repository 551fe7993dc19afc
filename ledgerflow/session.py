"""SparkSession setup for the CLI, and the session settings used by the library."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer tuning parameter that affects query plans but never results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Minimum row count for a key to be split across tasks.
HOT_KEY_ROWS = Setting("spark.ledgerflow.hotKeyRows", 10_000)
# Broadcast threshold, in rows, for tables with fixed-width rows and a known row count.
BROADCAST_ROWS = Setting("spark.ledgerflow.broadcastRows", 200_000)
# Maximum size of a broadcast Bloom filter of keys, in 64-bit words.
KEY_FILTER_WORDS = Setting("spark.ledgerflow.keyFilterWords", 1_000_000)
# Number of micro-batches after which a streaming table is compacted into a new snapshot.
SNAPSHOT_BATCHES = Setting("spark.ledgerflow.snapshotBatches", 20)
# Target number of balances per task when summing debt by debtor and day.
BALANCES_PER_TASK = Setting("spark.ledgerflow.balancesPerTask", 1_500_000)
# Target number of (debtor, date) pairs per task when building debt reports for multiple dates.
DEBTOR_DATES_PER_TASK = Setting("spark.ledgerflow.debtorDatesPerTask", 400_000)

SESSION_DEFAULTS = {
    # Capturing the Python call site of every expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs rerun the same plans, so cache more generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Per-branch sketches are small. Above this many groups, Spark uses sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Row counts for writes are delivered through this queue, which drops events when full.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
}


def build_session(
    app_name: str = "ledgerflow",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    settings = {**SESSION_DEFAULTS, **(conf or {})}
    builder = SparkSession.builder.appName(app_name).config(map=settings)
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
