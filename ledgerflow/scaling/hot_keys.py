"""Detect hot keys, which have too many rows for a single task.

Row counts are estimated from a small sample. The estimates only affect partitioning: every row is
processed, and results are the same whether or not a hot key is detected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, desc, xxhash64

from ledgerflow.session import HOT_KEY_ROWS

SAMPLES_PER_BLOCK = 32
BLOCKS_PER_PARTITION = 8
MAX_BLOCKS = 4096
SAMPLE_SEED = 7


@dataclass(frozen=True)
class HotKeys:
    """Estimated row counts of hot keys, indexed by key hash, and the target rows per block.

    A block holds at least ``1 / MAX_BLOCKS`` of the table and a hot key fills at least one block,
    so there are at most ``MAX_BLOCKS`` of either, regardless of table size.
    """

    sizes: dict[int, int]
    block_rows: int

    def __bool__(self) -> bool:
        return bool(self.sizes)

    def holds(self, keys: Sequence[Column | str]) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return xxhash64(*keys).isin(list(self.sizes))

    @property
    def blocks_of_largest(self) -> int:
        return ceil(max(self.sizes.values()) / self.block_rows)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> HotKeys:
    """Estimate which values of ``keys``, including null, fill at least one block.

    No Spark job runs if ``row_count`` is provided and is below the minimum block size.
    """
    spark = df.sparkSession
    min_block_rows = HOT_KEY_ROWS.get(spark)
    if row_count is not None and row_count < min_block_rows:
        return HotKeys({}, min_block_rows)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = min(MAX_BLOCKS, BLOCKS_PER_PARTITION * num_partitions)
    fraction = sample_fraction(min_block_rows)

    observation = Observation()
    top_keys = (
        df.select(*keys)
        .sample(fraction, SAMPLE_SEED)
        .observe(observation, count("*").alias("count"))
        .groupBy(xxhash64(*keys).alias("hash"))
        .agg((count("*") / fraction).cast("long").alias("size"))
        .filter(col("size") >= min_block_rows)
        .orderBy(desc("size"))
        .take(num_blocks)
    )
    if not top_keys:
        return HotKeys({}, min_block_rows)
    block_rows = max(
        min_block_rows, ceil(observation.get["count"] / fraction / num_blocks)
    )
    return HotKeys(
        {key: size for key, size in top_keys if size >= block_rows}, block_rows
    )


def sample_fraction(block_rows: int) -> float:
    """Return the sampling fraction needed to reliably detect a key with ``block_rows`` rows."""
    return min(1.0, SAMPLES_PER_BLOCK / block_rows)
