"""Top-N ranking per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

TOP_N = 10


def descending_sort_keys(amount: Column) -> list[Column]:
    """Return descending sort keys for a high-precision decimal column.

    Casting to double preserves order and makes most comparisons much cheaper. The exact decimal
    breaks ties.
    """
    return [amount.cast("double").desc(), amount.desc()]


def top_n(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in ``rnk``.

    For ``n`` up to 1000, Spark rewrites the filter as a window group limit before and after the
    shuffle. Each task emits at most ``n`` rows per group, so a hot key cannot overload one task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rnk", rank).filter(col("rnk") <= n)
