"""Helpers for operators that are written as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array, col, lit, struct, transform

ROW_COLUMN = "row"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    An expression that is only assigned to a Python variable is re-evaluated for each element of a
    higher-order array function that uses it, which makes the cost quadratic in the text length.
    """
    return transform(array(value), lambda x: func(x))[0]


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def pack_row() -> Column:
    """Pack all input columns into one struct to avoid name collisions with intermediate columns."""
    return struct("*").alias(ROW_COLUMN)


def unpack_row(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Undo :func:`pack_row` and add ``extra_columns``, replacing input columns of the same name."""
    row = col(ROW_COLUMN)
    for name, value in extra_columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias(ROW_COLUMN)).select(f"{ROW_COLUMN}.*")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
