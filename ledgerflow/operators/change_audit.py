"""Audit counts of order line changes by user and time period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hour,
    lit,
    make_dt_interval,
    when,
)

from ledgerflow.operators.orders import DELETE, INSERT, UPDATE, change_rules
from ledgerflow.operators.quality import first_error
from ledgerflow.sources.schemas import LOG_ENTRY_SCHEMA

LATE_AFTER_HOURS = 24
AUDIT_COLUMNS = ("seq", "op", "line_id", "user_namee", "changed_at")


def change_audit(changes: DataFrame, message: str) -> DataFrame:
    """Build audit log rows with counts per user and day, plus one row per rejected change."""
    error = col("error")
    return (
        _assessed(changes.select(*AUDIT_COLUMNS))
        .groupBy(
            "user_namee",
            col("changed_at").cast("date").alias("act_date"),
            when(error.isNotNull(), col("seq")).alias("seq"),
            error["er_code"].alias("er_code"),
            error["er_msg"].alias("er_msg"),
        )
        .agg(*_counts_per_op())
        .withColumn("oper_msg", lit(message))
        .select(*LOG_ENTRY_SCHEMA.names)
    )


def count_hourly_changes(changes: DataFrame) -> DataFrame:
    """Count valid changes by operation, invalid changes and late arrivals per hour and user."""
    changed_at = col("changed_at")
    # Build from the date and hour, because truncating would depend on the session time zone.
    midnight = changed_at.cast("date").cast("timestamp_ntz")
    hour_start = midnight + make_dt_interval(hours=hour(changed_at))
    is_late = col("loaded_at") > changed_at + make_dt_interval(
        hours=lit(LATE_AFTER_HOURS)
    )
    return (
        _assessed(changes.select(*AUDIT_COLUMNS, "loaded_at"))
        .groupBy(hour_start.alias("hour_start"), "user_namee")
        .agg(
            *_counts_per_op(),
            count("error").alias("bad_row"),
            count_if(is_late).alias("late_row"),
        )
    )


def _assessed(changes: DataFrame) -> DataFrame:
    return changes.distinct().withColumn("error", first_error(change_rules()))


def _counts_per_op() -> list[Column]:
    op_by_column = {"ins_row": INSERT, "upd_row": UPDATE, "del_row": DELETE}
    is_valid = col("error").isNull()
    return [
        count_if(is_valid & (col("op") == op)).alias(name)
        for name, op in op_by_column.items()
    ]
