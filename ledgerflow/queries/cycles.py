"""Maintenance cycles that apply batch and streaming updates to a table and report on each stage."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from ledgerflow.functions.dates import timestamp_ntz_literal
from ledgerflow.functions.money import sum_money
from ledgerflow.operators.payroll import KEY_JOB, staff_by_job
from ledgerflow.plans import orders, staff
from ledgerflow.queries.closing import create_empty_warehouse
from ledgerflow.sources.tables import Sources
from ledgerflow.sources.warehouse import Warehouse
from ledgerflow.streaming.job_history import JobHistoryStream
from ledgerflow.streaming.orders import OrderTotalsStream
from ledgerflow.streaming.replay import replay_source

# Each batch run receives all line changes loaded before its timestamp. The last run is a rerun.
BATCH_RUNS = (datetime(2025, 11, 1), datetime(2025, 12, 1), datetime(2025, 12, 1))


def staff_maintenance_cycle(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Report headcount and payroll per job at each maintenance stage.

    The stages are the initial state, salary indexation, job changes and a job rename.
    """
    warehouse = create_empty_warehouse(spark, data_dir)

    def build_report() -> DataFrame:
        return staff_by_job(warehouse.versioned(staff.STAFF_TABLE).read())

    reports = [build_report()]
    staff.index_salaries(warehouse, KEY_JOB)
    reports.append(build_report())
    stream = JobHistoryStream(warehouse)
    replay_source(stream)
    stream.publish()
    reports.append(build_report())
    staff.rename_job(warehouse, "CLERK", "ASSOCIATE", date(2026, 1, 1))
    return _union_stage_reports([*reports, build_report()], first=0)


def order_maintenance_cycle(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Report line counts, reject counts and the total order amount at each maintenance stage.

    The stages are three overlapping batch runs, then a stream of the remaining changes.
    """
    warehouse = create_empty_warehouse(spark, data_dir)
    changes = warehouse.source("line_changes")
    lines = warehouse.versioned(orders.LINES_TABLE)
    reports = []
    for run_at in BATCH_RUNS:
        earlier_loads = lines.loads()
        batch_df = changes.filter(col("loaded_at") < timestamp_ntz_literal(run_at))
        orders.maintain_orders(warehouse, changes=batch_df)
        reports.append(_order_metrics(warehouse, earlier_loads))

    earlier_loads = lines.loads()
    stream = OrderTotalsStream(warehouse)
    replay_source(
        stream,
        rows=changes.filter(col("loaded_at") >= timestamp_ntz_literal(BATCH_RUNS[-1])),
    )
    stream.publish()
    return _union_stage_reports(
        [*reports, _order_metrics(warehouse, earlier_loads)], first=1
    )


def _order_metrics(warehouse: Warehouse, earlier_loads: Sequence[str]) -> DataFrame:
    """Return current table metrics and the number of lines changed since ``earlier_loads``."""
    lines = warehouse.versioned(orders.LINES_TABLE)
    applied = warehouse.table(orders.APPLIED_TABLE).read_loads(
        lines.loads()[len(earlier_loads) :]
    )
    rejects = warehouse.table(orders.LINE_REJECTS_TABLE)
    dfs_by_metric = {
        "changed_lines": applied,
        "rejects": rejects.read_loads(rejects.loads()),
        "n_lines": lines.read(),
    }
    counts = [
        df.agg(count("*")).scalar().alias(name) for name, df in dfs_by_metric.items()
    ]
    total = warehouse.versioned(orders.ORDERS_TABLE).read().agg(sum_money("amount"))
    return total.toDF("total_amount").select(*counts, "total_amount")


def _union_stage_reports(reports: Sequence[DataFrame], first: int) -> DataFrame:
    stage_dfs = (
        df.select(lit(n).alias("stage"), "*") for n, df in enumerate(reports, first)
    )
    return reduce(DataFrame.union, stage_dfs)
