"""End-to-end run of the year-end close."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans.all_jobs import run_all_jobs
from ledgerflow.plans.audit_log import LOG_TABLE
from ledgerflow.queries.closing import (
    DEBT_REPORT_DATE,
    MAIN_KPI,
    YEAR_END,
    create_empty_warehouse,
)
from ledgerflow.sources.tables import Sources


def all_jobs_run(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Run the staff jobs, stop, resume with orders and reports, and return the audit log."""
    warehouse = replace(create_empty_warehouse(spark, data_dir), today=YEAR_END)
    run_jobs = partial(
        run_all_jobs, warehouse, "year-end", DEBT_REPORT_DATE, YEAR_END, MAIN_KPI
    )
    run_jobs(stop_after="indexation")
    run_jobs()
    audit_log = warehouse.table(LOG_TABLE).read().orderBy("logged_at")
    return audit_log.select(
        "act_date", "oper_msg", "er_code", "ins_row", "upd_row", "del_row"
    )
