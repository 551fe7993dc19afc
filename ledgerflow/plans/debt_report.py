"""Debt load jobs. The report table, ``emp_debitor_report``, is partitioned by report date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit

from ledgerflow.functions.dates import to_bank_time, get_report_due_time, list_fridays
from ledgerflow.operators.debt import (
    compute_dated_debt_dynamics,
    debt_dynamics,
    summarize_report,
)
from ledgerflow.plans.audit_log import audited, failures_logged, append_log_rows_by_load
from ledgerflow.plans.progress import Progress
from ledgerflow.scaling.scratch import materialize
from ledgerflow.sources.extract import read_extract
from ledgerflow.sources.warehouse import Warehouse

REPORT_TABLE = "emp_debitor_report"
EXTRACT_TABLE = "emp_debitor_extract"
WEEKLY_RUN = "weekly debt report"
WEEKS_PER_STEP = 26


def load_debt_report(warehouse: Warehouse, report_date: date) -> None:
    """Overwrite the ``report_date`` partition using the balances labelled for that report."""
    with audited(warehouse, f"debt report for {report_date}") as entry:
        report = debt_dynamics(warehouse.source("emp_debitor"), report_date)
        entry.del_row, entry.ins_row = _replace(warehouse, report, [report_date])


def reload_debt_report(
    warehouse: Warehouse, report_date: date, debts: DataFrame | None = None
) -> None:
    """Overwrite one date's partition from dated balances (default: all). Empty input clears it."""
    with audited(warehouse, f"debt report reload for {report_date}") as entry:
        balances = warehouse.source("emp_debitor") if debts is None else debts
        report = compute_dated_debt_dynamics(balances, [report_date])
        entry.del_row, entry.ins_row = _replace(warehouse, report, [report_date])


def backfill_debt_reports(warehouse: Warehouse, start: date, end: date) -> None:
    """Overwrite every Friday's report from ``start`` to ``end``, aggregating the balances once."""
    with audited(warehouse, f"debt report backfill from {start} to {end}") as entry:
        if dates := list_fridays(start, end):
            debts = warehouse.source("emp_debitor")
            reports = compute_dated_debt_dynamics(debts, dates, grouped_by_date=True)
            entry.del_row, entry.ins_row = _replace(warehouse, reports, dates)


def catch_up_debt_reports(
    warehouse: Warehouse,
    start: date,
    end: date,
    weeks_per_step: int = WEEKS_PER_STEP,
    now: datetime | None = None,
    *,
    keep_totals: bool = False,
) -> list[DataFrame]:
    """Run every Friday report from ``start`` to ``end`` that is due and not yet complete.

    A report is due at 01:00 on its Friday and includes only balances loaded before then. Reports
    due after ``now`` (default: the current time) are deferred to a later call. Partially written
    reports are overwritten. Fridays are processed in batches of ``weeks_per_step``, with one pass
    over the data per batch, and progress is recorded after each batch.

    Each batch reads its stored reports once to log their row counts. With ``keep_totals``, the same
    pass also computes totals per snapshot, which are returned as one small DataFrame per batch.
    """
    progress, now = Progress(warehouse, WEEKLY_RUN), to_bank_time(now)
    pending = progress.unfinished(
        [
            str(day)
            for day in list_fridays(start, end)
            if get_report_due_time(day) <= now
        ]
    )
    totals = []
    for offset in range(0, len(pending), weeks_per_step):
        batch = pending[offset : offset + weeks_per_step]
        dates = [date.fromisoformat(iso_date) for iso_date in batch]
        with failures_logged(warehouse, f"{WEEKLY_RUN} from {dates[0]} to {dates[-1]}"):
            debts = warehouse.source("emp_debitor")
            reports = compute_dated_debt_dynamics(
                debts, dates, as_first_seen=True, grouped_by_date=True
            )
            _replace(warehouse, reports, dates)
            summary = summarize_report(warehouse.table(REPORT_TABLE).read(), dates)
            if keep_totals:
                summary = materialize(summary, "slice-totals").rows
                totals.append(summary)
            _log_per_friday(warehouse, summary)
            progress.record(batch)
    return totals


def load_debt_extract(
    warehouse: Warehouse, folder: str, load_id: str | None = None
) -> None:
    """Append a headerless text extract of debts to its table, failing on a schema mismatch."""
    with audited(warehouse, f"debt extract {folder}") as entry:
        table = warehouse.table(EXTRACT_TABLE)
        extract = read_extract(warehouse.spark, folder, table.schema)
        entry.ins_row = table.append(extract, load_id).count


def _replace(
    warehouse: Warehouse, report: DataFrame, dates: Sequence[date]
) -> tuple[int, int]:
    return warehouse.table(REPORT_TABLE).replace_dates(report, "actual_date", dates)


def _log_per_friday(warehouse: Warehouse, summary: DataFrame) -> None:
    """Log each Friday's row count under its own load ID, so a retry overwrites the entry."""
    message = concat_ws(" for ", lit(WEEKLY_RUN), "actual_date").alias("oper_msg")
    load_id = concat_ws("-", lit("weekly"), "actual_date").alias("load")
    append_log_rows_by_load(
        warehouse,
        summary.groupBy(message, load_id).agg(F.sum("ins_row").alias("ins_row")),
    )
