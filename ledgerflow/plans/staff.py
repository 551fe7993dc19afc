"""Jobs that update or validate the staff table, ``emp``.

An update writes its side tables first and the next version of ``emp`` last, all under one load ID.
Retrying a failed job therefore overwrites its partial output.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, format_string, lit

from ledgerflow.operators import history, payroll, quality
from ledgerflow.plans.audit_log import audited, append_log_rows
from ledgerflow.scaling.scratch import materialize
from ledgerflow.sources.folders import WriteResult
from ledgerflow.sources.warehouse import Revision, Warehouse

STAFF_TABLE = "emp"
SALARY_REPORT_TABLE = "emp_report"
SALARY_REJECTS_TABLE = "salary_rejects"
JOB_CHANGE_LOG_TABLE = "job_change_log"
JOB_REJECTS_TABLE = "job_change_rejects"
ACCEPTED_TABLE = "emp_accepted"
REJECTS_TABLE = "emp_rejects"


def index_salaries(
    warehouse: Warehouse,
    job: str,
    divisor: int = payroll.FLOOR_DIVISOR,
    load_id: str | None = None,
    rules: Sequence[quality.Rule] = (),
) -> DataFrame:
    """Raise salaries to a fraction of the reference job's salary, and report old and new values.

    A raise that would violate one of ``rules`` is skipped, logged and written to the reject table;
    the other raises are still applied. Returns the outcome for every row eligible for a raise.
    """
    message = f"salary indexation against {job}"
    with audited(warehouse, message) as entry:
        revision = warehouse.versioned(STAFF_TABLE).revise("indexation", load_id)
        raises = payroll.reject_invalid_raises(
            payroll.with_raises(revision.before, job, divisor), rules
        )
        is_rejected = col("er_code").isNotNull()
        if rules:
            _record_rejected_raises(
                warehouse, raises.filter(is_rejected), message, revision.load_id
            )
        report = payroll.salary_change_report(raises)
        if report.isEmpty():
            entry.oper_msg += ": nobody is raised"
        else:
            n_raised = (
                warehouse.table(SALARY_REPORT_TABLE)
                .append(report, revision.load_id)
                .count
            )
            revision.store(payroll.index_salaries(raises))
            entry.upd_row = entry.ins_row = n_raised
    eligible = raises.filter(col("raised") | is_rejected).withColumnRenamed(
        "sal", "old_sal"
    )
    return eligible.select("empno", "ename", "old_sal", "new_sal", "er_code", "er_msg")


def index_valid_salaries(
    warehouse: Warehouse,
    job: str,
    divisor: int = payroll.FLOOR_DIVISOR,
    load_id: str | None = None,
) -> DataFrame:
    """Index salaries, rejecting raises that would violate the staff table's validation rules."""
    return index_salaries(warehouse, job, divisor, load_id, quality.staff_rules())


def merge_job_changes(warehouse: Warehouse, load_id: str | None = None) -> None:
    """Apply the pending job changes to the staff history, quarantining invalid ones.

    Every change is recorded with its outcome, and later runs skip recorded changes. A change that
    arrives after a newer one was accepted for the same employee is rejected as ``out_of_order``.
    """
    with audited(warehouse, "job changes") as entry:
        revision = warehouse.versioned(STAFF_TABLE).revise("job-changes", load_id)
        changes = warehouse.source("job_changes")
        processed = processed_job_changes(warehouse, revision)
        outcomes = history.assess_job_changes(revision.before, changes, processed)
        logged = record_job_changes(warehouse, revision, outcomes)
        revision.store(
            history.apply_assessed_changes(revision.before, logged.rows, logged.count)
        )
        entry.ins_row, entry.upd_row = (
            logged.metrics["versions"],
            logged.metrics["employees"],
        )


def processed_job_changes(warehouse: Warehouse, revision: Revision) -> DataFrame:
    """Return the job changes processed before ``revision``, with their outcomes."""
    return warehouse.table(JOB_CHANGE_LOG_TABLE).read_loads(revision.earlier_loads)


def record_job_changes(
    warehouse: Warehouse, revision: Revision, outcomes: DataFrame
) -> WriteResult:
    """Write the outcomes for ``revision`` to the change log and its rejects to the reject table."""
    is_applied = col("outcome") == history.APPLIED
    logged = warehouse.table(JOB_CHANGE_LOG_TABLE).append(
        outcomes,
        revision.load_id,
        versions=count_if(is_applied),
        employees=count_if(is_applied & col("is_first")),
    )
    rejects = history.rejected_job_changes(logged.rows)
    warehouse.table(JOB_REJECTS_TABLE).append(rejects, revision.load_id)
    return logged


def rename_job(
    warehouse: Warehouse,
    old_job: str,
    new_job: str,
    effective_date: date,
    load_id: str | None = None,
) -> None:
    """Rename a job for all employees who currently hold it, keeping the old title as history."""
    with audited(warehouse, f"rename of job {old_job} to {new_job}") as entry:
        revision = warehouse.versioned(STAFF_TABLE).revise("rename", load_id)
        renames = history.assess_rename(
            revision.before, old_job, new_job, effective_date
        )
        outcomes = materialize(renames, "renames")
        if outcomes.count:
            staff = history.apply_assessed_changes(
                revision.before, outcomes.rows, outcomes.count
            )
            revision.store(staff)
        entry.ins_row = entry.upd_row = outcomes.count


def validate_staff(warehouse: Warehouse) -> None:
    """Split the staff table into accepted and rejected rows, and log every reject."""
    message = "staff validation"
    with audited(warehouse, message) as entry:
        staff = warehouse.versioned(STAFF_TABLE).read()
        accepted, rejected = quality.split_rejects(staff, quality.staff_rules())
        entry.ins_row = warehouse.table(ACCEPTED_TABLE).replace(accepted).count
        rejects = warehouse.table(REJECTS_TABLE).replace(rejected).rows
        log_message = format_string(f"{message}: employee %d rejected", "empno").alias(
            "oper_msg"
        )
        append_log_rows(warehouse, rejects.select("er_code", "er_msg", log_message))


def _record_rejected_raises(
    warehouse: Warehouse, rejected: DataFrame, message: str, load_id: str
) -> None:
    rejects = warehouse.table(SALARY_REJECTS_TABLE).append(rejected, load_id).rows
    log_message = format_string(
        "%s: raise of employee %d refused", lit(message), "empno"
    )
    entries = rejects.select("er_code", "er_msg", log_message.alias("oper_msg"))
    append_log_rows(warehouse, entries, f"{load_id}-refusals")
