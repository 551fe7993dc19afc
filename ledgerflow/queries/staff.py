"""Salary, job history and hierarchy reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import hierarchy, history, history_analysis, payroll
from ledgerflow.operators.payroll import FLOOR_DIVISOR, KEY_JOB
from ledgerflow.plans import staff as jobs
from ledgerflow.queries.closing import create_empty_warehouse
from ledgerflow.sources.tables import Sources, read_table, read_tables
from ledgerflow.streaming.job_history import JobHistoryStream
from ledgerflow.streaming.replay import replay_source

SCENARIO_DIVISORS = (2, 3, 4, 5, 6)


def _read_staff(spark: SparkSession, data_dir: Sources) -> DataFrame:
    return read_table(spark, data_dir, "emp")


def benchmark_salary(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Return each job's benchmark salary for indexation."""
    return payroll.benchmark_salaries(_read_staff(spark, data_dir))


def below_salary_floor(
    spark: SparkSession,
    data_dir: Sources,
    job: str = KEY_JOB,
    divisor: int = FLOOR_DIVISOR,
) -> DataFrame:
    """Return employees paid below the salary floor, without applying their raises."""
    return payroll.below_salary_floor(
        payroll.with_raises(_read_staff(spark, data_dir), job, divisor)
    )


def index_salaries(
    spark: SparkSession, data_dir: Sources, job: str = KEY_JOB
) -> DataFrame:
    """Index salaries against the benchmark for ``job`` and return the updated staff table."""
    warehouse = create_empty_warehouse(spark, data_dir)
    jobs.index_salaries(warehouse, job)
    return warehouse.versioned(jobs.STAFF_TABLE).read()


def salary_change_report(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Run indexation twice and return the salary change report. The second run adds no rows."""
    warehouse = create_empty_warehouse(spark, data_dir)
    jobs.index_salaries(warehouse, KEY_JOB)
    jobs.index_salaries(warehouse, KEY_JOB)
    return warehouse.table(jobs.SALARY_REPORT_TABLE).read()


def indexation_row_errors(
    spark: SparkSession, data_dir: Sources, job: str = KEY_JOB
) -> DataFrame:
    """Index salaries with constraint checks and return every eligible row, updated or rejected."""
    return jobs.index_valid_salaries(create_empty_warehouse(spark, data_dir), job)


def indexation_cost_by_dept(
    spark: SparkSession,
    data_dir: Sources,
    job: str = KEY_JOB,
    divisor: int = FLOOR_DIVISOR,
) -> DataFrame:
    """Return the projected indexation cost per department."""
    return payroll.cost_by_department(
        payroll.with_raises(_read_staff(spark, data_dir), job, divisor)
    )


def indexation_cost_by_manager(
    spark: SparkSession,
    data_dir: Sources,
    job: str = KEY_JOB,
    divisor: int = FLOOR_DIVISOR,
) -> DataFrame:
    """Return the projected indexation cost for each manager's direct and indirect reports."""
    return hierarchy.compute_raise_cost_by_manager(
        payroll.with_raises(_read_staff(spark, data_dir), job, divisor)
    )


def indexation_scenarios(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Return the raise count and cost per benchmark job, for salary floors from 1/2 to 1/6."""
    return payroll.indexation_scenarios(_read_staff(spark, data_dir), SCENARIO_DIVISORS)


def lookup_versions(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Look up the staff record for each (employee, job) pair in the pending changes."""
    return history.lookup_versions(*read_tables(spark, data_dir, "emp", "job_changes"))


def job_change_outcomes(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Return the outcome of each pending job change without applying it."""
    return history.job_change_outcomes(
        *read_tables(spark, data_dir, "emp", "job_changes")
    )


def job_history_scd2(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Merge the pending job changes as SCD Type 2 and return the updated staff table."""
    warehouse = create_empty_warehouse(spark, data_dir)
    jobs.merge_job_changes(warehouse)
    return warehouse.versioned(jobs.STAFF_TABLE).read()


def rename_job(
    spark: SparkSession,
    data_dir: Sources,
    old_job: str = "CLERK",
    new_job: str = "ASSOCIATE",
    effective_date: date = date(2026, 1, 1),
) -> DataFrame:
    """Rename a job for its current holders and return the updated staff table."""
    warehouse = create_empty_warehouse(spark, data_dir)
    jobs.rename_job(warehouse, old_job, new_job, effective_date)
    return warehouse.versioned(jobs.STAFF_TABLE).read()


def job_history_stream(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Replay all job changes as a stream and return the resulting staff table."""
    return replay_source(JobHistoryStream(create_empty_warehouse(spark, data_dir)))


def split_rejects(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Validate the staff rows and return the union of the accepted and rejected tables."""
    warehouse = create_empty_warehouse(spark, data_dir)
    jobs.validate_staff(warehouse)
    accepted = warehouse.table(jobs.ACCEPTED_TABLE)
    rejected = warehouse.table(jobs.REJECTS_TABLE)
    return accepted.read().unionByName(rejected.read(), allowMissingColumns=True)


def staff_as_of(
    spark: SparkSession, data_dir: Sources, day: date = date(2023, 12, 31)
) -> DataFrame:
    """Return a point-in-time snapshot of the staff as of ``day``."""
    return history_analysis.staff_as_of(_read_staff(spark, data_dir), day)


def headcount_payroll_by_month(
    spark: SparkSession,
    data_dir: Sources,
    first_month: date = date(2020, 1, 1),
    last_month: date = date(2024, 12, 1),
) -> DataFrame:
    """Return month-end headcount and payroll per department for each month in the range."""
    return history_analysis.headcount_by_month(
        _read_staff(spark, data_dir), first_month, last_month
    )


def job_transitions(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Return job transition counts and the average number of days before the transition."""
    return history_analysis.job_transitions(_read_staff(spark, data_dir))


def job_history_check(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Return employees with data quality issues in their job history."""
    return history_analysis.find_history_issues(_read_staff(spark, data_dir))


def job_history_spells(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Return each employee's continuous periods in the same job."""
    return history_analysis.job_spells(_read_staff(spark, data_dir))


def reporting_lines(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Return the root of each current employee's management chain."""
    return hierarchy.reporting_lines(_read_staff(spark, data_dir))
