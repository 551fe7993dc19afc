"""Job history as a type-2 slowly changing dimension.

The staff table has one row per version of an employee's job. A version is valid from ``date_start``
(inclusive) to ``date_end`` (exclusive), and is open while ``date_end`` is null.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    length,
    lit,
    max_by,
    struct,
    when,
)

from ledgerflow.errors import LedgerflowError
from ledgerflow.functions.logic import is_distinct_from, first_matching_label
from ledgerflow.operators.quality import MAX_JOB_LENGTH
from ledgerflow.scaling.joins import lookup_join
from ledgerflow.scaling.running import OrderedGroups, running_last, running_max
from ledgerflow.scaling.scratch import materialize
from ledgerflow.sources.folders import empty_dataframe
from ledgerflow.sources.schemas import (
    ASSESSED_JOB_CHANGE_SCHEMA,
    COPIED_FIELDS_SCHEMA,
    JOB_CHANGE_SCHEMA,
    STAFF_SCHEMA,
)

APPLIED = "applied"
UNCHANGED = "unchanged"


def is_open() -> Column:
    return col("date_end").isNull()


def lookup_versions(staff: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Look up the staff row for each distinct ``(empno, job)`` in ``lookup_keys``.

    A key is ``ambiguous`` when the employee held the job more than once. Both ``ambiguous`` and
    ``missing`` keys get null attributes.
    """
    key_cols = ["empno", "job"]
    attribute_cols = [name for name in STAFF_SCHEMA.names if name not in key_cols]
    versions = staff.groupBy(*key_cols).agg(
        count("*").alias("matches"), *single_row_aggregates(*attribute_cols)
    )
    match_count = coalesce("matches", lit(0))
    status = first_matching_label(
        {"missing": match_count == 0, "found": match_count == 1}, otherwise="ambiguous"
    )
    return (
        lookup_keys.select(*key_cols)
        .distinct()
        .join(versions, key_cols, "left")
        .select(
            *key_cols,
            status.alias("status"),
            match_count.alias("matches"),
            *attribute_cols,
        )
    )


def single_row_aggregates(*columns: str) -> list[Column]:
    """Build aggregates that return each column's value for single-row groups, otherwise null."""
    return [when(count("*") == 1, F.max(name)).alias(name) for name in columns]


def build_employee_states(
    staff: DataFrame, processed: DataFrame | None = None
) -> DataFrame:
    """Build the state used to assess each employee's next change: open version and high-water marks.

    ``settled_seq`` and ``latest_day`` are the maximum ``seq`` and effective date of the accepted
    changes in ``processed``.
    """
    if processed is None:
        processed = empty_dataframe(staff.sparkSession, ASSESSED_JOB_CHANGE_SCHEMA)
    high_water_marks = (
        F.max("seq").alias("settled_seq"),
        F.max("effective_date").alias("latest_day"),
    )
    accepted = processed.filter(_is_accepted()).groupBy("empno").agg(*high_water_marks)
    return _open_versions(staff).join(accepted, "empno", "left")


def employee_states_after(assessed: DataFrame) -> DataFrame:
    """Derive the updated employee states from the output of :func:`assess_changes_from_states`."""
    effective_date = col("effective_date")
    is_applied = col("outcome") == APPLIED
    next_state = struct(
        "open_rows",
        "settled_seq",
        *COPIED_FIELDS_SCHEMA.names,
        when(is_applied, col("job")).otherwise(col("old_job")).alias("open_job"),
        when(is_applied, effective_date)
        .otherwise(col("old_start"))
        .alias("open_start"),
        when(_is_accepted(), effective_date)
        .otherwise(col("latest_day"))
        .alias("latest_day"),
    )
    matched_changes = assessed.filter(col("open_rows").isNotNull())
    return (
        matched_changes.groupBy("empno")
        .agg(max_by(next_state, "seq").alias("at"))
        .select("empno", "at.*")
    )


def assess_job_changes(
    staff: DataFrame, changes: DataFrame, processed: DataFrame | None = None
) -> DataFrame:
    """Determine the ``outcome`` of every change, in ``seq`` order per employee.

    Each row also describes the version the change would close: ``old_job``, ``old_start``, the
    copied columns, and ``is_first`` if that is the employee's stored open row.
    Changes are deduplicated, and any whose ``seq`` is already in ``processed`` are skipped.
    A change that precedes one accepted in ``processed`` is ``out_of_order``.
    """
    deduplicated = changes.select(*JOB_CHANGE_SCHEMA.names).distinct()
    if processed is not None:
        deduplicated = deduplicated.join(processed, "seq", "left_anti")
    assessed = assess_changes_from_states(
        build_employee_states(staff, processed), deduplicated, layout=changes
    )
    return assessed.select(*ASSESSED_JOB_CHANGE_SCHEMA.names)


def assess_changes_from_states(
    initial_states: DataFrame, changes: DataFrame, layout: DataFrame
) -> DataFrame:
    """Assess deduplicated ``changes`` from ``initial_states`` (see :func:`build_employee_states`).

    Rather than replaying changes one by one, three running aggregates track the latest effective
    date, the current job and that job's start date. They share one shuffle, except for hot keys:
    employees with too many changes in ``layout`` for one task.
    """
    effective_date = col("effective_date")
    outcome = col("outcome")
    employee_groups = OrderedGroups(layout, ["empno"], ["seq"])
    df = lookup_join(
        changes, initial_states, ["empno"], hot=employee_groups.hot, salt_by=["seq"]
    )

    rejection_reason = first_matching_label(
        {
            "unknown_employee": col("open_rows").isNull(),
            "no_open_version": col("open_rows") == 0,
            "ambiguous": col("open_rows") > 1,
            "no_date": effective_date.isNull(),
            "job_too_long": length("job") > MAX_JOB_LENGTH,
            "out_of_order": col("seq") <= col("settled_seq"),
        }
    )
    is_pending = outcome.isNull()
    df = df.withColumn("outcome", rejection_reason)

    df = employee_groups.before(
        df, earlier_day=running_max(when(is_pending, effective_date))
    )
    df = df.withColumn(
        "latest_day", greatest("open_start", "latest_day", "earlier_day")
    )
    backdated_outcome = when(effective_date < col("latest_day"), "backdated")
    df = df.withColumn("outcome", coalesce(outcome, backdated_outcome))

    # No-op changes also carry the current job, so it can be read from the last accepted change.
    df = employee_groups.before(
        df, previous=running_last(when(is_pending, struct("job")))
    )
    current_job = when(col("previous").isNull(), col("open_job"))
    current_job = current_job.otherwise(col("previous.job"))
    accepted_outcome = first_matching_label(
        {APPLIED: is_distinct_from(col("job"), current_job)}, otherwise=UNCHANGED
    )
    df = df.withColumns(
        {"old_job": current_job, "outcome": coalesce(outcome, accepted_outcome)}
    )

    df = employee_groups.before(
        df, last_applied=running_max(when(outcome == APPLIED, effective_date))
    )
    old_version_cols = {
        "old_start": coalesce("last_applied", "open_start"),
        "is_first": col("last_applied").isNull(),
    }
    return df.withColumns(old_version_cols)


def job_change_outcomes(staff: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each change with its outcome: applied, unchanged or a rejection reason."""
    old_job = when(_is_accepted(), col("old_job")).alias("old_job")
    return assess_job_changes(staff, changes).select(
        *JOB_CHANGE_SCHEMA.names, "outcome", old_job
    )


def rejected_job_changes(assessed: DataFrame) -> DataFrame:
    """Return the changes rejected by :func:`assess_job_changes`, with the ``reason``."""
    rejected = assessed.filter(~_is_accepted())
    return rejected.select(*JOB_CHANGE_SCHEMA.names, col("outcome").alias("reason"))


def apply_assessed_changes(
    staff: DataFrame, assessed: DataFrame, change_count: int | None = None
) -> DataFrame:
    """Apply the materialized ``assessed`` changes (``change_count`` rows) to the staff table.

    Each applied change inserts the version it closes, and the employee's open row is updated with
    the job and date of their latest change. Same-day changes produce zero-length versions.
    """
    applied = assessed.filter(col("outcome") == APPLIED)
    newly_closed = applied.select(
        "empno",
        *COPIED_FIELDS_SCHEMA.names,
        col("old_job").alias("job"),
        col("old_start").alias("date_start"),
        col("effective_date").alias("date_end"),
    )
    latest_changes = applied.groupBy("empno").agg(
        max_by("job", "seq").alias("new_job"),
        F.max("effective_date").alias("new_start"),
    )
    is_changed = col("new_start").isNotNull()
    open_rows = staff.filter(is_open())
    joined = lookup_join(
        open_rows, latest_changes, ["empno"], dimension_rows=change_count
    )
    still_open = joined.withColumns(
        {
            "job": when(is_changed, col("new_job")).otherwise(col("job")),
            "date_start": coalesce("new_start", "date_start"),
        }
    )
    already_closed = staff.filter(~is_open()).select(*STAFF_SCHEMA.names)
    return already_closed.unionByName(newly_closed).unionByName(
        still_open.select(*STAFF_SCHEMA.names)
    )


def merge_job_changes(staff: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the staff table with a batch of job changes merged in."""
    assessed = materialize(assess_job_changes(staff, changes), "job-changes")
    return apply_assessed_changes(staff, assessed.rows, assessed.count)


def assess_rename(
    staff: DataFrame, old_job: str, new_job: str, effective_date: date
) -> DataFrame:
    """Build the applied changes that rename a job for everyone holding it on ``effective_date``."""
    if len(new_job) > MAX_JOB_LENGTH:
        raise LedgerflowError(
            f"a job has at most {MAX_JOB_LENGTH} characters: {new_job!r}"
        )
    has_started = col("open_start").isNull() | (col("open_start") <= effective_date)
    needs_rename = (col("open_job") == old_job) & lit(old_job != new_job)
    return (
        _open_versions(staff.filter(is_open()))
        .filter((col("open_rows") == 1) & needs_rename & has_started)
        .select(
            lit(0).alias("seq"),
            "empno",
            lit(new_job).alias("job"),
            lit(effective_date).alias("effective_date"),
            lit(APPLIED).alias("outcome"),
            col("open_job").alias("old_job"),
            col("open_start").alias("old_start"),
            lit(True).alias("is_first"),
            *COPIED_FIELDS_SCHEMA.names,
        )
    )


def _is_accepted() -> Column:
    return col("outcome").isin(APPLIED, UNCHANGED)


def _open_versions(staff: DataFrame) -> DataFrame:
    """Return each employee's open row count and values. The values are valid only if the count is 1."""
    aliases = {"job": "open_job", "date_start": "open_start"} | {
        name: name for name in COPIED_FIELDS_SCHEMA.names
    }
    agg_exprs = [
        F.max(when(is_open(), col(source))).alias(alias)
        for source, alias in aliases.items()
    ]
    return staff.groupBy("empno").agg(
        count_if(is_open()).alias("open_rows"), *agg_exprs
    )
