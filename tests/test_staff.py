from __future__ import annotations

from datetime import date

import pytest

from ledgerflow.errors import LedgerflowError, NoBenchmarkError
from ledgerflow.operators import hierarchy, history, history_analysis, payroll
from ledgerflow.sources.schemas import STAFF_SCHEMA
from tests.awkward import generate_edge_case_tables
from tests.helpers import assert_rows_equal, frame

VERSION_COLUMNS = ("job", "date_start", "date_end")


def make_employee(empno, job, sal=None, start=None, end=None, **fields):
    return {
        "empno": empno,
        "job": job,
        "sal": sal,
        "date_start": start,
        "date_end": end,
        **fields,
    }


def test_indexation_updates_only_current_non_benchmark_rows_below_floor(spark):
    cases = [
        (make_employee(1, "PRESIDENT", 5000), 5000),
        (make_employee(2, "CLERK", 800, ename="LEE"), 1000),
        (make_employee(2, "TRAINEE", 500, end="2020-01-01", ename="LEE"), 500),
        (make_employee(3, "ANALYST", 3000, ename="LEE"), 3000),
        (make_employee(4, "CLERK", 1000), 1000),
        (make_employee(5, None, 700), 700),
        (make_employee(6, "CLERK", None), None),
        (make_employee(7, "PRESIDENT", 900), 900),
    ]
    raises_df = payroll.with_raises(frame(spark, "emp", [row for row, _ in cases]))
    expected = [row | {"sal": sal} for row, sal in cases]
    assert_rows_equal(payroll.index_salaries(raises_df), expected)
    assert_rows_equal(payroll.salary_change_report(raises_df), [("LEE", 800, 1000)])


def test_indexation_is_idempotent_with_rounded_salary_floor(spark):
    staff_df = frame(
        spark,
        "emp",
        [make_employee(1, "PRESIDENT", 5000.02), make_employee(2, "CLERK", 1)],
    )
    indexed_df = payroll.index_salaries(payroll.with_raises(staff_df))
    assert payroll.salary_change_report(payroll.with_raises(indexed_df)).isEmpty()


def test_null_benchmark_salary_does_not_fall_back_to_another_employee(spark):
    staff = [
        make_employee(1, "PRESIDENT"),
        make_employee(2, "PRESIDENT", 9000),
        make_employee(3, "CLERK", 1),
    ]
    assert payroll.below_salary_floor(
        payroll.with_raises(frame(spark, "emp", staff))
    ).isEmpty()


def test_benchmark_requires_current_employee(spark):
    with pytest.raises(NoBenchmarkError, match="PRESIDENT"):
        payroll.with_raises(
            frame(spark, "emp", [make_employee(1, "PRESIDENT", 9, end="2020-01-01")])
        )


def test_merge_keeps_same_day_versions_and_lookup_flags_ambiguous_keys(spark):
    changes = [(1, 1, "A", "2024-01-05"), (2, 1, "B", "2024-01-10")]
    changes += [(3, 1, "C", "2024-01-10"), (4, 1, "A", "2024-02-01")]
    merged_df = history.merge_job_changes(
        frame(spark, "emp", [make_employee(1, "A", start="2020-01-01")]),
        frame(spark, "job_changes", changes),
    )
    assert_rows_equal(
        merged_df.select(*VERSION_COLUMNS),
        [
            ("A", "2020-01-01", "2024-01-10"),
            ("B", "2024-01-10", "2024-01-10"),
            ("C", "2024-01-10", "2024-02-01"),
            ("A", "2024-02-01", None),
        ],
    )
    keys_df = frame(spark, "empno long, job string", [(1, "A"), (1, "B"), (1, "Z")])
    assert_rows_equal(
        history.lookup_versions(merged_df, keys_df).select(
            "job", "status", "date_start"
        ),
        [
            ("A", "ambiguous", None),
            ("B", "found", "2024-01-10"),
            ("Z", "missing", None),
        ],
    )


def apply_changes_sequentially(staff: list[dict], changes: list[dict]) -> list[dict]:
    staff = [{name: row.get(name) for name in STAFF_SCHEMA.names} for row in staff]
    latest_dates = {}
    for _, change in sorted({change["seq"]: change for change in changes}.items()):
        empno, job, effective_date = (
            change["empno"],
            change["job"],
            change["effective_date"],
        )
        current = [
            row for row in staff if row["empno"] == empno and row["date_end"] is None
        ]
        if len(current) != 1 or effective_date is None or len(job or "") > 50:
            continue
        min_allowed_date = latest_dates.get(empno, current[0]["date_start"] or date.min)
        latest_dates[empno] = max(min_allowed_date, effective_date)
        if effective_date >= min_allowed_date and job != current[0]["job"]:
            staff.append(current[0] | {"job": job, "date_start": effective_date})
            current[0]["date_end"] = effective_date
    return staff


@pytest.mark.parametrize("seed", [2, 3])
def test_batch_merge_matches_applying_changes_sequentially(spark, either_way, seed):
    tables = generate_edge_case_tables(seed)
    staff_df, changes_df = (
        frame(spark, name, tables[name]) for name in ("emp", "job_changes")
    )
    merged_df = history.merge_job_changes(staff_df, changes_df)
    assert_rows_equal(
        merged_df, apply_changes_sequentially(tables["emp"], tables["job_changes"])
    )


def test_renaming_job_to_same_title_is_noop(spark):
    staff_df = frame(spark, "emp", [make_employee(1, "CLERK")])
    assert history.assess_rename(staff_df, "CLERK", "CLERK", date(2026, 1, 1)).isEmpty()


def test_rename_rejects_title_over_max_length(spark):
    with pytest.raises(LedgerflowError, match="50 characters"):
        history.assess_rename(
            frame(spark, "emp", []), "CLERK", "X" * 51, date(2026, 1, 1)
        )


def test_nested_version_counts_as_overlap_without_creating_gap(spark):
    spans = [
        ("2020-01-01", "2020-01-20"),
        ("2020-01-05", "2020-01-06"),
        ("2020-01-23", None),
    ]
    staff_df = frame(
        spark, "emp", [make_employee(1, "A", None, *span) for span in spans]
    )
    issues_df = history_analysis.find_history_issues(staff_df)
    assert_rows_equal(issues_df.select("overlap_pairs", "gap_days"), [(1, 3)])
    assert_rows_equal(
        history_analysis.job_spells(staff_df),
        [(1, "A", "2020-01-01", "2020-01-20", 2), (1, "A", "2020-01-23", None, 1)],
    )


def test_classifies_reporting_lines_as_complete_broken_or_loop(spark):
    managers = {1: None, 2: 1, 3: 2, 4: 9, 5: 4, 6: 6, 7: 6}
    staff = [make_employee(empno, "CLERK", mgr=mgr) for empno, mgr in managers.items()]
    staff.append(make_employee(9, "CLERK", end="2020-01-01"))
    assert_rows_equal(
        hierarchy.reporting_lines(frame(spark, "emp", staff)),
        [
            (1, None, "complete", 1, 0),
            (2, 1, "complete", 1, 1),
            (3, 2, "complete", 1, 2),
            (4, 9, "broken", 4, 0),
            (5, 4, "broken", 4, 1),
            (6, 6, "loop"),
            (7, 6, "loop"),
        ],
    )
