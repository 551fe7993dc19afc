"""Tests for job outputs, logging, idempotency and failure recovery."""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException

from ledgerflow.errors import NoBenchmarkError, SchemaMismatchError, UnknownKpiError
from ledgerflow.operators.debt import summarize_report
from ledgerflow.plans import debt_report, inquiries, orders, staff
from ledgerflow.plans.all_jobs import run_all_jobs
from ledgerflow.plans.progress import Progress
from ledgerflow.plans.top_clients import load_top_clients
from ledgerflow.queries.debt import debt_weekly_catch_up
from ledgerflow.queries.staff import below_salary_floor
from ledgerflow.sources.warehouse import Revision
from tests.helpers import assert_rows_equal, frame, count_input_rows

EARLIER = date(2025, 12, 19)
FRIDAY = date(2025, 12, 26)
MONTH_END = date(2025, 12, 31)
TABLES = {
    "emp_debitor": [
        ("A", "W", 10, EARLIER, "2025-12-19T00:30"),
        ("A", "R", 15, FRIDAY, "2025-12-26T00:30"),
    ],
    "emp_data_client": [
        (1, 1, MONTH_END, "ACT_OST", 30),
        (2, 1, MONTH_END, "ACT_OST", 10),
    ],
    "emp_clients": [(1, "first"), (2, "second")],
    "emp_spr_tb": [(1, "North", "2099-12-31")],
    "emp": [
        {"empno": 1, "ename": "AVERY", "job": "PRESIDENT", "sal": 5000},
        {"empno": 2, "ename": "LEE", "job": "CLERK", "sal": 800, "mgr": 1},
    ],
    "job_changes": [
        (1, 2, "TELLER", FRIDAY),
        (2, 2, "ANALYST", FRIDAY),
        (3, 9, "CLERK", FRIDAY),
    ],
    "emp_orders": [(1, 0), (2, 50)],
    "emp_orders_detail": [(1, 1, 10, 1), (2, 1, 20, 1), (3, 1, 5, 1)],
    "line_changes": [
        (1, "U", 1, 2, 10, 1),
        (2, "D", 2),
        (3, "U", 4, 2, 2, 1),
        (4, "D", 99),
        (5, "X", 3),
        (5, "X", 3),
    ],
}


class Stop(Exception):
    """Simulates an application crash."""


@pytest.fixture
def warehouse(warehouse_of):
    return warehouse_of(**TABLES)


def read_log(warehouse, *columns):
    """Return log rows in order, by default as (error code, inserted, updated, deleted) tuples."""
    log_df = warehouse.table("emp_log").read().orderBy("logged_at", "oper_msg")
    selected_columns = columns or ("er_code", "ins_row", "upd_row", "del_row")
    return [tuple(row) for row in log_df.select(*selected_columns).collect()]


def list_tables(warehouse):
    return {path.name for path in Path(warehouse.root).iterdir()}


def list_parquet_files(warehouse, folder):
    return set(Path(warehouse.path(folder)).rglob("*.parquet"))


def count_rows_by_date(warehouse):
    report_df = warehouse.table("emp_debitor_report").read()
    return dict(report_df.groupBy("actual_date").count().collect())


@contextmanager
def stopped_before_storing(folder):
    """Simulate a crash just before writing a table version whose path contains ``folder``."""
    original_store = Revision.store

    def store_or_crash(revision, rows, **metrics):
        if folder in revision.path:
            Path(revision.path).mkdir(parents=True)
            raise Stop
        return original_store(revision, rows, **metrics)

    with patch.object(Revision, "store", store_or_crash), pytest.raises(Stop):
        yield


def test_reloading_debt_report_overwrites_partition(warehouse):
    debt_report.load_debt_report(warehouse, FRIDAY)
    debt_report.load_debt_report(warehouse, FRIDAY)
    assert count_rows_by_date(warehouse) == {FRIDAY: 5}
    assert read_log(warehouse) == [(None, 5, 0, 0), (None, 5, 0, 5)]
    assert set(read_log(warehouse, "user_namee", "act_date")) == {
        ("tester", date(2026, 1, 5))
    }


def test_empty_reload_clears_only_target_partition(spark, warehouse):
    debt_report.backfill_debt_reports(warehouse, EARLIER, FRIDAY)
    other_files = list_parquet_files(
        warehouse, f"emp_debitor_report/actual_date={FRIDAY}"
    )
    debt_report.reload_debt_report(warehouse, EARLIER, frame(spark, "emp_debitor", []))
    assert count_rows_by_date(warehouse) == {FRIDAY: 5}
    assert (
        list_parquet_files(warehouse, f"emp_debitor_report/actual_date={FRIDAY}")
        == other_files
    )
    assert read_log(warehouse) == [(None, 10, 0, 0), (None, 0, 0, 5)]


def test_backfill_range_without_friday_writes_no_report(warehouse):
    debt_report.backfill_debt_reports(warehouse, date(2025, 12, 20), date(2025, 12, 25))
    assert list_tables(warehouse) == {"emp_log"}


def test_failed_load_is_logged_and_preserves_existing_report(warehouse):
    debt_report.load_debt_report(warehouse, FRIDAY)
    with pytest.raises(AnalysisException):
        debt_report.load_debt_report(
            replace(warehouse, data_dir=warehouse.path("absent")), FRIDAY
        )
    assert count_rows_by_date(warehouse) == {FRIDAY: 5}
    assert read_log(warehouse)[-1] == ("PATH_NOT_FOUND", 0, 0, 0)


def test_catch_up_skips_completed_weeks_and_reruns_uncheckpointed_week(warehouse):
    debt_report.catch_up_debt_reports(
        warehouse, date(2025, 12, 12), EARLIER, weeks_per_step=1
    )
    completed_files = list_parquet_files(
        warehouse, f"emp_debitor_report/actual_date={EARLIER}"
    )
    with patch.object(Progress, "record", side_effect=Stop), pytest.raises(Stop):
        debt_report.catch_up_debt_reports(warehouse, date(2025, 12, 12), FRIDAY)
    for _ in range(2):
        debt_report.catch_up_debt_reports(warehouse, date(2025, 12, 12), FRIDAY)

    assert count_rows_by_date(warehouse) == {EARLIER: 5, FRIDAY: 5}
    assert (
        list_parquet_files(warehouse, f"emp_debitor_report/actual_date={EARLIER}")
        == completed_files
    )
    assert read_log(warehouse, "oper_msg", "ins_row") == [
        ("weekly debt report for 2025-12-12", 0),
        ("weekly debt report for 2025-12-19", 5),
        ("weekly debt report from 2025-12-26 to 2025-12-26: failed", 0),
        ("weekly debt report for 2025-12-26", 5),
    ]


def test_catch_up_totals_match_stored_reports(warehouse_of):
    duplicate_rows = [(None, "W", 10, EARLIER, "2025-12-19T00:30")] * 2
    rows_with_nulls = [
        ("A", "R", None, FRIDAY, "2025-12-26T00:30"),
        ("B", "R", 1, None, "2025-12-01T00:00"),
    ]
    warehouse = warehouse_of(emp_debitor=duplicate_rows + rows_with_nulls)
    empty_week = date(2025, 12, 12)
    (totals_df,) = debt_report.catch_up_debt_reports(
        warehouse, empty_week, FRIDAY, keep_totals=True
    )
    report_df = warehouse.table("emp_debitor_report").read()
    assert_rows_equal(
        totals_df, summarize_report(report_df, [empty_week, EARLIER, FRIDAY]).collect()
    )
    assert read_log(warehouse, "ins_row") == [(0,), (5,), (6,)]
    assert (
        debt_report.catch_up_debt_reports(
            warehouse, empty_week, FRIDAY, keep_totals=True
        )
        == []
    )


def test_catch_up_totals_do_not_rescan_reports(spark, warehouse):
    totals_df = debt_weekly_catch_up(spark, warehouse.data_dir)
    assert totals_df.count() == 52 * 5
    assert not [file for file in totals_df.inputFiles() if "emp_debitor" in file]


def test_catch_up_skips_week_until_scheduled_time(warehouse_of):
    def run_catch_up(debt_rows, now):
        warehouse = warehouse_of(emp_debitor=debt_rows)
        debt_report.catch_up_debt_reports(warehouse, EARLIER, MONTH_END, now=now)
        current_df = (
            warehouse.table("emp_debitor_report").read().filter("period_type = 'R'")
        )
        return dict(current_df.select("actual_date", "c_sum").collect())

    assert run_catch_up(TABLES["emp_debitor"][:1], datetime(2025, 12, 26, 0, 59)) == {
        EARLIER: 10
    }
    scheduled_time_utc = datetime(
        2025, 12, 25, 22, tzinfo=UTC
    )  # 01:00 in the bank's time zone
    assert run_catch_up(TABLES["emp_debitor"], scheduled_time_utc) == {
        EARLIER: 10,
        FRIDAY: 15,
    }


def test_catch_up_skips_future_weeks_by_default(warehouse):
    debt_report.catch_up_debt_reports(warehouse, date(9000, 1, 1), date(9000, 12, 31))
    assert not Path(warehouse.root).exists()


def test_extract_load_is_idempotent_and_rejects_schema_mismatch(warehouse, tmp_path):
    extract_path = tmp_path / "debts.txt"
    extract_path.write_text("A\t26.12.2025\tR\t15\n")
    for _ in range(2):
        debt_report.load_debt_extract(warehouse, str(extract_path), load_id="week-52")
    extract_path.write_text("A\t15\n")
    with pytest.raises(SchemaMismatchError):
        debt_report.load_debt_extract(warehouse, str(extract_path))
    assert_rows_equal(
        warehouse.table("emp_debitor_extract").read(), [("A", FRIDAY, "R", 15)]
    )
    assert read_log(warehouse)[-1] == ("SHAPE_MISMATCH", 0, 0, 0)


def test_unknown_kpi_is_logged_by_name_and_leaves_top_clients_unchanged(warehouse):
    load_top_clients(warehouse, MONTH_END, "ACT_OST")
    files = list_parquet_files(warehouse, "emp_pers_box")
    with pytest.raises(UnknownKpiError):
        load_top_clients(warehouse, MONTH_END, "act_ost")
    assert list_parquet_files(warehouse, "emp_pers_box") == files
    assert read_log(warehouse) == [(None, 2, 0, 0), ("UNKNOWN_KPI", 0, 0, 0)]
    assert all(
        "act_ost" in message
        for message in read_log(warehouse, "oper_msg", "er_msg")[-1]
    )


def test_unreadable_source_leaves_top_clients_unchanged(warehouse):
    load_top_clients(warehouse, MONTH_END, "ACT_OST")
    # Simulate a corrupt source file.
    Path(warehouse.data_dir, "emp_clients.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_top_clients(warehouse, MONTH_END, "ACT_OST")
    assert warehouse.table("emp_pers_box").read().count() == 2


def test_log_write_failure_does_not_mask_original_error(warehouse):
    Path(warehouse.root).touch()
    with pytest.raises(UnknownKpiError) as exc_info:
        load_top_clients(warehouse, MONTH_END, "act_ost")
    assert "emp_log" in exc_info.value.__notes__[0]


def test_indexation_rerun_writes_only_log_row(warehouse):
    staff.index_salaries(warehouse, "PRESIDENT")
    files = list_parquet_files(warehouse, "emp") | list_parquet_files(
        warehouse, "emp_report"
    )
    staff.index_salaries(warehouse, "PRESIDENT")
    assert (
        list_parquet_files(warehouse, "emp")
        | list_parquet_files(warehouse, "emp_report")
        == files
    )
    assert read_log(warehouse) == [(None, 1, 1, 0), (None, 0, 0, 0)]


def test_reports_can_read_latest_staff_version(spark, warehouse):
    assert below_salary_floor(spark, warehouse.as_sources()).count() == 1
    staff.index_salaries(warehouse, "PRESIDENT")
    assert below_salary_floor(spark, warehouse.as_sources()).isEmpty()
    assert below_salary_floor(spark, warehouse.data_dir).count() == 1


def test_indexation_applies_valid_raises_and_rejects_invalid_ones(warehouse_of):
    invalid_employee = {"empno": 3, "ename": "KIM", "job": "X" * 51, "sal": 700}
    warehouse = warehouse_of(emp=[*TABLES["emp"], invalid_employee])
    outcomes_df = staff.index_valid_salaries(warehouse, "PRESIDENT").drop("er_msg")
    assert_rows_equal(
        outcomes_df, [(2, "LEE", 800, 1000), (3, "KIM", 700, 700, "JOB_LENGTH")]
    )
    assert_rows_equal(
        warehouse.versioned("emp").read().select("sal"), zip([5000, 1000, 700])
    )
    assert_rows_equal(warehouse.table("emp_report").read(), [("LEE", 800, 1000)])
    rejects_df = (
        warehouse.table("salary_rejects").read().select("empno", "sal", "refused_sal")
    )
    assert_rows_equal(rejects_df, [(3, 700, 1000)])
    assert read_log(warehouse) == [("JOB_LENGTH", 0, 0, 0), (None, 1, 1, 0)]


def test_inquiries_log_failed_calls_and_write_successful_results(warehouse_of):
    warehouse = warehouse_of(
        emp=[{"empno": 1, "job": "A"}, *[{"empno": 2, "job": 'B "x"\n'}] * 2],
        job_changes=[(1, 1, "A"), (2, 2, 'B "x"\n'), (3, None, "A"), (4, None, "A")],
        all_tab_columns=[
            ("EMP_SH", "T", "C", "DATE", 7, 1),
            ("EMP_SH", "wide", "C" * 96, "DATE", 7),
        ],
    )
    inquiries.look_up_staff(warehouse)
    inquiries.report_schemas(warehouse)
    with pytest.raises(AnalysisException):
        inquiries.report_schemas(replace(warehouse, data_dir=warehouse.path("absent")))

    assert_rows_equal(warehouse.table("emp_lookups").read(), [{"empno": 1, "job": "A"}])
    assert_rows_equal(
        warehouse.table("schema_report").read().select("info"), [("C DATE",)]
    )
    assert read_log(warehouse)[-1] == ("PATH_NOT_FOUND", 0, 0, 0)
    assert_rows_equal(
        inquiries.failed_calls(warehouse).drop("er_msg"),
        [
            ("lookup", 2, 'B "x"\n', None, "TOO_MANY_ROWS"),
            ("lookup", None, "A", None, "NO_DATA"),
            ("schema_report", None, None, "wide", "INFO_LENGTH"),
        ],
    )


def test_unknown_benchmark_job_fails_before_writing_data(warehouse):
    with pytest.raises(NoBenchmarkError):
        staff.index_salaries(warehouse, "KING")
    assert list_tables(warehouse) == {"emp_log"}
    assert read_log(warehouse) == [("NO_BENCHMARK", 0, 0, 0)]


def test_indexation_retry_does_not_duplicate_report_rows(warehouse):
    with stopped_before_storing("emp/version"):
        staff.index_salaries(warehouse, "PRESIDENT")
    assert_rows_equal(warehouse.versioned("emp").read(), TABLES["emp"])
    staff.index_salaries(warehouse, "PRESIDENT")
    assert_rows_equal(warehouse.table("emp_report").read(), [("LEE", 800, 1000)])


def test_job_changes_are_merged_once_per_load_id(warehouse):
    for _ in range(2):
        staff.merge_job_changes(warehouse, load_id="december")
    assert warehouse.versioned("emp").read().count() == 4
    rejects_df = warehouse.table("job_change_rejects").read()
    assert_rows_equal(rejects_df, [(3, 9, "CLERK", FRIDAY, "unknown_employee")])
    assert read_log(warehouse) == [(None, 2, 1, 0)] * 2


def test_incremental_merge_applies_only_new_job_changes(warehouse, warehouse_of):
    with stopped_before_storing("emp/version"):
        staff.merge_job_changes(warehouse, load_id="abandoned")
    staff.merge_job_changes(warehouse)
    warehouse_of(
        **TABLES | {"job_changes": [*TABLES["job_changes"], (4, 2, "LEAD", MONTH_END)]}
    )
    staff.merge_job_changes(warehouse)
    jobs_df = warehouse.versioned("emp").read().select("job")
    assert_rows_equal(jobs_df, zip(["PRESIDENT", "CLERK", "TELLER", "ANALYST", "LEAD"]))
    assert read_log(warehouse)[1:] == [(None, 2, 1, 0), (None, 1, 1, 0)]


def test_incremental_merge_rejects_out_of_order_and_backdated_changes(warehouse_of):
    def run_merge(*changes):
        warehouse = warehouse_of(emp=[{"empno": 1, "job": "A"}], job_changes=changes)
        staff.merge_job_changes(warehouse)
        return warehouse

    run_merge((2, 1, "C", EARLIER), (3, 1, "C", MONTH_END))
    warehouse = run_merge((1, 1, "B", EARLIER), (4, 1, "D", FRIDAY))
    assert_rows_equal(
        warehouse.versioned("emp").read().select("job", "date_end"),
        [("A", EARLIER), ("C",)],
    )
    rejects_df = warehouse.table("job_change_rejects").read().select("seq", "reason")
    assert_rows_equal(rejects_df, [(1, "out_of_order"), (4, "backdated")])


def test_interrupted_jobs_recover_even_if_another_job_ran_in_between(warehouse):
    with stopped_before_storing("emp/version"):
        staff.merge_job_changes(warehouse)
    with stopped_before_storing("emp/version"):
        staff.index_salaries(warehouse, "PRESIDENT")
    staff.rename_job(warehouse, "CLERK", "ASSOCIATE", EARLIER)
    staff.merge_job_changes(warehouse)
    staff.index_salaries(warehouse, "PRESIDENT")

    current_df = (
        warehouse.versioned("emp").read().filter("empno = 2 AND date_end IS NULL")
    )
    assert_rows_equal(current_df.select("job", "sal"), [("ANALYST", 1000)])
    assert_rows_equal(warehouse.table("emp_report").read(), [("LEE", 800, 1000)])
    assert warehouse.table("job_change_rejects").read().count() == 1


def test_load_id_with_path_traversal_is_rejected(warehouse):
    with pytest.raises(ValueError, match="load id"):
        staff.merge_job_changes(warehouse, load_id="../../emp_log")


def test_rename_job_is_idempotent(warehouse):
    for _ in range(2):
        staff.rename_job(warehouse, "CLERK", "ASSOCIATE", MONTH_END)
    assert_rows_equal(
        warehouse.versioned("emp").read().select("job", "date_start", "date_end"),
        [("PRESIDENT",), ("CLERK", None, MONTH_END), ("ASSOCIATE", MONTH_END, None)],
    )
    assert read_log(warehouse) == [(None, 1, 1, 0), (None, 0, 0, 0)]


def test_every_staff_reject_is_logged(warehouse):
    staff.validate_staff(warehouse)
    assert_rows_equal(warehouse.table("emp_accepted").read(), TABLES["emp"][1:])
    assert read_log(warehouse, "er_code", "oper_msg") == [
        ("NO_MGR", "staff validation: employee 1 rejected"),
        (None, "staff validation"),
    ]


def test_line_merge_logs_net_changes_and_deduplicates_rejects(warehouse):
    orders.merge_line_changes(warehouse)
    assert read_log(warehouse) == [(None, 1, 1, 1)]
    rejects_df = warehouse.table("line_change_rejects").read()
    assert_rows_equal(rejects_df.select("seq", "er_code"), [(5, "BAD_OP")])


def get_order_amounts(warehouse):
    return dict(
        warehouse.versioned("emp_orders").read().select("id", "amount").collect()
    )


def test_lines_are_scanned_twice_by_merge_and_once_by_refresh(spark, warehouse_of):
    lines = [(n, 1 + n % 2, 1, 1) for n in range(5000)]
    warehouse = warehouse_of(**TABLES | {"emp_orders_detail": lines})
    orders.maintain_orders(warehouse, changes=frame(spark, "line_changes", []))
    assert (
        count_input_rows(spark, lambda: orders.merge_line_changes(warehouse))
        // len(lines)
        == 2
    )
    assert (
        count_input_rows(spark, lambda: orders.refresh_orders(warehouse)) // len(lines)
        == 1
    )
    assert count_input_rows(spark, lambda: orders.maintain_orders(warehouse)) < 100


def test_line_merge_handles_duplicate_and_null_ids(warehouse_of, either_way):
    line_moves = [(1, "U", 1, 3, 9, 1), *[(2, "U", 1, 4, 7, 1)] * 2]
    warehouse = warehouse_of(
        emp_orders=[(n, 0) for n in range(1, 7)],
        emp_orders_detail=[
            (1, 1, 1, 1),
            (1, 2, 2, 1),
            (None, 6, 4, 1),
            (2, None),
            (3, 5, 8, 1),
        ],
        line_changes=[*line_moves, (3, "D", 2), (None, "D", 3)],
    )
    orders.maintain_orders(warehouse)
    lines_df = (
        warehouse.versioned("emp_orders_detail").read().select("line_id", "id_order")
    )
    assert_rows_equal(lines_df, [(1, 4), (None, 6), (3, 5)])
    assert get_order_amounts(warehouse) == {1: None, 2: None, 3: None, 4: 7, 5: 8, 6: 4}
    assert_rows_equal(warehouse.table("touched_orders").read(), zip(range(1, 6)))
    assert read_log(warehouse) == [(None, -1, 2, 1), (None, 0, 5, 0)]


def test_line_merge_is_idempotent(warehouse):
    orders.merge_line_changes(warehouse)
    files = list_parquet_files(warehouse, "emp_orders_detail")
    orders.merge_line_changes(warehouse)
    assert list_parquet_files(warehouse, "emp_orders_detail") == files
    assert warehouse.table("line_change_rejects").read().count() == 1
    assert read_log(warehouse) == [(None, 1, 1, 1), (None, 0, 0, 0)]


def test_new_discount_and_late_arriving_change_do_not_overwrite_merged_lines(
    warehouse, warehouse_of
):
    orders.maintain_orders(warehouse)
    assert get_order_amounts(warehouse) == {1: 5, 2: 6}
    with_late_change = [*TABLES["line_changes"], (0, "U", 2, 1, 99, 1)]
    warehouse_of(
        **TABLES | {"emp_orders": [(1, 0), (2, 90)], "line_changes": with_late_change}
    )
    orders.maintain_orders(warehouse)
    assert get_order_amounts(warehouse) == {1: 5, 2: 6}
    assert read_log(warehouse)[2:] == [(None, 0, 0, 0)] * 2


def test_deferred_refresh_updates_source_order_of_moved_line(warehouse):
    orders.total_orders(warehouse)
    orders.merge_line_changes(warehouse)
    assert get_order_amounts(warehouse) == {1: 35, 2: None}
    orders.maintain_orders(warehouse)
    assert get_order_amounts(warehouse) == {1: 5, 2: 6}


def test_interrupted_line_merge_commits_no_changes(warehouse):
    with stopped_before_storing("emp_orders_detail/version=000002"):
        orders.maintain_orders(warehouse, load_id="abandoned")
    orders.maintain_orders(warehouse)
    assert get_order_amounts(warehouse) == {1: 5, 2: 6}


def test_retry_updates_source_order_after_crash_between_merge_and_refresh(warehouse):
    with stopped_before_storing("emp_orders/version=000002"):
        orders.maintain_orders(warehouse)
    orders.maintain_orders(warehouse)
    amounts_df = (
        warehouse.versioned("emp_orders").read().select("id", "amount_before", "amount")
    )
    assert_rows_equal(amounts_df, [(1, 35, 5), (2, None, 6)])
    assert warehouse.table("line_change_rejects").read().count() == 1


def test_incremental_run_computes_amount_for_new_order(warehouse, warehouse_of):
    orders.maintain_orders(warehouse)
    warehouse_of(
        emp_orders=[*TABLES["emp_orders"], (3, 10)],
        line_changes=[(6, "I", 7, 3, 10, 1)],
    )
    orders.maintain_orders(warehouse)
    amounts_df = (
        warehouse.versioned("emp_orders").read().select("id", "amount", "touched")
    )
    assert_rows_equal(amounts_df, [(1, 5, False), (2, 6, False), (3, 9, True)])


def test_audit_rows_are_appended_to_log_and_retained_after_failed_merge(warehouse):
    orders.total_orders(warehouse)
    orders.audit_line_changes(warehouse)
    with stopped_before_storing("emp_orders_detail"):
        orders.merge_line_changes(warehouse)
    assert set(read_log(warehouse)) == {
        (None, 0, 2, 0),
        (None, 0, 2, 2),
        ("BAD_OP", 0, 0, 0),
        ("Stop", 0, 0, 0),
    }


def test_pipeline_resumes_from_failed_job(warehouse):
    def run_pipeline(benchmark_job):
        return run_all_jobs(
            warehouse, "close", FRIDAY, MONTH_END, "ACT_OST", benchmark_job
        )

    with pytest.raises(NoBenchmarkError):
        run_pipeline("KING")
    assert run_pipeline("PRESIDENT") == [
        "indexation",
        "line_changes",
        "debt_report",
        "top_clients",
    ]
    assert run_pipeline("PRESIDENT") == []

    assert_rows_equal(
        warehouse.versioned("emp").read().select("job", "sal"),
        [("PRESIDENT", 5000), ("CLERK", 800), ("TELLER", 800), ("ANALYST", 1000)],
    )
    assert read_log(warehouse) == [
        (None, 2, 1, 0),
        ("NO_BENCHMARK", 0, 0, 0),
        (None, 1, 1, 0),
        (None, 1, 1, 1),
        (None, 0, 2, 0),
        (None, 5, 0, 0),
        (None, 2, 0, 0),
    ]
