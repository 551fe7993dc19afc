from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col, collect_set, count, spark_partition_id

from ledgerflow.errors import UnknownPeriodError
from ledgerflow.functions.dates import list_fridays
from ledgerflow.operators import debt, debt_analysis
from ledgerflow.session import BALANCES_PER_TASK, DEBTOR_DATES_PER_TASK, HOT_KEY_ROWS
from tests.helpers import (
    STATIC_PLAN_CONF,
    assert_rows_equal,
    frame,
    groups_per_task,
    count_input_rows,
    settings,
    count_shuffled_rows,
)

FRIDAY = date(2025, 12, 26)
METRIC_COLUMNS = ("company_name", "period_type", "c_sum", "c_sum_last", "dynamicc")


def make_balance_rows(*rows):
    return [
        (name, None, amount, balance_date, *rest)
        for name, balance_date, amount, *rest in rows
    ]


@pytest.mark.parametrize(
    "days",
    [
        ("1998-08-14", "1998-08-07", "1998-07-31", "1998-06-30", "1997-12-31"),
        ("2024-03-31", "2024-03-24", "2024-02-29", "2023-12-31", "2023-12-31"),
        ("2024-01-07", "2023-12-31", "2023-12-31", "2023-12-31", "2023-12-31"),
    ],
)
def test_period_snapshot_dates(spark, days):
    snapshots_df = debt.period_slices(frame(spark, "actual_date date", [days[:1]]))
    assert_rows_equal(
        snapshots_df.select("period_type", "date_srez"), zip("RWMQY", days)
    )


def test_dynamics_leaves_missing_periods_null_and_keeps_debtors_with_null_amounts(
    spark,
):
    rows = [("A", "R", 100), ("A", "R", 50), ("A", "W", 120), ("A", "M", 200)]
    rows += [("B", "W", 70), ("C", "Q", None), ("D", "X", 5)]
    assert_rows_equal(
        debt.debt_dynamics(frame(spark, "emp_debitor", rows), FRIDAY).select(
            *METRIC_COLUMNS
        ),
        [
            ("A", "R", 150, None, None),
            ("A", "W", 150, 120, 30),
            ("A", "M", 150, 200, -50),
            ("A", "Q", 150, None, None),
            ("A", "Y", 150, None, None),
            ("B", "W", None, 70, None),
            ("C", "Q", None, None, None),
        ],
    )


@pytest.mark.parametrize("period", ["R", "m", None])
def test_compare_periods_requires_valid_prior_period(spark, period):
    with pytest.raises(UnknownPeriodError):
        debt.period_compare(frame(spark, "emp_debitor", []), period)


def test_balance_applies_to_all_periods_with_same_snapshot_date(spark):
    debts_df = frame(
        spark,
        "emp_debitor",
        make_balance_rows(("A", "2024-12-31", 10), ("A", "2024-12-27", 7)),
    )
    report_df = debt.compute_dated_debt_dynamics(
        debts_df, [date(2025, 1, 3)] * 2
    ).select(*METRIC_COLUMNS)
    assert_rows_equal(
        report_df, [("A", "W", None, 7), *(("A", label, None, 10) for label in "MQY")]
    )


def test_empty_report_dates_return_no_rows(spark):
    debts_df = frame(spark, "emp_debitor", make_balance_rows(("A", "2024-12-31", 10)))
    assert debt.compute_dated_debt_dynamics(debts_df, []).isEmpty()


def test_non_snapshot_balances_are_filtered_before_shuffle(spark):
    unused_rows = [(f"debtor {n}", "2025-03-07", 1) for n in range(500)]
    debts_df = frame(
        spark,
        "emp_debitor",
        make_balance_rows((None, "2024-12-31", 10), ("A", None, 1), *unused_rows),
    )
    with settings(spark, STATIC_PLAN_CONF):
        report_df = debt.compute_dated_debt_dynamics(
            debts_df, [date(2025, 12, 19), FRIDAY]
        )
        assert 0 < count_shuffled_rows(report_df) < 10
    assert_rows_equal(report_df.select(*METRIC_COLUMNS), [(None, "Y", None, 10)] * 2)


def test_late_arriving_balance_is_excluded_until_next_report(spark):
    rows = make_balance_rows(
        ("A", "2025-12-19", 5, "2025-12-19T00:59"),
        ("A", "2025-12-19", 2, "2025-12-19T01:00"),
    )
    report_df = debt.compute_dated_debt_dynamics(
        frame(spark, "emp_debitor", rows),
        [date(2025, 12, 19), FRIDAY],
        as_first_seen=True,
    )
    weekly_df = report_df.filter("period_type = 'W'").select(
        "actual_date", "c_sum", "c_sum_last"
    )
    assert_rows_equal(weekly_df, [("2025-12-19", 5, None), ("2025-12-26", None, 7)])


def test_missing_week_ends_growth_streak(spark):
    days = ["10-03", "10-10", "10-17", "10-31", "11-07", "11-14", "11-21"]
    rows = make_balance_rows(
        *((None, f"2025-{day}", n * n) for n, day in enumerate(days))
    )
    assert_rows_equal(
        debt_analysis.find_growth_streaks(
            frame(spark, "emp_debitor", rows), min_weeks=2
        ),
        [
            (None, "2025-10-10", "2025-10-17", 2, 4),
            (None, "2025-11-07", "2025-11-21", 3, 27),
        ],
    )


def test_label_check_accepts_any_period_with_matching_snapshot_date(spark):
    debts_df = frame(
        spark, "emp_debitor", [("A", label, 1, "2024-12-31") for label in "WMQY"]
    )
    result_df = debt_analysis.check_period_labels(debts_df, date(2025, 1, 3))
    assert_rows_equal(
        result_df.select("period_type", "expected", "verdict"),
        [("W", "M", "wrong_date"), *((label, label, "ok") for label in "MQY")],
    )


@pytest.fixture
def many_debtors(spark):
    """Yield balances for 1,000 debtors per core on two Fridays, the dates and the debtor count."""
    report_dates = list_fridays(date(2025, 12, 19), FRIDAY)
    num_debtors = 1000 * spark.sparkContext.defaultParallelism
    rows = make_balance_rows(
        *((f"debtor {n}", day, 1) for n in range(num_debtors) for day in report_dates)
    )
    with settings(spark, {DEBTOR_DATES_PER_TASK.key: 400}):
        yield frame(spark, "emp_debitor", rows), report_dates, num_debtors


def test_output_partitions_are_bounded_and_clustered_by_date(many_debtors):
    debts_df, report_dates, num_debtors = many_debtors
    reports_df = debt.compute_dated_debt_dynamics(
        debts_df, report_dates, grouped_by_date=True
    )
    partition_stats_df = reports_df.groupBy(spark_partition_id()).agg(
        count("*"), collect_set("actual_date")
    )
    _, row_counts, partition_dates = zip(*partition_stats_df.collect())
    assert sum(row_counts) == 5 * 2 * num_debtors and max(row_counts) < 5 * 600
    assert sum(map(len, partition_dates)) <= len(partition_dates) + 1


def test_movement_summary_input_partitions_are_bounded(many_debtors):
    debts_df, report_dates, num_debtors = many_debtors
    reports_df = debt.compute_dated_debt_dynamics(debts_df, report_dates)
    partition_counts_df = reports_df.groupBy(spark_partition_id()).count()
    assert max(row_count for _, row_count in partition_counts_df.collect()) < 5 * 600
    weekly_df = debt_analysis.summarize_debt_movements(reports_df).filter(
        "period_type = 'W'"
    )
    assert_rows_equal(
        weekly_df.select("direction", "debtors"),
        [("new", num_debtors), ("unchanged", num_debtors)],
    )


@pytest.mark.parametrize(
    "report",
    [
        lambda df, dates: debt_analysis.summarize_debt_movements(
            debt.compute_dated_debt_dynamics(df, dates)
        ),
        lambda df, dates: debt.compute_dated_debt_dynamics(
            df, dates, as_first_seen=True
        ),
        lambda df, dates: debt.compute_as_of_debt_dynamics(df, dates[-1]),
    ],
    ids=["movement summary", "as first seen", "carried forward"],
)
def test_groups_per_task_are_bounded_for_single_partition_input(
    spark, many_debtors, report
):
    debts_df, report_dates, _ = many_debtors
    coalesced_df = debts_df.withColumn(
        "loaded_at", col("balance_date").cast("timestamp_ntz")
    ).coalesce(1)
    with settings(spark, {**STATIC_PLAN_CONF, BALANCES_PER_TASK.key: 500}):
        assert 0 < groups_per_task(report(coalesced_df, report_dates)) <= 500


@pytest.mark.parametrize("name", ["A", None])
def test_hot_key_is_preaggregated_before_shuffle(spark, name):
    max_amount = 10**16 - 1
    other_rows = [(f"debtor {n}", FRIDAY, n or None) for n in range(100)]
    debts_df = frame(
        spark,
        "emp_debitor",
        make_balance_rows(*[(name, FRIDAY, max_amount)] * 5000, *other_rows),
    )
    with settings(
        spark, {**STATIC_PLAN_CONF, BALANCES_PER_TASK.key: 500, HOT_KEY_ROWS.key: 100}
    ):
        assert count_shuffled_rows(debt.aggregate_daily_debts(debts_df)) < 500
        assert_rows_equal(
            debt.aggregate_daily_debts(debts_df),
            [(name, FRIDAY, 5000 * max_amount), *other_rows],
        )


@pytest.mark.parametrize("name", ["A", None])
@pytest.mark.parametrize(("repeats", "scans"), [(40, 2), (5000, 3)])
def test_weekly_report_size_estimation_uses_single_scan(
    spark, warehouse_of, name, repeats, scans
):
    """A third scan is needed only when a debtor has too many rows for a single task."""
    other_rows = [(f"debtor {n}", FRIDAY, n or None) for n in range(5000)]
    rows = make_balance_rows(*[(name, FRIDAY, 1)] * repeats, *other_rows)
    debts_df = warehouse_of(emp_debitor=rows).source("emp_debitor")

    def run_and_check_report():
        reports_df = debt.compute_dated_debt_dynamics(
            debts_df, [date(2025, 12, 19), FRIDAY]
        )
        current_df = reports_df.filter("period_type = 'R'").select(
            "company_name", "actual_date", "c_sum"
        )
        assert_rows_equal(current_df, [(name, FRIDAY, repeats), *other_rows])

    conf = {
        BALANCES_PER_TASK.key: 500,
        HOT_KEY_ROWS.key: 10,
        "spark.sql.shuffle.partitions": 32,
    }
    with settings(spark, conf):
        assert count_input_rows(spark, run_and_check_report) // len(rows) == scans


@pytest.mark.parametrize("rows", [[], [("A", None, 1)]], ids=["no rows", "no day"])
def test_weekly_reports_without_balances_are_empty(warehouse_of, rows):
    debts_df = warehouse_of(emp_debitor=make_balance_rows(*rows)).source("emp_debitor")
    assert debt.compute_dated_debt_dynamics(
        debts_df, [date(2025, 12, 19), FRIDAY]
    ).isEmpty()
