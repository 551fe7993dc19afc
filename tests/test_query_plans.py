"""Tests for the physical plan properties that keep jobs fast on large tables."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO
from unittest.mock import patch

import pytest

from ledgerflow.operators import portfolio_analysis
from ledgerflow.queries import debt, orders, portfolio, staff
from ledgerflow.scaling.scratch import materialize
from tests.helpers import settings


@pytest.fixture
def plan_of(spark, small_dir):
    """Return a function that gets a report's physical plan with auto-broadcast joins disabled."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 999,
    }

    def explain(report) -> str:
        with settings(spark, conf), redirect_stdout(StringIO()) as stdout:
            report(spark, small_dir).explain()
        return stdout.getvalue()

    return explain


@pytest.mark.parametrize(
    ("report", "scans", "shuffles"),
    [
        (debt.debt_dynamics, 1, 1),
        (debt.debt_movement_summary, 1, 3),
        (debt.debt_growth_streaks, 1, 2),
        (portfolio.portfolio_share, 2, 0),
        (portfolio.top_n_by_share, 2, 1),
        (staff.below_salary_floor, 1, 0),
        (staff.job_change_outcomes, 2, 3),
        (staff.headcount_payroll_by_month, 1, 4),
        (orders.order_lines_net_changes, 2, 2),
    ],
)
def test_scan_and_shuffle_counts(plan_of, report, scans, shuffles):
    plan = plan_of(report)
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (
        scans,
        shuffles,
    )
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)


def test_snapshot_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(portfolio.kpi_snapshot)
    assert "EqualTo(kpi,ACT_OST)" in plan and "EqualTo(date_report,2025-12-31)" in plan
    assert "loaded_at" not in plan


@pytest.mark.parametrize(
    "report",
    [
        debt.debt_top_movers,
        debt.top_debtors_by_share,
        portfolio.top_n_by_share,
        portfolio.top_clients_rank_moves,
        portfolio.portfolio_concentration,
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, report):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(report))


def test_order_pricing_does_not_force_broadcast(plan_of):
    assert "Broadcast" not in plan_of(orders.price_order_lines)


def test_totals_above_threshold_are_not_broadcast(plan_of, as_at_scale):
    assert "Broadcast" not in plan_of(portfolio.portfolio_share)


@pytest.mark.parametrize(
    ("report", "source_scans", "stored_scans", "shuffles"),
    [
        (staff.job_change_outcomes, 2, 2, 6),
        (orders.line_change_images, 2, 2, 5),
        (orders.order_amount_history, 2, 3, 7),
    ],
)
def test_hot_keys_do_not_add_source_scans(
    plan_of, as_at_scale, small_dir, report, source_scans, stored_scans, shuffles
):
    """Three shuffles process the materialized hot-key rows, two of them at the block level."""
    plan = plan_of(report)
    is_source_scan = [
        small_dir in line for line in plan.splitlines() if "FileScan" in line
    ]
    assert (is_source_scan.count(True), is_source_scan.count(False)) == (
        source_scans,
        stored_scans,
    )
    assert plan.count("Exchange hashpartitioning") == shuffles


def test_filter_is_pushed_down_through_salted_join(plan_of, as_at_scale):
    def get_line_discount(spark, data_dir):
        return (
            orders.price_order_lines(spark, data_dir)
            .filter("line_id = 5")
            .select("discount")
        )

    plan = plan_of(get_line_discount)
    assert "_salt" in plan and "EqualTo(line_id,5)" in plan and "price" not in plan


def test_bank_wide_ranking_and_totals_share_one_scan(spark, small_dir):
    with patch.object(
        portfolio_analysis, "materialize", wraps=materialize
    ) as materialize_spy:
        report_df = portfolio.top_clients_bank_wide(spark, small_dir)
    for df in (materialize_spy.call_args.args[0], report_df):
        df.collect()
        with redirect_stdout(StringIO()) as stdout:
            df.explain()
        final_plan = stdout.getvalue().split("== Initial Plan ==")[0]
        assert len(re.findall("FileScan .*c_summ", final_plan)) == 1
