"""Test reports on small datasets against manually calculated results.

The inputs cover each rule's edge cases: null groups, ties, zero totals and exact cutoff times.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerflow.queries.registry import REPORTS
from tests.helpers import assert_rows_equal, write_sources

FRIDAY, LAST_FRIDAY = "2025-12-26", "2025-12-19"
YEAR_END = "2025-12-31"
NOVEMBER = "2025-11-30"
SEPTEMBER = "2025-09-30"
LAST_YEAR = "2024-12-31"
ASSETS, DEPOSITS = "ACT_OST", "PSV_OST"


def make_employee(empno, job, sal=None, **fields):
    return {"empno": empno, "job": job, "sal": sal, **fields}


def make_employee_version(empno, job, date_start, date_end=None, **fields):
    return make_employee(empno, job, date_start=date_start, date_end=date_end, **fields)


LABELLED_BALANCES = [
    ("A", "R", 10),
    ("A", "R", 10),
    ("A", "M", 25),
    ("a", "R", None),
    (None, "M", -3),
]
BRANCHES = [
    (1, "open", "2099-12-31"),
    (2, "renamed", "2024-01-01"),
    (2, "new name", "2099-12-31"),
    (3, "closed", "2023-12-31"),
    (4, "undated", None),
]
PAYROLL = [
    make_employee(1, "PRESIDENT", 5000.03, deptno=1),
    make_employee(2, "CLERK", 999.99, deptno=1),
    make_employee(3, "CLERK", 1000.01, deptno=1),
    make_employee(4, None, 10),
    make_employee(5, "CLERK", 1, deptno=1, date_end="2020-01-01"),
    make_employee(6, "TRAINEE", None, deptno=2),
]
LINES = [(1, 1, 10, 1), (2, 1, 20, 1), (3, None, 5, None)]
LINE_CHANGES = [
    (1, "U", 1, 2, 10, 1),
    (2, "U", 1, 1, 10, 1),
    (3, "D", 2),
    (3, "D", 2),
    (4, "U", 4, 1, 7, 1),
    (5, "I", 3, None, 5, None),
    (6, "D", 9),
    (7, "u", 1),
    (8, "I", 3, None, 6, None),
]

EXAMPLES = {}


def example(name, expected, **tables):
    EXAMPLES[name] = (tables, expected)


example(
    "debt_by_period",
    emp_debitor=[*LABELLED_BALANCES, ("", None, 1)],
    expected=[
        ("A", "R", 20, 2),
        ("A", "M", 25, 1),
        ("a", "R", None, 1),
        (None, "M", -3, 1),
        ("", None, 1, 1),
    ],
)
example(
    "period_compare",
    emp_debitor=[*LABELLED_BALANCES, ("B", "W", 1), ("B", "m", 1)],
    expected=[("A", 20, 25, -5), ("a", None, None, None), (None, None, -3, None)],
)
example(
    "debt_report_stream",
    emp_debitor=[
        ("A", "M", 25, None, "2025-01-01T00:00"),
        (None, "M", -3, None, "2025-06-01T00:00"),
        ("A", "R", 20, None, "2025-12-01T00:00"),
    ],
    expected=[
        ("A", FRIDAY, FRIDAY, "R", 20, None, None),
        ("A", FRIDAY, LAST_FRIDAY, "W", 20, None, None),
        ("A", FRIDAY, NOVEMBER, "M", 20, 25, -5),
        ("A", FRIDAY, SEPTEMBER, "Q", 20, None, None),
        ("A", FRIDAY, LAST_YEAR, "Y", 20, None, None),
        (None, FRIDAY, NOVEMBER, "M", None, -3, None),
    ],
)
example(
    "debt_dynamics_carry_forward",
    emp_debitor=[
        ("A", None, 4, "2025-10-01"),
        ("A", None, 3, "2025-12-10"),
        ("A", None, 3, "2025-12-10"),
        ("A", None, 9, "2025-12-12"),
        ("A", None, None, "2025-12-17"),
        ("too late", None, 1, "2025-12-18"),
    ],
    expected=[
        ("A", "R", "2025-12-17", None, 9, None, None),
        ("A", "W", "2025-12-10", "2025-12-10", 9, 6, 3),
        ("A", "M", NOVEMBER, "2025-10-01", 9, 4, 5),
        ("A", "Q", SEPTEMBER, None, 9, None, None),
        ("A", "Y", LAST_YEAR, None, 9, None, None),
    ],
)
example(
    "debt_movement_summary",
    emp_debitor=[
        *((name, None, 5, LAST_FRIDAY) for name in ("up", "down", None, "gone")),
        ("up", None, 6, FRIDAY),
        ("down", None, 0, FRIDAY),
        (None, None, 5, FRIDAY),
        ("gone", None, None, FRIDAY),
    ],
    expected=[
        *((LAST_FRIDAY, period, "new", 4, 20, None) for period in "WMQY"),
        *((FRIDAY, period, "new", 3, 11, None) for period in "MQY"),
        (FRIDAY, "W", "growing", 1, 6, 5),
        (FRIDAY, "W", "repaying", 1, 0, 5),
        (FRIDAY, "W", "unchanged", 1, 5, 5),
        (FRIDAY, "W", "gone", 1, None, 5),
    ],
)
example(
    "debt_top_movers",
    emp_debitor=[
        *((name, "R", 7) for name in (None, "a", "B", "same", "repaid")),
        *((name, "W", 5) for name in (None, "a", "B")),
        ("same", "W", 7),
        ("repaid", "Y", 10),
    ],
    expected=[
        ("W", "growing", 1, "B", 7, 5, 2),
        ("W", "growing", 2, "a", 7, 5, 2),
        ("W", "growing", 3, None, 7, 5, 2),
        ("Y", "repaying", 1, "repaid", 7, 10, -3),
    ],
)
example(
    "debt_restatements",
    emp_debitor=[
        ("A", None, 1, FRIDAY, "2025-12-26T00:59:59.999999"),
        ("A", None, 2, FRIDAY, "2025-12-26T01:00"),
        (None, None, None, FRIDAY, "2025-12-29T00:00"),
        ("in time", None, 5, FRIDAY, "2025-12-25T23:00"),
        ("no Friday", None, 5, "2025-12-25", "2025-12-29T00:00"),
    ],
    expected=[(FRIDAY, "A", 1, 1, 3, 0), (FRIDAY, None, 1, None, None, 3)],
)
example(
    "debt_aging",
    emp_debitor=[
        ("A", None, 100, LAST_YEAR),
        ("A", None, 70, "2025-06-30"),
        ("A", None, 150, "2025-09-26"),
        ("A", None, 0, "2025-10-01"),
        ("A", None, 130, LAST_FRIDAY),
        ("A", None, 200, FRIDAY),
        (None, None, 50, SEPTEMBER),
        (None, None, -10, NOVEMBER),
        (None, None, 5, FRIDAY),
        ("repaid", None, 0, FRIDAY),
    ],
    expected=[("A", 200, 130, 130, 130, 50), (None, 5, 0, 0, 0, 0)],
)
example(
    "top_debtors_by_share",
    emp_debitor=[
        (None, None, 2, FRIDAY),
        ("A", None, 2, FRIDAY),
        ("B", None, -1, FRIDAY),
        ("zero", None, 0, FRIDAY),
        ("A", None, 1, LAST_FRIDAY),
        ("B", None, -1, LAST_FRIDAY),
    ],
    expected=[
        (FRIDAY, 1, "A", 2, 66.67),
        (FRIDAY, 2, None, 2, 66.67),
        (FRIDAY, 3, "B", -1, -33.33),
        (LAST_FRIDAY, 1, "A", 1, None),
        (LAST_FRIDAY, 2, "B", -1, None),
    ],
)
example(
    "debtor_name_variants",
    emp_debitor=[
        ("acme ltd", "R", 1),
        (" ACME\u00a0\tLtd", "R", 2),
        ("Acme Ltd", "W", 4),
        ("Acme Ltd", "W", 4),
        ("b", "W", 1),
        ("B", "W", 1),
        (" ", "R", 1),
    ],
    expected=[
        ("acme ltd", "acme ltd", "Acme Ltd", 3, 3),
        (" ACME\u00a0\tLtd", "acme ltd", "Acme Ltd", 3, 3),
        ("Acme Ltd", "acme ltd", "Acme Ltd", 3, 3),
        ("b", "b", "B", 2, None),
        ("B", "b", "B", 2, None),
    ],
)
example(
    "debtor_client_exposure",
    emp_debitor=[
        ("ONE", "R", 1),
        ("one ", "R", 2),
        ("two", "R", 5),
        ("none", "R", None),
    ],
    emp_clients=[(1, "One"), (2, "Two"), (3, "TWO")],
    emp_data_client=[
        (1, 1, NOVEMBER, ASSETS, 10),
        (1, 2, NOVEMBER, ASSETS, 20),
        (1, 1, YEAR_END, DEPOSITS, 7),
        (2, 1, NOVEMBER, ASSETS, 7),
    ],
    expected=[("one", 3, 1, 1, 30, None), ("two", 5, 2), ("none", None, 0)],
)
example(
    "debt_trend_forecast",
    emp_debitor=[
        ("A", None, 10, "2025-11-28"),
        ("A", None, 20, "2025-12-05"),
        ("A", None, 40, LAST_FRIDAY),
        ("A", None, 50, FRIDAY),
        *(("three weeks", None, 1, day) for day in ("2025-12-12", LAST_FRIDAY, FRIDAY)),
    ],
    expected=[("A", 4, 10.0, 60.0)],
)
example(
    "active_branches",
    emp_spr_tb=BRANCHES,
    emp_data_client=[(1, 2, NOVEMBER, ASSETS, 1), (1, 2, YEAR_END, ASSETS, 0)],
    expected=[
        (*BRANCHES[0], 0, None),
        (*BRANCHES[1], 1, NOVEMBER),
        (*BRANCHES[2], 1, NOVEMBER),
    ],
)
example(
    "top_clients_bank_wide",
    emp_clients=[(2, "known")],
    emp_data_client=[
        *((2, branch, YEAR_END, ASSETS, 1) for branch in (1, 2, None)),
        (1, 1, YEAR_END, ASSETS, 3),
        (None, 1, YEAR_END, ASSETS, 6),
        (1, 1, YEAR_END, DEPOSITS, -4),
        (None, 1, YEAR_END, DEPOSITS, 4),
    ],
    expected=[
        (YEAR_END, ASSETS, 1, 1, None, 1, 3, 25),
        (YEAR_END, ASSETS, 2, 2, "known", 2, 3, 25),
        (YEAR_END, DEPOSITS, 1, 1, None, 1, -4, None),
    ],
)
example(
    "top_clients_rank_moves",
    emp_data_client=[
        *((client, 1, NOVEMBER, ASSETS, 5) for client in (1, 2, 3, 4)),
        *(
            (client, 1, YEAR_END, ASSETS, amount)
            for client, amount in [(1, 8), (2, 9), (3, 7), (5, 7)]
        ),
        (6, None, YEAR_END, ASSETS, 99),
    ],
    expected=[
        *(
            (NOVEMBER, ASSETS, 1, client, client, None, "entered")
            for client in (1, 2, 3, 4)
        ),
        (YEAR_END, ASSETS, 1, 1, 2, 1, "down"),
        (YEAR_END, ASSETS, 1, 2, 1, 2, "up"),
        (YEAR_END, ASSETS, 1, 3, 3, 3, "same"),
        (YEAR_END, ASSETS, 1, 4, None, 4, "left"),
        (YEAR_END, ASSETS, 1, 5, 4, None, "entered"),
    ],
)
example(
    "portfolio_concentration",
    emp_data_client=[
        (client, None, YEAR_END, ASSETS, amount)
        for client, amount in [(1, 4), (1, -1), (2, 1), (3, -5), (None, 9)]
    ],
    expected=[(YEAR_END, ASSETS, None, 2, 4, 0.75, 1.0, 0.625)],
)
example(
    "portfolio_dynamics",
    emp_data_client=[
        (1, 1, YEAR_END, ASSETS, 4),
        (1, 2, YEAR_END, ASSETS, 4),
        (1, 1, NOVEMBER, ASSETS, 0),
        (1, 1, LAST_YEAR, ASSETS, 10),
        (2, 1, SEPTEMBER, ASSETS, None),
        (3, 1, "2025-10-31", ASSETS, 1),
    ],
    expected=[(1, ASSETS, 8, 0, None, 10, 8, None, -2), (2, ASSETS)],
)
example(
    "portfolio_totals",
    emp_spr_tb=BRANCHES,
    emp_data_client=[
        *((1, branch, YEAR_END, ASSETS, 10) for branch in (1, 2, 3, 4, None)),
        (None, 2, YEAR_END, DEPOSITS, 5),
    ],
    expected=[
        (YEAR_END, "branch", 1, 1, 10, None),
        (YEAR_END, "branch", 2, 1, 10, 5),
        (YEAR_END, "bank", None, 1, 20, 5),
    ],
)
example(
    "portfolio_cumulative_share",
    emp_data_client=[
        (client, 1, YEAR_END, ASSETS, amount)
        for client, amount in [(3, 1), (2, 1), (1, 3), (1, -2), (4, 0), (None, 9)]
    ],
    expected=[
        (ASSETS, 1, 1, 1, 1, 33.33),
        (ASSETS, 2, 1, 2, 2, 66.67),
        (ASSETS, 3, 1, 3, 3, 100),
    ],
)
example(
    "portfolio_unmatched_balances",
    emp_spr_tb=BRANCHES,
    emp_clients=[(1, None)],
    emp_data_client=[
        (None, None, None, "act_ost", 1),
        (None, None, None, ASSETS, 2),
        (None, None, YEAR_END, ASSETS, None),
        *((9, branch, YEAR_END, ASSETS, 4) for branch in (None, 9, 3, 4, 2)),
        (1, 2, YEAR_END, ASSETS, 5),
        (1, 1, YEAR_END, ASSETS, 6),
    ],
    expected=[
        (None, "bad_kpi", 1, 1),
        (None, "no_date", 1, 2),
        (YEAR_END, "no_amount", 1, None),
        (YEAR_END, "unknown_branch", 2, 8),
        (YEAR_END, "closed_branch", 2, 8),
        (YEAR_END, "unknown_client", 1, 4),
        (YEAR_END, "doubled_branch", 1, 5),
        (YEAR_END, "ok", 1, 6),
    ],
)
example(
    "benchmark_salary",
    emp=[*PAYROLL, make_employee(2, "CLERK", 500), make_employee(7, "TRAINEE", 300)],
    expected=[
        ("PRESIDENT", 1, 1, 5000.03, 5000.03, 5000.03),
        ("CLERK", 2, 2, 999.99, 500, 1000.01),
        ("TRAINEE", 2, 6, None, 300, 300),
    ],
)
example(
    "indexation_cost_by_dept",
    emp=PAYROLL,
    expected=[
        (1, 3, 1, 7000.03, 7000.05, 0.02),
        (None, 1, 0, 10, 10, 0),
        (2, 1, 0, None, None, 0),
    ],
)
example(
    "indexation_scenarios",
    emp=[
        make_employee(1, "A", 100.01),
        make_employee(2, "A", 1),
        make_employee(3, "B"),
        make_employee(4, "B", 25),
    ],
    expected=[
        ("A", 2, 100.01, 50.01, 1, 25.01),
        ("A", 3, 100.01, 33.34, 1, 8.34),
        ("A", 4, 100.01, 25, 0, 0),
        ("A", 5, 100.01, 20, 0, 0),
        ("A", 6, 100.01, 16.67, 0, 0),
        *(("B", divisor, None, None, 0, 0) for divisor in range(2, 7)),
    ],
)
example(
    "staff_as_of",
    emp=[
        *[make_employee_version(1, "BOSS", "2023-12-31", ename="AVERY", mgr=1)] * 2,
        make_employee_version(2, "A", "2020-01-01", mgr=1),
        make_employee_version(2, "B", "2021-01-01", "2024-01-01"),
        make_employee_version(3, "C", "2020-01-01", mgr=2),
        make_employee_version(4, "left that day", "2020-01-01", "2023-12-31"),
        make_employee_version(5, "undated", None),
    ],
    expected=[
        (1, 1, "AVERY", "BOSS", None, None, 1, "AVERY", "BOSS"),
        (2, 2),
        (3, 1, None, "C", None, None, 2),
    ],
)
example(
    "headcount_payroll_by_month",
    emp=[
        make_employee_version(1, "A", "2024-10-31", "2024-12-31", sal=10),
        make_employee_version(1, "B", "2024-11-01", "2024-12-01", sal=30),
        make_employee_version(2, "A", "2024-11-30"),
        make_employee_version(3, "reversed", "2024-12-31", "2024-01-01", sal=99),
    ],
    expected=[
        ("2024-10-31", None, 1, 10),
        ("2024-11-30", None, 2, 30),
        (LAST_YEAR, None, 1, None),
    ],
)
example(
    "job_transitions",
    emp=[
        *[make_employee_version(1, "A", "2020-01-01", "2020-01-03")] * 2,
        make_employee_version(1, None, "2020-01-03", "2020-01-04"),
        make_employee_version(1, "A", "2020-01-04", "2020-01-09"),
        make_employee_version(1, None, "2020-01-09"),
        make_employee_version(2, "A", "2020-01-01", "2020-01-03"),
        make_employee_version(2, "after a gap", "2020-01-04"),
    ],
    expected=[("A", None, 2, 1, 3.5), (None, "A", 1, 1, 1.0)],
)
example(
    "staff_maintenance_cycle",
    emp=[make_employee(1, "PRESIDENT", 5000), make_employee(2, "TELLER", 800)],
    job_changes=[(1, 2, "CLERK", FRIDAY, None, "2025-12-26T09:00")],
    expected=[
        *((stage, "PRESIDENT", 1, 1, 5000, 0) for stage in range(4)),
        (0, "TELLER", 1, 1, 800, 1),
        (1, "TELLER", 1, 1, 1000, 0),
        (2, "TELLER", 1, 0, None, 0),
        (2, "CLERK", 1, 1, 1000, 0),
        (3, "TELLER", 1, 0, None, 0),
        (3, "CLERK", 1, 0, None, 0),
        (3, "ASSOCIATE", 1, 1, 1000, 0),
    ],
)
example(
    "line_change_images",
    emp_orders_detail=LINES,
    line_changes=LINE_CHANGES,
    expected=[
        (1, 1, "U", 1, 10, 1, 2, 10, 1, "moved"),
        (2, 1, "U", 2, 10, 1, 1, 10, 1, "moved"),
        (3, 2, "D", 1, 20, 1, None, None, None, "deleted"),
        (4, 4, "U", None, None, None, 1, 7, 1, "inserted"),
        (5, 3, "I", None, 5, None, None, 5, None, "none"),
        (6, 9, "D", None, None, None, None, None, None, "none"),
        (8, 3, "I", None, 5, None, None, 6, None, "updated"),
    ],
)
example(
    "order_lines_net_changes",
    emp_orders_detail=LINES,
    line_changes=LINE_CHANGES,
    expected=[(2, "D", 3), (4, "I", 4, 1, 7, 1), (3, "U", 8, None, 6, None)],
)
example(
    "order_totals_as_of",
    emp_orders=[(1, 0), (2, 50)],
    emp_orders_detail=[(1, 1, 10, 1)],
    line_changes=[
        (2, "U", 1, 2, 0.01, 1, None, "2025-11-30T23:59:59"),
        (1, "U", 1, 1, 99, 1, None, "2025-12-01T00:00"),
        (3, "I", 2, 2, 0.01, 1, None, "2025-12-01T00:00"),
    ],
    expected=[
        ("2025-10-31", 1, 10),
        ("2025-10-31", 2, None),
        (NOVEMBER, 1, None),
        (NOVEMBER, 2, 0.01),
        (YEAR_END, 1, None),
        (YEAR_END, 2, 0.02),
    ],
)
example(
    "order_maintenance_cycle",
    emp_orders=[(1, 0), (2, 50)],
    emp_orders_detail=[(1, 1, 10, 1), (2, 1, 20, 1)],
    line_changes=[
        (5, "D", 1, None, None, None, None, None, "2025-10-31T23:59"),
        (6, "X", 1, None, None, None, None, None, "2025-10-31T23:59"),
        (7, "U", 2, 2, 20, 1, None, None, "2025-11-01T00:00"),
        (4, "U", 1, 1, 99, 1, None, None, "2025-12-01T00:00"),
        (8, "I", 3, 1, 1, 1, None, None, "2025-12-02T00:00"),
    ],
    expected=[(1, 1, 1, 1, 20), (2, 1, 1, 1, 10), (3, 0, 1, 1, 10), (4, 1, 1, 2, 11)],
)
example(
    "discount_cost",
    emp_orders=[(1, 50), (2, 50), (3, 120), (4, None)],
    emp_orders_detail=[(1, 1, 0.01, 1), (2, 1, 0.01, 1), (3, 1, None, 1), (4, 4, 9, 1)],
    expected=[(50, 2, 2, 0.02, 0.02, 0), (120, 1, 0, None, None, None)],
)
example(
    "order_integrity_check",
    emp_orders=[(1, 100), (2, 100.01), (3, None)],
    emp_orders_detail=[*LINES, (4, None, 1, 1), (5, 3, 1, 1)],
    expected=[
        (None, "no_header", 2),
        (None, "incomplete_lines", 1),
        (2, "no_lines", 0),
        (2, "discount_range", 0),
        (3, "no_discount", 1),
    ],
)
example(
    "price_lines_stream",
    emp_orders=[(1, 50)],
    line_changes=[
        (1, "I", 1, 1, -0.01, 1, None, None, "2025-10-01T00:00"),
        (2, "U", 1, 9, 5, 1, None, None, "2025-11-01T00:00"),
        (3, "D", 1, None, None, None, None, None, "2025-11-01T00:00"),
        (1, "I", 1, 1, -0.01, 1, None, None, "2025-12-01T00:00"),
    ],
    expected=[(1, 1, 1, -0.01, 1, 50, -0.01), (2, 1, 9, 5, 1, None, None)],
)
example(
    "change_audit_stream",
    line_changes=[
        *[(1, "I", 1, None, None, None, None, "2025-11-01T10:00", "2025-11-02T10:00")]
        * 2,
        (
            2,
            "U",
            None,
            None,
            None,
            None,
            None,
            "2025-11-01T10:59",
            "2025-11-02T10:59:00.000001",
        ),
        (3, "D", 1, None, None, None, "kim", "2025-11-01T11:00", "2025-11-01T11:00"),
    ],
    expected=[
        ("2025-11-01T10:00", None, 1, 0, 0, 1, 1),
        ("2025-11-01T11:00", "kim", 0, 0, 1, 0, 0),
    ],
)
example(
    "index_coverage",
    all_objects=[
        *[("HR", "T", "TABLE")] * 2,
        ("hr", "T", "TABLE"),
        ("HR", "PK", "INDEX", None, None, "YES"),
        ("hr", "IX", "INDEX", None, None, "YES"),
    ],
    all_tab_columns=[("HR", "T", "A"), ("HR", "T", "B")],
    all_ind_columns=[
        ("HR", "T", "PK", "A", 1),
        ("HR", "T", "IX", "A", 1),
        ("HR", "T", "IX", None, 2),
    ],
    expected=[("HR", "T", 2, 2, 1, 1), ("hr", "T", 0, 0, 0, 0)],
)
example(
    "schema_drift",
    all_tab_columns=[
        ("EMP_SH", "T", "NAME", "VARCHAR2", 10),
        ("EMP_QA", "T", "NAME", "VARCHAR2", 20),
        ("EMP_SH", "T", "SAME", "NUMBER", 10),
        ("EMP_QA", "T", "SAME", "NUMBER", 22),
        ("EMP_SH", "T", "OLD", None, 1),
        ("EMP_QA", "T", "NEW", "DATE", 7),
        ("EMP_SH", "U", "C", "DATE", 7),
        ("EMP_QA", "u", "C", "DATE", 7),
    ],
    expected=[
        ("T", "NAME", "type_changed", "VARCHAR2(10)", "VARCHAR2(20)"),
        ("T", "OLD", "column_missing", None, None),
        ("T", "NEW", "column_extra", None, "DATE"),
        ("U", "C", "table_missing", "DATE", None),
        ("u", "C", "table_extra", None, "DATE"),
    ],
)
example(
    "packages_to_recompile",
    all_objects=[
        ("HR", "PAY", "PACKAGE", "VALID"),
        *[("HR", "PAY", "PACKAGE BODY", "INVALID")] * 2,
        ("QA", "PAY", "TABLE", "INVALID"),
        ("HR", "LOG", "PACKAGE", None),
    ],
    expected=[("HR", "PAY", False, True, 2)],
)


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since jobs on such small tables are latency-bound."""

    def check_example(name, data_dir):
        tables, expected = EXAMPLES[name]
        assert_rows_equal(
            REPORTS[name](spark, write_sources(data_dir, tables)), expected
        )

    selected_tests = [
        test for test in request.session.items if "outcomes" in test.fixturenames
    ]
    names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(check_example, name, tmp_path_factory.mktemp(name))
            for name in names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_matches_expected_rows(outcomes, name):
    outcomes[name].result()
