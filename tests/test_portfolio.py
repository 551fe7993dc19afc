from __future__ import annotations

from datetime import date
from random import Random

import pytest

from ledgerflow.errors import UnknownKpiError
from ledgerflow.operators import portfolio
from tests.helpers import assert_rows_equal, frame

DAY = date(2025, 12, 31)


def top_clients(spark, amounts, unknown=(), branch_ends=("2099-12-31",)):
    """Build a single-branch report with ``amounts`` as the balances of clients 1, 2, ..."""
    balances = list(enumerate(amounts, start=1))
    return portfolio.top_clients(
        frame(
            spark,
            "emp_data_client",
            [(n, 1, DAY, "ACT_OST", amount) for n, amount in balances],
        ),
        frame(
            spark, "emp_spr_tb", [(1, "North", end_date) for end_date in branch_ends]
        ),
        frame(
            spark,
            "emp_clients",
            [(n, f"client {n}") for n, _ in balances if n not in unknown],
        ),
        DAY,
        "ACT_OST",
    ).select("client_id", "pers", "rnk")


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([98765.04, 1234.96], [(1, 98.77, 1), (2, 1.23, 2)]),
        ([150, -50], [(1, 150, 1), (2, -50, 2)]),
        ([-50, 50], [(2, None, 1), (1, None, 2)]),
        ([-1, -3], [(2, 75, 1), (1, 25, 2)]),
        ([10] * 12, [(n, 8.33, n) for n in range(1, 11)]),
    ],
    ids=["single rounding", "negative balance", "zero total", "negative total", "ties"],
)
def test_shares_and_ranks(spark, amounts, expected):
    assert_rows_equal(top_clients(spark, amounts), expected)


def test_unknown_client_counts_toward_total_and_leaves_rank_gap(spark):
    assert_rows_equal(
        top_clients(spark, [600, 300, 100, 0, None], unknown=[2]),
        [(1, 60, 1), (3, 10, 3)],
    )


def test_balance_is_listed_once_per_active_branch_record(spark):
    end_dates = ["2024-01-01", "2024-01-01", "2023-12-31", None]
    assert_rows_equal(top_clients(spark, [5], branch_ends=end_dates), [(1, 100, 1)] * 2)


@pytest.mark.parametrize("kpi", ["act_ost", "", None])
def test_unknown_kpi_is_included_in_error_message(spark, kpi):
    with pytest.raises(UnknownKpiError, match=repr(kpi)):
        portfolio.kpi_snapshot(frame(spark, "emp_data_client", []), DAY, kpi)


@pytest.mark.parametrize("n", [1, 3, 10])
def test_top_n_with_candidate_pruning_matches_full_ranking(spark, either_way, n):
    """One very large balance per branch causes ties among the other shares after rounding."""
    rng = Random(n)
    rows = [
        (0, branch_id, DAY, "OD_OST", outlier)
        for branch_id, outlier in enumerate([-1e9, -2e6, -1, 2e6, 1e9])
    ]
    rows += [
        (rng.randint(1, 50), rng.randrange(5), DAY, "OD_OST", rng.randint(-300, 300))
        for _ in range(1500)
    ]
    snapshot_df = portfolio.reportable_balances(frame(spark, "emp_data_client", rows))
    expected_df = portfolio.rank_shares(portfolio.portfolio_share(snapshot_df), n)
    assert_rows_equal(portfolio.top_n_by_share(snapshot_df, n), expected_df.collect())
