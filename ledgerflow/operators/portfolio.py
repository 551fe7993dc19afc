"""Client balances as shares of their branch's portfolio, and the top ten of each branch.

Balances are not aggregated by client before ranking, so a client with two accounts can rank twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    get,
    lit,
    pmod,
    sort_array,
    when,
)

from ledgerflow.errors import UnknownKpiError
from ledgerflow.functions.money import sum_money, percent_of
from ledgerflow.scaling.joins import broadcast_if_small, lookup_join
from ledgerflow.scaling.ranking import TOP_N, top_n
from ledgerflow.scaling.scratch import materialize
from ledgerflow.sources.folders import WriteResult
from ledgerflow.sources.schemas import TOP_CLIENTS_SCHEMA

# The four balance types supported in reports.
KPIS = ("ACT_OST", "PSV_OST", "OD_OST", "ZAP_OST")
# A branch directory entry is active if it ends on or after this date.
BRANCH_CUTOFF = date(2024, 1, 1)

PORTFOLIO_KEYS = ("date_report", "kpi", "tb_id")
BUCKETS_PER_RANK = 2


def check_kpi(kpi: str | None) -> str:
    if kpi not in KPIS:
        raise UnknownKpiError(f"KPI must be one of {', '.join(KPIS)}, not {kpi!r}")
    return kpi


def reportable_balances(balances: DataFrame, kpis: Sequence[str] = KPIS) -> DataFrame:
    """Filter to non-zero balances of ``kpis`` with a report date. Negative balances are kept."""
    return balances.filter(
        col("kpi").isin(*map(check_kpi, kpis))
        & col("date_report").isNotNull()
        & (col("c_summ") != 0)
    ).select(*PORTFOLIO_KEYS, "client_id", "c_summ")


def kpi_snapshot(balances: DataFrame, report_date: date, kpi: str) -> DataFrame:
    """Return the reportable balances for one date and KPI. Raise if the KPI is unknown."""
    return reportable_balances(balances, [kpi]).filter(
        col("date_report") == report_date
    )


def is_active(cutoff: date = BRANCH_CUTOFF) -> Column:
    """Check whether a branch directory entry is active. A null end date is not considered active."""
    return col("date_end") >= cutoff


def active_branches(branches: DataFrame, cutoff: date = BRANCH_CUTOFF) -> DataFrame:
    return branches.filter(is_active(cutoff))


def portfolio_share(snapshot: DataFrame) -> DataFrame:
    """Add ``branch_total`` and ``pers``, each balance's percentage of that total.

    A window partitioned by branch would send a whole branch to one task. The totals are aggregated
    and joined back instead, which avoids shuffling the balances if the totals can be broadcast.
    """
    totals = snapshot.groupBy(*PORTFOLIO_KEYS).agg(
        sum_money("c_summ").alias("branch_total")
    )
    return with_share(_join_totals(snapshot, materialize(totals, "totals")))


def with_share(balances: DataFrame) -> DataFrame:
    """Add ``pers``, each balance's percentage of ``branch_total``; null if the total is zero."""
    return balances.withColumn("pers", _share(col("c_summ")))


def tie_break_order() -> list[Column]:
    """Return the sort order that breaks ties between balances with equal shares."""
    return [desc("c_summ"), asc_nulls_last("client_id")]


def rank_shares(shares: DataFrame, n: int = TOP_N) -> DataFrame:
    """Rank the given balances by rounded share and return the top ``n`` per portfolio."""
    ranked = top_n(shares, PORTFOLIO_KEYS, [desc("pers"), *tie_break_order()], n)
    return ranked.select(*PORTFOLIO_KEYS, "rnk", "client_id", "c_summ", "pers")


def top_n_by_share(snapshot: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the ``n`` largest shares of each portfolio.

    Equivalent to ranking the full output of :func:`portfolio_share`, but prunes balances that
    cannot reach the top ``n`` before sorting.
    """
    return _rank_candidates(snapshot, _compute_totals_and_thresholds(snapshot, n), n)


def top_clients(
    balances: DataFrame,
    branches: DataFrame,
    clients: DataFrame,
    report_date: date,
    kpi: str,
    n: int = TOP_N,
    cutoff: date = BRANCH_CUTOFF,
) -> DataFrame:
    """Return each active branch's top ``n`` balances for one date and KPI, enriched with names.

    Names are joined after the top-N filter. An unmatched client therefore counts toward the total
    and leaves a gap in ``rnk``, and a branch is listed once per active directory entry.
    """
    snapshot = kpi_snapshot(balances, report_date, kpi)
    totals = _compute_totals_and_thresholds(snapshot, n)
    ranked = broadcast_if_small(_rank_candidates(snapshot, totals, n), n * totals.count)
    return (
        clients.join(ranked, "client_id")
        .join(active_branches(branches, cutoff), col("tb_id") == col("id_tb"))
        .withColumnRenamed("c_summ", "sum_rev")
        .select(*TOP_CLIENTS_SCHEMA.names)
    )


def _share(amount: Column) -> Column:
    return percent_of(amount, col("branch_total"))


def _join_totals(snapshot: DataFrame, totals: WriteResult) -> DataFrame:
    return lookup_join(
        snapshot,
        totals.rows,
        PORTFOLIO_KEYS,
        "inner",
        null_safe=True,
        dimension_rows=totals.count,
    )


def _compute_totals_and_thresholds(snapshot: DataFrame, n: int) -> WriteResult:
    """Compute each portfolio's total and a pruning threshold met by at least ``n`` balances.

    Balances are hashed into buckets. At least n balances reach the n-th highest bucket maximum,
    which becomes the threshold ``high_bar``. If the total is negative, the lowest balances have the
    largest shares, so the bucket minima give ``low_bar`` instead. Both thresholds are null if there
    are fewer than n non-empty buckets.
    """
    bucket = pmod(F.hash("client_id", "c_summ"), lit(BUCKETS_PER_RANK * n))
    bucket_stats = snapshot.groupBy(*PORTFOLIO_KEYS, bucket).agg(
        F.sum("c_summ").alias("sum"),
        F.max("c_summ").alias("max"),
        F.min("c_summ").alias("min"),
    )

    def nth_value(column: str, ascending: bool) -> Column:
        return get(sort_array(collect_list(column), ascending), n - 1)

    total = sum_money("sum")
    totals = bucket_stats.groupBy(*PORTFOLIO_KEYS).agg(
        total.alias("branch_total"),
        when(total >= 0, nth_value("max", ascending=False)).alias("high_bar"),
        when(total < 0, nth_value("min", ascending=True)).alias("low_bar"),
    )
    return materialize(totals, "totals")


def _rank_candidates(snapshot: DataFrame, totals: WriteResult, n: int) -> DataFrame:
    """Rank the balances that meet their portfolio's threshold and return the top ``n``.

    The low threshold is compared as a share, because a higher balance wins the tie-break if it
    rounds to the same share.
    """
    amount = col("c_summ")
    high_threshold = col("high_bar")
    low_threshold = col("low_bar")
    candidates = (
        _join_totals(snapshot, totals)
        .filter(high_threshold.isNull() | (amount >= high_threshold))
        .filter(low_threshold.isNull() | (_share(amount) >= _share(low_threshold)))
    )
    return rank_shares(with_share(candidates), n)
