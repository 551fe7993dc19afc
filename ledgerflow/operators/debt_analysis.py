"""Trend analysis across the weekly debt reports, and data quality checks on their input."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    greatest,
    lag,
    last_day,
    lit,
    max_by,
    row_number,
    when,
)

from ledgerflow.functions.dates import (
    CURRENT_PERIOD,
    EARLIER_PERIODS,
    PERIODS,
    is_friday,
    last_missed_report_day,
    get_snapshot_dates,
)
from ledgerflow.functions.logic import first_matching_label
from ledgerflow.functions.money import WIDE_MONEY, sum_money, coalesce_zero, percent_of
from ledgerflow.operators.debt import aggregate_daily_debts
from ledgerflow.scaling.ranking import TOP_N, descending_sort_keys, top_n

MIN_STREAK_WEEKS = 4


def get_friday_debts(debts: DataFrame) -> DataFrame:
    """Sum non-null balances as ``c_sum`` per debtor and Friday ``actual_date``."""
    friday_balances = debts.filter(
        is_friday(col("balance_date")) & col("deb_dolg").isNotNull()
    )
    return aggregate_daily_debts(friday_balances).toDF(
        "company_name", "actual_date", "c_sum"
    )


def summarize_debt_movements(report: DataFrame) -> DataFrame:
    """Count debtors and sum their debt by report date, period and direction of change."""
    current_debt = col("c_sum")
    prior_debt = col("c_sum_last")
    direction = first_matching_label(
        {
            "growing": current_debt > prior_debt,
            "repaying": current_debt < prior_debt,
            "unchanged": current_debt == prior_debt,
            "new": current_debt.isNotNull(),
        },
        otherwise="gone",
    )
    return (
        report.filter(col("period_type") != CURRENT_PERIOD)
        .filter(current_debt.isNotNull() | prior_debt.isNotNull())
        .groupBy("actual_date", "period_type", direction.alias("direction"))
        .agg(
            count("*").alias("debtors"),
            sum_money(current_debt).alias("c_sum"),
            sum_money(prior_debt).alias("c_sum_last"),
        )
    )


def get_top_movers(report: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` debtors by debt increase and by decrease, per period of one report."""
    change = col("dynamicc")
    movers = report.filter(change != 0).withColumn(
        "direction", first_matching_label({"growing": change > 0}, otherwise="repaying")
    )
    keys = ["period_type", "direction"]
    ranked = top_n(
        movers,
        keys,
        [*descending_sort_keys(F.abs(change)), asc_nulls_last("company_name")],
        n,
    )
    return ranked.select(
        *keys, "rnk", "company_name", "c_sum", "c_sum_last", "dynamicc"
    )


def top_debtors_by_share(debts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` debtors for each Friday, with their percentage of that day's debt."""
    weekly_debts = get_friday_debts(debts)
    totals = weekly_debts.groupBy("actual_date").agg(sum_money("c_sum").alias("total"))
    sort_keys = [*descending_sort_keys(col("c_sum")), asc_nulls_last("company_name")]
    ranked = top_n(
        weekly_debts.filter(col("c_sum") != 0), ["actual_date"], sort_keys, n
    )
    share = percent_of(col("c_sum"), col("total")).alias("pers")
    return ranked.join(totals, "actual_date").select(
        "actual_date", "rnk", "company_name", "c_sum", share
    )


def find_growth_streaks(
    debts: DataFrame, min_weeks: int = MIN_STREAK_WEEKS
) -> DataFrame:
    """Find each debtor's runs of at least ``min_weeks`` consecutive Fridays of debt growth."""
    friday = col("actual_date")
    debtor_window = Window.partitionBy("company_name").orderBy(friday)
    is_consecutive = lag(friday).over(debtor_window) == date_sub(friday, 7)
    weekly_change = when(
        is_consecutive, col("c_sum") - lag("c_sum").over(debtor_window)
    )
    # Gaps and islands: subtracting one week per increase so far gives a constant date per streak.
    streak_key = date_sub(friday, 7 * row_number().over(debtor_window))
    return (
        get_friday_debts(debts)
        .withColumn("rise", weekly_change)
        .filter(col("rise") > 0)
        .withColumn("streak", streak_key)
        .groupBy("company_name", "streak")
        .agg(
            F.min(friday).alias("first_friday"),
            F.max(friday).alias("last_friday"),
            count("*").alias("n_weeks"),
            sum_money("rise").alias("growth"),
        )
        .filter(col("n_weeks") >= min_weeks)
        .drop("streak")
    )


def compute_debt_aging(debts: DataFrame, report_date: date) -> DataFrame:
    """Compute how much of each debt on ``report_date`` has been unpaid since each prior snapshot.

    Only Friday and month-end balances are used, and each is carried forward until the next.
    Decreases repay the oldest debt first (FIFO). Balances are aggregated before the window, so it
    sees one row per debtor and day regardless of the number of contracts.
    """
    balance_date = col("balance_date")
    outstanding = greatest("deb_dolg", lit(0))
    is_scheduled = is_friday(balance_date) | (balance_date == last_day(balance_date))
    daily_debts = aggregate_daily_debts(
        debts.filter(
            col("deb_dolg").isNotNull() & is_scheduled & (balance_date <= report_date)
        )
    )
    prev_outstanding = lag(outstanding).over(
        Window.partitionBy("namee").orderBy(balance_date)
    )
    snapshot_dates = get_snapshot_dates(lit(report_date))

    def compute_unpaid_since(period: str) -> Column:
        opening_debt = coalesce_zero(
            max_by(
                outstanding, when(balance_date <= snapshot_dates[period], balance_date)
            )
        )
        repaid = coalesce_zero(
            sum_money("fall", where=balance_date > snapshot_dates[period])
        )
        return (
            greatest(opening_debt - repaid, lit(0))
            .cast(WIDE_MONEY)
            .alias(f"since_{period.lower()}")
        )

    current_debt = sum_money("deb_dolg", where=balance_date == report_date).alias(
        "c_sum"
    )
    return (
        daily_debts.withColumn("fall", greatest(prev_outstanding - outstanding, lit(0)))
        .groupBy(col("namee").alias("company_name"))
        .agg(current_debt, *map(compute_unpaid_since, EARLIER_PERIODS))
        .filter(col("c_sum") > 0)
    )


def find_restatements(debts: DataFrame) -> DataFrame:
    """Return reported and final totals for Friday debts with rows loaded after the 01:00 run."""
    friday = col("actual_date")
    is_late = last_missed_report_day(col("loaded_at")) >= friday
    return (
        debts.withColumnsRenamed(
            {"balance_date": "actual_date", "namee": "company_name"}
        )
        .filter(is_friday(friday))
        .groupBy(friday, "company_name")
        .agg(
            count_if(is_late).alias("late_rows"),
            sum_money("deb_dolg", where=~is_late).alias("reported_sum"),
            sum_money("deb_dolg").alias("final_sum"),
            datediff(F.max("loaded_at").cast("date"), friday).alias("days_late"),
        )
        .filter(col("late_rows") > 0)
    )


def check_period_labels(debts: DataFrame, report_date: date) -> DataFrame:
    """Validate ``period_type`` against the label expected for ``balance_date`` on ``report_date``.

    If several periods share a snapshot date, any of their labels is valid for that date.
    """
    actual = col("period_type")
    expected = col("expected")
    date_matches = {
        period: col("balance_date") == snapshot_date
        for period, snapshot_date in get_snapshot_dates(lit(report_date)).items()
    }
    label_matches = {
        period: matches & (actual == period) for period, matches in date_matches.items()
    }
    status = first_matching_label(
        {
            "ok": actual.eqNullSafe(expected),
            "missing": actual.isNull(),
            "unknown": ~actual.isin(*PERIODS),
        },
        otherwise="wrong_date",
    )
    return (
        debts.withColumn(
            "expected",
            first_matching_label(
                label_matches, otherwise=first_matching_label(date_matches)
            ),
        )
        .groupBy(actual, expected)
        .agg(
            status.alias("verdict"),
            count("*").alias("n_rows"),
            count_distinct("namee").alias("debtors"),
            sum_money("deb_dolg").alias("sum_dolg"),
        )
    )
