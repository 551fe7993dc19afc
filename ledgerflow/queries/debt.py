"""Debt reports."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerflow.functions.dates import (
    get_report_due_time,
    list_fridays,
    timestamp_ntz_literal,
)
from ledgerflow.operators import debt, debt_analysis, debtor_names, models
from ledgerflow.plans.debt_report import (
    REPORT_TABLE,
    backfill_debt_reports,
    catch_up_debt_reports,
    load_debt_report,
    reload_debt_report,
)
from ledgerflow.queries.closing import (
    DEBT_REPORT_DATE,
    PREVIOUS_MONTH_END,
    YEAR_END,
    YEAR_START,
    create_empty_warehouse,
)
from ledgerflow.sources.folders import empty_dataframe
from ledgerflow.sources.tables import Sources, read_table, read_tables
from ledgerflow.streaming.debt_report import DebtReportStream
from ledgerflow.streaming.replay import replay_source

HALF_YEAR_END = date(2025, 6, 30)
FIRST_SCORED_FRIDAY = date(2025, 10, 3)
MID_DECEMBER = date(2025, 12, 17)


def _read_debts(spark: SparkSession, data_dir: Sources) -> DataFrame:
    return read_table(spark, data_dir, "emp_debitor")


def period_slices(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Return the five period snapshot dates for each distinct balance date."""
    dates = _read_debts(spark, data_dir).select(
        col("balance_date").alias("actual_date")
    )
    return debt.period_slices(dates.dropna().distinct())


def debt_by_period(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Aggregate debt by debtor and period label."""
    return debt.debt_by_period(_read_debts(spark, data_dir))


def period_compare(
    spark: SparkSession, data_dir: Sources, period: str = "M"
) -> DataFrame:
    """Compare each debtor's current debt with a prior period (default: previous month end)."""
    return debt.period_compare(_read_debts(spark, data_dir), period)


def debt_dynamics(
    spark: SparkSession, data_dir: Sources, report_date: date = DEBT_REPORT_DATE
) -> DataFrame:
    """Compute the debt report for all five period snapshots without storing it."""
    return debt.debt_dynamics(_read_debts(spark, data_dir), report_date)


def debt_report_load(
    spark: SparkSession, data_dir: Sources, report_date: date = DEBT_REPORT_DATE
) -> DataFrame:
    """Load the debt report for all five period snapshots and return the stored table."""
    warehouse = create_empty_warehouse(spark, data_dir)
    load_debt_report(warehouse, report_date)
    return warehouse.table(REPORT_TABLE).read()


def debt_report_refresh(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Load and refresh three Friday reports and return the stored table.

    All three initially use balances loaded before the last report's due time. The last report is
    then reloaded with late-arriving balances included, and the first is cleared.
    """
    warehouse = create_empty_warehouse(spark, data_dir)
    debts = warehouse.source("emp_debitor")
    on_time_debts = debts.filter(
        col("loaded_at") < timestamp_ntz_literal(get_report_due_time(DEBT_REPORT_DATE))
    )
    report_dates = list_fridays(DEBT_REPORT_DATE - timedelta(weeks=2), DEBT_REPORT_DATE)
    for report_date in report_dates:
        reload_debt_report(warehouse, report_date, on_time_debts)
    reload_debt_report(warehouse, report_dates[-1], debts)
    reload_debt_report(warehouse, report_dates[0], empty_dataframe(spark, debts.schema))
    return warehouse.table(REPORT_TABLE).read()


def debt_weekly_backfill(
    spark: SparkSession,
    data_dir: Sources,
    start: date = YEAR_START,
    end: date = YEAR_END,
) -> DataFrame:
    """Backfill the report for every Friday in a date range and return the stored table."""
    warehouse = create_empty_warehouse(spark, data_dir)
    backfill_debt_reports(warehouse, start, end)
    return warehouse.table(REPORT_TABLE).read()


def debt_weekly_catch_up(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Catch up on missed Friday runs at mid-year and year end and return totals per snapshot."""
    warehouse = create_empty_warehouse(spark, data_dir)
    totals = []
    for run_date in (HALF_YEAR_END, YEAR_END):
        totals += catch_up_debt_reports(
            warehouse, YEAR_START, run_date, keep_totals=True
        )
    return reduce(DataFrame.union, totals)


def debt_report_stream(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Replay all balances as a stream and return the resulting debt report."""
    return replay_source(
        DebtReportStream(create_empty_warehouse(spark, data_dir), DEBT_REPORT_DATE)
    )


def debt_dynamics_carry_forward(
    spark: SparkSession, data_dir: Sources, report_date: date = MID_DECEMBER
) -> DataFrame:
    """Compute the debt report for a date with no balances by forward-filling the latest ones."""
    return debt.compute_as_of_debt_dynamics(_read_debts(spark, data_dir), report_date)


def debt_movement_summary(
    spark: SparkSession,
    data_dir: Sources,
    start: date = YEAR_START,
    end: date = YEAR_END,
) -> DataFrame:
    """Summarize debtors by movement direction for each weekly report in a date range.

    The directions are ``growing``, ``repaying``, ``unchanged``, ``new`` and ``gone``.
    """
    reports = debt.compute_dated_debt_dynamics(
        _read_debts(spark, data_dir), list_fridays(start, end)
    )
    return debt_analysis.summarize_debt_movements(reports)


def debt_top_movers(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Return the ten largest increases and repayments per snapshot in the current report."""
    return debt_analysis.get_top_movers(debt_dynamics(spark, data_dir))


def debt_growth_streaks(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Find debts that increased for at least four consecutive weeks."""
    return debt_analysis.find_growth_streaks(_read_debts(spark, data_dir))


def debt_aging(
    spark: SparkSession, data_dir: Sources, report_date: date = DEBT_REPORT_DATE
) -> DataFrame:
    """Compute the portion of each current debt unpaid since last week, month, quarter and year."""
    return debt_analysis.compute_debt_aging(_read_debts(spark, data_dir), report_date)


def debt_restatements(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Find Friday totals restated by late-arriving balances."""
    return debt_analysis.find_restatements(_read_debts(spark, data_dir))


def debt_label_check(
    spark: SparkSession, data_dir: Sources, report_date: date = DEBT_REPORT_DATE
) -> DataFrame:
    """Validate period labels against their expected snapshot dates."""
    return debt_analysis.check_period_labels(_read_debts(spark, data_dir), report_date)


def top_debtors_by_share(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Return the ten largest debtors for each Friday."""
    return debt_analysis.top_debtors_by_share(_read_debts(spark, data_dir))


def debtor_name_variants(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Map each debtor name variant to its canonical spelling."""
    return debtor_names.map_name_variants(_read_debts(spark, data_dir))


def debtor_name_clusters(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Cluster debtor names that are transitively linked by single-character edits."""
    return debtor_names.cluster_names(_read_debts(spark, data_dir))


def debtor_client_exposure(
    spark: SparkSession, data_dir: Sources, balance_date: date = PREVIOUS_MONTH_END
) -> DataFrame:
    """Join current debts to the matching client's month-end balances."""
    tables = read_tables(
        spark, data_dir, "emp_debitor", "emp_clients", "emp_data_client"
    )
    return debtor_names.compute_client_exposure(*tables, balance_date)


def debt_trend_forecast(
    spark: SparkSession, data_dir: Sources, report_date: date = DEBT_REPORT_DATE
) -> DataFrame:
    """Fit a weekly trend per debtor and forecast the debt for the next report."""
    return models.debt_trend_forecast(_read_debts(spark, data_dir), report_date)


def debt_growth_model(
    spark: SparkSession, data_dir: Sources, score_from: date = FIRST_SCORED_FRIDAY
) -> DataFrame:
    """Predict debt growth probabilities from ``score_from`` onward, training on earlier Fridays."""
    return models.debt_growth_scores(_read_debts(spark, data_dir), score_from)
