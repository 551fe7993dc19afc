"""Client portfolio reports."""

from __future__ import annotations

from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from ledgerflow.errors import UnknownKpiError
from ledgerflow.functions.money import WIDE_MONEY, sum_money
from ledgerflow.operators import estimates, models, portfolio, portfolio_analysis
from ledgerflow.plans.top_clients import TOP_CLIENTS_TABLE, load_top_clients
from ledgerflow.queries.closing import (
    MAIN_KPI,
    PREVIOUS_MONTH_END,
    YEAR_END,
    YEAR_START,
    create_empty_warehouse,
)
from ledgerflow.sources.schemas import DATE, BOOLEAN, INT, LONG, TEXT, build_schema
from ledgerflow.sources.tables import (
    Sources,
    literal_dataframe,
    read_table,
    read_tables,
)
from ledgerflow.sources.warehouse import Warehouse
from ledgerflow.streaming.replay import replay_source
from ledgerflow.streaming.top_clients import TopClientsStream

# Reload scenarios: a month end, a date with no balances, a different KPI, and an invalid KPI.
RELOADS = (
    (PREVIOUS_MONTH_END, "ACT_OST"),
    (date(2025, 12, 15), "OD_OST"),
    (YEAR_END, "PSV_OST"),
    (YEAR_END, "act_ost"),
)
RELOAD_OUTCOME = build_schema(
    call_no=INT,
    date_report=DATE,
    kpi=TEXT,
    accepted=BOOLEAN,
    ins_row=LONG,
    table_rows=LONG,
    table_sum=WIDE_MONEY,
)


def _read_balances(spark: SparkSession, data_dir: Sources) -> DataFrame:
    return read_table(spark, data_dir, "emp_data_client")


def kpi_snapshot(
    spark: SparkSession,
    data_dir: Sources,
    report_date: date = YEAR_END,
    kpi: str = MAIN_KPI,
) -> DataFrame:
    """Return the balances used to rank the top ten clients for one date and KPI."""
    return portfolio.kpi_snapshot(_read_balances(spark, data_dir), report_date, kpi)


def active_branches(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Return the active branches from the branch lookup table with their balance counts."""
    tables = read_tables(spark, data_dir, "emp_data_client", "emp_spr_tb")
    return portfolio_analysis.branch_activity(*tables)


def portfolio_share(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Compute each balance as a percentage of its branch's portfolio, for all dates and KPIs."""
    return portfolio.portfolio_share(
        portfolio.reportable_balances(_read_balances(spark, data_dir))
    )


def top_n_by_share(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Return the ten largest portfolio shares per branch, date and KPI."""
    return portfolio.top_n_by_share(
        portfolio.reportable_balances(_read_balances(spark, data_dir))
    )


def top_clients(
    spark: SparkSession,
    data_dir: Sources,
    report_date: date = YEAR_END,
    kpi: str = MAIN_KPI,
) -> DataFrame:
    """Load each active branch's top ten clients, with names, and return the stored table."""
    warehouse = create_empty_warehouse(spark, data_dir)
    load_top_clients(warehouse, report_date, kpi)
    return warehouse.table(TOP_CLIENTS_TABLE).read()


def top_clients_reload(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Reload the top clients table for each scenario and return the outcomes and table metrics."""
    warehouse = create_empty_warehouse(spark, data_dir)
    outcomes = [
        {"call_no": call_no, **_try_load(warehouse, report_date, kpi)}
        for call_no, (report_date, kpi) in enumerate(RELOADS, start=1)
    ]
    return literal_dataframe(spark, RELOAD_OUTCOME, outcomes)


def _try_load(warehouse: Warehouse, report_date: date, kpi: str) -> dict[str, Any]:
    try:
        outcome = {
            "accepted": True,
            "ins_row": load_top_clients(warehouse, report_date, kpi),
        }
    except UnknownKpiError:
        outcome = {"accepted": False, "ins_row": 0}
    table = warehouse.table(TOP_CLIENTS_TABLE).read()
    metrics = table.agg(
        count("*").alias("table_rows"), sum_money("sum_rev").alias("table_sum")
    )
    return {
        "date_report": report_date,
        "kpi": kpi,
        **outcome,
        **metrics.first().asDict(),
    }


def top_clients_stream(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Replay all balances as a stream and return the top ten clients per branch and date."""
    return replay_source(
        TopClientsStream(create_empty_warehouse(spark, data_dir), MAIN_KPI)
    )


def top_clients_bank_wide(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Return the ten largest clients bank-wide for each date and KPI."""
    tables = read_tables(spark, data_dir, "emp_data_client", "emp_clients")
    return portfolio_analysis.bank_wide_top_clients(*tables)


def top_clients_rank_moves(
    spark: SparkSession,
    data_dir: Sources,
    start: date = YEAR_START,
    end: date = YEAR_END,
) -> DataFrame:
    """Compute month-over-month rank changes for each branch's top ten clients."""
    return portfolio_analysis.rank_changes(_read_balances(spark, data_dir), start, end)


def portfolio_concentration(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Measure each portfolio's concentration in its largest clients."""
    return portfolio_analysis.concentration(_read_balances(spark, data_dir))


def portfolio_dynamics(
    spark: SparkSession, data_dir: Sources, report_date: date = YEAR_END
) -> DataFrame:
    """Compare each client's balances with the previous month, quarter and year end."""
    return portfolio_analysis.client_dynamics(
        _read_balances(spark, data_dir), report_date
    )


def portfolio_totals(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Aggregate the four KPIs per active branch and bank-wide for each date."""
    tables = read_tables(spark, data_dir, "emp_data_client", "emp_spr_tb")
    return portfolio_analysis.branch_totals(*tables)


def portfolio_cumulative_share(
    spark: SparkSession, data_dir: Sources, report_date: date = YEAR_END
) -> DataFrame:
    """Rank all clients by balance and compute their cumulative share."""
    return portfolio_analysis.cumulative_share(
        _read_balances(spark, data_dir), report_date
    )


def portfolio_unmatched_balances(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Group all balances by the reason the top clients report would drop or duplicate them."""
    tables = read_tables(
        spark, data_dir, "emp_data_client", "emp_spr_tb", "emp_clients"
    )
    return portfolio_analysis.unmatched_balances(*tables)


def distinct_clients_approx(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Estimate distinct client counts per KPI, by branch and bank-wide."""
    return estimates.estimate_distinct_clients(_read_balances(spark, data_dir))


def balance_quantiles_approx(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Estimate the median and upper percentiles of the balances."""
    return estimates.estimate_balance_quantiles(_read_balances(spark, data_dir))


def client_segments(
    spark: SparkSession, data_dir: Sources, report_date: date = YEAR_END
) -> DataFrame:
    """Group clients into five segments by balance size and composition."""
    return models.client_segments(_read_balances(spark, data_dir), report_date)
