"""Order reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import estimates, order_analysis, orders
from ledgerflow.plans import orders as jobs
from ledgerflow.queries.closing import (
    PREVIOUS_MONTH_END,
    YEAR_END,
    create_empty_warehouse,
)
from ledgerflow.sources.tables import Sources, read_table, read_tables
from ledgerflow.streaming.orders import (
    ChangeAuditStream,
    OrderTotalsStream,
    PricedChangesStream,
)
from ledgerflow.streaming.replay import replay_source

ORDERS = "emp_orders"
LINES = "emp_orders_detail"
CHANGES = "line_changes"
LAST_QUARTER_MONTH_ENDS = (date(2025, 10, 31), PREVIOUS_MONTH_END, YEAR_END)


def price_order_lines(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Compute each line's amount after applying its order's discount."""
    return orders.price_order_lines(*read_tables(spark, data_dir, LINES, ORDERS))


def order_totals(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Compute all order amounts and return the stored orders."""
    warehouse = create_empty_warehouse(spark, data_dir)
    jobs.total_orders(warehouse)
    return (
        warehouse.versioned(ORDERS).read().select("id", "discount", "n_lines", "amount")
    )


def apply_line_changes(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Merge the pending line changes and return the stored lines."""
    warehouse = create_empty_warehouse(spark, data_dir)
    jobs.merge_line_changes(warehouse)
    return warehouse.versioned(LINES).read()


def refresh_order_totals(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Merge the pending line changes and return every order's stored amount before and after."""
    warehouse = create_empty_warehouse(spark, data_dir)
    jobs.maintain_orders(warehouse)
    stored_orders = warehouse.versioned(ORDERS).read()
    return stored_orders.select("id", "discount", "amount_before", "amount", "touched")


def change_audit(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Audit the pending line changes and return the rows appended to the audit log."""
    return jobs.audit_line_changes(create_empty_warehouse(spark, data_dir))


def order_totals_stream(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Replay all line changes as a stream and return the resulting order amounts."""
    return replay_source(OrderTotalsStream(create_empty_warehouse(spark, data_dir)))


def price_lines_stream(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Replay all line changes as a stream and price each insert and update."""
    return replay_source(PricedChangesStream(create_empty_warehouse(spark, data_dir)))


def change_audit_stream(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Replay all line changes as a stream and return hourly change counts per user."""
    return replay_source(ChangeAuditStream(create_empty_warehouse(spark, data_dir)))


def line_change_images(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Return the before and after images of each line change."""
    return order_analysis.line_change_images(
        *read_tables(spark, data_dir, LINES, CHANGES)
    )


def order_lines_net_changes(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Compact the change log to at most one net change per line."""
    return order_analysis.net_changes(*read_tables(spark, data_dir, LINES, CHANGES))


def order_amount_history(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Return each order's amount after every change that affected it."""
    tables = read_tables(spark, data_dir, ORDERS, LINES, CHANGES)
    return order_analysis.order_amount_history(*tables)


def order_totals_as_of(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Compute order amounts as of each of the year's last three month ends."""
    tables = read_tables(spark, data_dir, ORDERS, LINES, CHANGES)
    return order_analysis.order_totals_as_of(*tables, LAST_QUARTER_MONTH_ENDS)


def discount_cost(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Compute the discount cost (gross minus net amount) per discount rate."""
    return order_analysis.discount_cost(*read_tables(spark, data_dir, ORDERS, LINES))


def order_integrity_check(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Find orders with a missing header, missing or incomplete lines, or an invalid discount."""
    return order_analysis.find_order_issues(
        *read_tables(spark, data_dir, ORDERS, LINES)
    )


def busy_orders_approx(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Estimate which orders account for at least 0.1% of all inserts and updates."""
    return estimates.find_frequent_orders(read_table(spark, data_dir, CHANGES))
