"""Jobs that maintain priced order lines (``emp_orders_detail``) and order totals (``emp_orders``).

Each version of the lines table has two side outputs: the latest change applied to each modified
line, and the affected order IDs. Both are written first, under the version's load ID, and take
effect only once the version is committed. Order totals record the lines version they reflect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from ledgerflow.operators import orders
from ledgerflow.operators.change_audit import change_audit
from ledgerflow.plans.audit_log import (
    LogEntry,
    audited,
    failures_logged,
    append_log_rows,
)
from ledgerflow.scaling.concurrency import run_concurrently
from ledgerflow.scaling.scratch import materialize
from ledgerflow.sources.folders import WriteResult
from ledgerflow.sources.warehouse import Revision, Warehouse

LINES_TABLE = "emp_orders_detail"
ORDERS_TABLE = "emp_orders"
LINE_REJECTS_TABLE = "line_change_rejects"
APPLIED_TABLE = "applied_line_changes"
TOUCHED_TABLE = "touched_orders"


def total_orders(warehouse: Warehouse, load_id: str | None = None) -> None:
    """Run a full refresh of the order totals from the order lines."""
    with audited(warehouse, "order totals") as entry:
        entry.upd_row = _recompute_all_totals(warehouse, load_id)


def merge_line_changes(
    warehouse: Warehouse, load_id: str | None = None, changes: DataFrame | None = None
) -> None:
    """Merge line changes into the priced lines without updating order totals.

    ``changes`` defaults to the source table and may overlap with earlier runs. A change is applied
    only if it is newer than the last one applied to its line, so none is applied or priced twice.
    """
    with audited(warehouse, "line changes") as entry:
        changes = warehouse.source("line_changes") if changes is None else changes
        run_concurrently(
            warehouse.spark,
            lambda: _ensure_priced_lines(warehouse),
            lambda: append_new_rejects(warehouse, orders.rejected_changes(changes)),
        )
        revision = warehouse.versioned(LINES_TABLE).revise("line-changes", load_id)
        if warehouse.table(APPLIED_TABLE).exists():
            applied = applied_changes(warehouse, revision)
            row_images = changes.select("seq", "op", "line_id", *orders.IMAGE_COLUMNS)
            new_changes = materialize(
                orders.newer_changes(row_images, applied), "newer-changes"
            )
            if not new_changes.count:
                return
            changes = new_changes.rows
        _merge(warehouse, revision, changes, entry)


def refresh_orders(warehouse: Warehouse, load_id: str | None = None) -> None:
    """Incrementally refresh the totals of orders affected by merges since the last refresh."""
    with audited(warehouse, "order totals refresh") as entry:
        revision = warehouse.versioned(ORDERS_TABLE).revise("refresh", load_id)
        if not revision.earlier_loads:
            entry.upd_row = _recompute_all_totals(warehouse, load_id)
            return
        (last_processed_version,) = revision.before.select("lines_version").first() or [
            0
        ]
        pending_loads = warehouse.versioned(LINES_TABLE).loads()[
            last_processed_version:
        ]
        affected_orders = warehouse.table(TOUCHED_TABLE).read_loads(pending_loads)
        refreshed = orders.refresh_order_totals(
            warehouse.source(ORDERS_TABLE),
            revision.before,
            priced_lines(warehouse),
            affected_orders.distinct() if len(pending_loads) > 1 else affected_orders,
        )
        entry.upd_row = _store_amounts(warehouse, revision, refreshed).metrics[
            "touched"
        ]


def maintain_orders(
    warehouse: Warehouse, load_id: str | None = None, changes: DataFrame | None = None
) -> None:
    """Merge line changes, then refresh all stale order totals.

    This includes orders affected by earlier merges, so it also recovers from an interrupted run.
    """
    with failures_logged(warehouse, "line changes"):
        _ensure_priced_lines(warehouse)
        if not warehouse.versioned(ORDERS_TABLE).exists():
            _recompute_all_totals(warehouse)
    merge_line_changes(warehouse, load_id, changes)
    refresh_orders(warehouse, load_id)


def audit_line_changes(warehouse: Warehouse, load_id: str | None = None) -> DataFrame:
    """Log the pending line changes: counts per user and day, and a row per rejected change.

    The write is independent of the merge, so it survives a merge failure. Returns the logged rows.
    """
    message = "line change audit"
    with failures_logged(warehouse, message):
        audit_rows = change_audit(warehouse.source("line_changes"), message)
        return append_log_rows(warehouse, audit_rows, load_id).rows.select(
            *audit_rows.columns
        )


def priced_lines(warehouse: Warehouse) -> DataFrame:
    """Return the latest priced order lines, pricing the source lines if no version exists yet."""
    lines_table = warehouse.versioned(LINES_TABLE)
    if lines_table.exists():
        return lines_table.read()
    return orders.price_order_lines(
        lines_table.initial(), warehouse.source(ORDERS_TABLE)
    )


def applied_changes(warehouse: Warehouse, revision: Revision) -> DataFrame:
    """Return the last ``seq`` applied to each line before ``revision``, including deleted lines."""
    applied = warehouse.table(APPLIED_TABLE).read_loads(revision.earlier_loads)
    return applied.groupBy("line_id").agg(F.max("seq").alias("seq"))


def append_new_rejects(warehouse: Warehouse, rejects: DataFrame) -> None:
    """Append the ``rejects`` not yet in the reject table. The input must be deduplicated."""
    table = warehouse.table(LINE_REJECTS_TABLE)
    table.append(rejects.join(table.read().select("seq"), "seq", "left_anti"))


def store_lines(
    warehouse: Warehouse,
    revision: Revision,
    lines: DataFrame,
    applied: DataFrame,
    affected_orders: DataFrame,
) -> None:
    """Write the applied changes and affected orders, then the next version of the lines table."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(APPLIED_TABLE).append(applied, revision.load_id),
        lambda: warehouse.table(TOUCHED_TABLE).append(
            affected_orders, revision.load_id
        ),
    )
    revision.store(lines)


def _ensure_priced_lines(warehouse: Warehouse) -> None:
    lines_table = warehouse.versioned(LINES_TABLE)
    if not lines_table.exists():
        lines_table.revise("pricing").store(priced_lines(warehouse))


def _recompute_all_totals(warehouse: Warehouse, load_id: str | None = None) -> int:
    totals = orders.order_totals(
        warehouse.source(ORDERS_TABLE), priced_lines(warehouse)
    )
    revision = warehouse.versioned(ORDERS_TABLE).revise("totals", load_id)
    full_refresh_columns = {"amount_before": lit(None), "touched": lit(True)}
    return _store_amounts(
        warehouse, revision, totals.withColumns(full_refresh_columns)
    ).count


def _store_amounts(
    warehouse: Warehouse, revision: Revision, amounts: DataFrame
) -> WriteResult:
    lines_version = lit(len(warehouse.versioned(LINES_TABLE).loads()))
    return revision.store(
        amounts.withColumn("lines_version", lines_version), touched=count_if("touched")
    )


def _merge(
    warehouse: Warehouse, revision: Revision, changes: DataFrame, entry: LogEntry
) -> None:
    """Run the merge, computing the latest changes and matching lines once for all three tables."""
    latest = materialize(orders.latest_line_changes(changes), "last-changes").rows
    matched = orders.match_line_changes(
        revision.before,
        warehouse.source(ORDERS_TABLE),
        changes,
        last=latest,
        store_matches=True,
    )
    actions = (orders.WRITTEN, orders.REPLACED, orders.REMOVED)
    observation = Observation()
    action_counts = [
        count_if(col("fate") == action).alias(action) for action in actions
    ]
    store_lines(
        warehouse,
        revision,
        orders.next_state_lines(matched.observe(observation, *action_counts)),
        latest,
        orders.touched_orders(matched.filter("named"), changes, matched=True),
    )
    written, updated, deleted = (observation.get[action] for action in actions)
    entry.ins_row, entry.upd_row, entry.del_row = written - updated, updated, deleted
