"""Streaming jobs that consume order line change data capture (CDC) events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from ledgerflow.functions.logic import explode_records, record
from ledgerflow.functions.money import WIDE_MONEY, sum_money
from ledgerflow.operators.change_audit import AUDIT_COLUMNS, count_hourly_changes
from ledgerflow.operators.orders import (
    UPSERT_OPS,
    latest_line_changes,
    price_order_lines,
    rejected_changes,
    valid_changes,
)
from ledgerflow.plans import orders as jobs
from ledgerflow.scaling.concurrency import run_concurrently
from ledgerflow.scaling.hot_keys import find_hot_keys
from ledgerflow.scaling.joins import sparse_join
from ledgerflow.scaling.scratch import materialize
from ledgerflow.sources.folders import WriteResult
from ledgerflow.sources.schemas import (
    ERROR_SCHEMA,
    BOOLEAN,
    LINE_SCHEMA,
    LINE_CHANGE_SCHEMA,
    LONG,
    PERCENT,
    PRICED_LINE_SCHEMA,
    TEXT,
    TIMESTAMP_NTZ,
    select_fields,
    build_schema,
)
from ledgerflow.sources.warehouse import Revision, Warehouse
from ledgerflow.streaming.job import MaintenanceStream, StreamJob
from ledgerflow.streaming.tables import in_key_range

TRACKED_LINE_SCHEMA = build_schema(
    PRICED_LINE_SCHEMA,
    seq=LONG,
    deleted=BOOLEAN,
    existed=BOOLEAN,
    old_order=LONG,
    old_value=WIDE_MONEY,
)
ORDER_SUMS_SCHEMA = build_schema(id=LONG, amount=WIDE_MONEY, valued_lines=LONG)
PRICED_CHANGE_SCHEMA = build_schema(
    build_schema(seq=LONG), LINE_SCHEMA, discount=PERCENT, sum_order=WIDE_MONEY
)
AUDITED_CHANGE_SCHEMA = select_fields(LINE_CHANGE_SCHEMA, *AUDIT_COLUMNS, "loaded_at")
HOURLY_KEY_SCHEMA = build_schema(hour_start=TIMESTAMP_NTZ, user_namee=TEXT)
COUNTS_SCHEMA = build_schema(
    ins_row=LONG, upd_row=LONG, del_row=LONG, bad_row=LONG, late_row=LONG
)


class OrderTotalsStream(MaintenanceStream):
    """Incrementally maintain order lines and order amounts, seeded from the latest stored lines.

    Every line, including tombstones, stores the ``seq`` of its latest change, so stale and
    duplicate changes are ignored. Amounts are updated with per-batch deltas, so the cost does not
    depend on the size of the order.
    """

    name = "order_totals"
    source = "line_changes"
    table = jobs.LINES_TABLE

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._lines = self.upsert_table("lines", TRACKED_LINE_SCHEMA, ["line_id"])
        self._sums = self.upsert_table("amounts", ORDER_SUMS_SCHEMA, ["id"])
        self._rejects = self.batch_log(
            "rejects", build_schema(LINE_CHANGE_SCHEMA, ERROR_SCHEMA), ["seq"]
        )

    def seed(self) -> None:
        self._lines.seed(self._initial_lines)
        self._sums.seed(lambda: _amount_deltas(self._lines.read(before=0)))

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        incoming = self.receive(batch, batch_id, "line_id")
        deleted = col("deleted")
        existed = col("existed")
        upserted = self._lines.upsert(
            batch_id,
            self._changed_lines(incoming, batch_id),
            ins_row=count_if(~deleted & ~existed),
            upd_row=count_if(~deleted & existed),
            del_row=count_if(deleted & existed),
        )
        run_concurrently(
            self.spark,
            lambda: self._sums.add(batch_id, _amount_deltas(upserted.rows)),
            lambda: self._rejects.write(batch_id, rejected_changes(incoming.rows)),
            lambda: self.log_batch(batch_id, upserted),
        )

    def result(self) -> DataFrame:
        amounts = (
            self._sums.read().filter(col("valued_lines") > 0).select("id", "amount")
        )
        return self.warehouse.source("emp_orders").join(amounts, "id", "left")

    def lines(self) -> DataFrame:
        """Return the current priced lines, excluding tombstones."""
        return (
            self._lines.read().filter(~col("deleted")).select(*PRICED_LINE_SCHEMA.names)
        )

    def rejects(self) -> DataFrame:
        """Return all changes rejected so far, deduplicated."""
        return self._rejects.read().distinct()

    def store(self, revision: Revision) -> None:
        latest = self._lines.read().filter(col("existed").isNotNull())
        changed_lines = materialize(
            latest.select("line_id", "seq", "id_order"), "changed-lines"
        ).rows
        order_ids = changed_lines.select("id_order").union(
            self._former_orders(changed_lines)
        )
        affected_orders = order_ids.toDF("id").dropna().distinct()
        jobs.append_new_rejects(self.warehouse, self.rejects())
        jobs.store_lines(
            self.warehouse, revision, self.lines(), changed_lines, affected_orders
        )
        jobs.refresh_orders(self.warehouse)

    def _former_orders(self, changed_lines: DataFrame) -> DataFrame:
        """Return the IDs of the orders that ``changed_lines`` belonged to at stream start."""
        if (first_changes := self._lines.first_changes()) is not None:
            return first_changes.select("old_order")
        return self._lines.read(
            before=0, matching=changed_lines.select("line_id")
        ).select("id_order")

    def _initial_lines(self) -> DataFrame:
        """Build the initial state, marking lines with an applied change but no row as deleted."""
        lines = jobs.priced_lines(self.warehouse).withColumn("deleted", lit(False))
        if self.base.earlier_loads:
            applied = jobs.applied_changes(self.warehouse, self.base)
            lines = sparse_join(lines, applied, ["line_id"], "full")
        else:
            lines = lines.withColumn("seq", lit(None))
        null_before_image = dict.fromkeys(
            ["existed", "old_order", "old_value"], lit(None)
        )
        return lines.fillna({"deleted": True}).withColumns(null_before_image)

    def _changed_lines(self, incoming: WriteResult, batch_id: int) -> DataFrame:
        """Price the lines whose latest change in this batch is newer than the stored version."""
        latest_changes = latest_line_changes(incoming.rows)
        existing = self._lines.read(
            batch_id,
            matching=latest_changes.select("line_id"),
            where=in_key_range(incoming, "line_id"),
        ).select(
            "line_id",
            (~col("deleted")).alias("existed"),
            col("seq").alias("old_seq"),
            col("id_order").alias("old_order"),
            col("sum_order").alias("old_value"),
        )
        newer_changes = latest_changes.join(existing, "line_id", "left").filter(
            col("old_seq").isNull() | (col("seq") > col("old_seq"))
        )
        return _price_lines(
            newer_changes.fillna({"existed": False}), incoming, self.warehouse
        )


def _price_lines(
    lines: DataFrame, incoming: WriteResult, warehouse: Warehouse
) -> DataFrame:
    hot_keys = find_hot_keys(incoming.rows, ["id_order"], incoming.count)
    return price_order_lines(lines, warehouse.source("emp_orders"), hot_keys)


def _amount_deltas(lines: DataFrame) -> DataFrame:
    """Compute the deltas to the amount and the count of non-null line values per order ``id``."""
    signed_records = explode_records(
        [
            record(id=col("old_order"), value=col("old_value"), sign=-1),
            record(id=col("id_order"), value=col("sum_order"), sign=1),
        ]
    )
    return (
        lines.select(signed_records)
        .dropna()
        .groupBy("id")
        .agg(
            sum_money(col("sign") * col("value")).alias("amount"),
            F.sum("sign").alias("valued_lines"),
        )
    )


class PricedChangesStream(StreamJob):
    """Price every inserted or updated line as it arrives and append it exactly once.

    Changes are deduplicated against the output table, so no state accumulates on the executors.
    """

    name = "priced_changes"
    source = "line_changes"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.priced = self.batch_log("priced", PRICED_CHANGE_SCHEMA, ["seq"])

    def transform(self, stream: DataFrame) -> DataFrame:
        upserts = valid_changes(stream).filter(col("op").isin(*UPSERT_OPS))
        return upserts.select("seq", *LINE_SCHEMA.names)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        incoming = self.receive(batch.distinct(), batch_id, "seq")
        new_changes = self.priced.unseen(incoming, "seq", batch_id)
        self.priced.write(batch_id, _price_lines(new_changes, incoming, self.warehouse))

    def result(self) -> DataFrame:
        return self.priced.read()


class ChangeAuditStream(StreamJob):
    """Maintain hourly change counts per user, dropping duplicates however late they arrive."""

    name = "change_audit"
    source = "line_changes"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.counted = self.batch_log("counted", AUDITED_CHANGE_SCHEMA, ["seq"])
        self.counts = self.upsert_table(
            "counts",
            build_schema(HOURLY_KEY_SCHEMA, COUNTS_SCHEMA),
            HOURLY_KEY_SCHEMA.names,
            null_keys=True,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(*AUDITED_CHANGE_SCHEMA.names)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        incoming = self.receive(batch.distinct(), batch_id, "seq")
        new_changes = self.counted.write(
            batch_id, self.counted.unseen(incoming, "seq", batch_id)
        ).rows
        self.counts.add(batch_id, count_hourly_changes(new_changes))

    def result(self) -> DataFrame:
        return self.counts.read()
