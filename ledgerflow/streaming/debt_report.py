"""Incrementally update the debt dynamics report from a stream of period-labelled balances."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from ledgerflow.operators.debt import debt_dynamics
from ledgerflow.sources.schemas import DEBT_REPORT_SCHEMA
from ledgerflow.sources.warehouse import Warehouse
from ledgerflow.streaming.job import StreamJob


class DebtReportStream(StreamJob):
    """Maintain the debt report for one date. Spark's state store holds five sums per debtor, and
    each micro-batch upserts report rows only for the affected debtors."""

    name = "debt_report"
    source = "emp_debitor"
    output_mode = "update"

    def __init__(self, warehouse: Warehouse, report_date: date) -> None:
        super().__init__(warehouse)
        self.report_date = report_date
        keys = ["company_name", "period_type"]
        self.report = self.upsert_table(
            "report", DEBT_REPORT_SCHEMA, keys, null_keys=True
        )

    def path(self, name: str) -> str:
        """Return a state path scoped to the report date, since period labels are specific to it."""
        return super().path(f"{self.report_date}/{name}")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return debt_dynamics(stream_df, self.report_date)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.report.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.report.read()
