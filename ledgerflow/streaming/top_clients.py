"""Streaming job that maintains each branch's top ten clients by portfolio share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, when

from ledgerflow.functions.money import MONEY, WIDE_MONEY, sum_money
from ledgerflow.operators.portfolio import (
    PORTFOLIO_KEYS,
    check_kpi,
    tie_break_order,
    rank_shares,
    reportable_balances,
    with_share,
)
from ledgerflow.scaling.joins import join_null_safe, lookup_join
from ledgerflow.scaling.ranking import TOP_N, top_n
from ledgerflow.sources.folders import WriteResult
from ledgerflow.sources.schemas import DATE, INT, LONG, TEXT, build_schema
from ledgerflow.sources.warehouse import Warehouse
from ledgerflow.streaming.job import StreamJob

PORTFOLIO_KEY_SCHEMA = build_schema(date_report=DATE, kpi=TEXT, tb_id=LONG)
BALANCE_SCHEMA = build_schema(PORTFOLIO_KEY_SCHEMA, client_id=LONG, c_summ=MONEY)
RANKED_BALANCE_SCHEMA = build_schema(
    PORTFOLIO_KEY_SCHEMA, rnk=INT, client_id=LONG, c_summ=MONEY
)


class TopClientsStream(StreamJob):
    """Incrementally maintain the top ten clients for one KPI per branch and report date.

    When a portfolio's total is non-negative, its largest shares are its largest balances, so a
    batch needs only the total and top ten balances stored in ``leaders``. A negative total reverses
    the order and makes ties depend on rounding, so those portfolios are ranked from all balances.
    """

    name = "top_clients"
    source = "emp_data_client"

    def __init__(self, warehouse: Warehouse, kpi: str) -> None:
        super().__init__(warehouse)
        self.kpi = check_kpi(kpi)
        keys = [*PORTFOLIO_KEYS, "rnk"]
        leaders_schema = build_schema(RANKED_BALANCE_SCHEMA, branch_total=WIDE_MONEY)
        ranking_schema = build_schema(RANKED_BALANCE_SCHEMA, pers=WIDE_MONEY)
        self.balances = self.batch_log("balances", BALANCE_SCHEMA, PORTFOLIO_KEYS)
        self.leaders = self.upsert_table(
            "leaders", leaders_schema, keys, null_keys=True
        )
        self.ranking = self.upsert_table(
            "ranking", ranking_schema, keys, null_keys=True
        )

    def path(self, name: str) -> str:
        return super().path(f"{self.kpi}/{name}")

    def transform(self, stream: DataFrame) -> DataFrame:
        return reportable_balances(stream, [self.kpi])

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Sorting enables data skipping when a later batch rereads only a few portfolios.
        incoming = self.balances.write(
            batch_id, batch.sortWithinPartitions(*PORTFOLIO_KEYS)
        ).rows
        top_balances = self._update_leaders(incoming, batch_id)
        candidates = top_balances.rows.filter(col("branch_total") >= 0).drop("rnk")
        if top_balances.metrics["negative_dates"]:
            candidates = candidates.unionByName(
                self._negative_portfolios(top_balances, batch_id)
            )
        self.ranking.upsert(batch_id, rank_shares(with_share(candidates)))

    def result(self) -> DataFrame:
        return self.ranking.read().drop("kpi")

    def _update_leaders(self, incoming: DataFrame, batch_id: int) -> WriteResult:
        existing = self.leaders.read(
            batch_id, matching=incoming.select(*PORTFOLIO_KEYS).distinct()
        )
        existing_totals = existing.filter(col("rnk") == 1).select(
            *PORTFOLIO_KEYS, "branch_total"
        )
        totals = (
            existing_totals.union(incoming.select(*PORTFOLIO_KEYS, "c_summ"))
            .groupBy(*PORTFOLIO_KEYS)
            .agg(sum_money("branch_total").alias("branch_total"))
        )
        candidates = incoming.unionByName(existing.select(*BALANCE_SCHEMA.names))
        top_balances = top_n(candidates, PORTFOLIO_KEYS, tie_break_order(), TOP_N)
        return self.leaders.upsert(
            batch_id,
            join_null_safe(top_balances, totals, PORTFOLIO_KEYS, "inner"),
            negative_dates=collect_set(
                when(col("branch_total") < 0, col("date_report"))
            ),
        )

    def _negative_portfolios(
        self, top_balances: WriteResult, batch_id: int
    ) -> DataFrame:
        """All balances so far of the portfolios that this batch left with a negative total."""
        negative_totals = top_balances.rows.filter(
            (col("rnk") == 1) & (col("branch_total") < 0)
        )
        date_filter = col("date_report").isin(top_balances.metrics["negative_dates"])
        return lookup_join(
            self.balances.read(before=batch_id + 1).filter(date_filter),
            negative_totals.select(*PORTFOLIO_KEYS, "branch_total"),
            PORTFOLIO_KEYS,
            "inner",
            null_safe=True,
            dimension_rows=top_balances.count,
        )
