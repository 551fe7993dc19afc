"""Persistent tracking of completed steps, so that an interrupted run can resume."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.functions import col

from ledgerflow.sources.tables import literal_dataframe
from ledgerflow.sources.warehouse import Warehouse

PROGRESS_TABLE = "finished_steps"


@dataclass(frozen=True)
class Progress:
    """Progress tracker for a named run. A step is recorded only after all of its writes succeed."""

    warehouse: Warehouse
    run: str

    def unfinished(self, steps: Sequence[str]) -> list[str]:
        """Return the ``steps`` that have not completed yet, preserving their order."""
        table = self.warehouse.table(PROGRESS_TABLE)
        if not table.exists():
            return list(steps)
        recorded = table.read().filter(
            (col("run") == self.run) & col("step").isin(*steps)
        )
        finished = {row.step for row in recorded.select("step").distinct().collect()}
        return [step for step in steps if step not in finished]

    def record(self, steps: Sequence[str]) -> None:
        table = self.warehouse.table(PROGRESS_TABLE)
        rows = [{"run": self.run, "step": step} for step in steps]
        table.append(literal_dataframe(table.spark, table.schema, rows))
