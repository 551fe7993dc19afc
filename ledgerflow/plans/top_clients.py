"""Load job for the top-ten table, ``emp_pers_box``. Each load overwrites it; no history is kept."""

from __future__ import annotations

from datetime import date

from ledgerflow.operators.portfolio import check_kpi, top_clients
from ledgerflow.plans.audit_log import audited
from ledgerflow.scaling.scratch import materialize
from ledgerflow.sources.warehouse import Warehouse

TOP_CLIENTS_TABLE = "emp_pers_box"


def load_top_clients(warehouse: Warehouse, report_date: date, kpi: str) -> int:
    """Overwrite the top-ten table with the report for one date and KPI.

    An invalid KPI fails the job and leaves the table unchanged. Returns the number of rows written.
    """
    with audited(warehouse, f"top clients for {report_date} and KPI {kpi}") as entry:
        check_kpi(kpi)
        sources = map(
            warehouse.source, ("emp_data_client", "emp_spr_tb", "emp_clients")
        )
        # Materialize before overwriting, so a failed computation leaves the previous report intact.
        report = materialize(top_clients(*sources, report_date, kpi), "top-clients")
        entry.ins_row = warehouse.table(TOP_CLIENTS_TABLE).replace(report.rows).count
    return entry.ins_row
