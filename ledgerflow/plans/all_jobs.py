"""Single entry point that runs all back-office jobs in order."""

from __future__ import annotations

from datetime import date
from functools import partial

from ledgerflow.errors import LedgerflowError
from ledgerflow.operators.payroll import KEY_JOB
from ledgerflow.plans.debt_report import load_debt_report
from ledgerflow.plans.orders import maintain_orders
from ledgerflow.plans.progress import Progress
from ledgerflow.plans.staff import index_salaries, merge_job_changes
from ledgerflow.plans.top_clients import load_top_clients
from ledgerflow.sources.warehouse import Warehouse


def run_all_jobs(
    warehouse: Warehouse,
    run_id: str,
    debt_date: date,
    portfolio_date: date,
    kpi: str,
    key_job: str = KEY_JOB,
    stop_after: str | None = None,
) -> list[str]:
    """Run job changes, indexation, line changes and both reports with a shared audit log.

    The run stops at the first failure, which is logged, or after the job named by ``stop_after``.
    Rerunning with the same ``run_id`` skips completed jobs. Returns the jobs that this call ran.
    """
    jobs = {
        "job_changes": partial(merge_job_changes, load_id=f"{run_id}-job-changes"),
        "indexation": partial(
            index_salaries, job=key_job, load_id=f"{run_id}-indexation"
        ),
        "line_changes": partial(maintain_orders, load_id=f"{run_id}-line-changes"),
        "debt_report": partial(load_debt_report, report_date=debt_date),
        "top_clients": partial(load_top_clients, report_date=portfolio_date, kpi=kpi),
    }
    names = list(jobs)
    if stop_after is not None:
        if stop_after not in jobs:
            raise LedgerflowError(
                f"the job to stop after is one of {names}, not {stop_after!r}"
            )
        names = names[: names.index(stop_after) + 1]

    progress = Progress(warehouse, run_id)
    pending_jobs = progress.unfinished(names)
    for name in pending_jobs:
        jobs[name](warehouse)
        progress.record([name])
    return pending_jobs
