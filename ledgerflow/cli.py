"""Command-line interface with one subcommand per job, stream and report."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from inspect import Parameter, getdoc, signature
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.errors import LedgerflowError
from ledgerflow.plans import (
    all_jobs,
    audit_log,
    debt_report,
    inquiries,
    orders,
    staff,
    top_clients,
)
from ledgerflow.queries.registry import REPORTS
from ledgerflow.session import build_session
from ledgerflow.sources.warehouse import Warehouse
from ledgerflow.streaming.debt_report import DebtReportStream
from ledgerflow.streaming.job import MaintenanceStream, StreamJob
from ledgerflow.streaming.job_history import JobHistoryStream
from ledgerflow.streaming.orders import (
    ChangeAuditStream,
    OrderTotalsStream,
    PricedChangesStream,
)
from ledgerflow.streaming.top_clients import TopClientsStream

JOBS = {
    "debt-report": debt_report.load_debt_report,
    "debt-reload": debt_report.reload_debt_report,
    "debt-backfill": debt_report.backfill_debt_reports,
    "debt-catch-up": debt_report.catch_up_debt_reports,
    "debt-extract": debt_report.load_debt_extract,
    "top-clients": top_clients.load_top_clients,
    "index-salaries": staff.index_salaries,
    "index-valid-salaries": staff.index_valid_salaries,
    "job-changes": staff.merge_job_changes,
    "rename-job": staff.rename_job,
    "validate-staff": staff.validate_staff,
    "order-totals": orders.total_orders,
    "line-changes": orders.maintain_orders,
    "audit-line-changes": orders.audit_line_changes,
    "staff-lookups": inquiries.look_up_staff,
    "schema-reports": inquiries.report_schemas,
    "all": all_jobs.run_all_jobs,
    "show-log": audit_log.show_log,
}
STREAMS = {
    "debt-report": DebtReportStream,
    "top-clients": TopClientsStream,
    "job-history": JobHistoryStream,
    "order-totals": OrderTotalsStream,
    "priced-changes": PricedChangesStream,
    "change-audit": ChangeAuditStream,
}
# Parameters with these annotations become CLI options, e.g. report_date becomes --report-date.
OPTION_TYPES = {
    "str": str,
    "str | None": str,
    "int": int,
    "date": date.fromisoformat,
    "datetime | None": datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. On ``LedgerflowError``, print a one-line message and return exit code 1."""
    args = build_parser().parse_args(argv)
    try:
        args.run(args)
    except LedgerflowError as error:
        print(f"{error.code}: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    session_parser = ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--data", required=True, help="folder of the source tables"
    )
    session_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    session_parser.add_argument(
        "--conf", action="append", default=[], metavar="KEY=VALUE"
    )

    job_parser = ArgumentParser(add_help=False, parents=[session_parser])
    job_parser.add_argument(
        "--warehouse", required=True, help="folder of the maintained tables"
    )
    job_parser.add_argument(
        "--user", help="name for the audit log; default: the session's user"
    )

    stream_parser = ArgumentParser(add_help=False, parents=[job_parser])
    stream_parser.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--every", help="poll interval, e.g. '5 minutes'; default: run once"
    )
    stream_parser.add_argument("--max-files-per-batch", type=int)
    stream_parser.add_argument(
        "--publish",
        action="store_true",
        help="job-history and order-totals: when caught up, hand the table back to the batch jobs",
    )

    report_parser = ArgumentParser(add_help=False, parents=[session_parser])
    report_parser.add_argument(
        "--output", help="new folder for the result; default: print a preview"
    )
    report_parser.add_argument(
        "--warehouse", help="read staff and order lines as last updated there"
    )

    parser = ArgumentParser(
        prog="ledgerflow", description="Back-office jobs and reports on Spark."
    )
    group_parsers = parser.add_subparsers(required=True)
    for group, summary, targets, parent_parser, runner in (
        ("job", "load or update stored tables", JOBS, job_parser, _run_job),
        (
            "stream",
            "keep a table current while files arrive",
            STREAMS,
            stream_parser,
            _run_stream,
        ),
        ("report", "compute a ready-made report", REPORTS, report_parser, _run_report),
    ):
        subparsers = group_parsers.add_parser(group, help=summary).add_subparsers(
            required=True, metavar="NAME"
        )
        for name, target in targets.items():
            description = getdoc(target)
            help_text = description.split("\n\n")[0].replace("%", "%%")
            command_parser = subparsers.add_parser(
                name, parents=[parent_parser], help=help_text, description=description
            )
            command_parser.set_defaults(run=partial(runner, target))
            for param in _get_cli_parameters(target):
                _add_option(command_parser, param)
    return parser


def _get_cli_parameters(target: Callable) -> list[Parameter]:
    parameters = signature(target).parameters.values()
    return [
        p for p in parameters if p.annotation in OPTION_TYPES and p.name != "data_dir"
    ]


def _add_option(parser: ArgumentParser, param: Parameter) -> None:
    required = param.default is Parameter.empty
    parser.add_argument(
        f"--{param.name.replace('_', '-')}",
        type=OPTION_TYPES[param.annotation],
        required=required,
        default=None if required else param.default,
        metavar="YYYY-MM-DD" if param.annotation == "date" else None,
        help=None if required or param.default is None else f"default: {param.default}",
    )


def _get_option_values(target: Callable, args: Namespace) -> dict[str, Any]:
    return {
        param.name: getattr(args, param.name) for param in _get_cli_parameters(target)
    }


def _create_session(args: Namespace) -> SparkSession:
    return build_session(
        master=args.master, conf=dict(pair.split("=", 1) for pair in args.conf)
    )


def _create_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(_create_session(args), args.data, args.warehouse, args.user)


def _run_job(job: Callable, args: Namespace) -> None:
    job(_create_warehouse(args), **_get_option_values(job, args))


def _run_stream(stream: type[StreamJob], args: Namespace) -> None:
    if args.publish and (args.every or not issubclass(stream, MaintenanceStream)):
        raise LedgerflowError(
            "only a single run of job-history or order-totals can be published"
        )
    job = stream(_create_warehouse(args), **_get_option_values(stream, args))
    job.start(args.landing, args.every, args.max_files_per_batch).awaitTermination()
    if args.publish:
        job.publish()


def _run_report(report: Callable[..., DataFrame], args: Namespace) -> None:
    spark = _create_session(args)
    sources = (
        Warehouse(spark, args.data, args.warehouse).as_sources()
        if args.warehouse
        else args.data
    )
    result_df = report(spark, sources, **_get_option_values(report, args))
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)
