"""Bulk staff lookups and schema reports.

Each failed call is written to the audit log, with the operation and its arguments in ``oper_msg``,
without affecting the other calls. Any other error is also logged and then fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    from_json,
    length,
    lit,
    regexp_extract,
    struct,
    to_json,
)

from ledgerflow.operators import catalog, history
from ledgerflow.operators.quality import Rule, first_error
from ledgerflow.plans.audit_log import LOG_TABLE, audited, append_log_rows
from ledgerflow.plans.staff import STAFF_TABLE
from ledgerflow.scaling.joins import lookup_join
from ledgerflow.scaling.scratch import materialize
from ledgerflow.sources.schemas import LONG, TEXT, build_schema
from ledgerflow.sources.warehouse import Warehouse

LOOKUPS_TABLE = "emp_lookups"
SCHEMA_REPORT_TABLE = "schema_report"
LOOKUP, SCHEMA_REPORT = "lookup", "schema_report"
ARGUMENTS_SCHEMA = build_schema(empno=LONG, job=TEXT, table_name=TEXT)
INFO_WIDTH = 100


def look_up_staff(warehouse: Warehouse, keys: DataFrame | None = None) -> None:
    """Write the unique staff row for each employee and job in ``keys`` (default: job changes)."""
    with audited(warehouse, "staff lookups") as entry:
        keys = warehouse.source("job_changes") if keys is None else keys
        lookup_results = history.lookup_versions(
            warehouse.versioned(STAFF_TABLE).read(), keys
        )
        calls = materialize(lookup_results, "lookups").rows
        n_matches = col("matches")
        rules = [
            Rule("NO_DATA", "no staff row has this employee and job", n_matches == 0),
            Rule(
                "TOO_MANY_ROWS",
                "several staff rows have this employee and job",
                n_matches > 1,
            ),
        ]
        _log_failures(warehouse, LOOKUP, calls, first_error(rules))
        entry.ins_row = (
            warehouse.table(LOOKUPS_TABLE).replace(calls.filter(n_matches == 1)).count
        )


def report_schemas(
    warehouse: Warehouse, owner: str = catalog.MAIN_OWNER, width: int = INFO_WIDTH
) -> None:
    """Write schema reports for an owner's tables, rejecting any with a line exceeding ``width``."""
    with audited(warehouse, f"schema reports of {owner}") as entry:
        tables = map(warehouse.source, catalog.CATALOG_TABLES)
        lines = materialize(
            catalog.build_schema_lines(*tables, owner), "schema-lines"
        ).rows
        error_message = f"a line of the description is longer than {width} characters"
        width_rule = Rule("INFO_LENGTH", error_message, col("widest") > width)
        calls = lines.groupBy("table_name").agg(F.max(length("info")).alias("widest"))
        _log_failures(warehouse, SCHEMA_REPORT, calls, width_rule.error)
        valid_lines = lookup_join(
            lines, calls.filter(width_rule.broken), ["table_name"], "left_anti"
        )
        entry.ins_row = warehouse.table(SCHEMA_REPORT_TABLE).replace(valid_lines).count


def failed_calls(warehouse: Warehouse) -> DataFrame:
    """Return the operation, arguments and error of each failed call in the audit log."""
    operation, arguments = (
        regexp_extract("oper_msg", r"(?s)^(\w+) (\{.*)", n) for n in (1, 2)
    )
    return (
        warehouse.table(LOG_TABLE)
        .read()
        .withColumns(
            {
                "operation": operation,
                "arguments": from_json(arguments, ARGUMENTS_SCHEMA),
            }
        )
        .filter(col("operation").isin(LOOKUP, SCHEMA_REPORT))
        .select("operation", "arguments.*", "er_code", "er_msg")
    )


def _log_failures(
    warehouse: Warehouse, operation: str, calls: DataFrame, error: Column
) -> None:
    arguments = struct(
        *(name for name in ARGUMENTS_SCHEMA.names if name in calls.columns)
    )
    message = concat_ws(
        " ", lit(operation), to_json(arguments, {"ignoreNullFields": "false"})
    )
    failed = calls.filter(error.isNotNull()).select(
        message.alias("oper_msg"), error.alias("error")
    )
    append_log_rows(warehouse, failed.select("oper_msg", "error.*"))
