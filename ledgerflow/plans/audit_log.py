"""The audit log, ``emp_log``. Written separately from job output, so it survives job failures."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    current_date,
    current_timestamp,
    current_user,
    desc,
    lit,
)

from ledgerflow.errors import LedgerflowError
from ledgerflow.sources.folders import WriteResult
from ledgerflow.sources.schemas import LOG_ENTRY_SCHEMA, select_fields
from ledgerflow.sources.tables import literal_dataframe
from ledgerflow.sources.warehouse import Warehouse

LOG_TABLE = "emp_log"


@dataclass
class LogEntry:
    """An audit record with a job's row counts or error details."""

    oper_msg: str
    ins_row: int = 0
    upd_row: int = 0
    del_row: int = 0
    er_code: str | None = None
    er_msg: str | None = None


def append_log_rows(
    warehouse: Warehouse, rows: DataFrame, load_id: str | None = None
) -> WriteResult:
    """Append rows to the audit log, filling missing columns with defaults."""
    return warehouse.table(LOG_TABLE).append(_with_defaults(warehouse, rows), load_id)


def append_log_rows_by_load(warehouse: Warehouse, rows: DataFrame) -> None:
    """Like :func:`append_log_rows`, but take each row's load ID from its ``load`` column."""
    warehouse.table(LOG_TABLE).append_loads(_with_defaults(warehouse, rows))


def _with_defaults(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    defaults = {
        "user_namee": lit(warehouse.user) if warehouse.user else current_user(),
        "act_date": lit(warehouse.today) if warehouse.today else current_date(),
        "logged_at": current_timestamp(),
        **dict.fromkeys(["seq", "er_code", "er_msg", "oper_msg"], lit(None)),
        **dict.fromkeys(["ins_row", "upd_row", "del_row"], lit(0)),
    }
    missing_columns = {
        name: value for name, value in defaults.items() if name not in rows.columns
    }
    return rows.withColumns(missing_columns)


def append_log_entries(
    warehouse: Warehouse, entries: Sequence[LogEntry], load_id: str | None = None
) -> None:
    rows = [asdict(entry) for entry in entries]
    schema = select_fields(LOG_ENTRY_SCHEMA, *rows[0])
    append_log_rows(
        warehouse, literal_dataframe(warehouse.spark, schema, rows), load_id
    )


def show_log(warehouse: Warehouse, rows: int = 20) -> None:
    """Print the most recent rows of the audit log."""
    warehouse.table(LOG_TABLE).read().orderBy(desc("logged_at")).show(rows, truncate=80)


@contextmanager
def failures_logged(warehouse: Warehouse, message: str) -> Iterator[None]:
    """Log and re-raise any exception raised in the block."""
    try:
        yield
    except Exception as error:
        entry = LogEntry(
            f"{message}: failed", er_code=_error_code(error), er_msg=str(error)
        )
        try:
            append_log_entries(warehouse, [entry])
        except Exception as log_error:
            error.add_note(
                f"The failure could not be written to {LOG_TABLE}: {log_error}"
            )
        raise


@contextmanager
def audited(
    warehouse: Warehouse, message: str, load_id: str | None = None
) -> Iterator[LogEntry]:
    """Write exactly one audit row for the block: the yielded entry on success, or the error."""
    entry = LogEntry(message)
    with failures_logged(warehouse, message):
        yield entry
    append_log_entries(warehouse, [entry], load_id)


def _error_code(error: Exception) -> str:
    if isinstance(error, LedgerflowError):
        return error.code
    condition = error.getCondition() if isinstance(error, PySparkException) else None
    return condition or type(error).__name__
