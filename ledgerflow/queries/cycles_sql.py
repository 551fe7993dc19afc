"""DuckDB reference SQL for the maintenance cycles, favoring readability over performance."""

from itertools import pairwise

from ledgerflow.queries import orders_sql, staff_sql


def _staff_after(*statements: str) -> str:
    """Chain SQL statements so that each reads the previous result as ``emp``."""
    query = "FROM main.emp"
    for statement in statements:
        query = f"WITH emp AS MATERIALIZED ({query}) FROM ({statement})"
    return query


_UPDATES = (staff_sql.INDEX_SALARIES, staff_sql.JOB_HISTORY_SCD2, staff_sql.RENAME_JOB)
STAFF_MAINTENANCE_CYCLE = " UNION ALL ".join(
    f"SELECT {stage} AS stage, * FROM ({_staff_after(*_UPDATES[:stage], staff_sql.STAFF_BY_JOB)})"
    for stage in range(4)
)

_RECEIVED_BEFORE = ("-infinity", "2025-11-01", "2025-12-01", "2025-12-01", "infinity")
ORDER_MAINTENANCE_CYCLE = " UNION ALL ".join(
    f"SELECT {stage} AS stage, * FROM ({orders_sql.order_metrics(*load_window)})"
    for stage, load_window in enumerate(pairwise(_RECEIVED_BEFORE), 1)
)
