"""Default parameters for the 2025 year-end close and a scratch warehouse factory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from ledgerflow.scaling.scratch import scratch_path
from ledgerflow.sources.tables import Sources
from ledgerflow.sources.warehouse import Warehouse

YEAR_START = date(2025, 1, 1)
YEAR_END = date(2025, 12, 31)
PREVIOUS_MONTH_END = date(2025, 11, 30)
# The last Friday of the year. The period labels in emp_debitor are relative to this date.
DEBT_REPORT_DATE = date(2025, 12, 26)
MAIN_KPI = "ACT_OST"


def create_empty_warehouse(spark: SparkSession, data_dir: Sources) -> Warehouse:
    """Create an empty scratch warehouse that reads its sources from ``data_dir``."""
    return Warehouse(spark, data_dir, scratch_path(spark, "warehouse"))
