"""Registry of built-in reports, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.queries import all_jobs, catalog, cycles, debt, orders, portfolio, staff
from ledgerflow.sources.tables import Sources

Report = Callable[[SparkSession, Sources], DataFrame]

REPORTS: dict[str, Report] = {
    name: function
    for module in (debt, portfolio, staff, orders, catalog, cycles, all_jobs)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
