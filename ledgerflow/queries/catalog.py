"""Catalog reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import catalog
from ledgerflow.operators.catalog import CATALOG_TABLES
from ledgerflow.plans import inquiries
from ledgerflow.queries.closing import create_empty_warehouse
from ledgerflow.sources.tables import Sources, read_table, read_tables

COPY_OWNER = "EMP_QA"


def schema_report(
    spark: SparkSession,
    data_dir: Sources,
    owner: str = catalog.MAIN_OWNER,
    table: str | None = None,
) -> DataFrame:
    """Return the status, columns and non-constraint indexes of one or all of an owner's tables."""
    return catalog.schema_report(
        *read_tables(spark, data_dir, *CATALOG_TABLES), owner, table
    )


def index_coverage(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Return the column and index counts of every table."""
    return catalog.index_coverage(*read_tables(spark, data_dir, *CATALOG_TABLES))


def schema_drift(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Return the differences between the main schema and its QA copy."""
    columns = read_table(spark, data_dir, "all_tab_columns")
    return catalog.schema_drift(columns, catalog.MAIN_OWNER, COPY_OWNER)


def packages_to_recompile(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Return invalid packages with their owners."""
    return catalog.packages_to_recompile(read_table(spark, data_dir, "all_objects"))


def failed_calls_log(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Run all staff lookups and schema reports, and return the failed calls from the audit log."""
    warehouse = create_empty_warehouse(spark, data_dir)
    inquiries.look_up_staff(warehouse)
    inquiries.report_schemas(warehouse)
    return inquiries.failed_calls(warehouse)
