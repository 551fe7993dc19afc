"""Check each report against its schema and reference SQL on typical, edge-case and empty data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerflow.queries import (
    catalog_sql,
    cycles_sql,
    debt_sql,
    orders_sql,
    portfolio_sql,
    staff_sql,
)
from ledgerflow.queries.registry import REPORTS
from ledgerflow.sources.tables import read_table
from tests.helpers import LARGE_SCALE_CONF, assert_matches_sql, run_sql, write_sources
from tests.report_columns import REPORT_SCHEMAS

REPORT_QUERIES = {
    name: getattr(module, name.upper())
    for module in (
        debt_sql,
        portfolio_sql,
        staff_sql,
        orders_sql,
        catalog_sql,
        cycles_sql,
    )
    for name in REPORTS
    if hasattr(module, name.upper())
}


def get_schema_ddl(df) -> str:
    return ", ".join(map(" ".join, df.dtypes))


@pytest.fixture(scope="module")
def almost_empty_dir(tmp_path_factory):
    """Write source tables that are empty except for the one employee indexation requires."""
    president = {"empno": 1, "job": "PRESIDENT"}
    return write_sources(tmp_path_factory.mktemp("empty"), {"emp": [president]})


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, awkward_dir, almost_empty_dir):
    """Run the selected comparisons concurrently, since each is mostly idle on tables this small."""
    large_scale_session = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        large_scale_session.conf.set(key, value)
    scenarios = {
        "ordinary": (spark, small_dir),
        "awkward as at scale": (large_scale_session, awkward_dir),
        "empty": (spark, almost_empty_dir),
    }

    def check_report(scenario: str, name: str) -> None:
        session, data_dir = scenarios[scenario]
        report_df = REPORTS[name](session, data_dir)
        assert get_schema_ddl(report_df) == REPORT_SCHEMAS[name]
        assert_matches_sql(report_df, data_dir, REPORT_QUERIES[name])

    selected_cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {case: pool.submit(check_report, *case) for case in selected_cases}


def test_only_approximations_models_and_pipeline_runs_lack_reference_sql():
    assert set(REPORTS) - set(REPORT_QUERIES) == {
        "all_jobs_run",
        "balance_quantiles_approx",
        "busy_orders_approx",
        "client_segments",
        "debt_growth_model",
        "debtor_name_clusters",
        "distinct_clients_approx",
    }


@pytest.mark.parametrize("name", REPORT_QUERIES)
@pytest.mark.parametrize("tables", ["ordinary", "awkward as at scale", "empty"])
def test_matches_sql(comparisons, tables, name):
    comparisons[tables, name].result()


def test_pipeline_logs_row_counts_for_each_job(spark, small_dir):
    def count_rows(sql: str) -> int:
        return run_sql(small_dir, sql).num_rows

    log_rows = REPORTS["all_jobs_run"](spark, small_dir).collect()
    job_changes, indexation, lines, amounts, debts, top_clients = log_rows
    assert job_changes.ins_row == count_rows(staff_sql.JOB_HISTORY_SCD2) - count_rows(
        "FROM emp"
    )
    assert indexation.ins_row == indexation.upd_row > 0
    line_count_delta = count_rows(orders_sql.APPLY_LINE_CHANGES) - count_rows(
        "FROM emp_orders_detail"
    )
    assert lines.ins_row - lines.del_row == line_count_delta
    assert amounts.upd_row == count_rows(
        f"FROM ({orders_sql.REFRESH_ORDER_TOTALS}) WHERE touched"
    )
    assert debts.ins_row == count_rows(debt_sql.DEBT_DYNAMICS)
    assert top_clients.ins_row == count_rows(portfolio_sql.TOP_CLIENTS)


@pytest.mark.parametrize(
    ("name", "table", "columns"),
    [
        ("kpi_snapshot", "emp_data_client", ["date_report", "kpi"]),
        ("debt_movement_summary", "emp_debitor", ["balance_date"]),
    ],
)
def test_reports_support_partitioned_sources(
    spark, awkward_dir, tmp_path, name, table, columns
):
    source_df = read_table(spark, awkward_dir, table)
    source_df.write.parquet(str(tmp_path / f"{table}.parquet"), partitionBy=columns)
    assert_matches_sql(
        REPORTS[name](spark, str(tmp_path)), awkward_dir, REPORT_QUERIES[name]
    )


@pytest.mark.parametrize("name", sorted(set(REPORTS) - set(REPORT_QUERIES)))
def test_reports_without_sql_handle_empty_tables(spark, almost_empty_dir, name):
    report_df = REPORTS[name](spark, almost_empty_dir)
    assert get_schema_ddl(report_df) == REPORT_SCHEMAS[name]
    rows = report_df.collect()
    if name == "all_jobs_run":
        assert {row.er_code for row in rows} == {None}
    else:
        assert rows == []
