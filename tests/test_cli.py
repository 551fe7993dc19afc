from __future__ import annotations

import pytest

from ledgerflow.cli import JOBS, STREAMS, build_parser, main
from ledgerflow.streaming.orders import PricedChangesStream
from tests.helpers import assert_rows_equal, write_file


def get_path_args(warehouse):
    return ["--data", warehouse.data_dir, "--warehouse", warehouse.root]


def test_job_accepts_parameters_as_cli_options(warehouse_of):
    warehouse = warehouse_of(emp_debitor=[("A", "W", 5)])
    options = ["--report-date", "2025-12-26", "--user", "night shift"]
    assert main(["job", "debt-report", *get_path_args(warehouse), *options]) == 0
    report_df = warehouse.table("emp_debitor_report").read()
    assert_rows_equal(report_df, [("A", "2025-12-26", "2025-12-19", "W", None, 5)])
    assert warehouse.table("emp_log").read().first().user_namee == "night shift"


def test_rejected_job_exits_nonzero_and_logs_error_code(warehouse_of, capsys):
    options = ["--report-date", "2025-12-31", "--kpi", "act_ost"]
    path_args = get_path_args(warehouse_of())
    assert main(["job", "top-clients", *path_args, *options]) == 1
    assert "UNKNOWN_KPI" in capsys.readouterr().err
    assert main(["job", "show-log", *path_args]) == 0
    assert "UNKNOWN_KPI" in capsys.readouterr().out


def test_stream_processes_available_data_and_exits(warehouse_of, tmp_path):
    warehouse = warehouse_of(emp_orders=[(1, 50)])
    write_file(
        tmp_path / "landing" / "0.parquet", "line_changes", [(7, "I", 1, 1, 10, 3)]
    )
    landing_args = ["--landing", str(tmp_path / "landing")]
    assert (
        main(["stream", "priced-changes", *get_path_args(warehouse), *landing_args])
        == 0
    )
    assert_rows_equal(
        PricedChangesStream(warehouse).result(), [(7, 1, 1, 10, 3, 50, 15)]
    )


def test_report_reflects_job_and_published_stream_updates(
    spark, warehouse_of, tmp_path
):
    staff = [
        {"empno": 1, "job": "PRESIDENT", "sal": 5000},
        {"empno": 2, "job": "A", "sal": 800},
    ]
    path_args = get_path_args(warehouse_of(emp=staff))
    landing_args = ["--landing", str(tmp_path / "landing")]
    write_file(
        tmp_path / "landing" / "0.parquet", "job_changes", [(1, 2, "B", "2025-01-01")]
    )
    assert main(["job", "index-salaries", *path_args, "--job", "PRESIDENT"]) == 0
    assert main(["stream", "job-history", *path_args, *landing_args, "--publish"]) == 0
    assert main(["stream", "change-audit", *path_args, *landing_args, "--publish"]) == 1

    assert (
        main(
            [
                "report",
                "benchmark_salary",
                *path_args,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    salaries_df = spark.read.parquet(str(tmp_path / "out")).select("job", "sal")
    assert_rows_equal(salaries_df, [("PRESIDENT", 5000), ("B", 1000)])


def test_report_prints_preview_or_writes_parquet(spark, warehouse_of, tmp_path, capsys):
    warehouse = warehouse_of(all_objects=[("HR", "T", "TABLE"), ("HR", "U", "TABLE")])
    command = ["report", "schema_report", "--data", warehouse.data_dir, "--owner", "HR"]
    main(command)
    assert capsys.readouterr().out.count("Основная информация") == 2
    main([*command, "--table", "t", "--output", str(tmp_path / "out")])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")).select("table_name"), [("T",)]
    )


@pytest.mark.parametrize(
    "command",
    [
        ["report"],
        *(["job", name] for name in JOBS),
        *(["stream", name] for name in STREAMS),
    ],
    ids=" ".join,
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([*command, "--help"])
    assert "usage: ledgerflow" in capsys.readouterr().out
