from __future__ import annotations

import pytest

from ledgerflow.operators.catalog import schema_report
from tests.helpers import frame

OBJECTS = [
    ("EMP_SH", "T_0", "TABLE", "VALID", "2024-02-01"),
    ("EMP_SH", "T_0_PK", "INDEX", "VALID", None, "YES"),
    ("EMP_SH", "T_0_IX", "INDEX", "VALID", None, "NO"),
    ("EMP_SH", "T_6", "VIEW"),
    ("OTHER", "T_0_PK", "INDEX", "VALID", None, "NO"),
    ("OTHER", "T_9", "TABLE"),
]
COLUMNS = [
    ("EMP_SH", "T_0", "HIDDEN", None, 7, None),
    ("EMP_SH", "T_0", "NAME", "VARCHAR2", 50, 2),
    ("EMP_SH", "T_0", "ID", "NUMBER", 22, 1),
    ("EMP_SH", "T_6", "ID", "NUMBER", 22, 1),
]
INDEX_COLUMNS = [
    ("EMP_SH", "T_0", "T_0_PK", "ID", 1),
    ("EMP_SH", "T_0", "T_0_IX", "NAME", 1),
]


@pytest.mark.parametrize(
    ("owner", "table", "expected"),
    [
        (
            "EMP_SH",
            "t_0",
            [
                "Статус объекта: VALID.Время последнего DDL: 2024-02-01",
                "ID NUMBER",
                "NAME VARCHAR2(50)",
                "HIDDEN ",
                'column "NAME" has index "T_0_IX"',
            ],
        ),
        ("EMP_SH", "t_6", ["ID NUMBER"]),
        ("EMP_SH", "t_9", []),
        ("OTHER", None, ["Статус объекта: .Время последнего DDL: "]),
    ],
)
def test_schema_report_returns_lines_in_display_order(spark, owner, table, expected):
    report_df = schema_report(
        frame(spark, "all_objects", OBJECTS),
        frame(spark, "all_tab_columns", COLUMNS),
        frame(spark, "all_ind_columns", INDEX_COLUMNS),
        owner,
        table,
    )
    assert [row.info for row in report_df.collect()] == expected
