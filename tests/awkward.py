"""Generate small edge-case source tables with nulls, ties, duplicates and boundary values.

All names and figures are synthetic. Values are sampled from low-cardinality pools to force
every kind of collision.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from random import Random
from typing import Any

Rows = list[dict[str, Any]]


def _nullable_values(convert: Any, text: str) -> list[Any]:
    return [None, *map(convert, text.split())]


NAMES = [
    None,
    "",
    " \t",
    "Acme",
    "ACME",
    " acme\N{NO-BREAK SPACE}",
    "Acne",
    "Acmes",
    "Café",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    'Two\r\nLines, "Ltd" \\n',
    'two lines, "ltd" \\N',
    "ООО «Заря»",
    "ооо  «заря»",
    "\N{GRINNING FACE} Trading",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A} Trading",
]
AMOUNTS = _nullable_values(
    Decimal, "0 0.01 0.05 -0.05 50 -50 100 1234.96 -1234.96 98765.04 -98765.04"
)
SALARIES = _nullable_values(
    Decimal, "0 -10 500 1000.01 1000 999.99 5000.03 999999.99 1000000 -1000000"
)
JOBS = [
    None,
    "CLERK",
    "CLERK",
    "clerk",
    "CLERK ",
    "ANALYST",
    "PRESIDENT",
    "Я" * 50,
    "X" * 51,
]
KPIS = [
    None,
    "act_ost",
    "ACT_OST",
    "ACT_OST",
    "ACT_OST",
    "PSV_OST",
    "PSV_OST",
    "OD_OST",
    "ZAP_OST",
]
USERS = [None, "", "DESK", "desk"]
DEBT_DAYS = _nullable_values(
    date.fromisoformat,
    "2024-12-27 2024-12-31 2025-01-03 2025-01-31 2025-02-07 2025-09-30 2025-11-30 2025-12-10 "
    "2025-12-12 2025-12-17 2025-12-19 2025-12-26 2026-01-02",
)
REPORT_DAYS = _nullable_values(
    date.fromisoformat,
    "2024-12-31 2025-09-30 2025-11-29 2025-11-30 2025-12-31 2025-12-31 2025-12-31 2026-01-31",
)
STAFF_DAYS = _nullable_values(
    date.fromisoformat,
    "2019-06-01 2020-01-31 2020-02-01 2023-12-31 2024-01-01 2024-12-31 2026-01-01 2026-01-02",
)
CHANGE_TIMES = _nullable_values(
    datetime.fromisoformat,
    "2025-03-09T02:30 2025-10-31T23:59:59.999999 2025-11-01T00:00 2025-11-02T01:30 "
    "2025-11-30T12:00 2025-12-31T23:00 2026-01-01T00:00",
)[1:]
DELAYS = [timedelta(hours=hours) for hours in (-30, 0, 0.999, 1, 24, 24.001, 200, 1800)]


def generate_edge_case_tables(seed: int) -> dict[str, Rows]:
    random = Random(seed)
    generators = (
        _generate_debt_tables,
        _generate_portfolio_tables,
        _generate_staff_tables,
        _generate_order_tables,
        _generate_catalog_tables,
    )
    return {
        name: rows for generate in generators for name, rows in generate(random).items()
    }


def _random_rows(random: Random, count: int, **pools: Sequence[Any]) -> Rows:
    return [
        {name: random.choice(pool) for name, pool in pools.items()}
        for _ in range(count)
    ]


def _with_sequence(column: str, rows: Rows, step: int = 1) -> Rows:
    return [{**row, column: n * step} for n, row in enumerate(rows, start=1)]


def _with_duplicates(random: Random, rows: Rows) -> Rows:
    all_rows = rows + random.choices(rows, k=len(rows) // 10)
    return random.sample(all_rows, len(all_rows))


def _deduplicate(rows: Rows, *keys: str) -> Rows:
    return list({tuple(row[name] for name in keys): row for row in rows}.values())


def _with_load_times(random: Random, column: str, rows: Rows) -> Rows:
    for row in rows:
        event_time = row[column] or date(2025, 6, 1)
        if not isinstance(event_time, datetime):
            event_time = datetime.combine(event_time, time())
        row["loaded_at"] = event_time + random.choice(DELAYS)
    return _with_duplicates(random, rows)


def _generate_debt_tables(random: Random) -> dict[str, Rows]:
    period_types = [None, "", "r", "W ", "R", "R", "W", "M", "Q", "Y"]
    rows = _random_rows(
        random,
        150,
        namee=NAMES,
        period_type=period_types,
        deb_dolg=AMOUNTS,
        balance_date=DEBT_DAYS,
    )
    rows += [
        {
            "namee": name,
            "deb_dolg": random.choice([Decimal(week)] * 12 + [Decimal(week - 1), None]),
            "balance_date": date(2025, 6, 6) + timedelta(weeks=week),
        }
        for name in NAMES[:6]
        for week in range(24)
        if random.random() > 0.05
    ]
    return {"emp_debitor": _with_load_times(random, "balance_date", rows)}


def _generate_portfolio_tables(random: Random) -> dict[str, Rows]:
    client_ids = [None, *range(1, 16)]
    balances = _random_rows(
        random,
        900,
        client_id=client_ids,
        tb_id=[None, 1, 1, 1, 2, 3, 4],
        date_report=REPORT_DAYS,
        kpi=KPIS,
        c_summ=AMOUNTS,
    )
    year_end = {"date_report": date(2025, 12, 31), "kpi": "ACT_OST"}
    balances = _with_load_times(random, "date_report", balances)
    balances += [
        {
            **year_end,
            "tb_id": 5,
            "client_id": n,
            "c_summ": Decimal(sign * n),
            "loaded_at": loaded_at,
        }
        for n in range(1, 8)
        for sign, loaded_at in ((1, datetime(2025, 1, 1)), (-1, datetime(2026, 3, 1)))
    ]
    end_dates = _nullable_values(date.fromisoformat, "2023-12-31 2024-01-01 2099-12-31")
    branches = _random_rows(
        random, 9, id_tb=[1, 2, 3, 5, 9], tb_name=[None, "North"], date_end=end_dates
    )
    return {
        "emp_data_client": balances,
        "emp_clients": _with_sequence(
            "client_id", _random_rows(random, 12, client_name=NAMES)
        ),
        "emp_spr_tb": branches + branches[:1],
    }


def _generate_staff_tables(random: Random) -> dict[str, Rows]:
    employee_ids = range(2, 40)
    pools = {
        "ename": [None, "LEE", "KIM"],
        "deptno": [None, 1, 2],
        "sal": SALARIES,
        "job": JOBS,
    }
    pools |= {
        "mgr": [None, 1, 99, *employee_ids],
        "comm": AMOUNTS,
        "hiredate": STAFF_DAYS,
    }
    end_dates = [*STAFF_DAYS, date(9999, 12, 31)]
    history = _random_rows(
        random,
        90,
        empno=employee_ids[:16],
        date_start=STAFF_DAYS,
        date_end=end_dates,
        **pools,
    )
    current = _random_rows(
        random, 45, empno=employee_ids, date_start=STAFF_DAYS, **pools
    )
    presidents = [{"empno": 1, "job": "PRESIDENT", "sal": sal} for sal in SALARIES[:8]]
    changes = _random_rows(
        random,
        300,
        empno=[None, 99, *employee_ids],
        job=JOBS,
        effective_date=STAFF_DAYS,
        user_namee=USERS,
    )
    return {
        "emp": _with_duplicates(random, history + current + presidents),
        "job_changes": _with_load_times(
            random, "effective_date", _with_sequence("seq", changes, step=7)
        ),
    }


def _generate_order_tables(random: Random) -> dict[str, Rows]:
    discounts = _nullable_values(Decimal, "0 5 5 7.5 33.33 50 100 -5 120")
    line_pools = {
        "id_order": [None, 99, 1, 1, 1, *range(1, 10)],
        "price": [*AMOUNTS, Decimal("9999999999999999.99")],
        "qty": [None, 0, 1, 1, 1, 3, -2, 2**31 - 1],
    }
    changes = _random_rows(
        random,
        160,
        op=[None, "u", "D ", "I", "I", "U", "U", "U", "D", "D"],
        line_id=[None, *[1] * 15, *range(1, 30), *range(50, 60)],
        user_namee=USERS,
        changed_at=CHANGE_TIMES,
        **line_pools,
    )
    lines = _with_sequence("line_id", _random_rows(random, 40, **line_pools))
    no_ops = [
        {**line, "op": "U", "changed_at": CHANGE_TIMES[0]} for line in lines[26:33]
    ]
    return {
        "emp_orders": _with_sequence(
            "id", _random_rows(random, 12, discount=discounts)
        ),
        "emp_orders_detail": lines,
        "line_changes": _with_load_times(
            random, "changed_at", _with_sequence("seq", changes + no_ops, 3)
        ),
    }


def _generate_catalog_tables(random: Random) -> dict[str, Rows]:
    owners = ["EMP_SH", "EMP_SH", "EMP_QA", "emp_sh"]
    tables = ["T1", "T1", "T1", "T2", "t2", "T3", "T4", "V1"]
    indexes = ["I1", "I2", "i3", "T1"]
    column_names = ["A", "B", "b", "Ж", "100%"]
    objects = _random_rows(
        random,
        120,
        owner=owners,
        object_name=tables + indexes * 2,
        object_type=[
            None,
            "TABLE",
            "VIEW",
            "INDEX",
            "INDEX",
            "PACKAGE",
            "PACKAGE BODY",
        ],
        status=[None, "VALID", "INVALID"],
        last_ddl_time=STAFF_DAYS[:3],
        constraint_index=[None, "YES", "NO"],
    )
    columns = _random_rows(
        random,
        45,
        owner=owners,
        table_name=tables,
        column_name=column_names,
        data_type=[None, "VARCHAR2", "VARCHAR2", "NUMBER"],
        data_length=[22, 50],
        column_id=[None, 1, 2, 3],
    )
    index_columns = _random_rows(
        random,
        70,
        owner=owners,
        table_name=tables,
        index_name=indexes,
        column_name=[None, *column_names],
        column_position=range(1, 9),
    )
    return {
        "all_objects": _with_duplicates(random, objects),
        "all_tab_columns": _deduplicate(columns, "owner", "table_name", "column_name"),
        "all_ind_columns": _deduplicate(
            index_columns, "owner", "index_name", "column_position"
        ),
    }
