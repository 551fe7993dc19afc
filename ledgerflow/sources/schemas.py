"""Explicit schemas for every table that the jobs read or write. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ledgerflow.functions.money import MONEY, WIDE_MONEY

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
TIMESTAMP = TimestampType()
PERCENT = DecimalType(5, 2)


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``columns`` as nullable fields."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([field for base in bases for field in base] + new_fields)


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields."""
    return StructType([schema[name] for name in names])


STAFF_SCHEMA = build_schema(
    empno=LONG,
    ename=TEXT,
    job=TEXT,
    mgr=LONG,
    hiredate=DATE,
    sal=MONEY,
    comm=MONEY,
    deptno=LONG,
    date_start=DATE,
    date_end=DATE,
)
JOB_CHANGE_SCHEMA = build_schema(seq=LONG, empno=LONG, job=TEXT, effective_date=DATE)
ORDER_SCHEMA = build_schema(id=LONG, discount=PERCENT)
LINE_SCHEMA = build_schema(line_id=LONG, id_order=LONG, price=MONEY, qty=INT)
LINE_CHANGE_SCHEMA = build_schema(
    build_schema(seq=LONG, op=TEXT),
    LINE_SCHEMA,
    user_namee=TEXT,
    changed_at=TIMESTAMP_NTZ,
    loaded_at=TIMESTAMP_NTZ,
)

SOURCE_SCHEMAS = {
    "emp_data_client": build_schema(
        client_id=LONG,
        tb_id=LONG,
        date_report=DATE,
        kpi=TEXT,
        c_summ=MONEY,
        loaded_at=TIMESTAMP_NTZ,
    ),
    "emp_clients": build_schema(client_id=LONG, client_name=TEXT),
    "emp_spr_tb": build_schema(id_tb=LONG, tb_name=TEXT, date_end=DATE),
    "emp_debitor": build_schema(
        namee=TEXT,
        period_type=TEXT,
        deb_dolg=MONEY,
        balance_date=DATE,
        loaded_at=TIMESTAMP_NTZ,
    ),
    "emp": STAFF_SCHEMA,
    "job_changes": build_schema(
        JOB_CHANGE_SCHEMA, user_namee=TEXT, loaded_at=TIMESTAMP_NTZ
    ),
    "emp_orders": ORDER_SCHEMA,
    "emp_orders_detail": LINE_SCHEMA,
    "line_changes": LINE_CHANGE_SCHEMA,
    "all_objects": build_schema(
        owner=TEXT,
        object_name=TEXT,
        object_type=TEXT,
        status=TEXT,
        last_ddl_time=DATE,
        constraint_index=TEXT,
    ),
    "all_tab_columns": build_schema(
        owner=TEXT,
        table_name=TEXT,
        column_name=TEXT,
        data_type=TEXT,
        data_length=INT,
        column_id=INT,
    ),
    "all_ind_columns": build_schema(
        owner=TEXT,
        table_name=TEXT,
        index_name=TEXT,
        column_name=TEXT,
        column_position=INT,
    ),
}
# Fields of the headerless debt extract, in file order.
DEBT_EXTRACT_SCHEMA = build_schema(
    company_name=TEXT, date_srez=DATE, period_type=TEXT, c_sum=MONEY
)

ERROR_SCHEMA = build_schema(er_code=TEXT, er_msg=TEXT)
# History is tracked only for the job column. These columns are copied unchanged to each version.
COPIED_FIELDS_SCHEMA = select_fields(
    STAFF_SCHEMA, "ename", "mgr", "hiredate", "sal", "comm", "deptno"
)
ASSESSED_JOB_CHANGE_SCHEMA = build_schema(
    JOB_CHANGE_SCHEMA,
    COPIED_FIELDS_SCHEMA,
    outcome=TEXT,
    old_job=TEXT,
    old_start=DATE,
    is_first=BOOLEAN,
)
PRICED_LINE_SCHEMA = build_schema(LINE_SCHEMA, sum_order=WIDE_MONEY)
DEBT_REPORT_SCHEMA = build_schema(
    company_name=TEXT,
    actual_date=DATE,
    date_srez=DATE,
    period_type=TEXT,
    c_sum=WIDE_MONEY,
    c_sum_last=WIDE_MONEY,
    dynamicc=WIDE_MONEY,
)
TOP_CLIENTS_SCHEMA = build_schema(
    date_report=DATE,
    client_id=LONG,
    client_name=TEXT,
    tb_id=LONG,
    tb_name=TEXT,
    kpi=TEXT,
    sum_rev=MONEY,
    pers=WIDE_MONEY,
    rnk=INT,
)
LOG_ENTRY_SCHEMA = build_schema(
    build_schema(user_namee=TEXT, act_date=DATE, seq=LONG),
    ERROR_SCHEMA,
    oper_msg=TEXT,
    upd_row=LONG,
    ins_row=LONG,
    del_row=LONG,
)

OUTPUT_SCHEMAS = {
    "emp_debitor_report": DEBT_REPORT_SCHEMA,
    "emp_debitor_extract": DEBT_EXTRACT_SCHEMA,
    "emp_pers_box": TOP_CLIENTS_SCHEMA,
    "emp": STAFF_SCHEMA,
    "emp_report": build_schema(ename=TEXT, old_sal=MONEY, new_sal=MONEY),
    "salary_rejects": build_schema(STAFF_SCHEMA, ERROR_SCHEMA, refused_sal=MONEY),
    "emp_lookups": STAFF_SCHEMA,
    "schema_report": build_schema(
        table_name=TEXT, section=INT, position=INT, msg=TEXT, ttype=TEXT, info=TEXT
    ),
    "emp_accepted": STAFF_SCHEMA,
    "emp_rejects": build_schema(STAFF_SCHEMA, ERROR_SCHEMA),
    "job_change_log": ASSESSED_JOB_CHANGE_SCHEMA,
    "job_change_rejects": build_schema(JOB_CHANGE_SCHEMA, reason=TEXT),
    "emp_orders": build_schema(
        ORDER_SCHEMA,
        n_lines=LONG,
        amount=WIDE_MONEY,
        amount_before=WIDE_MONEY,
        touched=BOOLEAN,
        lines_version=INT,
    ),
    "emp_orders_detail": PRICED_LINE_SCHEMA,
    "applied_line_changes": build_schema(line_id=LONG, seq=LONG),
    "touched_orders": build_schema(id=LONG),
    "line_change_rejects": build_schema(LINE_CHANGE_SCHEMA, ERROR_SCHEMA),
    "emp_log": build_schema(LOG_ENTRY_SCHEMA, logged_at=TIMESTAMP),
    "finished_steps": build_schema(run=TEXT, step=TEXT),
}
