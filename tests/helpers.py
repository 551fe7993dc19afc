"""Helpers for building test tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StructType,
    TimestampNTZType,
)

from ledgerflow.session import (
    BALANCES_PER_TASK,
    BROADCAST_ROWS,
    HOT_KEY_ROWS,
    SNAPSHOT_BATCHES,
)
from ledgerflow.sources.schemas import SOURCE_SCHEMAS

Row = Mapping[str, Any] | Sequence[Any]

# Force the large-table code paths: disable broadcasts and treat even low-frequency keys as hot.
LARGE_SCALE_CONF = {
    HOT_KEY_ROWS.key: 3,
    BROADCAST_ROWS.key: 0,
    SNAPSHOT_BATCHES.key: 2,
    BALANCES_PER_TASK.key: 50,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
# Disable AQE and auto-broadcast so joins shuffle unless the library adds a broadcast hint.
STATIC_PLAN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": "false",
}


def coerce_value(value: Any, data_type: DataType) -> Any:
    """Coerce a value to ``data_type`` so tests can use strings for dates and numbers for money."""
    if value is not None and isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(value, str) and data_type == DateType():
        return date.fromisoformat(value)
    if isinstance(value, str) and data_type == TimestampNTZType():
        return datetime.fromisoformat(value)
    return value


def coerce_rows(schema: StructType, rows: Iterable[Row]) -> list[tuple]:
    """Convert mappings or sequences to tuples matching ``schema``; missing fields are null."""
    records = (
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    )
    return [
        tuple(coerce_value(row.get(field.name), field.dataType) for field in schema)
        for row in records
    ]


def arrow_table(schema: StructType, rows: Iterable[Row]) -> pa.Table:
    records = [dict(zip(schema.names, row)) for row in coerce_rows(schema, rows)]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark: SparkSession, shape: str, rows: Iterable[Row]) -> DataFrame:
    """Create a DataFrame whose schema is given by ``shape``, a source table name or DDL string."""
    schema = (
        SOURCE_SCHEMAS[shape] if shape in SOURCE_SCHEMAS else StructType.fromDDL(shape)
    )
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_file(path: Path, table_name: str, rows: Iterable[Row]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(SOURCE_SCHEMAS[table_name], rows), path)


def write_sources(data_dir: Path, tables: Mapping[str, Iterable[Row]]) -> str:
    """Write every source table to Parquet; those missing from ``tables`` are written empty."""
    for name in SOURCE_SCHEMAS:
        write_file(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_rows_equal(actual: DataFrame, expected: Iterable[Row]) -> None:
    """Assert that the rows are equal as multisets, ignoring order but counting duplicates."""
    assert Counter(map(tuple, actual.collect())) == Counter(
        coerce_rows(actual.schema, expected)
    )


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``actual`` matches the DuckDB query result, with a tolerance for doubles."""
    table = run_sql(data_dir, sql)
    assert actual.columns == table.column_names
    double_columns = [
        name for name, data_type in actual.dtypes if data_type == "double"
    ]
    if not double_columns:
        assert_rows_equal(actual, table.to_pylist())
        return

    def index_by_exact_columns(rows: list[dict]) -> dict[tuple, list[float]]:
        keys = [name for name in actual.columns if name not in double_columns]
        return {
            tuple(row[name] for name in keys): [row[name] for name in double_columns]
            for row in rows
        }

    rows = [row.asDict() for row in actual.collect()]
    expected = index_by_exact_columns(table.to_pylist())
    assert len(rows) == table.num_rows
    assert index_by_exact_columns(rows) == {
        key: pytest.approx(values, rel=1e-9, abs=1e-6)
        for key, values in expected.items()
    }


def count_shuffled_rows(rows: DataFrame) -> int:
    """Run a query and count the rows it shuffles. The query must be built with AQE disabled."""

    def sum_shuffle_records(node: Any) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if node.nodeName() == "Exchange" else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    rows.collect()
    return sum_shuffle_records(rows._jdf.queryExecution().executedPlan())


def groups_per_task(rows: DataFrame) -> float:
    """Run a query and return the highest average number of groups per task of any aggregate.

    The query must be built with AQE disabled.
    """

    def get_max_groups(node: Any) -> float:
        avg_groups, children = 0, node.children()
        if node.nodeName().endswith("Aggregate"):
            avg_groups = (
                node.metrics().apply("numOutputRows").value()
                / node.execute().getNumPartitions()
            )
        return max(
            [
                avg_groups,
                *(get_max_groups(children.apply(n)) for n in range(children.size())),
            ]
        )

    rows.collect()
    return get_max_groups(rows._jdf.queryExecution().executedPlan())


def count_input_rows(spark: SparkSession, job: Callable[[], Any]) -> int:
    """Run a job and count the input records read across all of its stages."""
    sc, group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = {
        stage_id
        for job_info in jobs
        for stage_id in job_info.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, Any]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
