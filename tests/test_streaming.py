"""Test that streaming results match batch results regardless of arrival order or restarts."""

from __future__ import annotations

from datetime import date
from functools import partial
from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from ledgerflow.errors import ConcurrentTableUpdateError
from ledgerflow.plans import orders, staff
from ledgerflow.queries import debt_sql, orders_sql, portfolio_sql, staff_sql
from ledgerflow.session import SNAPSHOT_BATCHES
from ledgerflow.sources.schemas import LONG, TEXT, build_schema
from ledgerflow.streaming.debt_report import DebtReportStream
from ledgerflow.streaming.job_history import JobHistoryStream
from ledgerflow.streaming.orders import (
    ChangeAuditStream,
    OrderTotalsStream,
    PricedChangesStream,
)
from ledgerflow.streaming.query import STATE_STORE_PROVIDER_KEY
from ledgerflow.streaming.replay import replay_source, split_by_arrival
from ledgerflow.streaming.tables import BatchLog, UpsertTable
from ledgerflow.streaming.top_clients import TopClientsStream
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    STATIC_PLAN_CONF,
    assert_matches_sql,
    assert_rows_equal,
    frame,
    count_input_rows,
    settings,
    count_shuffled_rows,
    write_file,
)

DAY = date(2025, 12, 26)
STREAMS = {
    "debt report": (
        partial(DebtReportStream, report_date=DAY),
        debt_sql.DEBT_REPORT_STREAM,
    ),
    "top clients": (
        partial(TopClientsStream, kpi="ACT_OST"),
        portfolio_sql.TOP_CLIENTS_STREAM,
    ),
    "job history": (JobHistoryStream, staff_sql.JOB_HISTORY_STREAM),
    "order totals": (OrderTotalsStream, orders_sql.ORDER_TOTALS_STREAM),
    "priced changes": (PricedChangesStream, orders_sql.PRICE_LINES_STREAM),
    "change audit": (ChangeAuditStream, orders_sql.CHANGE_AUDIT_STREAM),
}


def deliver(job, *batches):
    """Write each batch to a landing file and run the job to completion, one file per micro-batch."""
    landing_dir = Path(job.path("landing"))
    for rows in batches:
        write_file(
            landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet",
            job.source,
            rows,
        )
    query = job.start(str(landing_dir), max_files_per_batch=1)
    query.awaitTermination()
    return query


@pytest.mark.parametrize(("make_job", "sql"), STREAMS.values(), ids=STREAMS)
def test_matches_sql_with_out_of_order_rows_and_replayed_batch(
    spark, warehouse_of, make_job, sql
):
    tables = generate_edge_case_tables(seed=4)
    warehouse = warehouse_of(**tables)
    job = make_job(warehouse)
    rows = Random(0).sample(tables[job.source], len(tables[job.source]))
    apply_batch = job.apply_batch

    def fail_before_second_commit(batch_df, batch_id):
        apply_batch(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped")

    with settings(spark, {SNAPSHOT_BATCHES.key: 2}):
        with patch.object(job, "apply_batch", fail_before_second_commit):
            with pytest.raises(StreamingQueryException, match="stopped"):
                deliver(job, rows[0::3], rows[1::3])
        restarted_job = make_job(warehouse)
        last_progress = deliver(restarted_job, rows[2::3]).lastProgress

    assert (
        0 < last_progress.numInputRows <= len(rows[2::3])
    ), "a batch is read only once"
    assert_matches_sql(restarted_job.result(), warehouse.data_dir, sql)
    failures_df = warehouse.table("emp_log").read().filter("er_code IS NOT NULL")
    assert_rows_equal(
        failures_df.select("oper_msg"), [(f"{job.name} stream, batch 1: failed",)]
    )


def test_late_change_does_not_overwrite_newer_update_or_delete(warehouse_of):
    lines = [(1, 1, 10, 1), (2, 1, 20, 1)]
    job = OrderTotalsStream(
        warehouse_of(emp_orders=[(1, 0), (2, 50)], emp_orders_detail=lines)
    )
    deliver(job, [(5, "D", 1), (6, "U", 2, 2, 20, 1), (7, "?", 2)])
    assert_rows_equal(job.result(), [(1, 0, None), (2, 50, 10)])
    deliver(job, [(3, "U", 1, 1, 99, 1), (4, "U", 2, 1, 99, 1), (7, "?", 2)])
    assert_rows_equal(job.result(), [(1, 0, None), (2, 50, 10)])
    assert_rows_equal(job.lines(), [(2, 2, 20, 1, 10)])
    assert_rows_equal(job.rejects().select("seq", "er_code"), [(7, "BAD_OP")])


def test_late_job_change_can_revert_applied_change(warehouse_of):
    warehouse = warehouse_of(emp=[{"empno": 1, "job": "A"}, {"empno": 2, "job": "Z"}])
    job = JobHistoryStream(warehouse)
    deliver(job, [(2, 1, "B", "2025-01-01")])
    deliver(job, [(1, 1, "C", "2025-06-01"), (2, 1, "B", "2025-01-01")])
    assert_rows_equal(
        job.result().select("job", "date_start", "date_end"),
        [("A", None, "2025-06-01"), ("C", "2025-06-01", None), ("Z", None, None)],
    )
    assert_rows_equal(
        warehouse.table("emp_log")
        .read()
        .select("oper_msg", "ins_row", "upd_row", "del_row"),
        [
            ("job_history stream, batch 0", 1, 1, 0),
            ("job_history stream, batch 1", 1, 1, 1),
        ],
    )


def test_late_job_change_reprocesses_only_subsequent_changes(spark, warehouse_of):
    job = JobHistoryStream(warehouse_of(emp=[{"empno": 1, "job": "A"}]))
    batches = [[(1, "B"), (2, "C")], [(4, "E"), (5, "F")], [(3, "D")], [(6, "G")]]
    for batch in batches:
        deliver(job, [(seq, 1, title, date(2025, seq, 1)) for seq, title in batch])

    assessed_df = spark.read.parquet(job.path("assessed/changes")).select(
        "batch", "seq"
    )
    assert_rows_equal(
        assessed_df, [(0, 1), (0, 2), (1, 4), (1, 5), (2, 3), (2, 4), (2, 5), (3, 6)]
    )
    dates = [None, *(date(2025, month, 1) for month in range(1, 7)), None]
    assert_rows_equal(
        job.result().select("job", "date_start", "date_end"),
        zip("ABCDEFG", dates, dates[1:]),
    )


def test_alternating_batch_and_stream_runs_apply_job_changes_once(warehouse_of):
    batch_rows = [(2, 1, "B", "2025-01-01")]
    stream_rows = [(1, 1, "X", DAY), (3, 1, "C", "2025-02-01")]
    warehouse = warehouse_of(emp=[{"empno": 1, "job": "A"}], job_changes=batch_rows)
    staff.merge_job_changes(warehouse)
    job = JobHistoryStream(warehouse)
    deliver(job, batch_rows + stream_rows)
    job.publish()
    staff.merge_job_changes(warehouse_of(job_changes=batch_rows + stream_rows))

    jobs_df = warehouse.versioned("emp").read().select("job", "date_end")
    assert_rows_equal(jobs_df, [("A", "2025-01-01"), ("B", "2025-02-01"), ("C", None)])
    rejects_df = warehouse.table("job_change_rejects").read().select("seq", "reason")
    assert_rows_equal(rejects_df, [(1, "out_of_order")])


def test_stream_restarts_without_data_loss_after_concurrent_batch_update(warehouse_of):
    lines = [(1, 1, 10, 1), (2, 1, 20, 1)]
    batch_changes = [(5, "D", 1), (7, "?", 2)]
    warehouse = warehouse_of(
        emp_orders=[(1, 0), (2, 50)],
        emp_orders_detail=lines,
        line_changes=batch_changes,
    )
    stale_job = OrderTotalsStream(warehouse)
    deliver(stale_job, [(3, "U", 1, 1, 99, 1), (6, "U", 2, 2, 20, 1), (7, "?", 2)])
    orders.maintain_orders(warehouse)
    with pytest.raises(ConcurrentTableUpdateError):
        stale_job.publish()

    job = OrderTotalsStream(warehouse)
    job.start(stale_job.path("landing")).awaitTermination()
    job.publish()
    assert_rows_equal(
        warehouse.versioned("emp_orders_detail").read(), [(2, 2, 20, 1, 10)]
    )
    assert_rows_equal(
        warehouse.versioned("emp_orders").read().select("id", "amount"), [(1,), (2, 10)]
    )
    assert warehouse.table("line_change_rejects").read().count() == 1


@pytest.mark.parametrize("snapshot_batches", [20, 2], ids=["unfolded", "folded"])
def test_publish_refreshes_original_and_final_orders_of_line(
    spark, warehouse_of, snapshot_batches
):
    lines = [
        (1, 1, 1, 1),
        (1, 2, 2, 1),
        (2, None),
        *((n, 5, 1, 1) for n in range(10, 5010)),
    ]
    warehouse = warehouse_of(
        emp_orders=[(n, 0) for n in range(1, 6)], emp_orders_detail=lines
    )
    orders.total_orders(warehouse)
    job = OrderTotalsStream(warehouse)
    with settings(spark, {SNAPSHOT_BATCHES.key: snapshot_batches}):
        deliver(job, [(1, "U", 1, 3, 9, 1), (2, "D", 2)])
        deliver(job, [(3, "U", 1, 4, 7, 1)])
    rows_read = count_input_rows(spark, job.publish)
    assert_rows_equal(
        warehouse.versioned("emp_orders").read().select("id", "touched", "amount"),
        [(1, True), (2, True), (3, False), (4, True, 7), (5, False, 5000)],
    )
    assert rows_read // len(lines) == 3


def test_state_store_defaults_to_rocksdb_when_provider_is_unset(spark, warehouse_of):
    query = deliver(DebtReportStream(warehouse_of(), DAY), [("A", "R", 1)])
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None


def test_top_clients_reranks_all_balances_when_total_changes_sign(warehouse_of):
    job = TopClientsStream(warehouse_of(), "ACT_OST")

    def ingest_and_get_top_clients(*amounts):
        deliver(job, [(abs(amount), 1, DAY, "ACT_OST", amount) for amount in amounts])
        return [row.client_id for row in job.result().orderBy("rnk").collect()]

    assert ingest_and_get_top_clients(*range(1, 21)) == [*range(20, 10, -1)]
    assert ingest_and_get_top_clients(-500) == [500, *range(1, 10)]
    assert ingest_and_get_top_clients(900) == [900, *range(20, 11, -1)]


def test_upsert_writes_only_batch_keys_and_read_starts_at_latest_snapshot(
    spark, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), build_schema(key=TEXT, n=LONG), ["key"])
    with settings(spark, {SNAPSHOT_BATCHES.key: 3}):
        for batch_id, key in enumerate("abab"):
            batch_df = frame(spark, "key string, n long", [(key, batch_id)])
            assert table.upsert(batch_id, batch_df).count == 1
    (tmp_path / "changes" / "batch=4").mkdir()

    assert_rows_equal(table.read(), [("a", 2), ("b", 3)])
    assert_rows_equal(table.read(before=2), [("a", 0), ("b", 1)])
    input_dirs = {Path(file).parts[-3:-1] for file in table.read().inputFiles()}
    assert input_dirs == {("snapshots", "batch=2"), ("changes", "batch=3")}


def test_read_does_not_shuffle_snapshot(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), build_schema(id=LONG, n=LONG), ["id"])
    table.seed(lambda: spark.range(5000).selectExpr("id", "id AS n"))
    table.upsert(0, frame(spark, "id long, n long", [(1, -1)]))
    with settings(spark, STATIC_PLAN_CONF):
        assert 0 < count_shuffled_rows(table.read()) < 100
        assert 0 < count_shuffled_rows(table.read(matching=spark.range(2))) < 100
        assert_rows_equal(table.read(matching=spark.range(2)), [(0, 0), (1, -1)])


@pytest.mark.parametrize("null_keys", [False, True])
def test_key_lookup_matches_filtered_full_read(spark, tmp_path, null_keys):
    table = UpsertTable(
        spark, str(tmp_path), build_schema(id=LONG, n=LONG), ["id"], null_keys=null_keys
    )
    make_df = partial(frame, spark, "id long, n long")
    table.seed(
        lambda: make_df([(1, 0), (1, 1), (2, 0), (2, 1), (3, 0), (None, 0), (9, 0)])
    )
    keys_df = make_df(zip([1, 2, 3, 4, None])).select("id")
    for batch_id, batch in enumerate(
        [[(2, 5), (2, 5), (None, 5)], [], [(3, 6), (4, 6), (9, 6)]]
    ):
        table.upsert(batch_id, make_df(batch))
        expected_df = table.read().filter("NOT id <=> 9" if null_keys else "id != 9")
        assert_rows_equal(table.read(matching=keys_df), expected_df.collect())


def test_key_lookup_scans_each_batch_once(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), build_schema(id=LONG), ["id"])
    table.seed(lambda: spark.range(10))
    table.upsert(0, spark.range(5, 5005))
    assert (
        count_input_rows(spark, table.read(matching=spark.range(8)).collect) // 5000
        == 1
    )


def test_batch_log_compaction_limits_directories_read(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), build_schema(id=LONG), ["id"])
    dir_counts = []
    with settings(spark, {SNAPSHOT_BATCHES.key: 2}):
        for batch_id in [*range(8), 7, *range(8, 16)]:
            log.write(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
            dir_counts.append(
                len({Path(file).parent for file in log.read().inputFiles()})
            )
    assert dir_counts == [1, 1, 2, 1, 2, 2, 3, 1, 1, 2, 2, 3, 2, 3, 3, 4, 1]
    assert log.finished_batches() == 16
    assert_rows_equal(log.read(), zip(range(16)))
    assert_rows_equal(log.read(before=11), zip(range(11)))


def test_replay_keeps_row_loaded_during_session_timezone_dst_gap(warehouse_of):
    arrivals = {
        1: "2025-03-09T02:30",
        10: "2025-03-09T03:10",
        100: "2025-06-01T00:00",
        1000: None,
    }
    debts = [
        ("A", "R", amount, DAY, loaded_at) for amount, loaded_at in arrivals.items()
    ]
    report_df = replay_source(DebtReportStream(warehouse_of(emp_debitor=debts), DAY))
    assert_rows_equal(report_df.select("c_sum").distinct(), [(1111,)])


def test_replay_delivers_each_row_once_in_arrival_order(spark):
    timestamps = ["2025-01-01T00:00", "2025-01-02T12:00", "2025-01-03T23:59:59.999999"]
    batches = split_by_arrival(
        frame(spark, "loaded_at timestamp_ntz", zip(timestamps)), 3
    )
    for batch_df, timestamp in zip(batches, timestamps, strict=True):
        assert_rows_equal(batch_df, [(timestamp,)])
