from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, when

from ledgerflow.operators import order_analysis, orders
from ledgerflow.operators.change_audit import change_audit
from ledgerflow.session import KEY_FILTER_WORDS
from tests.helpers import (
    STATIC_PLAN_CONF,
    assert_rows_equal,
    frame,
    settings,
    count_shuffled_rows,
)

HEADERS = [(1, 10), (2, 0), (3, 50), (4, None), (5, 0)]
LINES = [
    (11, 1, 100, 2),
    (12, 1, 50, 1),
    (21, 2, 20, 3),
    (31, 3, 0.05, 1),
    (32, 3, 0.05, 1),
    (41, 4, 10, 1),
    (51, 5, 10, 1),
]
CHANGES = [(1, "U", 12, 2, 50, 1), (2, "D", 31), (3, "D", 32), (4, "U", 41, 4, 10, 2)]


@pytest.fixture
def headers(spark):
    return frame(spark, "emp_orders", HEADERS)


@pytest.fixture
def lines(spark):
    return frame(spark, "emp_orders_detail", LINES)


@pytest.fixture
def changes(spark):
    return frame(spark, "line_changes", CHANGES)


def test_lines_are_rounded_before_they_are_summed(headers, lines):
    totals_df = orders.order_totals(headers, orders.price_order_lines(lines, headers))
    assert_rows_equal(
        totals_df.select("id", "amount"),
        [(1, 225), (2, 60), (3, 0.06), (4, None), (5, 10)],
    )


def test_refresh_updates_only_affected_orders_including_move_source_and_target(
    headers, lines, changes
):
    priced_df = orders.price_order_lines(lines, headers)
    stale_amount = when(col("id") == 5, 999).otherwise(col("amount"))
    refreshed_df = orders.refresh_order_totals(
        headers,
        orders.order_totals(headers, priced_df).withColumn("amount", stale_amount),
        orders.apply_line_changes(priced_df, headers, changes),
        orders.touched_orders(priced_df, changes),
    )
    assert_rows_equal(
        refreshed_df.select("id", "amount", "touched"),
        [
            (1, 180, True),
            (2, 110, True),
            (3, None, True),
            (4, None, True),
            (5, 999, False),
        ],
    )


def test_unchanged_lines_are_not_shuffled(spark, headers, changes):
    lines_df = frame(
        spark, "emp_orders_detail", [(n, n // 10, 1, 1) for n in range(5000)]
    )
    priced_df = lines_df.withColumn("sum_order", col("price"))
    with settings(spark, STATIC_PLAN_CONF):
        assert (
            0
            < count_shuffled_rows(
                orders.apply_line_changes(priced_df, headers, changes)
            )
            < 100
        )
        assert 0 < count_shuffled_rows(orders.touched_orders(priced_df, changes)) < 100


@pytest.mark.parametrize("words", [1, KEY_FILTER_WORDS.default])
def test_refresh_aggregates_skewed_order_before_shuffle(spark, words):
    order_ids = [*[0] * 5000, *range(1, 100), None]
    lines_df = frame(
        spark,
        "emp_orders_detail",
        [(n, order_id, 1) for n, order_id in enumerate(order_ids)],
    )
    priced_df = lines_df.withColumn("sum_order", col("price"))
    headers_df = frame(spark, "emp_orders", zip(range(100)))
    stored_df = orders.order_totals(headers_df, priced_df.limit(0))
    with settings(spark, {**STATIC_PLAN_CONF, KEY_FILTER_WORDS.key: words}):
        refreshed_df = orders.refresh_order_totals(
            headers_df, stored_df, priced_df, spark.range(50)
        )
        assert count_shuffled_rows(refreshed_df) < 1000
    assert_rows_equal(
        refreshed_df.select("amount"), zip([5000, *[1] * 49, *[None] * 50])
    )


def test_new_discount_applies_only_to_changed_lines(headers, lines, changes):
    priced_df = orders.price_order_lines(lines, headers)
    full_discount_df = headers.withColumn("discount", lit(100).cast("decimal(5,2)"))
    result_df = orders.apply_line_changes(priced_df, full_discount_df, changes).filter(
        "id_order = 2"
    )
    assert_rows_equal(result_df.select("line_id", "sum_order"), [(12, 0), (21, 60)])


def test_discount_drift_compares_incremental_and_full_repricing(
    headers, lines, changes
):
    new_discount_df = headers.withColumn("new_discount", lit(20).cast("decimal(5,2)"))
    assert_rows_equal(
        order_analysis.discount_drift(new_discount_df, lines, changes),
        [(1, 180, 160), (2, 100, 88), (3, None, None), (4, 16, 16), (5, 10, 8)],
    )


def test_apply_line_changes_is_idempotent(headers, lines, changes):
    applied_df = orders.apply_line_changes(
        orders.price_order_lines(lines, headers), headers, changes
    )
    assert_rows_equal(
        orders.apply_line_changes(applied_df, headers, changes), applied_df.collect()
    )


def test_order_amount_is_null_after_last_line_is_deleted(headers, lines, changes):
    assert_rows_equal(
        order_analysis.order_amount_history(headers, lines, changes),
        [(1, 1, 180), (2, 1, 110), (3, 2, 0.03), (3, 3, None), (4, 4, None)],
    )


def test_audit_deduplicates_changes_and_lists_each_reject(spark):
    change_rows = [
        (1, "I", 1),
        (2, "U", 1),
        (2, "U", 1),
        (3, "U", 2),
        (4, "D", 9),
        (5, "X"),
        (6, "D"),
    ]
    audit_df = change_audit(frame(spark, "line_changes", change_rows), "merge")
    assert_rows_equal(
        audit_df.select("seq", "er_code", "ins_row", "upd_row", "del_row"),
        [(None, None, 1, 2, 1), (5, "BAD_OP", 0, 0, 0), (6, "NO_LINE_ID", 0, 0, 0)],
    )
