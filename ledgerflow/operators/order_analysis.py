"""Order change log analysis: before and after images, historical amounts and discount costs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    lit,
    struct,
    when,
)

from ledgerflow.functions.logic import (
    is_distinct_from,
    first_matching_label,
    explode_records,
    record,
)
from ledgerflow.functions.money import WIDE_MONEY, sum_money
from ledgerflow.operators.orders import (
    DELETE,
    IMAGE_COLUMNS,
    INSERT,
    UPDATE,
    discounted_line_value,
    latest_line_changes,
    valid_changes,
    join_order_headers,
)
from ledgerflow.scaling.hot_keys import HotKeys, find_hot_keys
from ledgerflow.scaling.running import OrderedGroups, running_last, running_sum
from ledgerflow.scaling.scratch import materialize


def line_change_images(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the before and after images of every valid change, with its actual ``effect``."""
    old, new = col("old"), col("new")
    effect = first_matching_label(
        {
            "none": old.eqNullSafe(new),
            "inserted": old.isNull(),
            "deleted": new.isNull(),
            "moved": is_distinct_from(old["id_order"], new["id_order"]),
        },
        otherwise="updated",
    )
    flattened_cols = [
        col(side)[name].alias(f"{side}_{name.removeprefix('id_')}")
        for side in ("old", "new")
        for name in IMAGE_COLUMNS
    ]
    images = _with_change_images(lines, changes)
    return images.select(
        "seq", "line_id", "op", *flattened_cols, effect.alias("effect")
    )


def order_amount_history(
    orders: DataFrame, lines: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compute each order's amount after every change that affected it.

    A change subtracts the before image from its order and adds the after image to the same or
    another order, so amounts are running sums. A running count of lines with non-null values
    distinguishes a null amount from zero.
    """
    signed_images = explode_records(
        [record(sign=-1, image=col("old")), record(sign=1, image=col("new"))]
    )
    deltas = (
        _with_change_images(lines, changes)
        .select("seq", "line_id", signed_images)
        .filter(col("image").isNotNull())
        .select("seq", "line_id", "sign", "image.*")
    )
    # Stored lines seed the running sums as one delta per order, with a null seq that sorts first.
    baseline = lines.select("line_id", *IMAGE_COLUMNS, lit(1).alias("sign"))
    entries = materialize(deltas, "moves").rows.unionByName(
        baseline, allowMissingColumns=True
    )

    ordered_groups = OrderedGroups(entries, ["id_order"], ["seq"])
    sign = col("sign")
    order_deltas = (
        join_order_headers(entries, orders, "inner", hot=ordered_groups.hot)
        .withColumn("value", discounted_line_value())
        .groupBy("id_order", "seq")
        .agg(
            sum_money(sign * col("value")).alias("value"),
            F.sum(when(col("value").isNotNull(), sign)).alias("valued"),
        )
    )
    running_totals = ordered_groups.through(
        order_deltas,
        amount=running_sum(col("value")),
        valued_lines=running_sum(col("valued")),
    )
    amount = when(col("valued_lines") > 0, col("amount"))
    return running_totals.filter(col("seq").isNotNull()).select(
        col("id_order").alias("id"), "seq", amount.alias("amount")
    )


def order_totals_as_of(
    orders: DataFrame, lines: DataFrame, changes: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Compute every order's amount at the end of each of ``days``, based on ``changed_at``.

    A line has at most one image per day besides the stored one. Each image is priced once and is
    valid from the first requested day on or after its change until a later change supersedes it.
    """
    days = sorted(set(days))
    change_date = col("changed_at").cast("date")
    start_index = coalesce(*(when(change_date <= day, i) for i, day in enumerate(days)))
    visible_changes = changes.withColumn("since", start_index).filter(
        col("since").isNotNull()
    )
    baseline = lines.select("line_id", *IMAGE_COLUMNS, lit(0).alias("since"))
    latest_first = Window.partitionBy("line_id").orderBy(desc_nulls_last("seq"))
    end_index = F.min("since").over(
        latest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    images = (
        latest_line_changes(visible_changes, "since")
        .unionByName(baseline, allowMissingColumns=True)
        .withColumn("until", coalesce(end_index, lit(len(days))))
        .filter(col("since") < col("until"))
    )

    def sum_as_of(index: int) -> Column:
        return sum_money(
            "value", where=(col("since") <= index) & (col("until") > index)
        )

    amounts = (
        join_order_headers(
            images, orders, "inner", hot=_find_hot_orders(lines, changes)
        )
        .withColumn("value", discounted_line_value())
        .groupBy(col("id_order").alias("id"))
        .agg(array(*map(sum_as_of, range(len(days)))).alias("amounts"))
    )
    daily_amounts = explode_records(
        record(as_of=day, id=col("id"), amount=col("amounts")[i])
        for i, day in enumerate(days)
    )
    return orders.join(amounts, "id", "left").select(daily_amounts)


def net_changes(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Compact the change log into the minimal equivalent set of inserts, updates and deletes."""
    old = col("old")
    new = when(~col("deleted"), struct(*IMAGE_COLUMNS))
    op = first_matching_label(
        {INSERT: old.isNull(), DELETE: col("deleted")}, otherwise=UPDATE
    )
    return (
        latest_line_changes(changes)
        .join(
            lines.select("line_id", struct(*IMAGE_COLUMNS).alias("old")),
            "line_id",
            "left",
        )
        .filter(is_distinct_from(old, new))
        .select("line_id", op.alias("op"), "seq", *IMAGE_COLUMNS)
    )


def discount_drift(
    orders: DataFrame, lines: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compute order amounts assuming ``new_discount`` takes effect before the changes.

    A new discount applies only to lines changed afterwards. ``amount`` is the result of an
    incremental update, and ``repriced_amount`` is the result of repricing every line.
    """
    latest = latest_line_changes(changes)
    final_lines = latest.filter(~col("deleted")).unionByName(
        lines.join(latest, "line_id", "left_anti"), allowMissingColumns=True
    )
    rate_applied = when(col("seq").isNull(), col("discount")).otherwise(
        col("new_discount")
    )
    amounts = (
        join_order_headers(
            final_lines, orders, "inner", hot=_find_hot_orders(lines, changes)
        )
        .withColumn("rate_applied", rate_applied)
        .groupBy(col("id_order").alias("id"))
        .agg(
            sum_money(discounted_line_value("rate_applied")).alias("amount"),
            sum_money(discounted_line_value("new_discount")).alias("repriced_amount"),
        )
    )
    return orders.select("id").join(amounts, "id", "left")


def discount_cost(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute gross order value, net order value and their difference per discount rate."""
    discounted_orders = orders.filter(col("discount").isNotNull())
    totals = (
        join_order_headers(
            lines.dropna(subset=list(IMAGE_COLUMNS)), discounted_orders, "inner"
        )
        .groupBy("discount")
        .agg(
            count("*").alias("n_lines"),
            sum_money(col("price") * col("qty")).alias("gross"),
            sum_money(discounted_line_value()).alias("net"),
        )
    )
    return (
        discounted_orders.groupBy("discount")
        .agg(count("*").alias("n_orders"))
        .join(totals, "discount", "left")
        .fillna({"n_lines": 0})
        .withColumn("given_away", (col("gross") - col("net")).cast(WIDE_MONEY))
    )


def find_order_issues(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per order and issue that makes its amount missing, incomplete or suspect."""
    line_counts = lines.groupBy("id_order").agg(
        count("*").alias("all_lines"),
        count_if(col("price").isNull() | col("qty").isNull()).alias("incomplete"),
    )
    discount = col("discount")
    has_header = col("id").isNotNull()
    total_lines = coalesce("all_lines", lit(0))
    issues = {
        "no_header": (~has_header, total_lines),
        "no_lines": (total_lines == 0, total_lines),
        "no_discount": (has_header & discount.isNull(), total_lines),
        "discount_range": (~discount.between(0, 100), total_lines),
        "incomplete_lines": (col("incomplete") > 0, col("incomplete")),
    }
    checks = explode_records(
        record(fault=issue, n_lines=n_lines, found=condition)
        for issue, (condition, n_lines) in issues.items()
    )
    return (
        orders.join(line_counts, col("id") == col("id_order"), "full")
        .select(coalesce("id", "id_order").alias("id_order"), checks)
        .filter("found")
        .drop("found")
    )


def _with_change_images(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Return valid changes with ``old`` and ``new`` structs, null where the line does not exist."""
    image = struct(*IMAGE_COLUMNS)
    valid = valid_changes(changes)
    versions = (
        valid.select("seq", "line_id", "op", *IMAGE_COLUMNS)
        .distinct()
        .select("seq", "line_id", "op", when(col("op") != DELETE, image).alias("new"))
        .unionByName(
            lines.select("line_id", image.alias("new")), allowMissingColumns=True
        )
    )
    ordered_groups = OrderedGroups(valid, ["line_id"], ["seq"])
    return (
        ordered_groups.before(versions, previous=running_last(struct("new")))
        .filter(col("seq").isNotNull())
        .select("seq", "line_id", "op", col("previous.new").alias("old"), "new")
    )


def _find_hot_orders(lines: DataFrame, changes: DataFrame) -> HotKeys:
    """Find hot order keys across stored lines and changes, covering skew at any point in time."""
    return find_hot_keys(
        lines.select("id_order").union(changes.select("id_order")), ["id_order"]
    )
