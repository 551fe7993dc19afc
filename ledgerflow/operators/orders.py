"""Order line pricing and incremental maintenance of order totals from a CDC log.

Each change carries the full after image of a line. Changes are applied in ``seq`` order, inserts
and updates are both treated as upserts, and rows with the same ``seq`` are duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from ledgerflow.functions.logic import first_matching_label
from ledgerflow.functions.money import discounted_line_amount, sum_money
from ledgerflow.operators.quality import Rule, first_error
from ledgerflow.scaling.hot_keys import HotKeys, find_hot_keys
from ledgerflow.scaling.joins import lookup_join, sparse_join, split_by_bloom_filter
from ledgerflow.sources.schemas import PRICED_LINE_SCHEMA

# CDC operation codes.
INSERT, UPDATE, DELETE = "I", "U", "D"
UPSERT_OPS = (INSERT, UPDATE)
OPS = (INSERT, UPDATE, DELETE)
# Row-level merge actions.
KEPT = "kept"
REPLACED = "replaced"
REMOVED = "removed"
WRITTEN = "written"
# Line columns set by a change.
IMAGE_COLUMNS = ("id_order", "price", "qty")


def discounted_line_value(discount_col: str = "discount") -> Column:
    """Return the line value after applying the discount in ``discount_col``."""
    return discounted_line_amount(col("price"), col("qty"), col(discount_col))


def join_order_headers(
    lines: DataFrame, orders: DataFrame, how: str = "left", hot: HotKeys | None = None
) -> DataFrame:
    """Join each line or change to its order header."""
    headers = orders.withColumnRenamed("id", "id_order")
    salt_cols = [name for name in ("line_id", "seq") if name in lines.columns]
    return lookup_join(lines, headers, ["id_order"], how, hot=hot, salt_by=salt_cols)


def price_order_lines(
    lines: DataFrame, orders: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add each line's ``discount`` and value ``sum_order``; both are null if no order matches."""
    joined = join_order_headers(lines, orders.select("id", "discount"), hot=hot)
    return joined.select(
        *lines.columns, "discount", discounted_line_value().alias("sum_order")
    )


def order_totals(orders: DataFrame, priced_lines: DataFrame) -> DataFrame:
    """Add each order's ``n_lines`` and ``amount``. The amount is null if no line has a value."""
    totals = priced_lines.groupBy(col("id_order").alias("id")).agg(
        count("*").alias("n_lines"), sum_money("sum_order").alias("amount")
    )
    return orders.join(totals, "id", "left").fillna({"n_lines": 0})


def change_rules() -> list[Rule]:
    """Return the validation rules for changes, in order of precedence."""
    op = col("op")
    return [
        Rule(
            "BAD_OP", f"op is not one of {', '.join(OPS)}", op.isNull() | ~op.isin(*OPS)
        ),
        Rule("NO_LINE_ID", "the change names no line", col("line_id").isNull()),
    ]


def valid_changes(changes: DataFrame) -> DataFrame:
    return changes.filter(col("op").isin(*OPS) & col("line_id").isNotNull())


def rejected_changes(changes: DataFrame) -> DataFrame:
    """Return deduplicated invalid changes with their ``er_code`` and ``er_msg``."""
    error = first_error(change_rules())
    rejected = changes.filter(error.isNotNull()).distinct()
    return rejected.withColumn("error", error).select(*changes.columns, "error.*")


def latest_line_changes(changes: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest valid change per line: its ``seq``, ``deleted`` flag and after image.

    Uses an aggregate rather than a window, so a line with many changes is reduced map-side before
    the shuffle.
    """
    deleted = col("op") == DELETE
    image = [
        max_by(when(~deleted, col(name)), "seq").alias(name) for name in IMAGE_COLUMNS
    ]
    return (
        valid_changes(changes)
        .groupBy("line_id", *extra_keys)
        .agg(F.max("seq").alias("seq"), max_by(deleted, "seq").alias("deleted"), *image)
    )


def newer_changes(changes: DataFrame, applied: DataFrame) -> DataFrame:
    """Return valid changes whose ``seq`` exceeds their line's high-water mark in ``applied``."""
    high_water_marks = applied.select("line_id", col("seq").alias("applied_seq"))
    joined = lookup_join(
        valid_changes(changes), high_water_marks, ["line_id"], salt_by=["seq"]
    )
    is_newer = col("applied_seq").isNull() | (col("seq") > col("applied_seq"))
    return joined.filter(is_newer).select(*changes.columns)


def match_line_changes(
    priced_lines: DataFrame,
    orders: DataFrame,
    changes: DataFrame,
    *,
    last: DataFrame | None = None,
    store_matches: bool = False,
) -> DataFrame:
    """Return stored lines and upserted after images, each with its merge action in ``fate``.

    Stored lines are tagged as kept, replaced or removed. After images are tagged as written and
    are the only rows priced. Only stored lines that may match a change are shuffled.

    Pass the result of :func:`latest_line_changes` as ``last`` if it is already materialized. With
    ``store_matches``, matched lines (flagged ``named``) can be selected without a full scan.
    """
    deleted, hot = col("deleted"), None
    if last is None:
        last = latest_line_changes(changes)
        hot = find_hot_keys(changes.filter(col("op").isin(*UPSERT_OPS)), ["id_order"])
    flags = last.select("line_id", deleted, lit(True).alias("named"))
    flagged = sparse_join(
        priced_lines, flags, ["line_id"], "left", store_matches=store_matches
    )
    existing = flagged.withColumn(
        "fate",
        first_matching_label({REMOVED: deleted, REPLACED: ~deleted}, otherwise=KEPT),
    )
    upserts = price_order_lines(last.filter(~deleted), orders, hot).withColumn(
        "fate", lit(WRITTEN)
    )
    columns = [*PRICED_LINE_SCHEMA.names, "fate"]
    return existing.select(*columns, "named").union(
        upserts.select(*columns, lit(False))
    )


def next_state_lines(matched: DataFrame) -> DataFrame:
    """Return the lines from :func:`match_line_changes` that remain after the merge."""
    return matched.filter(col("fate").isin(KEPT, WRITTEN)).drop("fate", "named")


def apply_line_changes(
    priced_lines: DataFrame, orders: DataFrame, changes: DataFrame
) -> DataFrame:
    """Merge the changes into the priced lines. The operation is idempotent."""
    return next_state_lines(match_line_changes(priced_lines, orders, changes))


def touched_orders(
    lines_before: DataFrame, changes: DataFrame, *, matched: bool = False
) -> DataFrame:
    """Return the ``id`` of each order that an upsert references or that contained a changed line.

    Set ``matched`` if ``lines_before`` is already filtered to lines that match a valid change.
    """
    valid = valid_changes(changes)
    upserts = valid.filter(col("op").isin(*UPSERT_OPS))
    if not matched:
        lines_before = sparse_join(lines_before, valid, ["line_id"], "left_semi")
    ids = upserts.select("id_order").unionByName(lines_before.select("id_order"))
    return ids.toDF("id").dropna().distinct()


def refresh_order_totals(
    orders: DataFrame,
    stored_totals: DataFrame,
    lines: DataFrame,
    affected_ids: DataFrame,
) -> DataFrame:
    """Incrementally refresh :func:`order_totals`, recomputing only the orders in ``affected_ids``.

    Other orders keep their stored totals. ``amount_before`` holds the previous amount, and
    ``touched`` flags the recomputed orders.
    """
    # Lines are aggregated map-side, so even a heavily skewed order reaches the join as one row.
    # That join also drops the Bloom filter's false positives.
    candidates, _ = split_by_bloom_filter(
        lines.select("id_order", "sum_order"), affected_ids.toDF("id_order")
    )
    totals = struct("n_lines", "amount")
    stored = stored_totals.select("id", totals.alias("stored"))
    recomputed = order_totals(affected_ids, candidates).select(
        "id", totals.alias("recomputed")
    )
    current = coalesce("recomputed", "stored")
    return (
        orders.join(stored, "id", "left")
        .join(recomputed, "id", "left")
        .select(
            "id",
            "discount",
            coalesce(current["n_lines"], lit(0)).alias("n_lines"),
            current["amount"].alias("amount"),
            col("stored.amount").alias("amount_before"),
            col("recomputed").isNotNull().alias("touched"),
        )
    )
