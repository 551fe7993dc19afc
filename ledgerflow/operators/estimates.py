"""Single-pass approximate aggregations that shuffle fixed-size sketches instead of rows."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
)

from ledgerflow.functions.logic import first_matching_label
from ledgerflow.functions.money import HUNDREDTH, MONEY
from ledgerflow.operators.orders import UPSERT_OPS
from ledgerflow.operators.portfolio import reportable_balances

# 2**14 HyperLogLog buckets have a standard error of 0.8%.
HLL_LOG_BUCKETS = 14
# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
KLL_SIZE = 8192
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

FREQUENT_ORDER_SHARE = 0.001
# Frequent-item sketches are merged in this many groups first, so that no task reads them all.
MERGE_GROUPS = 100


def estimate_distinct_clients(balances: DataFrame) -> DataFrame:
    """Estimate the distinct client count for each KPI across all dates, per branch and bank-wide."""
    level = first_matching_label({"bank": grouping("tb_id") == 1}, otherwise="branch")
    return (
        reportable_balances(balances)
        .filter(col("client_id").isNotNull())
        .groupBy("kpi", "tb_id")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("client_id", HLL_LOG_BUCKETS).alias("clients"),
        )
        .groupingSets([["kpi", "tb_id"], ["kpi"]], "kpi", "tb_id")
        .agg(
            level.alias("level"),
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("clients")).alias("n_clients"),
        )
        .select("kpi", "level", "tb_id", "n_rows", "n_clients")
    )


def estimate_balance_quantiles(balances: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of the balances per report date and KPI.

    The sketch stores integer cents, so every estimate is an actual balance from the input.
    """
    cents = (col("c_summ") * 100).cast("long")
    estimates = [
        (kll_sketch_get_quantile_bigint("sketch", lit(rank)) * lit(HUNDREDTH))
        .cast(MONEY)
        .alias(name)
        for name, rank in QUANTILES.items()
    ]
    return (
        reportable_balances(balances)
        .groupBy("date_report", "kpi")
        .agg(
            count("*").alias("n_rows"),
            kll_sketch_agg_bigint(cents, KLL_SIZE).alias("sketch"),
        )
        .select("date_report", "kpi", "n_rows", *estimates)
    )


def find_frequent_orders(
    changes: DataFrame, min_share: float = FREQUENT_ORDER_SHARE
) -> DataFrame:
    """Find orders that account for at least ``min_share`` of all delivered inserts and updates.

    A sketch of m items has an error of at most 3.5 / m of all rows, which here is under a quarter
    of ``min_share``. A threshold of three quarters of ``min_share`` therefore finds every frequent
    order, and none below half of ``min_share``.
    """
    max_items_tracked = lit(ceil(16 / min_share))
    share_threshold = 0.75 * min_share
    max_results = lit(ceil(2 / min_share))
    partial_sketches = (
        changes.filter(col("op").isin(*UPSERT_OPS) & col("id_order").isNotNull())
        .groupBy(spark_partition_id() % MERGE_GROUPS)
        .agg(
            count("*").alias("deliveries"),
            call_function(
                "approx_top_k_accumulate", "id_order", max_items_tracked
            ).alias("sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows rather than an unusable sketch.
    merged = partial_sketches.groupBy(lit(True)).agg(
        F.sum("deliveries").alias("deliveries"),
        call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
    )
    frequent_items = call_function("approx_top_k_estimate", "sketch", max_results)
    return (
        merged.select("deliveries", inline(frequent_items))
        .filter(col("count") >= share_threshold * col("deliveries"))
        .select(col("item").alias("id_order"), col("count").alias("n_changes"))
    )
