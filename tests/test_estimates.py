"""Test approximate aggregations against exact results, and models against holdouts or baselines."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from ledgerflow.operators import estimates, models
from ledgerflow.queries import debt, orders, portfolio
from ledgerflow.queries.portfolio_sql import REPORTABLE_BALANCES
from ledgerflow.sources.tables import read_table
from tests.helpers import assert_matches_sql, assert_rows_equal, frame, run_sql

DAY = date(2025, 12, 31)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_balances(spark):
    """Return one balance for each of 500,000 clients, far exceeding the sketches' capacity."""
    amount = (col("id") + lit(9 * 10**15)).cast("decimal(18,2)")
    return spark.range(1, 500_001, numPartitions=16).withColumns(
        {"client_id": col("id"), "tb_id": col("id") % 2, "c_summ": amount}
        | {"date_report": lit(DAY), "kpi": lit("OD_OST")}
    )


def test_distinct_client_estimates_are_within_five_percent(spark, data_dir):
    exact_rows = run_sql(
        data_dir,
        f"""
        SELECT kpi, if(grouping(tb_id) = 1, 'bank', 'branch') AS level, tb_id, count(*) AS n_rows,
               count(DISTINCT client_id) AS n_clients
        FROM ({REPORTABLE_BALANCES}) WHERE client_id IS NOT NULL GROUP BY kpi, ROLLUP (tb_id)
        """,
    ).to_pylist()
    estimated_rows = portfolio.distinct_clients_approx(spark, data_dir).collect()
    assert {row[:4]: row.n_clients for row in estimated_rows} == {
        tuple(row.values())[:4]: pytest.approx(row["n_clients"], rel=0.05, abs=2)
        for row in exact_rows
    }


def test_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    groups = run_sql(
        data_dir,
        f"SELECT date_report, kpi, list(c_summ ORDER BY c_summ) AS amounts "
        f"FROM ({REPORTABLE_BALANCES}) GROUP BY ALL",
    ).to_pylist()
    quantiles_df = portfolio.balance_quantiles_approx(spark, data_dir)
    estimates_by_key = {row[:2]: row for row in quantiles_df.collect()}
    assert len(estimates_by_key) == len(groups)
    for group in groups:
        row, amounts = (
            estimates_by_key[group["date_report"], group["kpi"]],
            group["amounts"],
        )
        assert row.n_rows == len(amounts)
        tolerance = 0.001 * len(amounts) + 1
        for name, quantile in estimates.QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


def test_sketches_stay_accurate_beyond_their_capacity(many_balances):
    for row in estimates.estimate_distinct_clients(many_balances).collect():
        assert row.n_clients == pytest.approx(row.n_rows, rel=0.05)
    row = estimates.estimate_balance_quantiles(many_balances).first()
    for name, quantile in estimates.QUANTILES.items():
        assert row[name] % 1 == 0
        assert int(row[name]) - 9 * 10**15 == pytest.approx(quantile * 500_000, abs=501)


def assert_finds_busy_orders(changes_df, result_df):
    upserts_df = changes_df.where("op IN ('I', 'U') AND id_order IS NOT NULL")
    half_threshold = upserts_df.count() * estimates.FREQUENT_ORDER_SHARE / 2
    exact_counts = dict(
        upserts_df.groupBy("id_order")
        .count()
        .where(col("count") >= half_threshold)
        .collect()
    )
    approx_counts = dict(result_df.collect())
    assert (
        {order for order, n in exact_counts.items() if n >= 2 * half_threshold}
        <= set(approx_counts)
        <= set(exact_counts)
    )
    assert approx_counts == {
        order: pytest.approx(exact_counts[order], abs=half_threshold)
        for order in approx_counts
    }


def test_finds_frequent_orders_in_change_log(spark, data_dir):
    changes_df = read_table(spark, data_dir, "line_changes")
    assert_finds_busy_orders(changes_df, orders.busy_orders_approx(spark, data_dir))


def test_finds_frequent_orders_in_long_tail_distribution(spark):
    row_id = col("id")
    order_id = (
        when(row_id % 1000 == 0, -1)
        .when(row_id % 2100 == 1, -2)
        .when(row_id % 3 == 0, -3)
        .otherwise(row_id)
    )
    changes_df = spark.range(0, 1_000_000, numPartitions=5).select(
        lit("U").alias("op"), order_id.alias("id_order")
    )
    assert_finds_busy_orders(changes_df, estimates.find_frequent_orders(changes_df))


def compute_roc_auc(labels, scores) -> float:
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


GROWTH_EXAMPLES_SQL = """
WITH weekly AS (
    SELECT namee, balance_date AS day, sum(deb_dolg) AS debt FROM emp_debitor
    WHERE dayname(balance_date) = 'Friday' AND deb_dolg IS NOT NULL GROUP BY ALL
)
SELECT w.namee AS company_name, w.day AS actual_date, after.debt > w.debt AS grew,
       w.debt > before.debt AS rose
FROM weekly w
JOIN weekly before ON before.namee = w.namee AND before.day = w.day - 7
JOIN weekly after ON after.namee = w.namee AND after.day = w.day + 7
WHERE w.day >= DATE '2025-10-03'
"""


def test_growth_model_scores_every_held_out_example(spark, awkward_dir):
    scored_df = debt.debt_growth_model(spark, awkward_dir)
    expected_sql = f"SELECT * EXCLUDE (rose) FROM ({GROWTH_EXAMPLES_SQL})"
    assert_matches_sql(
        scored_df.where("score BETWEEN 0 AND 1").drop("score"),
        awkward_dir,
        expected_sql,
    )


def test_growth_model_outperforms_persistence_baseline(spark, medium_dir):
    scored_pdf = debt.debt_growth_model(spark, medium_dir).toPandas()
    baseline_pdf = run_sql(medium_dir, GROWTH_EXAMPLES_SQL).to_pandas()
    assert len(scored_pdf) == len(baseline_pdf)
    assert (
        compute_roc_auc(scored_pdf.grew, scored_pdf.score)
        > compute_roc_auc(baseline_pdf.grew, baseline_pdf.rose) + 0.03
    )


def test_future_balances_do_not_leak_into_scores(spark, small_dir):
    debts_df = read_table(spark, small_dir, "emp_debitor")
    cutoff_date = debt.FIRST_SCORED_FRIDAY
    is_future = col("balance_date") > cutoff_date
    perturbed_df = debts_df.withColumn(
        "deb_dolg", when(is_future, -3).otherwise(1) * col("deb_dolg")
    )

    def collect_scores(df):
        scored_df = models.debt_growth_scores(df, cutoff_date).where(
            col("actual_date") == cutoff_date
        )
        return dict(scored_df.select("company_name", "score").collect())

    assert collect_scores(perturbed_df) == pytest.approx(collect_scores(debts_df))


def test_score_defaults_to_half_without_training_examples(spark):
    debts_df = frame(
        spark, "emp_debitor", [("A", None, n, date(2025, 12, n)) for n in (5, 12, 19)]
    )
    scored_df = models.debt_growth_scores(debts_df, date(2025, 1, 1))
    assert_rows_equal(scored_df, [("A", "2025-12-12", True, 0.5)])


def test_segments_are_compact_and_outperform_largest_balance_baseline(
    spark, medium_dir
):
    segments_pdf = portfolio.client_segments(spark, medium_dir).toPandas()
    points = segments_pdf[["f_act", "f_psv", "f_od", "f_zap"]].to_numpy()

    def compute_centroid_distances(labels):
        """Return each point's squared distances to its assigned and nearest centroids."""
        clusters, assignments = np.unique(labels, return_inverse=True)
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in clusters]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        return squared_distances[
            np.arange(len(points)), assignments
        ], squared_distances.min(axis=1)

    assigned_distances, nearest_distances = compute_centroid_distances(
        segments_pdf.segment.to_numpy()
    )
    assert set(segments_pdf.segment) == {1, 2, 3, 4, 5}
    assert (assigned_distances <= nearest_distances).mean() >= 0.99
    assert (
        assigned_distances.sum()
        < compute_centroid_distances(points.argmax(axis=1))[0].sum()
    )


def test_segment_features_treat_missing_and_negative_sums_as_zero(spark):
    rows = [
        (1, "ACT_OST", 5),
        (1, "ACT_OST", -2),
        (1, "OD_OST", -7),
        (2, "ZAP_OST", None),
    ]
    balances_df = frame(
        spark,
        "emp_data_client",
        [(client_id, 1, DAY, kpi, amount) for client_id, kpi, amount in rows],
    )
    (row,) = models.client_segments(balances_df, DAY).collect()
    assert tuple(row) == pytest.approx((1, np.log(4), 0, 0, 0, 1))
