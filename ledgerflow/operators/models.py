"""Debt forecasting and client segmentation models."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    date_sub,
    datediff,
    exp,
    greatest,
    lag,
    lit,
    log1p,
    regr_intercept,
    regr_slope,
    signum,
    when,
)

from ledgerflow.functions.dates import is_friday
from ledgerflow.operators.debt_analysis import get_friday_debts
from ledgerflow.operators.portfolio import KPIS
from ledgerflow.operators.portfolio_analysis import client_balances, kpi_sums
from ledgerflow.scaling.scratch import materialize

MIN_TREND_WEEKS = 4
SEGMENTS = 5
SEED = 1


def debt_trend_forecast(debts: DataFrame, last_friday: date) -> DataFrame:
    """Fit a linear trend to each debtor's Friday debts and extrapolate it to the next Friday."""
    # Week offsets are relative to the forecast date, so the intercept is the forecast.
    week_offset = datediff("actual_date", lit(last_friday)) / 7 - 1
    debt = F.col("c_sum").cast("double")
    history = debts.filter(
        F.col("namee").isNotNull() & (F.col("balance_date") <= last_friday)
    )
    return (
        get_friday_debts(history)
        .groupBy("company_name")
        .agg(
            count("*").alias("n_weeks"),
            regr_slope(debt, week_offset).alias("slope"),
            regr_intercept(debt, week_offset).alias("forecast"),
        )
        .filter(F.col("n_weeks") >= MIN_TREND_WEEKS)
    )


def build_growth_examples(debts: DataFrame) -> DataFrame:
    """Build one labeled example per debtor and Friday with known debt a week before and after.

    The label ``grew`` is true if the debt increased over the following week. To avoid leakage,
    ``features`` uses only data up to and including that Friday.
    """
    friday = F.col("actual_date")
    debt = F.col("debt")
    change = F.col("change")
    weekly_debts = (
        debts.dropna(subset=["namee", "deb_dolg"])
        .filter(is_friday(F.col("balance_date")))
        .groupBy(
            F.col("namee").alias("company_name"),
            F.col("balance_date").alias("actual_date"),
        )
        .agg(F.sum("deb_dolg").alias("debt"), count("*").alias("accounts"))
    )
    window = Window.partitionBy("company_name").orderBy(friday)

    def lag_weeks(weeks: int, value: Column) -> Column:
        is_expected_week = lag(friday, weeks).over(window) == date_sub(
            friday, 7 * weeks
        )
        return when(is_expected_week, lag(value, weeks).over(window))

    def smoothed_rate(condition: Column) -> Column:
        return (count_if(condition).over(window) + 1) / (count(change).over(window) + 3)

    weekly_changes = weekly_debts.withColumns(
        {
            "change": debt - lag_weeks(1, debt),
            "new_accounts": F.col("accounts") - lag_weeks(1, F.col("accounts")),
            "grew": lag_weeks(-1, debt) > debt,
        }
    )
    magnitude = (F.abs(debt) + F.abs(debt - change)).cast("double")
    features = [
        change > 0,
        change < 0,
        when(magnitude > 0, change / magnitude).otherwise(0.0),
        signum("new_accounts"),
        smoothed_rate(change > 0),
        smoothed_rate(change < 0),
    ]
    return (
        weekly_changes.withColumn(
            "features", array(*(col.cast("double") for col in features))
        )
        .dropna(subset=["change", "grew"])
        .select("company_name", friday, "grew", "features")
    )


def debt_growth_scores(debts: DataFrame, score_from: date) -> DataFrame:
    """Predict the probability of debt growth in the next week, for Fridays from ``score_from`` on.

    A logistic regression is trained on earlier Fridays. If the training set is empty or has only
    one class, every score falls back to its Laplace-smoothed positive rate.
    """
    is_training = F.col("actual_date") < score_from
    examples = materialize(
        build_growth_examples(debts),
        "examples",
        seen=count_if(is_training),
        grown=count_if(is_training & F.col("grew")),
    )
    training_count = examples.metrics["seen"]
    positive_count = examples.metrics["grown"]
    if 0 < positive_count < training_count:
        score = _fitted_probability(examples.rows.filter(is_training))
    else:
        score = lit((positive_count + 1) / (training_count + 2))
    scoring_set = examples.rows.filter(~is_training)
    return scoring_set.select(
        "company_name", "actual_date", "grew", score.alias("score")
    )


def _fitted_probability(examples: DataFrame) -> Column:
    """Fit a logistic regression and return its probability as an expression over ``features``."""
    features = F.col("features")
    training_set = examples.select(
        array_to_vector(features).alias("features"),
        F.col("grew").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-3).fit(training_set)
    terms = (float(weight) * features[i] for i, weight in enumerate(model.coefficients))
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def client_segments(
    balances: DataFrame, report_date: date, k: int = SEGMENTS
) -> DataFrame:
    """Cluster clients into ``k`` segments by k-means on their four log-transformed KPI balances."""
    features = {
        f"f_{kpi.lower().removesuffix('_ost')}": log1p(greatest(kpi.lower(), lit(0)))
        for kpi in KPIS
    }
    client_features = materialize(
        client_balances(balances)
        .filter((F.col("date_report") == report_date) & F.col("c_summ").isNotNull())
        .groupBy("client_id")
        .agg(*kpi_sums())
        .withColumns(features)
        .select("client_id", *features),
        "clients",
    )
    if not client_features.count:
        return client_features.rows.withColumn("segment", lit(1))
    points = client_features.rows.withColumn(
        "features", array_to_vector(array(*features))
    )
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=k, seed=SEED, maxIter=100, tol=1e-2, solver="row").fit(points)
    segment = (F.col("prediction") + 1).alias("segment")
    return model.transform(points).select("client_id", *features, segment)
