"""The debt dynamics report: each debtor's debt compared with the prior week, month, quarter and year.

Debtors are keyed by the raw name, and all null names are grouped as one debtor. A missing side of a
comparison stays null; it is never treated as zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import date
from math import ceil

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    bool_or,
    broadcast,
    col,
    explode,
    floor,
    lit,
    max_by,
    pmod,
    when,
    xxhash64,
)

from ledgerflow.errors import UnknownPeriodError
from ledgerflow.functions.dates import (
    CURRENT_PERIOD,
    EARLIER_PERIODS,
    PERIODS,
    date_array,
    last_missed_report_day,
    get_snapshot_dates,
)
from ledgerflow.functions.logic import explode_records, record
from ledgerflow.functions.money import WIDE_MONEY, sum_money
from ledgerflow.scaling.hot_keys import HotKeys, find_hot_keys
from ledgerflow.session import BALANCES_PER_TASK, DEBTOR_DATES_PER_TASK


def period_slices(dates: DataFrame, date_col: str = "actual_date") -> DataFrame:
    """Explode each report date into its five snapshots, as ``period_type`` and ``date_srez``."""
    snapshot_dates = get_snapshot_dates(col(date_col))
    return dates.select(
        "*",
        explode_records(
            record(period_type=period, date_srez=day)
            for period, day in snapshot_dates.items()
        ),
    )


def build_report_calendar(
    spark: SparkSession, report_dates: Sequence[date]
) -> DataFrame:
    """Build a calendar with one row per distinct report date and snapshot period."""
    actual_date = explode(date_array(sorted(set(report_dates)))).alias("actual_date")
    return period_slices(spark.range(0, 1, numPartitions=1).select(actual_date))


def debt_by_period(debts: DataFrame) -> DataFrame:
    """Sum debt and count rows per debtor and ``period_type``, including unrecognised periods."""
    return debts.groupBy("namee", "period_type").agg(
        sum_money("deb_dolg").alias("sum_dolg"), F.count("*").alias("n_rows")
    )


def aggregate_daily_debts(
    debts: DataFrame,
    extra_keys: Sequence[Column] = (),
    *,
    count: int | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Aggregate balances to one row per debtor and day, which removes debtor skew downstream.

    There are nearly as many groups as input rows, so map-side aggregation would hold almost a whole
    input split in memory. The rows are therefore counted and, if too many for one task,
    repartitioned by debtor first. Only hot keys are pre-aggregated map-side. That costs an extra
    scan, so it is done only if a hot key has more rows than the average partition.

    ``extra_keys`` are additional named grouping columns. Pass the row ``count`` and the ``hot``
    debtor keys if they are already known.
    """
    spark = debts.sparkSession
    balances = debts.select("namee", "balance_date", *extra_keys, "deb_dolg")
    *keys, amount_col = balances.columns

    def sum_by_keys(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(sum_money(amount_col).alias(amount_col))

    count = balances.count() if count is None else count
    min_partitions = ceil(count / BALANCES_PER_TASK.get(spark))
    if min_partitions <= 1:
        return sum_by_keys(balances)
    num_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
    hot = find_hot_keys(balances, ["namee"]) if hot is None else hot
    if any(size > count / num_partitions for size in hot.sizes.values()):
        is_hot = hot.holds(["namee"])
        balances = balances.filter(~is_hot).unionByName(
            sum_by_keys(balances.filter(is_hot))
        )
    return sum_by_keys(balances.repartition(num_partitions, "namee"))


def period_compare(debts: DataFrame, period: str) -> DataFrame:
    """Compare each debtor's current debt with one prior period, selected by ``period_type``."""
    if period not in EARLIER_PERIODS:
        raise UnknownPeriodError(
            f"period must be one of {EARLIER_PERIODS}, not {period!r}"
        )
    period_type = col("period_type")
    return (
        debts.filter(period_type.isin(CURRENT_PERIOD, period))
        .groupBy("namee")
        .agg(
            sum_money("deb_dolg", where=period_type == CURRENT_PERIOD).alias("c_sum"),
            sum_money("deb_dolg", where=period_type == period).alias("c_sum_last"),
        )
        .withColumn("dynamicc", _debt_change())
    )


def debt_dynamics(debts: DataFrame, report_date: date) -> DataFrame:
    """Compute the report from period-labelled balances in one pass. ``debts`` may be a stream.

    Rows are selected by ``period_type`` only; ``report_date`` just sets the output dates.
    """
    labelled = debts.filter(col("period_type").isin(*PERIODS))
    period_sums = _pivot_period_sums(labelled, ["namee"])
    return _build_report_rows(period_sums.withColumn("actual_date", lit(report_date)))


def compute_dated_debt_dynamics(
    debts: DataFrame,
    report_dates: Sequence[date],
    *,
    as_first_seen: bool = False,
    grouped_by_date: bool = False,
) -> DataFrame:
    """Compute the reports for any number of dates from dated balances in one pass.

    Period labels are valid for a single report date, so here a row belongs to a snapshot when its
    ``balance_date`` equals the snapshot date. With ``as_first_seen`` each report uses only the rows
    loaded by its scheduled 01:00 run. ``grouped_by_date`` clusters the output by report date, so
    that a date-partitioned write produces few, large files.

    For multiple dates the debtors are counted first, to keep partition size bounded as they grow.
    """
    calendar = build_report_calendar(debts.sparkSession, report_dates)
    arrival_cols = []
    join_condition = col("balance_date") == col("date_srez")
    if as_first_seen:
        arrival_cols.append(last_missed_report_day(col("loaded_at")).alias("missed"))
        join_condition &= col("missed") < col("actual_date")

    snapshot_debts = debts.filter(_snapshot_date_filter(report_dates))
    if len(report_dates) == 1:
        balances = snapshot_debts.select(
            "namee", "balance_date", *arrival_cols, "deb_dolg"
        )
    else:
        # A balance can join to up to a year of reports. Partitioning the daily sums by debtor first
        # lets that fan-out and the following aggregation run without another shuffle.
        row_count, debtor_count, hot_keys = _profile_balances(snapshot_debts)
        num_partitions = _estimate_num_partitions(
            debts.sparkSession, debtor_count, report_dates
        )
        balances = aggregate_daily_debts(
            snapshot_debts, arrival_cols, count=row_count, hot=hot_keys
        ).repartition(num_partitions, "namee")
    # Safe to broadcast: the calendar has five rows per report date, regardless of data volume.
    labelled = balances.join(broadcast(calendar), join_condition)
    period_sums = _pivot_period_sums(labelled, ["namee", "actual_date"])
    if grouped_by_date and len(report_dates) > 1:
        period_sums = _repartition_by_date(period_sums, report_dates, num_partitions)
    return _build_report_rows(period_sums)


def compute_as_of_debt_dynamics(debts: DataFrame, report_date: date) -> DataFrame:
    """Compute the report for any date from each debtor's last known balance as of each snapshot."""
    balance_date = col("balance_date")
    snapshot_dates = get_snapshot_dates(lit(report_date))
    agg_exprs = []
    for period, snapshot_date in snapshot_dates.items():
        eligible_date = when(balance_date <= snapshot_date, balance_date)
        agg_exprs.append(F.max(eligible_date).alias(f"day_{period}"))
        agg_exprs.append(max_by("deb_dolg", eligible_date).alias(f"sum_{period}"))
    comparisons = explode_records(
        record(
            period_type=period,
            date_srez=snapshot_date,
            last_balance_date=_prior_period_column("day", period).cast("date"),
            c_sum=col(f"sum_{CURRENT_PERIOD}"),
            c_sum_last=_prior_period_column("sum", period).cast(WIDE_MONEY),
        )
        for period, snapshot_date in snapshot_dates.items()
    )
    return (
        aggregate_daily_debts(
            debts.filter(col("deb_dolg").isNotNull() & (balance_date <= report_date))
        )
        .groupBy(col("namee").alias("company_name"))
        .agg(*agg_exprs)
        .select("company_name", comparisons)
        .withColumn("dynamicc", _debt_change())
    )


def summarize_report(report: DataFrame, report_dates: Sequence[date]) -> DataFrame:
    """Return the row count and totals per report date and period, including empty periods."""
    keys = ["actual_date", "period_type"]
    amount_cols = ["c_sum", "c_sum_last", "dynamicc"]
    totals = (
        report.filter(col("actual_date").isin(*report_dates))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("ins_row"),
            *(sum_money(name).alias(name) for name in amount_cols),
        )
    )
    return (
        build_report_calendar(report.sparkSession, report_dates)
        .join(totals, keys, "left")
        .fillna({"ins_row": 0})
    )


def _snapshot_date_filter(report_dates: Sequence[date]) -> Column:
    """Build a pushdown predicate that restricts ``balance_date`` to the snapshot dates."""
    if not report_dates:
        return lit(False)
    snapshots = (
        get_snapshot_dates(lit(report_date))
        for report_date in sorted(set(report_dates))
    )
    return col("balance_date").isin(
        [day for days in snapshots for day in days.values()]
    )


def _profile_balances(balances: DataFrame) -> tuple[int, int, HotKeys]:
    """Return the row count, approximate debtor count and hot debtor keys from one scan."""
    count_exprs = [
        F.count("*").alias("balances"),
        approx_count_distinct("namee").alias("debtors"),
    ]
    names = balances.select("namee")
    observation = Observation()
    metrics = None
    hot_keys = find_hot_keys(names.observe(observation, *count_exprs), ["namee"])
    # Spark drops the observation if the input is so small that its sample is empty.
    with suppress(Py4JJavaError):
        metrics = observation.get
    metrics = metrics or names.agg(*count_exprs).first()
    return metrics["balances"], metrics["debtors"], hot_keys


def _estimate_num_partitions(
    spark: SparkSession, debtor_count: int, report_dates: Sequence[date]
) -> int:
    """Estimate the partition count for the reports, with the default parallelism as a minimum.

    Adaptive query execution would size partitions by their compressed input, which takes a small
    fraction of the memory needed for the resulting report rows.
    """
    min_partitions = ceil(
        debtor_count * len(set(report_dates)) / DEBTOR_DATES_PER_TASK.get(spark)
    )
    return max(min_partitions, spark.sparkContext.defaultParallelism)


def _repartition_by_date(
    period_sums: DataFrame, report_dates: Sequence[date], num_partitions: int
) -> DataFrame:
    """Repartition into equal date ranges. A date that spans partitions is split by debtor hash."""
    sorted_dates = sorted(set(report_dates))
    date_index = array_position(date_array(sorted_dates), col("actual_date")) - 1
    bucket = date_index * num_partitions + pmod(xxhash64("namee"), num_partitions)
    return period_sums.repartitionById(
        num_partitions, floor(bucket / len(sorted_dates)).cast("int")
    )


def _pivot_period_sums(labelled: DataFrame, keys: list[str]) -> DataFrame:
    """Pivot debt sums by period, with separate presence flags because a sum can be null."""
    agg_exprs = []
    for period in PERIODS:
        in_period = col("period_type") == period
        agg_exprs.append(sum_money("deb_dolg", where=in_period).alias(f"sum_{period}"))
        agg_exprs.append(bool_or(in_period).alias(f"has_{period}"))
    return labelled.groupBy(*keys).agg(*agg_exprs)


def _build_report_rows(period_sums: DataFrame) -> DataFrame:
    """Unpivot to one row per period for which the debtor has a current or a prior balance."""
    period_rows = explode_records(
        record(
            date_srez=snapshot_date,
            period_type=period,
            c_sum=col(f"sum_{CURRENT_PERIOD}"),
            c_sum_last=_prior_period_column("sum", period).cast(WIDE_MONEY),
            listed=col(f"has_{CURRENT_PERIOD}") | col(f"has_{period}"),
        )
        for period, snapshot_date in get_snapshot_dates(col("actual_date")).items()
    )
    return (
        period_sums.select(
            col("namee").alias("company_name"), "actual_date", period_rows
        )
        .filter("listed")
        .drop("listed")
        .withColumn("dynamicc", _debt_change())
    )


def _prior_period_column(prefix: str, period: str) -> Column:
    """Return the pivoted column for a prior period, or null for the current period."""
    return lit(None) if period == CURRENT_PERIOD else col(f"{prefix}_{period}")


def _debt_change() -> Column:
    return (col("c_sum") - col("c_sum_last")).cast(WIDE_MONEY)
