"""Job history analysis: point-in-time snapshots, transitions, job spells and data quality checks.

Duplicate rows count once. Rows are pre-aggregated to one per day before any window partitioned by
employee, so partition size is bounded by the number of days rather than the number of versions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    coalesce,
    collect_set,
    count,
    count_distinct,
    date_from_unix_date,
    datediff,
    explode,
    floor,
    greatest,
    inline,
    last_day,
    lead,
    least,
    lit,
    make_date,
    nullif,
    sequence,
    shiftright,
    sort_array,
    unix_date,
    when,
    year,
)

from ledgerflow.functions.logic import is_distinct_from, explode_records, record
from ledgerflow.functions.money import sum_money
from ledgerflow.operators.history import is_open, single_row_aggregates
from ledgerflow.scaling.joins import lookup_join
from ledgerflow.scaling.scratch import materialize

# Sentinel end date for open versions: an epoch day greater than any real date.
MAX_MONTH_INDEX = 2**31 - 1


def has_valid_interval() -> Column:
    """Check that a version covers at least one day, i.e. is not undated, empty or reversed."""
    start = F.col("date_start")
    return start.isNotNull() & (is_open() | (F.col("date_end") > start))


def staff_as_of(staff: DataFrame, as_of_date: date) -> DataFrame:
    """Return the staff snapshot for ``as_of_date``, with each manager's name and job on that date.

    An employee with multiple versions in effect on that date gets null attributes.
    """
    in_effect = (F.col("date_start") <= as_of_date) & (
        is_open() | (F.col("date_end") > as_of_date)
    )
    attribute_cols = ["ename", "job", "sal", "deptno", "mgr"]
    snapshot = materialize(
        staff.filter(in_effect)
        .distinct()
        .groupBy("empno")
        .agg(count("*").alias("versions"), *single_row_aggregates(*attribute_cols)),
        "staff",
    ).rows
    managers = snapshot.select("empno", "ename", "job").toDF(
        "mgr", "mgr_name", "mgr_job"
    )
    return lookup_join(snapshot, managers, ["mgr"]).select(
        *snapshot.columns, "mgr_name", "mgr_job"
    )


def headcount_by_month(
    staff: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute month-end headcount and payroll per department for a range of months.

    Where versions overlap, an employee counts once per department, at their highest salary. To
    avoid one row per employee per month, each salary interval emits a positive delta in its start
    month and a negative delta in its stop month. The results are running sums of those deltas.
    """
    month = F.col("month")
    sign = F.col("sign")
    sal = F.col("sal")
    boundary_events = explode_records(
        [record(month=F.col("start"), sign=1), record(month=F.col("stop"), sign=-1)]
    )
    deltas = (
        _salary_intervals(staff, first_month, last_month)
        .select("deptno", sal, boundary_events)
        .groupBy("deptno", month)
        .agg(
            F.sum(sign).alias("headcount"),
            F.sum(when(sal.isNotNull(), sign)).alias("paid"),
            sum_money(sign * sal).alias("payroll"),
        )
    )
    dept_window = Window.partitionBy("deptno").orderBy(month)
    running_totals = deltas.select(
        "deptno",
        sequence(month, lead(month).over(dept_window) - 1).alias("months"),
        *(
            F.sum(name).over(dept_window).alias(name)
            for name in ("headcount", "paid", "payroll")
        ),
    )
    month_end = last_day(make_date(floor(month / 12), month % 12 + 1, lit(1)))
    payroll = when(F.col("paid") > 0, F.col("payroll"))
    return (
        running_totals.filter(F.col("headcount") > 0)
        .withColumn("month", explode("months"))
        .select(
            month_end.alias("month_end"),
            "deptno",
            "headcount",
            payroll.alias("payroll"),
        )
    )


def _salary_intervals(
    staff: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return each employee's highest ``sal`` per department as non-overlapping month intervals.

    Intervals are half-open: ``[start, stop)``. Each version is split wherever another starts or
    stops, so the number of split points is bounded by the number of months in the range.
    """
    keys = ["empno", "deptno"]
    start = F.col("start")
    stop = F.col("stop")
    bounds = F.col("cuts")
    n = F.col("n")
    clamped_interval = {
        "start": greatest(
            _month_index(F.col("date_start")), _month_index(lit(first_month))
        ),
        "stop": least(
            _month_index(F.col("date_end")), _month_index(lit(last_month)) + 1
        ),
    }
    starts, stops = (
        collect_set(col).over(Window.partitionBy(*keys)) for col in (start, stop)
    )
    positions = sequence(
        array_position(bounds, start), array_position(bounds, stop) - 1
    )
    return (
        staff.filter(has_valid_interval())
        .withColumns(clamped_interval)
        .filter(start < stop)
        .groupBy(*keys, start, stop)
        .agg(F.max("sal").alias("sal"))
        .withColumn("cuts", sort_array(array_union(starts, stops)))
        .withColumn("n", explode(positions))
        .groupBy(*keys, bounds[n - 1].alias("start"), bounds[n].alias("stop"))
        .agg(F.max("sal").alias("sal"))
    )


def job_transitions(staff: DataFrame) -> DataFrame:
    """Count transitions between jobs, where one version ends on the day another starts.

    Both sides are pre-aggregated by employee, day and job, and their counts multiplied, to avoid
    joining individual versions pairwise.
    """
    versions = _distinct_versions(staff)

    def group_keys(date_col: str, job_alias: str) -> list[Column]:
        return [
            F.col("empno"),
            F.col(date_col).alias("day"),
            F.col("job").alias(job_alias),
        ]

    ends = versions.groupBy(*group_keys("date_end", "from_job")).agg(
        count("*").alias("ended"),
        F.sum(datediff("date_end", "date_start")).alias("days"),
    )
    starts = versions.groupBy(*group_keys("date_start", "to_job")).agg(
        count("*").alias("started")
    )
    transition_count = F.sum(F.col("ended") * F.col("started"))
    return (
        ends.join(starts, ["empno", "day"])
        .filter(is_distinct_from(F.col("from_job"), F.col("to_job")))
        .groupBy("from_job", "to_job")
        .agg(
            transition_count.alias("moves"),
            count_distinct("empno").alias("employees"),
            (F.sum(F.col("days") * F.col("started")) / transition_count).alias(
                "avg_days"
            ),
        )
    )


def job_spells(staff: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping versions of the same job into spells (gaps and islands)."""
    keys = ["empno", "job"]
    start, end = F.col("date_start"), F.col("end")
    job_window = Window.partitionBy(*keys).orderBy(start)
    prev_max_end = F.max(end).over(
        job_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_spell_start = prev_max_end.isNull() | (unix_date(start) > prev_max_end)
    spell_start = F.max(when(F.col("opens_spell"), start)).over(job_window)
    return (
        _distinct_versions(staff)
        .groupBy(*keys, start)
        .agg(
            F.max(coalesce(unix_date("date_end"), lit(MAX_MONTH_INDEX))).alias("end"),
            count("*").alias("versions"),
        )
        .withColumn("opens_spell", is_spell_start)
        .withColumn("date_start", spell_start)
        .groupBy(*keys, start)
        .agg(
            date_from_unix_date(nullif(F.max(end), lit(MAX_MONTH_INDEX))).alias(
                "date_end"
            ),
            F.sum("versions").alias("versions"),
        )
    )


def find_history_issues(staff: DataFrame) -> DataFrame:
    """Find employees with duplicate rows, invalid dates, overlaps, gaps or multiple open versions.

    Overlaps and gaps are detected with a sweep line over version start and end dates.
    """
    start = F.col("date_start")
    end = F.col("date_end")
    row_issues = {
        "repeated_rows": F.col("count") - 1,
        "open_rows": is_open().cast("long"),
        "undated_rows": start.isNull().cast("long"),
        "reversed_rows": coalesce(end < start, lit(False)).cast("long"),
    }
    is_valid = has_valid_interval()
    opening = record(
        day=when(is_valid, start), starts=is_valid.cast("long"), ends=0, **row_issues
    )
    closing = record(day=end, starts=0, ends=1, **dict.fromkeys(row_issues, 0))
    events = when(is_valid & ~is_open(), array(opening, closing)).otherwise(
        array(opening)
    )
    daily_counts = (
        staff.groupBy(*staff.columns)
        .count()
        .select("empno", inline(events))
        .groupBy("empno", "day")
        .agg(*_sums("starts", "ends", *row_issues))
    )

    employee_window = Window.partitionBy("empno").orderBy("day")
    starts, active = F.col("starts"), F.col("running")
    daily_issues = daily_counts.withColumns(
        {
            "running": F.sum(starts - F.col("ends")).over(employee_window),
            "days_to_next": datediff(lead("day").over(employee_window), "day"),
        }
    ).withColumns(
        {
            # Each new version overlaps those already active and the others starting that day.
            "overlap_pairs": starts * (active - starts)
            + shiftright(starts * (starts - 1), 1),
            "gap_days": coalesce(when(active == 0, F.col("days_to_next")), lit(0)),
        }
    )
    count_cols = [*row_issues, "overlap_pairs", "gap_days"]
    violation_cols = [name for name in count_cols if name != "open_rows"]
    return (
        daily_issues.groupBy("empno")
        .agg(*_sums(*count_cols))
        .filter((F.col("open_rows") > 1) | (greatest(*violation_cols) > 0))
    )


def _distinct_versions(staff: DataFrame) -> DataFrame:
    return staff.filter(has_valid_interval()).distinct()


def _month_index(date_col: Column) -> Column:
    return year(date_col) * 12 + F.month(date_col) - 1


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
