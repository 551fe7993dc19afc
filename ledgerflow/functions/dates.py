"""Reporting calendar helpers for weekly report dates and their comparison dates."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, expr, lit, make_dt_interval, trunc, weekday

# Period labels: the report date, then the previous week, month, quarter and year.
CURRENT_PERIOD = "R"
EARLIER_PERIODS = ("W", "M", "Q", "Y")
PERIODS = (CURRENT_PERIOD, *EARLIER_PERIODS)

# The weekly debt report is due on Fridays (Monday is 0) at 01:00 wall-clock time.
REPORT_WEEKDAY = 4
REPORT_HOUR = 1
# The bank operates on Moscow time.
BANK_TIMEZONE = timezone(timedelta(hours=3))


def get_snapshot_dates(report_date: Column) -> dict[str, Column]:
    """Map each period label to its snapshot date. Dates can coincide, e.g. M, Q and Y in January."""
    return {
        "R": report_date,
        "W": date_sub(report_date, 7),
        "M": date_sub(trunc(report_date, "month"), 1),
        "Q": date_sub(trunc(report_date, "quarter"), 1),
        "Y": date_sub(trunc(report_date, "year"), 1),
    }


def is_friday(day: Column) -> Column:
    return weekday(day) == REPORT_WEEKDAY


def last_missed_report_day(loaded_at: Column) -> Column:
    """Return the last date whose 01:00 run was too early to include a row loaded at ``loaded_at``."""
    return (loaded_at - make_dt_interval(hours=lit(REPORT_HOUR))).cast("date")


def list_fridays(start: date, end: date) -> list[date]:
    """Return all Fridays from ``start`` to ``end``, inclusive."""
    first_friday = start + timedelta(days=(REPORT_WEEKDAY - start.weekday()) % 7)
    return [
        first_friday + timedelta(weeks=week)
        for week in range((end - first_friday).days // 7 + 1)
    ]


def date_array(days: Iterable[date]) -> Column:
    """Build a literal ``array<date>`` column."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return expr(f"array({literals})").cast("array<date>")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, which is unaffected by the session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def get_report_due_time(report_date: date) -> datetime:
    """Return the due time of a Friday's report in the bank's local time."""
    return datetime.combine(report_date, time(REPORT_HOUR))


def to_bank_time(timestamp: datetime | None = None) -> datetime:
    """Convert ``timestamp`` (default: now) to naive bank-local time. Naive input is unchanged."""
    timestamp = timestamp or datetime.now(BANK_TIMEZONE)
    return (
        timestamp.astimezone(BANK_TIMEZONE).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
