"""Calendar arithmetic shared by every job.

A trailing month for day ``d`` is the half-open interval
``(add_months(d, -1), d]``: it starts after the same day number one month
back, clamped to that month's end, and includes ``d`` itself. It spans 28 to
31 days, so a 30-day lookback before a range start is always enough input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Daily job calendar: first and last day, both inclusive.
DAILY_CALENDAR_START = dt.date(2020, 12, 31)
DAILY_CALENDAR_END = dt.date(2022, 12, 31)
# Monthly calendar bounds, inclusive: its whole months are the 12 of 2021.
MONTHLY_CALENDAR_START = dt.date(2020, 12, 31)
MONTHLY_CALENDAR_END = dt.date(2021, 12, 31)
# Days of input read before a range start so that its first frames are whole.
LOOKBACK_DAYS = 30
# Every possible trailing-month frame length, in days.
FRAME_LENGTHS = (28, 29, 30, 31)
DATE_FORMAT = "%Y-%m-%d"


def parse_date(value: str | dt.date | dt.datetime) -> dt.date:
    """Parse a ``yyyy-MM-dd`` range bound; bad input raises ``ValueError``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.datetime.strptime(str(value), DATE_FORMAT).date()


def check_range(start, end) -> tuple[dt.date, dt.date]:
    """Parse an inclusive date range and reject one that runs backwards."""
    first, last = parse_date(start), parse_date(end)
    if first > last:
        raise ValueError(f"range start {first} is after its end {last}")
    return first, last


def lookback_start(start, days: int = LOOKBACK_DAYS) -> dt.date:
    """First day of input needed to compute whole frames from ``start`` on."""
    return parse_date(start) - dt.timedelta(days=days)


def event_day(column: str | Column) -> Column:
    """Date of a timestamp: drops the time of day."""
    col = F.col(column) if isinstance(column, str) else column
    return col.cast("date")


def frame_start_exclusive(day: Column) -> Column:
    """The exclusive left end of ``day``'s trailing month."""
    return F.add_months(day, -1)


def frame_length(day: Column) -> Column:
    """Number of days in ``day``'s trailing month (28 to 31)."""
    return F.datediff(day, frame_start_exclusive(day))


def frame_end(event: Column) -> Column:
    """The last day whose trailing month holds a row dated ``event``."""
    later = F.add_months(event, 1)
    # A clamped month end is still inside; the same day number is just outside.
    return F.when(F.dayofmonth(later) == F.dayofmonth(event), F.date_sub(later, 1)).otherwise(later)


def in_trailing_month(event: Column, day: Column) -> Column:
    """True when a row dated ``event`` lies in the trailing month of ``day``."""
    return (event > frame_start_exclusive(day)) & (event <= day)


def day_spine(spark: SparkSession, start, end, name: str = "day") -> DataFrame:
    """One row per calendar day of an inclusive range (bounded by its length)."""
    first, last = check_range(start, end)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias(name)
    )


def whole_months(start, end) -> tuple[dt.date, dt.date] | None:
    """First days of the first and last months lying wholly inside a range."""
    first, last = check_range(start, end)
    first_month = first.replace(day=1)
    if first_month < first:
        first_month = (first_month + dt.timedelta(days=32)).replace(day=1)
    next_month = (last.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    last_month = last.replace(day=1) if last == next_month - dt.timedelta(days=1) else (
        last.replace(day=1) - dt.timedelta(days=1)
    ).replace(day=1)
    if first_month > last_month:
        return None
    return first_month, last_month


def month_spine(spark: SparkSession, start, end, name: str = "month") -> DataFrame:
    """First day of each month lying wholly inside an inclusive range."""
    months = whole_months(start, end)
    if months is None:
        return spark.range(0).select(F.lit(None).cast("date").alias(name))
    first, last = months
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
        ).alias(name)
    )


def month_ends(start, end) -> list[dt.date]:
    """Last days of months that fall inside an inclusive range."""
    first, last = check_range(start, end)
    ends = []
    month = first.replace(day=1)
    while month <= last:
        following = (month + dt.timedelta(days=32)).replace(day=1)
        month_end = following - dt.timedelta(days=1)
        if first <= month_end <= last:
            ends.append(month_end)
        month = following
    return ends
