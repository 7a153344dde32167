"""Calendar helpers for zone-less UTC times. None depends on the session's time zone."""

from calendar import monthrange
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def timestamp_ntz_literal(moment: datetime) -> Column:
    """A ``timestamp_ntz`` constant; ``lit`` would interpret the time in the machine's zone."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def truncate_to_day(time: str) -> Column:
    """The calendar day of a time column."""
    return F.col(time).cast("date")


def truncate_to_month(time: str) -> Column:
    """The first day of the calendar month of a time column."""
    return F.trunc(truncate_to_day(time), "month")


def micros_between(start: Column, end: Column) -> Column:
    """The exact number of microseconds from one time to another."""
    return ((end - start).cast("decimal(18, 6)") * MICROS_PER_SECOND).cast("bigint")


def time_bucket(time: Column, seconds: int) -> Column:
    """The number of the slot that holds a time, when time is cut into slots of equal length."""
    return F.floor(
        (time - timestamp_ntz_literal(datetime.min)).cast("bigint") / seconds
    )


def quarter_starts(first: date, last: date) -> list[date]:
    """The first days of all calendar quarters from ``first`` to ``last``, both included."""
    years = range(first.year, last.year + 1)
    starts = (date(year, month, 1) for year in years for month in (1, 4, 7, 10))
    return [start for start in starts if first <= start <= last]


def add_months(day: date, months: int) -> date:
    """The same day some calendar months on, or that month's last day, like ``add_months``."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))
