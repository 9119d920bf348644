"""Helpers for accounting periods (``yyyymm`` integers) and UTC dates.

Month 13 holds a year's closing entries. All helpers are independent of the session time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    last_day,
    lit,
    make_date,
    try_subtract,
    unix_seconds,
    when,
)


def calendar_months(start_period: int, end_period: int) -> list[int]:
    """List the calendar months between two periods, inclusive."""
    years = range(start_period // 100, end_period // 100 + 1)
    months = (year * 100 + month for year in years for month in range(1, 13))
    return [month for month in months if start_period <= month <= end_period]


def period_end(period: int) -> datetime:
    """Return the period's exclusive end, which is the start of the next month in UTC."""
    year, month = divmod(period, 100)
    if month >= 12:
        return datetime(year + 1, 1, 1, tzinfo=UTC)
    return datetime(year, month + 1, 1, tzinfo=UTC)


def year_period_range(year: int) -> tuple[int, int]:
    """Return a year's first and last periods, including the closing period (month 13)."""
    return year * 100 + 1, year * 100 + 13


def period_year(period: Column) -> Column:
    """Extract the year from a ``yyyymm`` period."""
    return floor(period / 100)


def fold_year_end(period: Column) -> Column:
    """Map month 13 to December."""
    return when(period % 100 == 13, period - 1).otherwise(period)


def next_month(period: Column) -> Column:
    """Return the month after ``period``, which must be a calendar month."""
    return period + when(period % 100 == 12, 89).otherwise(1)


def previous_month(period: Column) -> Column:
    """Return the month before ``period``, which must be a calendar month."""
    return try_subtract(period, when(period % 100 == 1, 89).otherwise(1))


def is_calendar_month(period: Column) -> Column:
    """Check whether a period is a calendar month in the years 1900 to 2999."""
    return period.between(190001, 299912) & (period % 100).between(1, 12)


def last_day_of_period(period: Column) -> Column:
    """Return the last day of a calendar month; null for any other period."""
    first_day = make_date(period_year(period).cast("int"), period % 100, lit(1))
    return when(is_calendar_month(period), last_day(first_day))


def utc_date(instant: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(floor(unix_seconds(instant) / 86400).cast("int"))
