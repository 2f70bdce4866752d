"""Report calendar: comparison days and week numbers.

The weekday basis compares with the day 364 days earlier (same weekday); the
calendar basis with the same date a year earlier, 29 February giving 28
February.  Weeks run Sunday to Saturday and belong to the year holding their
Wednesday; week 1 is the one holding that year's first Wednesday.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAY_BASIS = "weekday"
CALENDAR_BASIS = "calendar"
WEEKDAY_LAG_DAYS = 364


def prior_day(day: Column, basis: Column) -> Column:
    """Comparison day of a report day; null for an unknown or null basis."""
    return (
        F.when(basis == WEEKDAY_BASIS, F.date_sub(day, WEEKDAY_LAG_DAYS))
        .when(basis == CALENDAR_BASIS, F.add_months(day, -12))
    )


def week_wednesday(day: Column) -> Column:
    """The Wednesday of the Sunday-to-Saturday week holding the day."""
    return F.date_add(day, F.lit(4) - F.dayofweek(day))


def report_week(day: Column) -> Column:
    """Week number as the reports print it."""
    return (F.floor((F.dayofyear(week_wednesday(day)) - 1) / 7) + 1).cast("int")


def report_week_year(day: Column) -> Column:
    """Year a report week belongs to (the year of its Wednesday)."""
    return F.year(week_wednesday(day))
