"""Tracker dates and the warehouse calendar.

Tracker payloads carry dates as ISO-8601 text such as
``2026-03-01T23:30:00.000-03:00``. The warehouse keeps the calendar day as
written, the first ten characters, and ignores the offset. Text that is not a
real ``YYYY-MM-DD`` day, or a day outside the calendar, gives null.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# First and last day of the warehouse calendar, both included.
CALENDAR_START = datetime.date(2020, 1, 1)
CALENDAR_END = datetime.date(2099, 12, 31)
# Calendar keys count days after this day, so CALENDAR_START has key 1.
CALENDAR_EPOCH = datetime.date(2019, 12, 31)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tracker_date(c, start: datetime.date = CALENDAR_START,
                 end: datetime.date = CALENDAR_END) -> Column:
    """Calendar day of an ISO date text, or null if invalid or out of range."""
    day = F.try_to_date(F.substring(_col(c), 1, 10), "yyyy-MM-dd")
    return F.when(day.between(F.lit(start), F.lit(end)), day)


def date_key(day, epoch: datetime.date = CALENDAR_EPOCH) -> Column:
    """Calendar key of a day: the number of days after ``epoch``."""
    return F.datediff(_col(day), F.lit(epoch)).cast("int")


def week_start(day) -> Column:
    """The Monday on or before a day (ISO weeks)."""
    return F.date_sub(_col(day), F.weekday(_col(day)))


def calendar(spark: SparkSession, start: datetime.date = CALENDAR_START,
             end: datetime.date = CALENDAR_END) -> DataFrame:
    """One row per calendar day with its key and parts.

    The row count is fixed by the bounds (29,220 days by default), not by the
    data, so joins may broadcast it.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date_date"))
    return days.select(
        date_key("date_date").alias("date_id"),
        "date_date",
        F.month("date_date").alias("month"),
        F.year("date_date").alias("year"),
        F.quarter("date_date").alias("quarter"),
        (F.weekday("date_date") + 1).alias("day_of_week"),
        F.dayofmonth("date_date").alias("day_of_month"),
        F.dayofyear("date_date").alias("day_of_year"),
        (F.weekday("date_date") >= 5).alias("is_weekend"),
    )
