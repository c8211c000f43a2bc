"""Timetable slot expressions: validity, clock times and hours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440
MINUTES_PER_WEEK = 7 * MINUTES_PER_DAY


def is_valid_slot() -> Column:
    """A weekday 1-7 and a non-empty [start, end) inside the day."""
    return (F.col("day_of_week").between(1, 7)
            & (F.col("start_minute") >= 0)
            & (F.col("start_minute") < F.col("end_minute"))
            & (F.col("end_minute") <= MINUTES_PER_DAY))


def clock_time(minute_col: str) -> Column:
    """Minutes since midnight as 'HH:MM'; 1440 reads '24:00'."""
    m = F.col(minute_col)
    return F.format_string("%02d:%02d", (m / 60).cast("int"), m % 60)


def utc_day(timestamp_col: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(F.col(timestamp_col)) / 86400).cast("int"))


def hours_touched() -> Column:
    """Array of the hours h whose [60h, 60h+60) intersects [start, end)."""
    return F.sequence(F.floor(F.col("start_minute") / 60).cast("int"),
                      F.floor((F.col("end_minute") - 1) / 60).cast("int"))
