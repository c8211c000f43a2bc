"""Weekly joins per activity, forecast for the next quarter.

History: joins of the change feed (each change_id once), counted per activity
and week.  The quarter to forecast starts on the day after the feed's last
change, and weeks are counted back from that day, so every fitted week is a
whole one; days before the first whole week are left out.  Each activity gets a
least-squares line through its weekly counts, weeks without joins included as
zeros.  The fit needs only the sums n, sum(x), sum(x^2), sum(y) and sum(xy),
of which the non-zero weeks give the last two, so the whole fit is one
aggregation per activity.  Forecasts are the line's values over the following
weeks, never below zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gymledger.functions.slots import utc_day
from gymledger.operators.changes import unique_changes


def feed_weeks(changes: DataFrame) -> tuple[dt.date, int]:
    """The day after the feed's last change, and the whole weeks before it; an
    empty feed gives today and none."""
    first, last = changes.select(F.min(utc_day("changed_at")), F.max(utc_day("changed_at"))).first()
    if last is None:
        return dt.datetime.now(dt.UTC).date(), 0
    start = last + dt.timedelta(days=1)
    return start, (start - first).days // 7


def weekly_joins(changes: DataFrame, start: dt.date, weeks: int) -> DataFrame:
    """activity_id, week number 0..weeks-1 and joins, for weeks with joins."""
    week = F.lit(weeks - 1) - F.floor((F.datediff(F.lit(start), utc_day("changed_at")) - 1) / 7)
    return (unique_changes(changes).where(F.col("action") == "join")
            .groupBy("activity_id", week.cast("int").alias("week"))
            .agg(F.count(F.lit(1)).alias("joins")).where(F.col("week") >= 0))


def fit_trends(weekly: DataFrame, weeks: int) -> DataFrame:
    """Per activity: intercept and slope of joins over week numbers 0..weeks-1."""
    n = float(max(weeks, 1))
    sx, sxx = n * (n - 1) / 2, (n - 1) * n * (2 * n - 1) / 6
    denom = n * sxx - sx * sx
    sums = weekly.groupBy("activity_id").agg(
        F.sum("joins").cast("double").alias("sy"),
        F.sum(F.col("week") * F.col("joins")).cast("double").alias("sxy"))
    slope = (n * F.col("sxy") - sx * F.col("sy")) / denom if denom else F.lit(0.0)
    return sums.select("activity_id", slope.alias("slope"),
                       ((F.col("sy") - slope * sx) / n).alias("intercept"))


def join_forecast(changes: DataFrame, enrollments: DataFrame, horizon: int = 13) -> DataFrame:
    """For every activity in the feed or the enrollments, the forecast joins of
    the ``horizon`` weeks after the feed, with the fitted slope and the
    activity's enrolled members at the start as context."""
    start, weeks = feed_weeks(changes)
    trends = fit_trends(weekly_joins(changes, start, weeks), weeks)
    enrolled = (enrollments.select("member_id", "activity_id").distinct()
                .groupBy("activity_id").agg(F.count(F.lit(1)).alias("enrolled_at_start")))
    known = changes.select("activity_id").distinct().join(enrolled, "activity_id", "full_outer")
    value = F.coalesce("intercept", F.lit(0.0)) + F.coalesce("slope", F.lit(0.0)) * F.col("x")
    return (known.join(trends, "activity_id", "left")
            .withColumn("x", F.explode(F.sequence(F.lit(weeks), F.lit(weeks + horizon - 1))))
            .select("activity_id",
                    F.date_add(F.lit(start), (F.col("x") - weeks) * 7).alias("week_start"),
                    F.greatest(F.lit(0.0), value).alias("forecast_joins"),
                    F.coalesce("slope", F.lit(0.0)).alias("weekly_trend"),
                    F.coalesce("enrolled_at_start", F.lit(0)).cast("bigint")
                    .alias("enrolled_at_start")))
