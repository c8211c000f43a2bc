"""Joins per activity and day, appended once each day is closed.

A change belongs to the UTC day of its changed_at.  It counts when it is a
join received no later than ``grace_hours`` after the end of its day;
changes received later are too late and are written, as delivered, to a
separate table.  Repeated deliveries of a change_id count once.

Closing uses an event-time watermark on ``closes_at`` (end of the day
plus the grace period).  Changes arrive in order of receipt and are never
received before they happen, so any change seen before a still-counting
change of day D was itself changed by D's ``closes_at``: its own
``closes_at`` is at most one day plus the grace period later.  A watermark
delay larger than that (here two days plus the grace period) therefore
never drops a change that counts, and a day is appended once changes of
days far enough ahead show that none of its counting changes can still
arrive.  Deduplication state is keyed by (change_id, closes_at) and dropped
with the watermark.

The end of the input closes every day still open.  A run that is told of it
adds a marker row far in the future to a small side stream, which moves the
watermark past all days; a stop before a restart leaves no marker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gymledger.functions.slots import utc_day
from gymledger.sources.tables import path_exists
from gymledger.streaming.feed import change_stream, run_available


def closes_at(grace_hours: int) -> Column:
    next_day = (F.floor(F.unix_seconds("changed_at") / 86400) + 1) * 86400
    return F.timestamp_seconds(next_day + grace_hours * 3600)


def with_lateness(changes: DataFrame, grace_hours: int) -> DataFrame:
    return (changes.withColumn("day", utc_day("changed_at"))
            .withColumn("closes_at", closes_at(grace_hours))
            .withColumn("too_late", F.col("received_at") > F.col("closes_at")))


def counted_joins(changes: DataFrame) -> DataFrame:
    return changes.where(~F.col("too_late") & (F.col("action") == "join"))


def end_marker(spark: SparkSession) -> DataFrame:
    """One row of no activity on a day long after any other."""
    return spark.range(1).select(
        F.lit(-1).cast("bigint").alias("change_id"), F.lit(None).cast("bigint").alias("activity_id"),
        F.lit("9000-01-01").cast("date").alias("day"),
        F.lit("9000-01-01").cast("timestamp").alias("closes_at"))


def run_daily_joins(spark: SparkSession, source_dir: str, output_root: str,
                    checkpoint_root: str, grace_hours: int = 48,
                    max_files_per_trigger: int | None = None,
                    end_of_input: bool = False) -> DataFrame:
    """Append closed days to ``<output_root>/daily_joins`` and too-late changes
    to ``<output_root>/too_late``; return the days appended so far."""
    root, ckpt = output_root.rstrip("/"), checkpoint_root.rstrip("/")
    changes = with_lateness(change_stream(spark, source_dir, max_files_per_trigger),
                            grace_hours)
    late = changes.where(F.col("too_late")).drop("too_late")
    run_available(late.writeStream.format("parquet").option("path", f"{root}/too_late"),
                  f"{ckpt}/too_late")
    marker = f"{root}/end_of_input"
    if not path_exists(spark, marker):
        end_marker(spark).limit(0).write.parquet(marker)
    delay = f"{24 * 2 + grace_hours} hours"
    counted = counted_joins(changes).select("change_id", "activity_id", "day", "closes_at")
    ends = spark.readStream.schema(counted.schema).parquet(marker)
    daily = (counted.unionByName(ends)
             .withWatermark("closes_at", delay)
             .dropDuplicates(["change_id", "closes_at"])
             .groupBy("activity_id", "day", "closes_at")
             .agg(F.count(F.lit(1)).alias("joins"))
             .select("activity_id", "day", "joins"))

    def append_closed_days() -> None:
        run_available(daily.writeStream.format("parquet").outputMode("append")
                      .option("path", f"{root}/daily_joins"), f"{ckpt}/daily_joins")

    append_closed_days()
    if end_of_input:
        # only now, since the marker makes everything after it too late
        end_marker(spark).write.mode("append").parquet(marker)
        append_closed_days()
    return (spark.read.schema("activity_id BIGINT, day DATE, joins BIGINT")
            .parquet(f"{root}/daily_joins"))
