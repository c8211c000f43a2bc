"""How long members stay in an activity, from stays that have ended and stays
that are still running (the Kaplan-Meier estimate)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gymledger.operators.changes import PAIR, replayed_changes, snapshot_pairs, with_last_before
from gymledger.session import shared_dir

WEEK_SECONDS = 7 * 24 * 3600


def stays(enrollments: DataFrame, changes: DataFrame) -> DataFrame:
    """``activity_id``, ``began`` and ``ended`` of every stay; ``ended`` is NULL for
    those that still run.  Stays without a known beginning are left out."""
    shared_dir(changes.sparkSession)
    feed = changes.select(*PAIR, "change_id", "changed_at", "received_at", "action")
    # replayed once, since beginnings and ends are both read from it
    effective = (replayed_changes(enrollments, feed).where("effective")
                 .select(*PAIR, "changed_at", "change_id", "is_join").checkpoint())
    joined = F.when(F.col("is_join"), F.col("changed_at"))
    start = snapshot_pairs(enrollments)
    # joins and leaves that change something take turns, so a pair is held after a join
    latest = effective.groupBy(*PAIR).agg(
        F.max_by("is_join", F.struct("changed_at", "change_id")).alias("held"), F.max(joined).alias("_joined"))
    running = (start.join(latest, PAIR, "full_outer").where(F.coalesce("held", F.lit(True)))
               .select("activity_id", F.coalesce("_joined", "first_enrolled_at").alias("began"),
                       F.lit(None).cast("timestamp").alias("ended")))
    ended = (with_last_before(effective, joined, "_joined").where(~F.col("is_join"))
             .join(start, PAIR, "left")
             .select("activity_id", F.coalesce("_joined", "first_enrolled_at").alias("began"),
                     F.col("changed_at").alias("ended")))
    return running.unionByName(ended).where(F.col("began").isNotNull())


def enrollment_survival(enrollments: DataFrame, changes: DataFrame, first: date, end: date
                        ) -> DataFrame:
    """Per activity and week of a stay: the stays observed in that week that had not
    ended before, those that end in it, and the share still enrolled after it.

    Only weeks lying wholly between ``first`` and ``end`` (midnight UTC) are
    observed.  The share is NULL where an earlier week was never observed.
    """
    def micros(moment: str) -> F.Column:
        return F.unix_micros(moment)

    week, day = WEEK_SECONDS * 1_000_000, 24 * 3600 * 1_000_000
    opens, closes = ((d - date(1970, 1, 1)).days * day for d in (first, end))
    began = micros("began")
    spans = stays(enrollments, changes).select(
        "activity_id",
        F.greatest(F.ceil((F.lit(opens) - began) / week) + 1, F.lit(1)).alias("first_week"),
        F.floor((F.lit(closes) - began) / week).alias("last_week"),
        (F.floor((micros("ended") - began) / week) + 1).alias("end_week"))
    last = F.least("last_week", "end_week")
    # a stay adds one from its first week on and takes it back after its last, so that
    # two rows of it are counted and not one for every week
    steps = F.explode(F.array(
        F.struct(F.col("first_week").alias("week"), F.lit(1).alias("more"), F.lit(0).alias("ended")),
        F.struct((last + 1).alias("week"), F.lit(-1).alias("more"),
                 F.when(F.col("end_week") == last, 1).otherwise(0).alias("ended"))))
    in_order = Window.partitionBy("activity_id").orderBy("week")
    following = F.lead("week").over(in_order)
    weekly = (spans.where(F.col("first_week") <= last).select("activity_id", steps.alias("_s"))
              .groupBy("activity_id", "_s.week")
              .agg(F.sum("_s.more").alias("more"), F.sum("_s.ended").alias("ended"))
              .select("activity_id", F.col("week").alias("from_week"), (following - 1).alias("to_week"),
                      F.sum("more").over(in_order).alias("at_risk"),
                      F.lead("ended").over(in_order).alias("ended"))
              .where(F.col("at_risk") > 0)
              .withColumn("week", F.explode(F.sequence("from_week", "to_week")))
              .select("activity_id", F.col("week").cast("int").alias("week"), "at_risk",
                      F.when(F.col("week") == F.col("to_week"), F.col("ended")).otherwise(0).alias("ended")))
    so_far = Window.partitionBy("activity_id").orderBy("week").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    left = F.product(1 - F.col("ended") / F.col("at_risk")).over(so_far)
    return weekly.withColumn("still_enrolled", F.when(F.count("*").over(so_far) == F.col("week"), left))
