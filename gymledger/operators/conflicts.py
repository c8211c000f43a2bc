"""Overlapping slots: double-booked rooms, professors and members due in two
places at once.

Two slots overlap when they share a weekday and their [start, end) times
intersect.  Rather than pairing every two slots of a group, each slot is
listed under every hour it touches and matched only against slots that
*start* in that hour, later than it (ties broken by slot_id).  The overlap
of two slots begins at the later start, which both slots cover, so every
overlapping pair meets in exactly one hour bucket; candidates are limited to
slots that start within the same hour, and the join is an equi-join that
Spark partitions and can split when skewed.

Members are many and have few slots a day each, so theirs are compared within
the day instead, which sends every slot once and not once for each hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gymledger.functions.slots import hours_touched
from gymledger.operators.base import enrollment_pairs, valid_slots
from gymledger.operators.schedule import teaching_pairs


def overlapping_pairs(slots: DataFrame, owner: str) -> DataFrame:
    """Unordered pairs of overlapping slots held by the same ``owner`` value.

    ``slots`` has owner, slot_id, activity_id, day_of_week, start_minute,
    end_minute; rows are distinct per (owner, slot_id).
    """
    cols = [owner, "slot_id", "activity_id", "day_of_week", "start_minute", "end_minute"]
    spans = slots.select(*cols, F.explode(hours_touched()).alias("hour"))
    starts = slots.select(*cols, F.floor(F.col("start_minute") / 60).cast("int").alias("hour"))
    a, b = spans.alias("a"), starts.alias("b")
    cond = [F.col(f"a.{owner}") == F.col(f"b.{owner}"),
            F.col("a.day_of_week") == F.col("b.day_of_week"),
            F.col("a.hour") == F.col("b.hour"),
            (F.col("b.start_minute") > F.col("a.start_minute"))
            | ((F.col("b.start_minute") == F.col("a.start_minute"))
               & (F.col("b.slot_id") > F.col("a.slot_id"))),
            F.col("b.start_minute") < F.col("a.end_minute")]
    first = F.col("a.slot_id") < F.col("b.slot_id")
    return (a.join(b, cond)
            .select(F.col(f"a.{owner}").alias(owner), F.col("a.day_of_week").alias("day_of_week"),
                    F.when(first, F.col("a.slot_id")).otherwise(F.col("b.slot_id"))
                    .alias("slot_a"),
                    F.when(first, F.col("b.slot_id")).otherwise(F.col("a.slot_id"))
                    .alias("slot_b"),
                    F.when(first, F.col("a.activity_id")).otherwise(F.col("b.activity_id"))
                    .alias("activity_a"),
                    F.when(first, F.col("b.activity_id")).otherwise(F.col("a.activity_id"))
                    .alias("activity_b"),
                    (F.least("a.end_minute", "b.end_minute") - F.col("b.start_minute"))
                    .cast("int").alias("overlap_minutes")))


def room_double_bookings(timetable: DataFrame) -> DataFrame:
    """Pairs of valid slots of the same room that overlap."""
    slots = valid_slots(timetable).where(F.col("room_id").isNotNull())
    return overlapping_pairs(slots, "room_id").select(
        "room_id", "day_of_week", "slot_a", "slot_b", "activity_a", "activity_b",
        "overlap_minutes")


def professor_conflicts(teaching: DataFrame, timetable: DataFrame, professors: DataFrame,
                        activities: DataFrame) -> DataFrame:
    """Professors due at two overlapping slots through what they teach."""
    due = (teaching_pairs(teaching, professors, activities)
           .join(valid_slots(timetable).drop("room_id"), "activity_id"))
    return overlapping_pairs(due, "professor_id").select(
        "professor_id", "day_of_week", "slot_a", "slot_b", "overlap_minutes")


def member_conflicts(enrollments: DataFrame, members: DataFrame, activities: DataFrame,
                     timetable: DataFrame) -> DataFrame:
    """Members enrolled in two activities with overlapping slots."""
    held = (enrollment_pairs(enrollments)
            .join(members.select("member_id"), "member_id", "left_semi")
            .join(activities.select("activity_id"), "activity_id", "left_semi"))
    due = held.join(valid_slots(timetable).drop("room_id"), "activity_id")
    begun = F.collect_list(F.struct("slot_id", "activity_id", "end_minute")).over(
        Window.partitionBy("member_id", "day_of_week").orderBy("start_minute", "slot_id")
        .rowsBetween(Window.unboundedPreceding, -1))
    running = F.filter("begun", lambda slot: (slot["end_minute"] > F.col("start_minute"))
                       & (slot["activity_id"] != F.col("activity_id")))
    return (due.withColumn("begun", begun).withColumn("other", F.explode(running))
            .select("member_id", "day_of_week", F.least("slot_id", "other.slot_id").alias("slot_a"),
                    F.greatest("slot_id", "other.slot_id").alias("slot_b"),
                    (F.least("end_minute", "other.end_minute") - F.col("start_minute"))
                    .cast("int").alias("overlap_minutes")))


def professor_substitutes(timetable: DataFrame, activities: DataFrame, teaching: DataFrame,
                          professors: DataFrame) -> DataFrame:
    """Every valid slot of an existing activity with each professor who teaches
    it and is due at no other slot at that time; one row without a professor
    where there is none."""
    slots = (valid_slots(timetable).drop("room_id")
             .join(activities.select("activity_id"), "activity_id", "left_semi"))
    due = teaching_pairs(teaching, professors, activities).join(slots, "activity_id")
    clashes = overlapping_pairs(due, "professor_id")
    busy = clashes.select("professor_id", F.explode(F.array("slot_a", "slot_b")).alias("slot_id"))
    free = (due.select("slot_id", "professor_id")
            .join(busy.distinct(), ["slot_id", "professor_id"], "left_anti")
            .join(professors.select("professor_id", "professor_name"), "professor_id"))
    return slots.join(free, "slot_id", "left").select(
        "slot_id", "activity_id", "day_of_week", "start_minute", "end_minute", "professor_id",
        "professor_name")
