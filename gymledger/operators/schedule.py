"""Scheduling reports over the weekly timetable: when and where activities run,
who teaches them, how rooms and hours fill up, and what is left empty.

Slots are weekly intervals [start_minute, end_minute) on day_of_week.  Most
reports first reduce slots to per-activity or per-room figures and join
those small aggregates, so no report multiplies slots by enrollments or by
professors before aggregating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gymledger.functions.slots import MINUTES_PER_WEEK, clock_time, hours_touched
from gymledger.operators.base import enrollment_pairs, unique_members, valid_slots

WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def _minutes() -> F.Column:
    return (F.col("end_minute") - F.col("start_minute")).cast("bigint")


def activity_timetable(activities: DataFrame, timetable: DataFrame,
                       rooms: DataFrame) -> DataFrame:
    """Every activity with each distinct slot and the slot's room."""
    slots = timetable.dropDuplicates(["slot_id"])
    return (activities.select("activity_id", "activity_name")
            .join(slots, "activity_id", "left")
            .join(rooms.select("room_id", "room_name"), "room_id", "left")
            .select("activity_id", "activity_name", "slot_id", "day_of_week", "start_minute",
                    "end_minute", "room_id", "room_name"))


def teaching_pairs(teaching: DataFrame, professors: DataFrame,
                   activities: DataFrame) -> DataFrame:
    """Distinct (professor_id, activity_id) pairs whose both ends exist."""
    return (teaching.select("professor_id", "activity_id").distinct()
            .join(professors.select("professor_id"), "professor_id", "left_semi")
            .join(activities.select("activity_id"), "activity_id", "left_semi"))


def professor_activities(professors: DataFrame, teaching: DataFrame,
                         activities: DataFrame) -> DataFrame:
    """Every professor with the existing activities they teach."""
    taught = (teaching.select("professor_id", "activity_id").distinct()
              .join(activities.select("activity_id", "activity_name"), "activity_id"))
    return (professors.select("professor_id", "professor_name")
            .join(taught, "professor_id", "left")
            .select("professor_id", "professor_name", "activity_id", "activity_name"))


def slot_totals_by_activity(timetable: DataFrame) -> DataFrame:
    """activity_id, slots (distinct valid) and weekly_minutes per activity."""
    return (valid_slots(timetable).groupBy("activity_id")
            .agg(F.count(F.lit(1)).alias("slots"), F.sum(_minutes()).alias("weekly_minutes")))


def published_schedule(timetable: DataFrame, activities: DataFrame, rooms: DataFrame,
                       teaching: DataFrame, professors: DataFrame) -> DataFrame:
    """Valid slots of existing activities with clock times, room and the
    sorted, distinct names of the professors teaching the activity."""
    names = (teaching.select("professor_id", "activity_id").distinct()
             .join(professors.select("professor_id", "professor_name"), "professor_id")
             .groupBy("activity_id")
             .agg(F.array_sort(F.collect_set("professor_name")).alias("professors")))
    return (valid_slots(timetable)
            .join(activities.select("activity_id", "activity_name"), "activity_id")
            .join(rooms.select("room_id", "room_name"), "room_id", "left")
            .join(names, "activity_id", "left")
            .select("slot_id", "day_of_week",
                    clock_time("start_minute").alias("start_time"),
                    clock_time("end_minute").alias("end_time"),
                    "activity_id", "activity_name", "room_name",
                    F.coalesce("professors", F.array().cast("array<string>"))
                    .alias("professors")))


def professor_weekly_load(professors: DataFrame, teaching: DataFrame, activities: DataFrame,
                          timetable: DataFrame) -> DataFrame:
    """Activities, slots and weekly minutes each professor teaches."""
    per_activity = slot_totals_by_activity(timetable)
    load = (teaching_pairs(teaching, professors, activities)
            .join(per_activity, "activity_id", "left")
            .groupBy("professor_id")
            .agg(F.count(F.lit(1)).alias("activities"),
                 F.coalesce(F.sum("slots"), F.lit(0)).alias("slots"),
                 F.coalesce(F.sum("weekly_minutes"), F.lit(0)).alias("weekly_minutes")))
    return (professors.select("professor_id", "professor_name")
            .join(load, "professor_id", "left")
            .select("professor_id", "professor_name",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("activities", "slots", "weekly_minutes")]))


def room_usage_by_weekday(rooms: DataFrame, timetable: DataFrame) -> DataFrame:
    """Booked minutes per room and weekday, the week's total and its share."""
    per_day = (valid_slots(timetable).where(F.col("room_id").isNotNull())
               .groupBy("room_id").pivot("day_of_week", list(range(1, 8)))
               .agg(F.sum(_minutes())))
    days = [F.coalesce(F.col(str(d)), F.lit(0)).cast("bigint").alias(name)
            for d, name in zip(range(1, 8), WEEKDAYS)]
    out = (rooms.select("room_id", "room_name").join(per_day, "room_id", "left")
           .select("room_id", "room_name", *days))
    week = sum((F.col(n) for n in WEEKDAYS), F.lit(0).cast("bigint"))
    return (out.withColumn("total", week.cast("bigint"))
            .withColumn("week_share", F.col("total").cast("double") / MINUTES_PER_WEEK))


def room_free_windows(rooms: DataFrame, timetable: DataFrame, opening: int = 360,
                      closing: int = 1380) -> DataFrame:
    """Maximal free intervals of each room and weekday within opening hours.

    Each slot, clipped to opening hours, becomes +1 at its start and -1 at its
    end; the deltas are summed per (room, day, minute) first, so a room-day
    never holds more than one row per minute of the day however many slots it
    has.  A running sum over those boundary minutes is the number of slots in
    use; the room is free from a boundary where it drops to 0 to the next one.
    """
    clipped = (valid_slots(timetable).where(F.col("room_id").isNotNull())
               .select("room_id", "day_of_week",
                       F.greatest("start_minute", F.lit(opening)).alias("s"),
                       F.least("end_minute", F.lit(closing)).alias("e"))
               .where(F.col("s") < F.col("e")))
    deltas = (clipped.select("room_id", "day_of_week", F.explode(F.array(
                  F.struct(F.col("s").alias("minute"), F.lit(1).alias("delta")),
                  F.struct(F.col("e").alias("minute"), F.lit(-1).alias("delta")))).alias("d"))
              .groupBy("room_id", "day_of_week", F.col("d.minute").alias("minute"))
              .agg(F.sum("d.delta").alias("delta"))
              .where(F.col("delta") != 0))
    w = Window.partitionBy("room_id", "day_of_week").orderBy("minute")
    marked = (deltas
              .withColumn("in_use", F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding,
                                                                       Window.currentRow)))
              .withColumn("next_minute", F.lead("minute").over(w))
              .withColumn("is_first", F.row_number().over(w) == 1))
    before_first = (marked.where(F.col("is_first") & (F.col("minute") > opening))
                    .select("room_id", "day_of_week", F.lit(opening).alias("free_from"),
                            F.col("minute").alias("free_to")))
    between = (marked.where(F.col("in_use") == 0)
               .select("room_id", "day_of_week", F.col("minute").alias("free_from"),
                       F.coalesce("next_minute", F.lit(closing)).alias("free_to"))
               .where(F.col("free_from") < F.col("free_to")))
    busy_days = clipped.select("room_id", "day_of_week").distinct()
    idle_days = (rooms.select("room_id", F.explode(F.sequence(F.lit(1), F.lit(7)))
                              .alias("day_of_week"))
                 .join(busy_days, ["room_id", "day_of_week"], "left_anti")
                 .select("room_id", "day_of_week", F.lit(opening).alias("free_from"),
                         F.lit(closing).alias("free_to")))
    known = rooms.select("room_id")
    return (before_first.unionByName(between).join(known, "room_id", "left_semi")
            .unionByName(idle_days)
            .withColumn("minutes", F.col("free_to") - F.col("free_from"))
            .select("room_id", F.col("day_of_week").cast("int"),
                    F.col("free_from").cast("int"), F.col("free_to").cast("int"),
                    F.col("minutes").cast("int")))


def slot_hours(timetable: DataFrame) -> DataFrame:
    """One row per valid slot and weekday hour it intersects."""
    return valid_slots(timetable).select("slot_id", "activity_id", "room_id", "day_of_week",
                                         F.explode(hours_touched()).alias("hour"))


def hourly_room_load(timetable: DataFrame) -> DataFrame:
    """Slots, rooms and activities in use per weekday hour."""
    return (slot_hours(timetable).groupBy("day_of_week", "hour")
            .agg(F.count(F.lit(1)).alias("slots"),
                 F.countDistinct("room_id").alias("rooms"),
                 F.countDistinct("activity_id").alias("activities"))
            .select("day_of_week", F.col("hour").cast("int"), "slots", "rooms", "activities"))


def enrolled_per_activity(enrollments: DataFrame, members: DataFrame) -> DataFrame:
    """activity_id and the number of distinct existing members enrolled."""
    return (enrollment_pairs(enrollments)
            .join(members.select("member_id"), "member_id", "left_semi")
            .groupBy("activity_id").agg(F.count(F.lit(1)).alias("enrolled")))


def expected_attendance_by_hour(timetable: DataFrame, enrollments: DataFrame,
                                members: DataFrame, activities: DataFrame) -> DataFrame:
    """Members expected per weekday hour from the activities running then."""
    running = (slot_hours(timetable)
               .join(activities.select("activity_id"), "activity_id", "left_semi")
               .select("day_of_week", "hour", "activity_id").distinct())
    return (running.join(enrolled_per_activity(enrollments, members), "activity_id", "left")
            .groupBy("day_of_week", "hour")
            .agg(F.count(F.lit(1)).alias("activities"),
                 F.coalesce(F.sum("enrolled"), F.lit(0)).cast("bigint").alias("expected"))
            .select("day_of_week", F.col("hour").cast("int"), "activities", "expected"))


def capacity_pressure(activities: DataFrame, enrollments: DataFrame, members: DataFrame,
                      timetable: DataFrame, rooms: DataFrame) -> DataFrame:
    """Activities whose enrolled members exceed their smallest room."""
    smallest = (valid_slots(timetable)
                .join(rooms.where(F.col("capacity").isNotNull())
                      .select("room_id", "capacity"), "room_id")
                .join(activities.select("activity_id"), "activity_id", "left_semi")
                .groupBy("activity_id").agg(F.min("capacity").alias("min_capacity")))
    return (smallest.join(enrolled_per_activity(enrollments, members), "activity_id", "left")
            .withColumn("enrolled", F.coalesce("enrolled", F.lit(0)).cast("bigint"))
            .select("activity_id", "enrolled", F.col("min_capacity").cast("int"),
                    (F.col("enrolled") > F.col("min_capacity")).alias("over"),
                    F.when(F.col("min_capacity") != 0,
                           F.col("enrolled").cast("double") / F.col("min_capacity"))
                    .alias("ratio")))


def untaught_activities(activities: DataFrame, timetable: DataFrame, teaching: DataFrame,
                        professors: DataFrame) -> DataFrame:
    """Scheduled activities with no teaching pair of an existing professor."""
    taught = (teaching.select("professor_id", "activity_id")
              .join(professors.select("professor_id"), "professor_id", "left_semi")
              .select("activity_id"))
    return (activities.select("activity_id", "activity_name")
            .join(slot_totals_by_activity(timetable), "activity_id")
            .join(taught, "activity_id", "left_anti")
            .select("activity_id", "activity_name", F.col("slots").cast("bigint"),
                    F.col("weekly_minutes").cast("bigint")))


def member_weekly_hours(members: DataFrame, enrollments: DataFrame, activities: DataFrame,
                        timetable: DataFrame) -> DataFrame:
    """Weekly class minutes each member is entitled to through enrollments."""
    per_member = (enrollment_pairs(enrollments)
                  .join(activities.select("activity_id"), "activity_id", "left_semi")
                  .join(slot_totals_by_activity(timetable), "activity_id", "left")
                  .groupBy("member_id")
                  .agg(F.count(F.lit(1)).alias("activities"),
                       F.sum("weekly_minutes").alias("weekly_minutes")))
    return (unique_members(members).select("member_id")
            .join(per_member, "member_id", "left")
            .select("member_id",
                    F.coalesce("activities", F.lit(0)).cast("bigint").alias("activities"),
                    F.coalesce("weekly_minutes", F.lit(0)).cast("bigint")
                    .alias("weekly_minutes")))


def empty_classes(activities: DataFrame, timetable: DataFrame, enrollments: DataFrame,
                  members: DataFrame) -> DataFrame:
    """Scheduled activities nobody (existing) is enrolled in, with room time."""
    slots = valid_slots(timetable)
    per_activity = (slots.groupBy("activity_id")
                    .agg(F.count(F.lit(1)).alias("slots"),
                         F.sum(_minutes()).alias("weekly_minutes"),
                         F.countDistinct("room_id").alias("rooms")))
    booked = (enrollments.select("member_id", "activity_id")
              .join(members.select("member_id"), "member_id", "left_semi")
              .select("activity_id").distinct())
    return (activities.select("activity_id", "activity_name")
            .join(per_activity, "activity_id")
            .join(booked, "activity_id", "left_anti")
            .select("activity_id", "activity_name", F.col("slots").cast("bigint"),
                    F.col("weekly_minutes").cast("bigint"), F.col("rooms").cast("bigint")))


def unscheduled_paid_activities(activities: DataFrame, enrollments: DataFrame,
                                members: DataFrame, timetable: DataFrame) -> DataFrame:
    """Activities with enrolled members but no valid slot."""
    scheduled = valid_slots(timetable).select("activity_id")
    return (activities.select("activity_id", "activity_name", "extra_fee")
            .join(enrolled_per_activity(enrollments, members), "activity_id")
            .join(scheduled, "activity_id", "left_anti")
            .select("activity_id", "activity_name", F.col("enrolled").cast("bigint"),
                    (F.col("extra_fee") * F.col("enrolled")).cast("decimal(18,2)")
                    .alias("monthly_extras")))


def room_capacity_by_slot(activities: DataFrame, enrollments: DataFrame, members: DataFrame,
                          timetable: DataFrame, rooms: DataFrame) -> DataFrame:
    """Every valid slot of an existing activity in a known room, with the
    room's capacity, the activity's enrolled members and the seats left
    (negative when the class is overbooked; NULL when capacity is unknown).

    Enrolled counts are aggregated per activity before they meet the slots,
    so a popular activity's members are never joined to its slots."""
    return (valid_slots(timetable)
            .join(activities.select("activity_id", "activity_name"), "activity_id")
            .join(rooms.select("room_id", "room_name", "capacity"), "room_id")
            .join(enrolled_per_activity(enrollments, members), "activity_id", "left")
            .select("slot_id", "day_of_week", clock_time("start_minute").alias("start_time"),
                    "activity_id", "activity_name", "room_id", "room_name",
                    F.col("capacity").cast("int").alias("capacity"),
                    F.coalesce("enrolled", F.lit(0)).cast("bigint").alias("enrolled"),
                    (F.col("capacity") - F.coalesce("enrolled", F.lit(0))).cast("bigint")
                    .alias("seats_left")))
