"""Building blocks shared by the reports: deduplicated entities, enrollment
pairs with their existence checks, and valid timetable slots."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gymledger.functions.slots import is_valid_slot

# Of rows that a task sorts or groups, so that its memory does not grow with the club.
ROWS_A_TASK = 500_000


def tasks_for(*tables: DataFrame) -> int:
    """The number of tasks among which to deal the rows of some tables."""
    parallel = tables[0].sparkSession.sparkContext.defaultParallelism
    return max(parallel, sum(table.count() for table in tables) // ROWS_A_TASK)


def unique_members(members: DataFrame) -> DataFrame:
    """One row per member_id; rows sharing a member_id are exact copies."""
    return members.dropDuplicates(["member_id"])


def member_types_lookup(member_types: DataFrame) -> DataFrame:
    """The membership types (one row per type offered).

    No broadcast hint: Spark broadcasts this side by itself when its size
    estimate (from the file statistics, or from the runtime statistics
    under AQE) is under ``spark.sql.autoBroadcastJoinThreshold``, and joins
    by shuffle otherwise, so the decision always rests on a checked size."""
    return member_types.select("member_type", "base_fee", "is_gold")


def member_status(members: DataFrame, member_types: DataFrame) -> DataFrame:
    """member_id, member_name, member_type, base_fee, is_gold; exact type
    match, so unknown or NULL types get NULL fee and gold status."""
    # rows sharing a member_id are exact copies, so a distinct over the three
    # columns used is one row per member, and hashes where a first() would sort
    return (members.select("member_id", "member_name", "member_type").distinct()
            .join(member_types_lookup(member_types), "member_type", "left"))


def enrollment_pairs(enrollments: DataFrame) -> DataFrame:
    """Distinct (member_id, activity_id) pairs: repeats and re-enrollments once."""
    return enrollments.select("member_id", "activity_id").distinct()


def existing_pairs(enrollments: DataFrame, members: DataFrame,
                   activities: DataFrame) -> DataFrame:
    """Distinct pairs whose member and activity both exist."""
    return (enrollment_pairs(enrollments)
            .join(members.select("member_id"), "member_id", "left_semi")
            .join(activities.select("activity_id"), "activity_id", "left_semi"))


def valid_slots(timetable: DataFrame) -> DataFrame:
    """Distinct slots with a weekday 1-7 and 0 <= start < end <= 1440."""
    return timetable.where(is_valid_slot()).dropDuplicates(["slot_id"])
