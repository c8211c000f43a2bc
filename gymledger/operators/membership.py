"""Membership reports: roster, enrollments per member, inactivity, cohorts and
the clean-up lists for repeated registrations and mistyped membership types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gymledger.functions.text import fold
from gymledger.operators.base import (enrollment_pairs, member_status, member_types_lookup,
                                      unique_members)


def member_roster(members: DataFrame, member_types: DataFrame) -> DataFrame:
    """Every member with their stored type and its gold status."""
    return member_status(members, member_types).select(
        "member_id", "member_name", "member_type", "is_gold")


def member_activities(members: DataFrame, enrollments: DataFrame,
                      activities: DataFrame) -> DataFrame:
    """Distinct enrollments of existing members in existing activities."""
    return (enrollment_pairs(enrollments)
            .join(unique_members(members).select("member_id", "member_name"), "member_id")
            .join(activities.select("activity_id", "activity_name"), "activity_id")
            .select("member_id", "member_name", "activity_id", "activity_name"))


def enrolled_member_ids(enrollments: DataFrame, activities: DataFrame) -> DataFrame:
    """member_id of every enrollment in an existing activity (distinct)."""
    return (enrollments.select("member_id", "activity_id")
            .join(activities.select("activity_id"), "activity_id", "left_semi")
            .select("member_id").distinct())


def inactive_members(members: DataFrame, member_types: DataFrame, enrollments: DataFrame,
                     activities: DataFrame) -> DataFrame:
    """Members paying only the gym fee: no enrollment in an existing activity."""
    return (unique_members(members)
            .join(enrolled_member_ids(enrollments, activities), "member_id", "left_anti")
            .join(member_types_lookup(member_types), "member_type", "left")
            .select("member_id", "member_name", "member_type", "joined_on", "base_fee"))


def member_duplicate_candidates(members: DataFrame) -> DataFrame:
    """Member ids sharing an e-mail address up to case and surrounding blanks."""
    keyed = (unique_members(members)
             .select("member_id", fold(F.col("email")).alias("email_norm"))
             .where(F.col("email_norm").isNotNull() & (F.col("email_norm") != "")))
    groups = (keyed.groupBy("email_norm")
              .agg(F.count(F.lit(1)).alias("group_size"),
                   F.min("member_id").alias("first_member_id"))
              .where(F.col("group_size") >= 2))
    return (keyed.join(groups, "email_norm")
            .select("email_norm", "member_id", "group_size", "first_member_id"))


def member_type_variants(members: DataFrame, member_types: DataFrame) -> DataFrame:
    """Stored member_type values matching no type, with the likely intended type."""
    unknown = (unique_members(members)
               .join(member_types.select("member_type"), "member_type", "left_anti")
               .groupBy("member_type").agg(F.count(F.lit(1)).alias("members")))
    suggestions = member_types_lookup(member_types).select(
        F.lower(F.col("member_type")).alias("_folded"), F.col("member_type").alias("suggested"))
    return (unknown.withColumn("_folded", fold(F.col("member_type")))
            .join(suggestions, "_folded", "left")
            .select("member_type", "members", "suggested"))


def members_by_join_month(members: DataFrame, enrollments: DataFrame,
                          activities: DataFrame) -> DataFrame:
    """Cohorts by month joined and stored type, with how many hold an enrollment."""
    enrolled = enrolled_member_ids(enrollments, activities).withColumn("_enrolled", F.lit(1))
    return (unique_members(members).where(F.col("joined_on").isNotNull())
            .join(enrolled, "member_id", "left")
            .groupBy(F.date_format("joined_on", "yyyy-MM").alias("month"), "member_type")
            .agg(F.count(F.lit(1)).alias("members"), F.count("_enrolled").alias("enrolled")))


def activities_per_member_histogram(members: DataFrame, member_types: DataFrame,
                                    enrollments: DataFrame, activities: DataFrame
                                    ) -> DataFrame:
    """How many members hold k existing activities, by gold status."""
    held = (enrollment_pairs(enrollments)
            .join(activities.select("activity_id"), "activity_id", "left_semi")
            .groupBy("member_id").agg(F.count(F.lit(1)).alias("k")))
    return (member_status(members, member_types)
            .join(held, "member_id", "left")
            .groupBy(F.col("is_gold").alias("gold"),
                     F.coalesce("k", F.lit(0)).cast("bigint").alias("k"))
            .agg(F.count(F.lit(1)).alias("members")))


def merged_ids(members: DataFrame) -> DataFrame:
    """``member_id`` of every registration that repeats an earlier one of the same
    person, and the ``survivor`` it is merged into.

    A person's registrations share name and e-mail up to case and surrounding
    blanks; the smallest member_id survives.
    """
    person = ["_email", "_name"]
    keyed = (members.select("member_id", fold(F.col("email")).alias("_email"),
                            fold(F.col("member_name")).alias("_name")).distinct()
             .where((F.col("_email") != "") & (F.col("_name") != "")))
    first = (keyed.groupBy(*person).agg(F.min("member_id").alias("survivor"),
                                        F.max("member_id").alias("_last"))
             .where(F.col("survivor") < F.col("_last")).drop("_last"))
    return (keyed.join(first, person).where(F.col("member_id") > F.col("survivor"))
            .select("member_id", "survivor"))


def moved_enrollments(enrollments: DataFrame, merged: DataFrame) -> DataFrame:
    """The enrollments after merging: one row per pair, since its earliest
    enrollment.  Unknown members and activities stay."""
    owner = F.coalesce("survivor", "member_id").alias("member_id")
    return (enrollments.join(merged, "member_id", "left")
            .groupBy(owner, "activity_id").agg(F.min("enrolled_at").alias("enrolled_at")))


def merged_members(members: DataFrame, merged: DataFrame, enrollments: DataFrame) -> DataFrame:
    """The members left after merging, with the ids merged into each and the
    number of their ``enrollments``, those after the move."""
    absorbed = merged.groupBy(F.col("survivor").alias("member_id")).agg(
        F.sort_array(F.collect_list("member_id")).alias("merged_ids"))
    counts = enrollments.groupBy("member_id").agg(F.count("*").alias("activities"))
    return (unique_members(members).join(merged.select("member_id"), "member_id", "left_anti")
            .join(absorbed, "member_id", "left").join(counts, "member_id", "left")
            .select("member_id", "member_name", "member_type", "email", "joined_on",
                    F.coalesce("merged_ids", F.array().cast("array<bigint>")).alias("merged_ids"),
                    F.coalesce("activities", F.lit(0)).cast("bigint").alias("activities")))
