"""Enrollment change feed: replay of joins and leaves onto the snapshot.

Replay rule: start from the distinct (member_id, activity_id) pairs of the
snapshot enrollments and apply each distinct change_id per pair in order of
(changed_at, change_id), whatever the arrival order.  'join' adds an absent
pair, 'leave' removes a present one; anything else changes nothing.

Because a join always leaves the pair held and a leave always leaves it
absent, the state before a change is the outcome of the previous valid
action of its pair (or the snapshot state when there is none).  One window,
partitioned by pair and ordered by (changed_at, change_id), gives every
change its state before and whether it was effective; the final state per
pair is the state after its last change.  Work is partitioned by pair, and
every per-activity or per-member figure is an aggregate over those rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gymledger.functions.slots import utc_day

PAIR = ["member_id", "activity_id"]
_ORDER = ["changed_at", "change_id"]


def unique_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id: of repeated deliveries, the first received.

    An aggregate rather than a window, so copies collapse map-side and a
    change delivered very many times never piles up in one task.
    """
    others = [c for c in changes.columns if c != "change_id"]
    return (changes.groupBy("change_id")
            .agg(F.min_by(F.struct(*others), F.struct("received_at", *others)).alias("_c"))
            .select("change_id", *[F.col("_c")[c].alias(c) for c in others]))


def snapshot_pairs(enrollments: DataFrame) -> DataFrame:
    """Distinct pairs of the snapshot with their earliest non-NULL enrolled_at."""
    return enrollments.groupBy(*PAIR).agg(F.min("enrolled_at").alias("first_enrolled_at"))


def with_last_before(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """``rows`` of changes with the last non-NULL ``value`` among the earlier
    changes of the same pair as ``name``.

    A pair can receive a very large share of all changes, so a pair's
    history is not ordered in one task.  It is cut into one-minute slices
    of changed_at: each change looks back within its own slice, and the
    value a pair enters a slice with is the last one of its earlier slices.
    That carry is a window over one row per (pair, minute), so even the
    busiest pair contributes at most one row per minute of the feed's span
    to a single task, whatever the number of changes.
    """
    rows = rows.withColumn("_slice", F.date_trunc("minute", "changed_at"))
    group = [*PAIR, "_slice"]
    inside = (Window.partitionBy(*group).orderBy(*_ORDER)
              .rowsBetween(Window.unboundedPreceding, -1))
    tails = rows.groupBy(*group).agg(
        F.max_by(value, F.when(value.isNotNull(), F.struct(*_ORDER))).alias("_tail"))
    carried = tails.select(*group, F.last("_tail", ignorenulls=True).over(
        Window.partitionBy(*PAIR).orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    return (rows.withColumn("_local", F.last(value, ignorenulls=True).over(inside))
            .join(carried, group, "left")
            .withColumn(name, F.coalesce("_local", "_carry"))
            .drop("_local", "_carry", "_slice"))


def replayed_changes(enrollments: DataFrame, changes: DataFrame) -> DataFrame:
    """Every distinct change with ``held_before``, ``held_after`` and
    ``effective`` (it added or removed its pair)."""
    held = snapshot_pairs(enrollments).select(*PAIR, F.lit(True).alias("_held_at_start"))
    is_join = F.col("action") == "join"
    is_leave = F.col("action") == "leave"
    return (with_last_before(unique_changes(changes), F.when(is_join | is_leave, is_join), "_last")
            .join(held, PAIR, "left")
            .withColumn("is_join", is_join)
            .withColumn("is_leave", is_leave)
            .withColumn("held_before", F.coalesce("_last", "_held_at_start", F.lit(False)))
            .withColumn("effective", (is_join & ~F.col("held_before"))
                        | (is_leave & F.col("held_before")))
            .withColumn("held_after", F.when(is_join, True).when(is_leave, False)
                        .otherwise(F.col("held_before")))
            .drop("_held_at_start", "_last"))


def pair_outcomes(replayed: DataFrame) -> DataFrame:
    """Per changed pair: final state, whether it was ever removed, and the
    changed_at of the last join that added it."""
    order = F.struct(*_ORDER)
    return (replayed.groupBy(*PAIR)
            .agg(F.max_by("held_after", order).alias("held_at_end"),
                 F.max(F.col("effective") & F.col("is_leave")).alias("was_removed"),
                 F.max(F.when(F.col("effective") & F.col("is_join"), F.col("changed_at")))
                 .alias("last_added_at")))


def changed_pair_states(enrollments: DataFrame, changes: DataFrame) -> DataFrame:
    """Per pair with at least one change: ``held`` after the replay,
    ``held_at_start``, ``effective`` (some change added or removed it) and,
    when held, its enrolled_at and from_change as in the merged enrollments."""
    start = snapshot_pairs(enrollments).withColumn("_in_start", F.lit(True))
    replayed = replayed_changes(enrollments, changes)
    outcome = (pair_outcomes(replayed)
               .join(replayed.groupBy(*PAIR).agg(F.max("effective").alias("effective")), PAIR))
    from_start = F.col("_in_start").isNotNull() & ~F.coalesce("was_removed", F.lit(False))
    return (outcome.join(start, PAIR, "left")
            .select(*PAIR, F.col("held_at_end").alias("held"),
                    F.col("_in_start").isNotNull().alias("held_at_start"), "effective",
                    F.when(from_start, F.col("first_enrolled_at"))
                    .otherwise(F.col("last_added_at")).alias("enrolled_at"),
                    (~from_start).alias("from_change")))


def pairs_after(enrollments: DataFrame, states: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs that ``members`` hold after the changes, from the states of
    ``changed_pair_states``: unchanged snapshot pairs and changed pairs held."""
    before = enrollments.select(*PAIR).distinct().withColumn("_held", F.lit(True))
    return (before.join(states.select(*PAIR, "held"), PAIR, "full_outer")
            .where(F.coalesce("held", "_held")).select(*PAIR)
            .join(members, "member_id", "left_semi"))


def merged_enrollments(enrollments: DataFrame, changes: DataFrame) -> DataFrame:
    """Pairs held after the replay, with enrolled_at and from_change.

    A pair held from the snapshot and never removed keeps its earliest
    enrolled_at; any other held pair dates from the join that last added it.
    """
    start = snapshot_pairs(enrollments).withColumn("_in_start", F.lit(True))
    outcome = pair_outcomes(replayed_changes(enrollments, changes))
    merged = start.join(outcome, PAIR, "full_outer")
    held = F.coalesce("held_at_end", "_in_start")
    from_start = F.col("_in_start").isNotNull() & ~F.coalesce("was_removed", F.lit(False))
    return (merged.where(held)
            .select(*PAIR,
                    F.when(from_start, F.col("first_enrolled_at"))
                    .otherwise(F.col("last_added_at")).alias("enrolled_at"),
                    (~from_start).alias("from_change")))


def activity_flow(enrollments: DataFrame, changes: DataFrame) -> DataFrame:
    """Per activity over the feed: joins, leaves, effective ones, start/end counts."""
    replayed = replayed_changes(enrollments, changes)
    moves = (replayed.groupBy("activity_id")
             .agg(F.count(F.when(F.col("is_join"), 1)).alias("joins"),
                  F.count(F.when(F.col("is_leave"), 1)).alias("leaves"),
                  F.count(F.when(F.col("effective") & F.col("is_join"), 1))
                  .alias("effective_joins"),
                  F.count(F.when(F.col("effective") & F.col("is_leave"), 1))
                  .alias("effective_leaves")))
    start = snapshot_pairs(enrollments).groupBy("activity_id").agg(
        F.count(F.lit(1)).alias("start_enrolled"))
    # every effective join adds one pair and every effective leave removes
    # one, so the end count follows from the start count without a second replay
    counts = ["joins", "leaves", "effective_joins", "effective_leaves", "start_enrolled"]
    return (moves.join(start, "activity_id", "full_outer")
            .select("activity_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                     for c in counts])
            .withColumn("end_enrolled", F.col("start_enrolled") + F.col("effective_joins")
                        - F.col("effective_leaves"))
            .withColumn("net", F.col("end_enrolled") - F.col("start_enrolled")))


def member_churn(enrollments: DataFrame, changes: DataFrame, members: DataFrame) -> DataFrame:
    """Members holding pairs at the start and none after the replay."""
    before = snapshot_pairs(enrollments).groupBy("member_id").agg(
        F.count(F.lit(1)).alias("activities_before"))
    # one replay: a member ends with (start pairs + effective joins - effective
    # leaves) pairs, and the last effective leave is the latest by (changed_at, change_id)
    moves = (replayed_changes(enrollments, changes).where(F.col("effective"))
             .groupBy("member_id")
             .agg(F.count(F.when(F.col("is_join"), 1)).alias("_joins"),
                  F.count(F.when(F.col("is_leave"), 1)).alias("_leaves"),
                  F.max(F.when(F.col("is_leave"), F.struct(*_ORDER, "channel")))
                  .alias("last")))
    left = (F.col("activities_before") + F.coalesce("_joins", F.lit(0))
            - F.coalesce("_leaves", F.lit(0)))
    return (before.join(members.select("member_id"), "member_id", "left_semi")
            .join(moves, "member_id", "left")
            .where(left == 0)
            .select("member_id", "activities_before",
                    F.col("last.changed_at").alias("last_leave_at"),
                    F.col("last.channel").alias("last_channel")))


def daily_enrollment_flow(changes: DataFrame) -> DataFrame:
    """Daily joins, leaves, late arrivals, active members and changes by channel."""
    unique = (unique_changes(changes)
              .withColumn("day", utc_day("changed_at"))
              .withColumn("late", F.col("received_at")
                          > F.col("changed_at") + F.expr("INTERVAL 24 HOURS")))
    per_channel = (unique.groupBy("day", "channel").agg(F.count(F.lit(1)).alias("n"))
                   .groupBy("day")
                   .agg(F.map_from_entries(F.collect_list(F.struct("channel", "n")))
                        .alias("by_channel")))
    daily = (unique.groupBy("day")
             .agg(F.count(F.when(F.col("action") == "join", 1)).alias("joins"),
                  F.count(F.when(F.col("action") == "leave", 1)).alias("leaves"),
                  F.count(F.when(F.col("late"), 1)).alias("late"),
                  F.countDistinct("member_id").alias("members")))
    return daily.join(per_channel, "day").select("day", "joins", "leaves", "late", "members",
                                                 "by_channel")


def change_log_audit(changes: DataFrame, enrollments: DataFrame, members: DataFrame,
                     activities: DataFrame) -> DataFrame:
    """One row per change_id and rule it breaks (see the rule names below)."""
    row_rules = F.filter(F.array(
        F.when(~F.col("action").isin("join", "leave") | F.col("action").isNull(),
               F.lit("bad_action")),
        F.when(F.col("received_at") < F.col("changed_at"), F.lit("time_travel")),
        F.when(F.col("received_at") > F.col("changed_at") + F.expr("INTERVAL 24 HOURS"),
               F.lit("late"))), lambda r: r.isNotNull())
    per_row = changes.select("change_id", F.explode(row_rules).alias("rule"))
    copies = (changes.groupBy("change_id")
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.count_distinct(F.struct(*changes.columns)).alias("variants")))
    repeats = copies.select("change_id", F.explode(F.filter(F.array(
        F.when(F.col("rows") > 1, F.lit("duplicate_delivery")),
        F.when(F.col("variants") > 1, F.lit("conflicting_duplicate"))),
        lambda r: r.isNotNull())).alias("rule"))
    unknown_member = (changes.join(members.select("member_id"), "member_id", "left_anti")
                      .select("change_id", F.lit("unknown_member").alias("rule")))
    unknown_activity = (changes.join(activities.select("activity_id"), "activity_id",
                                     "left_anti")
                        .select("change_id", F.lit("unknown_activity").alias("rule")))
    noops = (replayed_changes(enrollments, changes)
             .where((F.col("is_join") | F.col("is_leave")) & ~F.col("effective"))
             .select("change_id", F.when(F.col("is_join"), "noop_join")
                     .otherwise("noop_leave").alias("rule")))
    return (per_row.unionByName(repeats).unionByName(unknown_member)
            .unionByName(unknown_activity).unionByName(noops).distinct())


def bill_changes(members: DataFrame, member_types: DataFrame, enrollments: DataFrame,
                 changes: DataFrame, activities: DataFrame) -> DataFrame:
    """Members whose bill (line count or total) differs after the replay."""
    from gymledger.operators.billing import member_bills

    cols = ["member_id", "n_activities", "total_due"]
    # only members with an effective change can owe something else
    states = changed_pair_states(enrollments, changes)
    touched = states.where(F.col("effective")).select("member_id").distinct()
    some = members.join(touched, "member_id", "left_semi")
    held = enrollments.join(touched, "member_id", "left_semi")
    before = member_bills(some, member_types, held, activities).select(*cols)
    after = member_bills(some, member_types, pairs_after(enrollments, states, touched),
                         activities).select(*cols)
    b, a = before.alias("b"), after.alias("a")
    return (b.join(a, "member_id")
            .where((F.col("b.n_activities") != F.col("a.n_activities"))
                   | ~F.col("b.total_due").eqNullSafe(F.col("a.total_due")))
            .select("member_id", F.col("b.n_activities").alias("n_before"),
                    F.col("a.n_activities").alias("n_after"),
                    F.col("b.total_due").alias("total_before"),
                    F.col("a.total_due").alias("total_after"),
                    (F.col("a.total_due") - F.col("b.total_due")).cast("decimal(18,2)")
                    .alias("delta")))
