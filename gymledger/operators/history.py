"""Billing over time, from the histories of types, fees and prices.

A history table keeps one row per version of a member's type, a type's fee or
an activity's price.  The version in force on a day is the one with the greatest
(valid_from, version_id) among those that began by then, so a later entry with
the same first day corrects an earlier one.  An id without such a version does
not exist yet.

Joins follow validity spans, never single days, so rows multiply with the
changes of a period and not with its length.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gymledger.functions.money import total, zero_total
from gymledger.functions.slots import utc_day
from gymledger.operators.base import tasks_for
from gymledger.operators.billing import bills_from_totals, line_prices, line_totals
from gymledger.operators.changes import unique_changes

PAIR = ["member_id", "activity_id"]
# Days before and after everything that is recorded.
PAST, OPEN = date(1000, 1, 1), date(9999, 12, 31)
# Groups of members that have their own copy of the prices while lines are priced.
SHARES = 8
# Per history table: the current table, its id and the values that versions keep.
TRACKED = {
    "member_type_history": ("members", "member_id", ["member_type"]),
    "base_fee_history": ("member_types", "member_type", ["base_fee", "is_gold"]),
    "activity_price_history": ("activities", "activity_id", ["extra_fee", "gold_discount"]),
}


# --- versions in force ---------------------------------------------------------------

def version_spans(history: DataFrame, key: str) -> DataFrame:
    """The versions of a history that were ever in force, with the span of days
    ``[valid_from, valid_to)`` of each."""
    values = [c for c in history.columns if c not in (key, "valid_from", "version_id")]
    # entries with one first day leave one version, whatever their number
    in_force = (history.groupBy(key, "valid_from")
                .agg(F.max_by(F.struct(*values), "version_id").alias("_values")))
    following = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return in_force.select(key, "valid_from", F.coalesce(following, F.lit(OPEN)).alias("valid_to"),
                           "_values.*")


def versions_on(history: DataFrame, key: str, dates: list[date]) -> DataFrame:
    """The versions in force on each of some days, as ``billing_date``."""
    reached = F.filter(F.array(*map(F.lit, dates)).cast("array<date>"), lambda day: (
        day >= F.col("valid_from")) & (day < F.col("valid_to")))
    return (version_spans(history, key).withColumn("billing_date", F.explode(reached))
            .drop("valid_from", "valid_to"))


def outdated_versions(current: DataFrame, history: DataFrame, key: str, values: list[str],
                      day: date) -> DataFrame:
    """Ids of the current table whose values are not those in force on ``day``:
    the current row and a ``reason``, 'new' without a version in force and
    'changed' with another one.  NULL equals only NULL."""
    latest = (history.where(F.col("valid_from") <= F.lit(day)).groupBy(key)
              .agg(F.max_by(F.struct(*values), F.struct("valid_from", "version_id")).alias("_old")))
    return (current.select(key, *values).where(F.col(key).isNotNull()).distinct()
            .join(latest, key, "left")
            .where(F.col("_old").isNull() | ~F.struct(*values).eqNullSafe(F.col("_old")))
            .select(key, *values, F.when(F.col("_old").isNull(), "new").otherwise("changed")
                    .alias("reason")))


def priced(lines: DataFrame, prices: DataFrame, on: list[str], tasks: int) -> DataFrame:
    """Members' lines joined to the prices of their activities by ``on``.

    An activity that many members take can hold a tenth of all lines, so its lines
    are dealt out by groups of members.
    """
    share = F.pmod(F.xxhash64("member_id"), F.lit(SHARES)).cast("int")
    spread = lines.withColumn("_share", share).repartition(tasks, *on, "_share")
    copies = prices.withColumn("_share", F.explode(F.array(*map(F.lit, range(SHARES)))))
    # hashed by task, as the copies together would be too many to send to each
    return spread.join(copies.hint("shuffle_hash"), [*on, "_share"]).drop("_share")


# --- bills of several billing dates ------------------------------------------------------

def member_bill_history(past_enrollments: DataFrame, enrollments: DataFrame, today: date,
                        member_types: DataFrame, base_fees: DataFrame, prices: DataFrame
                        ) -> DataFrame:
    """Every member's bill on each past billing date and on ``today``, the date of
    the current enrollments, with the change from the date before.

    ``member_types``, ``base_fees`` and ``prices`` are the three histories.  The
    distinct billing dates are collected: there is one per billing run.
    """
    dates = sorted({row[0] for row in past_enrollments.select("billing_date").distinct().collect()
                    if row[0]} | {today})
    pairs = past_enrollments.select("billing_date", *PAIR).unionByName(
        enrollments.select(F.lit(today).alias("billing_date"), *PAIR))
    status = (versions_on(member_types, "member_id", dates)
              .join(versions_on(base_fees, "member_type", dates), ["billing_date", "member_type"],
                    "left"))
    tasks, key = tasks_for(past_enrollments, enrollments), ("billing_date", "member_id")
    lines = priced(pairs, line_prices(versions_on(prices, "activity_id", dates)),
                   ["billing_date", "activity_id"], tasks)
    # repeated pairs have one price, so they are still equal
    totals = line_totals(lines.repartition(tasks, *key).distinct(), key)
    bills = bills_from_totals(status, totals, key=key).repartition(tasks, "member_id")
    earlier = Window.partitionBy("member_id").orderBy("billing_date")
    # members never cease to exist, so the row before is that of the date before
    return (bills.withColumn("previous_due", F.lag("total_due").over(earlier))
            .withColumn("change", total(F.col("total_due") - F.col("previous_due"))))


# --- bills by the day ----------------------------------------------------------------------

def overlap(starts: tuple[str, str], ends: tuple[str, str]) -> tuple[Column, Column]:
    """First day and end of the days that two spans share."""
    return F.greatest(*starts), F.least(*ends)


def held_spans(enrollments: DataFrame, changes: DataFrame, first: date, end: date, tasks: int
               ) -> DataFrame:
    """Spans of days ``[held_from, held_to)`` from ``first`` to before ``end`` on
    whose evenings a member was enrolled in an activity.

    A join leaves its pair enrolled and a leave does not, whatever came before, so
    the last change of a day settles it and a pair has at most one row per day.
    """
    day = F.greatest(utc_day("changed_at"), F.lit(first))
    feed = changes.select("change_id", *PAIR, "action", "changed_at", "received_at")
    settled = (unique_changes(feed).where(F.col("action").isin("join", "leave"))
               .groupBy(*PAIR, day.alias("held_from"))
               .agg((F.max_by("action", F.struct("changed_at", "change_id")) == "join").alias("held")))
    start = enrollments.select(
        *PAIR, F.lit(first - timedelta(1)).alias("held_from"), F.lit(True).alias("held"))
    following = F.lead("held_from").over(Window.partitionBy(*PAIR).orderBy("held_from"))
    return (start.unionByName(settled).repartition(tasks, *PAIR).distinct()
            .withColumn("held_to", F.least(F.coalesce(following, F.lit(end)), F.lit(end)))
            .withColumn("held_from", F.greatest("held_from", F.lit(first)))
            .where(F.col("held") & (F.col("held_from") < F.col("held_to")))
            .drop("held"))


def by_month(spans: DataFrame, months: list[date], start: str, end: str) -> DataFrame:
    """Spans of days cut at the ends of months, with ``month`` and its number of
    days.  Days outside the months are left out."""
    following = [(month.replace(day=1) + timedelta(32)).replace(day=1) for month in months]
    parts = F.array(*[F.struct(F.lit(f"{m:%Y-%m}").alias("month"), F.lit((n - m).days).alias("days_in_month"),
                               F.greatest(F.col(start), F.lit(m)).alias(start),
                               F.least(F.col(end), F.lit(n)).alias(end))
                      for m, n in zip(months, following)])
    return (spans.withColumn("_part", F.explode(F.filter(parts, lambda p: p[start] < p[end])))
            .drop(start, end).select("*", "_part.*").drop("_part"))


def per_day(amount: str, start: str, end: str) -> Column:
    """The daily amounts of some spans summed; NULL if one of them is."""
    spent = F.sum(F.col(amount) * F.date_diff(end, start))
    return F.when(F.count(amount) == F.count(F.lit(1)), spent)


def prorated_bills(enrollments: DataFrame, changes: DataFrame, member_types: DataFrame,
                   base_fees: DataFrame, prices: DataFrame, months: list[date]) -> DataFrame:
    """Bills of some months (their first days) that charge every day at the type,
    fee, prices and enrollments of that day.

    ``enrollments`` are those before ``changes``.  A day costs the month's bill as
    it would be on that day, divided by the month's number of days; a day without
    a fee or price makes the month's amount NULL.
    """
    first, end = min(months), (max(months) + timedelta(32)).replace(day=1)
    tasks = tasks_for(enrollments, changes)
    fees = version_spans(base_fees, "member_type")
    # a type has no fee before its first version
    before = fees.groupBy("member_type").agg(F.min("valid_from").alias("fee_to"))
    fees = (fees.withColumnsRenamed({"valid_from": "fee_from", "valid_to": "fee_to"})
            .unionByName(before.withColumn("fee_from", F.lit(PAST)), allowMissingColumns=True))
    members = by_month(version_spans(member_types, "member_id"), months, "valid_from", "valid_to")
    meets = [members["member_type"] == fees["member_type"], fees["fee_from"] < members["valid_to"],
             members["valid_from"] < fees["fee_to"]]
    status_from, status_to = overlap(("valid_from", "fee_from"), ("valid_to", "fee_to"))
    status = members.join(fees, reduce(Column.__and__, meets), "left").select(
        "month", "days_in_month", "member_id", "base_fee", F.coalesce("is_gold", F.lit(False)).alias("is_gold"),
        status_from.alias("status_from"), status_to.alias("status_to")).repartition(tasks, "month", "member_id")

    held = held_spans(enrollments, changes, first, end, tasks)
    price_spans = line_prices(version_spans(prices, "activity_id"))
    line_from, line_to = overlap(("held_from", "valid_from"), ("held_to", "valid_to"))
    # a member's lines over the same days are one amount, however many they are
    lines = (by_month(priced(held, price_spans, ["activity_id"], tasks).select(
        "member_id", "extra_fee", "gold_saving", line_from.alias("line_from"), line_to.alias("line_to")),
        months, "line_from", "line_to")
        .repartition(tasks, "month", "member_id")
        .groupBy("month", "member_id", "line_from", "line_to")
        .agg(F.when(F.count("extra_fee") == F.count(F.lit(1)), F.sum("extra_fee")).alias("gross"),
             F.sum("gold_saving").alias("savings")))
    charge = F.col("gross") - F.when(F.col("is_gold"), F.col("savings")).otherwise(zero_total())
    shared_from, shared_to = overlap(("line_from", "status_from"), ("line_to", "status_to"))
    extras = (lines.join(status, ["month", "member_id"])
              .where((F.col("line_from") < F.col("status_to")) & (F.col("status_from") < F.col("line_to")))
              .select("month", "member_id", charge.alias("charge"), shared_from.alias("from"),
                      shared_to.alias("to"))
              .groupBy("month", "member_id")
              .agg(per_day("charge", "from", "to").alias("extras"), F.lit(True).alias("has_lines")))
    bills = (status.groupBy("month", "days_in_month", "member_id")
             .agg(per_day("base_fee", "status_from", "status_to").alias("base_fee"))
             .join(extras, ["month", "member_id"], "left"))

    def share(amount: str) -> Column:
        return total(F.round(F.col(amount) / F.col("days_in_month"), 2))

    return (bills.select("month", "member_id", share("base_fee").alias("base_fee"),
                         F.when(F.col("has_lines"), share("extras")).otherwise(zero_total())
                         .alias("extras"))
            .withColumn("total_due", total(F.col("base_fee") + F.col("extras"))))
