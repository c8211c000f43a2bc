"""Pricing and billing: price list, gym fees, charge lines and member bills.

Rules, in one place:

* gold_saving = extra_fee x coalesce(gold_discount, 0), rounded half-up to
  cents; a gold member's line discount is that saving, everyone else's 0.00.
* A line is a distinct (member, activity) enrollment; slots and professors
  never multiply lines.
* A NULL price poisons every amount it feeds; an unknown membership type gives
  a NULL fee and a NULL total, never a zero.

Because every line of one activity carries the same fee and saving, the
reports that group by activity (or by type and activity) count lines first
and multiply afterwards, so the activities table is joined to a small
aggregate instead of to every enrollment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gymledger.functions.money import (gold_saving, money, strict_sum, sum_or_zero,
                                       total, zero_money, zero_total)
from gymledger.operators.base import (enrollment_pairs, existing_pairs, member_status,
                                      member_types_lookup, unique_members)
from gymledger.operators.topk import top_k_with_ties

BILL_COLUMNS = ["member_id", "member_name", "member_type", "base_fee", "n_activities",
                "extras_gross", "discount_total", "total_due"]


def activity_prices(activities: DataFrame) -> DataFrame:
    """Price list: extra fee, the gold saving and the gold price per activity."""
    return (activities
            .select("activity_id", "activity_name", money("extra_fee").alias("extra_fee"),
                    gold_saving().alias("gold_saving"))
            .withColumn("gold_fee", money(F.col("extra_fee") - F.col("gold_saving"))))


def membership_fees(members: DataFrame, member_types: DataFrame) -> DataFrame:
    """Each member's gym fee from their type; NULL for unknown types."""
    return member_status(members, member_types).select(
        "member_id", "member_name", "member_type", "base_fee")


def _line_discount(is_gold: str = "is_gold") -> F.Column:
    return (F.when(F.col("extra_fee").isNull(), F.lit(None).cast("decimal(12,2)"))
            .when(F.col(is_gold), F.col("gold_saving"))
            .otherwise(zero_money()))


def charge_lines(members: DataFrame, member_types: DataFrame, enrollments: DataFrame,
                 activities: DataFrame) -> DataFrame:
    """Charge lines with the member's type and gold status kept beside them."""
    status = member_status(members, member_types).select("member_id", "member_type", "is_gold")
    prices = activity_prices(activities).select("activity_id", "activity_name", "extra_fee",
                                                "gold_saving")
    return (enrollment_pairs(enrollments)
            .join(status, "member_id")
            .join(prices, "activity_id")
            .withColumn("discount", _line_discount())
            .withColumn("charge", money(F.col("extra_fee") - F.col("discount"))))


def activity_charges(members: DataFrame, member_types: DataFrame, enrollments: DataFrame,
                     activities: DataFrame) -> DataFrame:
    """The extra each member owes per activity, after any gold discount."""
    return charge_lines(members, member_types, enrollments, activities).select(
        "member_id", "activity_id", "extra_fee", "discount", "charge")


def line_prices(activities: DataFrame) -> DataFrame:
    """``activities`` with what a line of each costs: the extra fee and a gold member's saving."""
    return activities.withColumns({"extra_fee": money("extra_fee"), "gold_saving": gold_saving()}).drop(
        "gold_discount")


def line_totals(lines: DataFrame, key: tuple[str, ...] = ("member_id",)) -> DataFrame:
    """Priced lines summed by ``key``: their number, gross extras and the savings a
    gold member would get.  Both sums are NULL when one of the lines has no price."""
    return lines.groupBy(*key).agg(F.count(F.lit(1)).alias("n_lines"),
                                   strict_sum("extra_fee").alias("gross"),
                                   strict_sum("gold_saving").alias("savings"))


def member_line_totals(enrollments: DataFrame, activities: DataFrame) -> DataFrame:
    """The ``line_totals`` of every member enrolled in an existing activity."""
    prices = line_prices(activities.select("activity_id", "extra_fee", "gold_discount"))
    return line_totals(enrollment_pairs(enrollments).join(prices, "activity_id"))


def bills_from_totals(status: DataFrame, totals: DataFrame, extra: tuple[str, ...] = (),
                      key: tuple[str, ...] = ("member_id",)) -> DataFrame:
    """Join members (with fee and gold status) to their line totals by ``key``;
    ``extra`` names further columns of either side to keep."""
    has_lines = F.col("n_lines").isNotNull()
    names = [c for c in ("member_name", "member_type", "base_fee") if c in status.columns]
    return (status.join(totals, list(key), "left")
            .select(*key, *names, *extra,
                    F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_activities"),
                    F.when(has_lines, total("gross")).otherwise(zero_total())
                    .alias("extras_gross"),
                    F.when(~has_lines, zero_total())
                    .when(F.col("gross").isNull(), F.lit(None).cast("decimal(18,2)"))
                    .when(F.col("is_gold"), total("savings"))
                    .otherwise(zero_total()).alias("discount_total"))
            .withColumn("total_due", total(F.col("base_fee") + F.col("extras_gross")
                                           - F.col("discount_total"))))


def member_bills(members: DataFrame, member_types: DataFrame, enrollments: DataFrame,
                 activities: DataFrame) -> DataFrame:
    """One bill per member: gym fee plus extras less gold discounts."""
    return bills_from_totals(member_status(members, member_types),
                             member_line_totals(enrollments, activities))


def billing_control_totals(bills: DataFrame) -> DataFrame:
    """One-row reconciliation totals over a bills table."""
    priced = F.col("total_due").isNotNull()

    def priced_sum(c: str) -> F.Column:
        return F.coalesce(total(F.sum(F.when(priced, F.col(c)))), zero_total())

    return bills.agg(
        F.count(F.lit(1)).alias("members"),
        F.coalesce(F.sum("n_activities"), F.lit(0)).cast("bigint").alias("lines"),
        F.count(F.when(F.col("n_activities") == 0, 1)).alias("members_without_lines"),
        F.count(F.when(~priced, 1)).alias("members_unpriced"),
        priced_sum("base_fee").alias("sum_base_fee"),
        priced_sum("extras_gross").alias("sum_extras_gross"),
        priced_sum("discount_total").alias("sum_discount_total"),
        priced_sum("total_due").alias("sum_total_due"))


def revenue_by_member_type(members: DataFrame, member_types: DataFrame, bills: DataFrame
                           ) -> DataFrame:
    """Billing totals per stored member_type value (variants kept apart)."""
    return (bills.groupBy("member_type")
            .agg(F.countDistinct("member_id").alias("members"),
                 F.count(F.when(F.col("total_due").isNull(), 1)).alias("unpriced"),
                 sum_or_zero("base_fee").alias("base_fee_total"),
                 sum_or_zero("extras_gross").alias("extras_gross"),
                 sum_or_zero("discount_total").alias("discount_total"),
                 sum_or_zero("total_due").alias("total_due"))
            .join(member_types_lookup(member_types).select("member_type", "is_gold"),
                  "member_type", "left")
            .select("member_type", "is_gold", "members", "unpriced", "base_fee_total",
                    "extras_gross", "discount_total", "total_due"))


def _lines_by_type_and_activity(members: DataFrame, member_types: DataFrame,
                                enrollments: DataFrame, activities: DataFrame) -> DataFrame:
    """Line counts per (stored member_type, activity) with their money.

    Lines of one group share fee, saving and gold status, so the amounts are
    the per-line amounts times the count: exact, and the activities table is
    joined to the aggregate, not to every line.
    """
    status = member_status(members, member_types).select("member_id", "member_type", "is_gold")
    counts = (existing_pairs(enrollments, members, activities)
              .join(status, "member_id")
              .groupBy("member_type", "is_gold", "activity_id")
              .agg(F.count(F.lit(1)).alias("lines")))
    prices = activity_prices(activities).select("activity_id", "activity_name", "extra_fee",
                                                "gold_saving")
    return (counts.join(prices, "activity_id")
            .withColumn("gross", total(F.col("extra_fee") * F.col("lines")))
            .withColumn("discounts", total(_line_discount() * F.col("lines")))
            .withColumn("net", total(F.col("gross") - F.col("discounts"))))


def revenue_by_activity(members: DataFrame, member_types: DataFrame, enrollments: DataFrame,
                        activities: DataFrame) -> DataFrame:
    """Per activity: enrolled and gold members, gross, discounts and net."""
    groups = _lines_by_type_and_activity(members, member_types, enrollments, activities)
    per_activity = (groups.groupBy("activity_id")
                    .agg(F.sum("lines").alias("enrolled"),
                         F.sum(F.when(F.col("is_gold"), F.col("lines")).otherwise(0))
                         .alias("gold_enrolled"),
                         strict_sum("gross").alias("gross"),
                         strict_sum("discounts").alias("discounts"),
                         strict_sum("net").alias("net")))
    has_lines = F.col("enrolled").isNotNull()
    return (activities.select("activity_id", "activity_name")
            .join(per_activity, "activity_id", "left")
            .select("activity_id", "activity_name",
                    F.coalesce("enrolled", F.lit(0)).cast("bigint").alias("enrolled"),
                    F.coalesce("gold_enrolled", F.lit(0)).cast("bigint").alias("gold_enrolled"),
                    *[F.when(has_lines, total(c)).otherwise(zero_total()).alias(c)
                      for c in ("gross", "discounts", "net")]))


def revenue_rollup(members: DataFrame, member_types: DataFrame, enrollments: DataFrame,
                   activities: DataFrame) -> DataFrame:
    """Extras by member type and activity, with type subtotals and a total."""
    groups = _lines_by_type_and_activity(members, member_types, enrollments, activities)
    columns = ["member_type", "activity_id", "lines", "gross", "discounts", "net"]
    # a row without lines, so that the grand total exists when there are none
    nothing = groups.sparkSession.range(1).select(
        *[F.lit(None).cast(groups.schema[c].dataType).alias(c) if c != "lines"
          else F.lit(0).cast("bigint").alias(c) for c in columns])
    level = F.grouping_id("member_type", "activity_id")
    return (groups.select(*columns).unionByName(nothing).rollup("member_type", "activity_id")
            .agg(F.sum("lines").cast("bigint").alias("lines"),
                 sum_or_zero("gross").alias("gross"),
                 sum_or_zero("discounts").alias("discounts"),
                 sum_or_zero("net").alias("net"),
                 level.alias("_level"))
            .where((F.col("lines") > 0) | (F.col("_level") == 3))
            .select(F.when(F.col("_level") == 0, "type_activity")
                    .when(F.col("_level") == 1, "type").otherwise("total").alias("level"),
                    "member_type", "activity_id", "lines", "gross", "discounts", "net"))


def top_activities_by_revenue(members: DataFrame, member_types: DataFrame,
                              enrollments: DataFrame, activities: DataFrame,
                              k: int = 10) -> DataFrame:
    """The k activities with the largest net extras (ties by activity_id)."""
    groups = _lines_by_type_and_activity(members, member_types, enrollments, activities)
    per_activity = groups.groupBy("activity_id").agg(
        F.sum("net").alias("net"), F.sum("lines").alias("enrolled"))
    ranked = (activities.select("activity_id", "activity_name")
              .join(per_activity, "activity_id", "left")
              .select("activity_id", "activity_name",
                      F.coalesce(total("net"), zero_total()).alias("net"),
                      F.coalesce("enrolled", F.lit(0)).cast("bigint").alias("enrolled"))
              .orderBy(F.col("net").desc(), F.col("activity_id").asc())
              .limit(k))
    order = Window.orderBy(F.col("net").desc(), F.col("activity_id").asc())
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"),
                         "activity_id", "activity_name", "net", "enrolled")


def top_bills_per_type(bills: DataFrame, k: int = 5) -> DataFrame:
    """Bills ranked within their stored member_type; every bill with rank <= k."""
    priced = bills.where(F.col("total_due").isNotNull() & F.col("member_type").isNotNull())
    return top_k_with_ties(priced, ["member_type"], "total_due", k, "member_id").select(
        "member_type", "rank", "member_id", "total_due")


def gold_upgrade_savings(members: DataFrame, member_types: DataFrame, enrollments: DataFrame,
                         activities: DataFrame, gold_type: str = "gold") -> DataFrame:
    """What each priced non-gold member would pay on the gold type."""
    gold_fee = (member_types.where(F.col("member_type") == gold_type)
                .select(F.max("base_fee")).scalar())
    totals = member_line_totals(enrollments, activities)
    status = member_status(members, member_types)
    bills = bills_from_totals(status.where(F.col("is_gold") == F.lit(False)), totals,
                              extra=("savings",))
    return (bills.where(F.col("total_due").isNotNull())
            .withColumn("savings", F.coalesce(total("savings"), zero_total()))
            .withColumn("total_as_gold",
                        total(gold_fee + F.col("extras_gross") - F.col("savings")))
            .select("member_id", "member_type", "total_due", "total_as_gold",
                    total(F.col("total_due") - F.col("total_as_gold")).alias("saving")))


def member_statements(members: DataFrame, member_types: DataFrame, enrollments: DataFrame,
                      activities: DataFrame) -> DataFrame:
    """One statement per member: bill total and itemized lines by activity_id."""
    bills = member_bills(members, member_types, enrollments, activities)
    lines = (charge_lines(members, member_types, enrollments, activities)
             .groupBy("member_id")
             .agg(F.sort_array(F.collect_list(F.struct(
                 "activity_id", "activity_name", "extra_fee", "discount", "charge")))
                 .alias("lines")))
    empty = F.array().cast("array<struct<activity_id:bigint,activity_name:string,"
                           "extra_fee:decimal(12,2),discount:decimal(12,2),"
                           "charge:decimal(12,2)>>")
    return (bills.join(lines, "member_id", "left")
            .select("member_id", "member_name", "base_fee", "total_due",
                    F.coalesce("lines", empty).alias("lines")))


def bill_quantiles(bills: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of bills per stored member_type.

    ``percentile_approx`` keeps a mergeable sketch per group, so it combines
    map-side and a type holding most members costs no more than any other;
    ``accuracy`` 10000 bounds the rank error at n/10000.
    """
    priced = bills.where(F.col("total_due").isNotNull() & F.col("member_type").isNotNull())
    q = F.percentile_approx(F.col("total_due").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (priced.groupBy("member_type")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("member_type", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def audit_sample(bills: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Reproducible Bernoulli sample of bills, independent per bill.

    The draw is a hash of (member_id, seed), so it depends on neither the
    partitioning nor the order of rows, and each stratum (member_type)
    receives about ``fraction`` of its bills.
    """
    scale = 1 << 30
    draw = F.pmod(F.xxhash64(F.col("member_id"), F.lit(seed)), F.lit(scale))
    return (bills.where(draw < F.lit(int(fraction * scale)))
            .select("member_id", "member_type", "total_due"))


__all__ = ["activity_prices", "membership_fees", "charge_lines", "activity_charges",
           "line_prices", "line_totals", "member_line_totals", "bills_from_totals", "member_bills",
           "billing_control_totals", "revenue_by_member_type", "revenue_by_activity",
           "revenue_rollup", "top_activities_by_revenue", "top_bills_per_type",
           "gold_upgrade_savings", "member_statements", "bill_quantiles", "audit_sample",
           "unique_members"]
