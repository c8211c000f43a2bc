"""Distinct members reached by any activities in any months, from small summaries
instead of the enrollments.

A summary is a HyperLogLog sketch: it never grows beyond a fixed size, and the
sketches of several activities or months merge into that of all their members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gymledger.functions.slots import utc_day

# 2^14 registers: a standard error of 0.8 %, in at most 16 KB a summary.
REGISTER_BITS = 14


def monthly_summaries(enrollments: DataFrame) -> DataFrame:
    """``activity_id``, ``month`` and the ``members`` sketch of those who enrolled
    in that UTC month.  Enrollments without a date are left out."""
    dated = enrollments.where(F.col("enrolled_at").isNotNull())
    return (dated.groupBy("activity_id", F.date_format(utc_day("enrolled_at"), "yyyy-MM").alias("month"))
            .agg(F.hll_sketch_agg("member_id", REGISTER_BITS).alias("members")))


def members_reached(summaries: DataFrame, condition: Column | None = None) -> DataFrame:
    """One row with the number of distinct ``members`` in the summaries that a
    condition on activity_id and month selects."""
    chosen = summaries if condition is None else summaries.where(condition)
    return chosen.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("members")), F.lit(0))
                      .alias("members"))


def members_by_period(summaries: DataFrame) -> DataFrame:
    """Distinct members per activity and month, in that month and in the twelve
    months up to it; with a NULL activity_id those of all activities together."""
    everywhere = summaries.groupBy("month").agg(F.hll_union_agg("members").alias("members"))
    monthly = summaries.unionByName(everywhere.withColumn("activity_id", F.lit(None).cast("bigint")))
    # each summary counts for its own month and the eleven after it
    start = F.to_date(F.concat("month", F.lit("-01")))
    counted = monthly.select("activity_id", "members", "month", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(11)), lambda i: F.date_format(F.add_months(start, i), "yyyy-MM")))
        .alias("until"))
    own = F.when(F.col("month") == F.col("until"), F.hll_sketch_estimate("members"))
    return (counted.groupBy("activity_id", F.col("until").alias("month"))
            .agg(F.max(own).alias("members_month"),
                 F.hll_sketch_estimate(F.hll_union_agg("members")).alias("members_year"))
            .where(F.col("members_month").isNotNull()))
