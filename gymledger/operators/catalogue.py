"""Activity catalogue clean-up: activities listed under one name up to case
and spacing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gymledger.functions.text import squeeze_blanks


def duplicate_activity_names(activities: DataFrame) -> DataFrame:
    """Normalised names held by two or more activity_ids, with the ids
    (ascending) and the range of their non-NULL extra fees."""
    named = activities.select("activity_id", "extra_fee",
                              F.lower(squeeze_blanks(F.col("activity_name"))).alias("name_norm"))
    return (named.where(F.col("name_norm").isNotNull())
            .groupBy("name_norm")
            .agg(F.count_distinct("activity_id").alias("activities"),
                 F.sort_array(F.collect_set("activity_id")).alias("activity_ids"),
                 F.min("extra_fee").alias("fee_min"), F.max("extra_fee").alias("fee_max"))
            .where(F.col("activities") >= 2)
            .select("name_norm", F.col("activities").cast("bigint").alias("activities"),
                    "activity_ids", "fee_min", "fee_max"))
