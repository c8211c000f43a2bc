"""Jobs over the histories of types, fees and prices, and over the registry of
members.  Like all jobs they write under their output folder only and return
what they wrote; running one again changes nothing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gymledger.operators import history, membership, reach
from gymledger.schemas import SCHEMAS
from gymledger.session import run_dir
from gymledger.sources import load_tables, write_table
from gymledger.sources.tables import path_exists


def prorated_billing(spark: SparkSession, input_root: str, output_root: str, months: list[date]
                     ) -> DataFrame:
    """Bill some months by the day and write ``<output_root>/bills``, one folder
    per month; the bills of other months stay as they are."""
    t = load_tables(spark, input_root, ["enrollments", "enrollment_changes", *history.TRACKED])
    bills = history.prorated_bills(
        t["enrollments"], t["enrollment_changes"], t["member_type_history"], t["base_fee_history"],
        t["activity_price_history"], months)
    path = f"{output_root.rstrip('/')}/bills"
    (bills.write.partitionBy("month").mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .parquet(path))
    billed = [f"{month:%Y-%m}" for month in months]
    schema = "member_id long, base_fee decimal(18,2), extras decimal(18,2), total_due decimal(18,2), " \
             "month string"
    return (spark.read.schema(schema).parquet(path).where(F.col("month").isin(billed))
            .select("month", "member_id", "base_fee", "extras", "total_due"))


def history_update(spark: SparkSession, input_root: str, output_root: str, day: date) -> DataFrame:
    """Append to the histories under ``output_root`` a version from ``day`` for
    every current type, fee and price that they do not show.

    Histories that are not there yet are first copied from ``input_root``.
    Existing versions are never rewritten.  What is missing is worked out from the
    histories themselves, so a run after one that stopped adds only the rest.
    """
    current = load_tables(spark, input_root, ["members", "member_types", "activities"])
    findings = []
    for name, (table, key, values) in history.TRACKED.items():
        path = f"{output_root.rstrip('/')}/{name}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            write_table(load_tables(spark, input_root, [name])[name], path, mode="overwrite")
        versions = spark.read.schema(SCHEMAS[name]).parquet(path)
        last = versions.agg(F.coalesce(F.max("version_id"), F.lit(0))).first()[0]
        # written before it is appended, as the table it is worked out from changes then
        staged = f"{run_dir(spark, 'history_versions')}/{name}"
        (history.outdated_versions(current[table], versions, key, values, day)
         .withColumn("version_id", F.lit(last + 1) + F.monotonically_increasing_id())
         .withColumn("valid_from", F.lit(day)).write.parquet(staged))
        missing = spark.read.parquet(staged)
        missing.select(*versions.columns).write.mode("append").parquet(path)
        findings.append(missing.select(F.lit(name).alias("table_name"),
                                       F.col(key).cast("string").alias("row_key"), "reason"))
    return findings[0].unionByName(findings[1]).unionByName(findings[2])


def member_merge(spark: SparkSession, input_root: str, output_root: str) -> DataFrame:
    """Merge people registered twice and write ``members``, those left with the ids
    merged into them, and ``enrollments``, moved to the members left."""
    t = load_tables(spark, input_root, ["members", "enrollments"])
    root = output_root.rstrip("/")
    merged = membership.merged_ids(t["members"]).checkpoint()
    write_table(membership.moved_enrollments(t["enrollments"], merged), f"{root}/enrollments",
                mode="overwrite")
    left = membership.merged_members(t["members"], merged, spark.read.parquet(f"{root}/enrollments"))
    write_table(left, f"{root}/members", mode="overwrite")
    return spark.read.schema(left.schema).parquet(f"{root}/members")


def members_any_period(spark: SparkSession, input_root: str, output_root: str) -> DataFrame:
    """Write one summary of the new members per activity and month under
    ``<output_root>/summaries`` and count from these alone."""
    enrollments = load_tables(spark, input_root, ["enrollments"])["enrollments"]
    path = f"{output_root.rstrip('/')}/summaries"
    write_table(reach.monthly_summaries(enrollments), path, mode="overwrite")
    return reach.members_by_period(spark.read.parquet(path)).select(
        "activity_id", "month", "members_month", "members_year")
