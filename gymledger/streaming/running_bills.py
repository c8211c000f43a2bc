"""Members' bills kept current while enrollment changes stream in.

The latest join or leave of every changed pair is kept by a streaming
aggregate (order-independent, duplicate-proof, checkpointed).  The job keeps
two keyed tables, both bucketed by member_id: ``pairs`` (every pair of the
snapshot and every changed pair, with whether it is held and the change
that decided it) and ``bills``.  Each micro-batch upserts the moved pairs,
where the newer change wins, reads back only the buckets of the members
they belong to, and rebills just those members exactly as a full billing
would; the bills are upserted by member_id.  Replaying a batch after a
failure rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gymledger.operators.base import enrollment_pairs, unique_members
from gymledger.operators.billing import member_bills
from gymledger.sources import load_tables
from gymledger.sources.keyed import (read_for, read_keyed, table_exists, upsert_keyed,
                                     write_keyed)
from gymledger.streaming.enrollment_state import NEWEST, PAIR, latest_changes, state_rows
from gymledger.streaming.feed import change_stream, run_available

BILL_STREAM_COLUMNS = ["member_id", "n_activities", "extras_gross", "discount_total",
                       "total_due"]


def run_running_bills(spark: SparkSession, tables_root: str, source_dir: str,
                      output_root: str, checkpoint: str, buckets: int = 64,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``<output_root>/bills`` current from the change files of
    ``source_dir``, starting from the snapshot tables in ``tables_root``."""
    t = load_tables(spark, tables_root, ["members", "member_types", "enrollments", "activities"])
    members, types, snapshot, activities = (t["members"], t["member_types"], t["enrollments"],
                                            t["activities"])
    root = output_root.rstrip("/")
    bills_table, pairs_table = f"{root}/bills", f"{root}/pairs"
    by_member = ["member_id"]
    if not table_exists(spark, pairs_table):
        write_keyed(enrollment_pairs(snapshot)
                    .select(*PAIR, F.lit(True).alias("enrolled"),
                            F.lit(None).cast("bigint").alias("last_change_id"),
                            F.lit(None).cast("timestamp").alias("last_changed_at")),
                    pairs_table, PAIR, buckets, bucket_by=by_member)
    if not table_exists(spark, bills_table):
        write_keyed(member_bills(members, types, snapshot, activities), bills_table,
                    by_member, buckets)

    def rebill(batch: DataFrame, batch_id: int) -> None:
        moved = state_rows(batch).persist()
        upsert_keyed(moved, pairs_table, PAIR, buckets,
                     newest_by=NEWEST, bucket_by=by_member)
        touched = moved.select("member_id").distinct()
        held = (read_for(spark, pairs_table, touched, PAIR, by_member, buckets, NEWEST)
                .where(F.col("enrolled")).select(*PAIR))
        bills = member_bills(unique_members(members.join(touched, "member_id", "left_semi")),
                             types, held, activities)
        upsert_keyed(bills, bills_table, by_member, buckets)
        moved.unpersist()

    latest = latest_changes(change_stream(spark, source_dir, max_files_per_trigger),
                            actions=("join", "leave"))
    run_available(latest.writeStream.outputMode("update").foreachBatch(rebill), checkpoint)
    return read_keyed(spark, bills_table, by_member).select(*BILL_STREAM_COLUMNS)
