"""Current enrollment state per (member, activity) pair, kept from the stream.

A pair's state is decided by its latest change in (changed_at, change_id)
order.  The streaming aggregate keeps, per pair, the greatest such change
seen so far: a maximum ignores repeated deliveries and arrival order, and
Spark keeps it in the checkpointed state store.  Each micro-batch emits the
pairs whose maximum moved, and they are upserted into a keyed table where
the newer change wins, so replaying a batch after a failure is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gymledger.sources.keyed import read_keyed, upsert_keyed
from gymledger.streaming.feed import change_stream, run_available

PAIR = ["member_id", "activity_id"]
NEWEST = ["last_changed_at", "last_change_id"]
STATE_COLUMNS = ["member_id", "activity_id", "enrolled", "last_change_id", "last_changed_at"]


def latest_changes(changes: DataFrame, actions: tuple[str, ...] | None = None) -> DataFrame:
    """Per pair, the struct (changed_at, change_id, action) of its latest change."""
    if actions:
        changes = changes.where(F.col("action").isin(*actions))
    return changes.groupBy(*PAIR).agg(
        F.max(F.struct("changed_at", "change_id", "action")).alias("last"))


def state_rows(latest: DataFrame) -> DataFrame:
    return latest.select(*PAIR, (F.col("last.action") == "join").alias("enrolled"),
                         F.col("last.change_id").alias("last_change_id"),
                         F.col("last.changed_at").alias("last_changed_at"))


def run_enrollment_state(spark: SparkSession, source_dir: str, state_table: str,
                         checkpoint: str, buckets: int = 64,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the change files of ``source_dir`` into ``state_table`` (one row
    per pair ever changed) and return the table once caught up."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_keyed(state_rows(batch), state_table, PAIR, buckets, newest_by=NEWEST)

    latest = latest_changes(change_stream(spark, source_dir, max_files_per_trigger))
    run_available(latest.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)
    return read_keyed(spark, state_table, PAIR, NEWEST).select(*STATE_COLUMNS)
