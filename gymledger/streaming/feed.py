"""Reading the change feed as a stream and running a query to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gymledger.schemas import SCHEMAS

# State is kept on the executors' disks, as that of a large club outgrows their memory,
# and each micro-batch adds to the checkpoint only what it changed.
STATE_STORE = "spark.sql.streaming.stateStore"
STATE_CONF = {
    f"{STATE_STORE}.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def change_stream(spark: SparkSession, source_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Change rows from the Parquet files of ``source_dir``, oldest file first,
    under the feed's fixed schema."""
    reader = spark.readStream.schema(SCHEMAS["enrollment_changes"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def run_available(writer, checkpoint: str) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the
    source's limits allow, then stop; progress is kept in ``checkpoint``.

    The session's own settings are put back once the query has taken its copy."""
    conf = SparkSession.active().conf
    before = {key: conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        conf.set(key, value)
    try:
        query = (writer.option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    query.awaitTermination()
    return query
