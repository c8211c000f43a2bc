"""Exact deduplication with a stream whose state remembers every text seen.

Each document is reduced to a record: the SHA-256 of its normalised text, its
id, and a locator (file and row) of its content.  The records are streamed
into state kept on disk by RocksDB, keyed by digest and never expired; the
state holds the smallest id with its locator and the number of rows.  Equal
digests are only a hint: the full texts behind every hit are compared before
a row counts as a copy.

A text a third of all rows share costs one partial result per task, not one
hot task: counts, minima and the comparison of full texts all combine within
tasks before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gymledger.llm.common import session_conf, staged, staged_path, text_or_empty
from gymledger.session import run_dir

# White-space runs other than a single space, which is already normal.
UNEVEN_SPACE = r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*"

# Most bytes of digest records one micro-batch takes into the state.
BYTES_PER_BATCH = 64 << 30

STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Many small stores would otherwise reserve far more disk than they fill.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def normalised(text: Column) -> Column:
    """The text with every white-space run as one space."""
    return F.regexp_replace(text, UNEVEN_SPACE, " ")


def file_backed(docs: DataFrame) -> DataFrame:
    """``docs`` itself if its rows come straight from files, else a copy in
    the shared work folder, so that every row has a file and a row number."""
    try:
        docs.select(docs.metadataColumn("_metadata")["row_index"])
        return docs
    except AnalysisException:
        return staged(docs, "documents")


def place(docs: DataFrame) -> tuple[Column, Column]:
    """The locator of a row's content: its file, hashed, and its row there."""
    meta = docs.metadataColumn("_metadata")
    return F.xxhash64(meta["file_path"]), meta["row_index"]


def digest_index(records_path: str, spark: SparkSession,
                 bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Stream the records (digest, id, __file, __row) into keyed state and
    return that state: one row per digest with ``first``, the smallest id and
    its locator, and the number of rows ``n``."""
    schema = spark.read.parquet(records_path).schema
    work = run_dir(spark, "digest-state")
    with session_conf(spark, STATE_CONF):
        seen = (spark.readStream.schema(schema)
                .option("maxBytesPerTrigger", bytes_per_batch).parquet(records_path)
                .groupBy("digest")
                .agg(F.min(F.struct("id", "__file", "__row")).alias("first"),
                     F.count("*").alias("n")))
        (seen.writeStream.format("noop").outputMode("update")
         .option("checkpointLocation", work).trigger(availableNow=True)
         .start().awaitTermination())
        state = spark.read.format("statestore").load(work)
        return staged(state.select("key.digest", F.col("value.min").alias("first"),
                                   F.col("value.count").alias("n")), "digest-index")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest: Callable[[Column], Column] = sha256,
                     bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Which row stays for every row of ``docs``.

    Returns one row per input row: ``id``, its locator ``file`` and ``row``,
    ``digest``, ``keep_id``, ``group_size`` and ``kept``.  Of equal texts the
    row with the smallest id stays (NULL sorts first; among rows that repeat
    an id, the first by locator).  NULL texts count as empty, and empty texts
    equal each other.  An empty table gives an empty result.
    """
    docs = file_backed(docs)
    spark = docs.sparkSession
    file, row = place(docs)
    texts = docs.select(F.col(id_col).alias("id"), file.alias("__file"), row.alias("__row"),
                        normalised(text_or_empty(text_col)).alias("text"))
    path = staged_path(texts.withColumn("digest", digest(F.col("text"))).drop("text"), "digests")
    records = spark.read.parquet(path)
    seen = digest_index(path, spark, bytes_per_batch)

    hits = records.join(seen.filter("n > 1"), "digest").select("__file", "__row", "digest")
    hit_texts = texts.join(hits, ["__file", "__row"])
    unequal = staged(hit_texts.groupBy("digest")
                     .agg((F.min("text") != F.max("text")).alias("differ"))
                     .filter("differ").select("digest"), "digest-collisions")
    grouped = records.join(seen, "digest")
    if not unequal.isEmpty():
        clashing = hit_texts.join(unequal, "digest")
        by_text = clashing.groupBy("text").agg(
            F.min(F.struct("id", "__file", "__row")).alias("first"), F.count("*").alias("n"))
        grouped = (grouped.join(unequal, "digest", "left_anti")
                   .unionByName(clashing.join(by_text, "text").drop("text")))
    return grouped.select(
        "id", F.col("__file").alias("file"), F.col("__row").alias("row"), "digest",
        F.col("first.id").alias("keep_id"), F.col("n").alias("group_size"),
        ((F.col("__file") == F.col("first.__file"))
         & (F.col("__row") == F.col("first.__row"))).alias("kept"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every group of equal texts, all columns kept."""
    docs = file_backed(docs)
    copies = duplicate_groups(docs, id_col, text_col).filter("not kept")
    file, row = place(docs)
    return docs.join(copies, (file == copies["file"]) & (row == copies["row"]), "left_anti")
