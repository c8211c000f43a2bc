"""Keyed Parquet tables kept as versions, so that an upsert never touches rows
already written.

A table is a folder of version folders.  An upsert writes its rows as the next
version; a reader takes, for every key, the newest row of all versions.  Spark
marks a version as complete when its last task has committed, and versions
without that mark are ignored: a run that stops half-way changes nothing, and
running it again gives the full result.

Rows are spread over hash buckets of their key, which lets a reader skip the
buckets it does not need.  The rows of a bucket lie together in a file, where
Parquet's statistics find them, and a file holds as many buckets as fit: a small
upsert adds a file or two, not one for each bucket.  The buckets only steer
reading: any number of tasks may write one, and Spark splits the large ones.

Once ``COMPACT_AFTER`` versions have piled up, the next upsert writes the whole
current table as one full version, and older ones are no longer read.  Rows are
never deleted; callers that need deletion keep a state column (e.g. ``held``)
and filter on it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET, VERSION = "bucket", "_version"
COMPACT_AFTER = 20


def bucket_of(key: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets)).cast("int")


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the version folders to read, oldest first: the last full one
    and what follows it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = hadoop_path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    names = sorted(f.getPath().getName() for f in fs.listStatus(root)
                   if fs.exists(hadoop_path(f.getPath(), "_SUCCESS")))
    full = [i for i, name in enumerate(names) if name.endswith("full")]
    return names[full[-1]:] if full else []


def table_exists(spark: SparkSession, path: str) -> bool:
    return bool(complete_versions(spark, path))


def read_keyed(spark: SparkSession, path: str, key: list[str],
               newest_by: list[str] | None = None, only_buckets: list[int] | None = None,
               only_keys: DataFrame | None = None) -> DataFrame:
    """The newest row of every key: greatest in ``newest_by``, then by version.
    ``only_keys``, distinct values of a part of the key, leaves out all other rows."""
    names = complete_versions(spark, path)
    rows = [spark.read.parquet(f"{path}/{name}").withColumn(VERSION, F.lit(i))
            for i, name in enumerate(names)]
    if only_buckets is not None:
        # single comparisons, as Parquet looks up a long list by its least and greatest value only
        wanted = reduce(Column.__or__, [F.col(BUCKET) == b for b in only_buckets], F.lit(False))
        rows = [r.where(wanted) for r in rows]
    stored = rows[0].drop(BUCKET)
    for later in rows[1:]:
        stored = stored.unionByName(later.drop(BUCKET))
    if only_keys is not None:
        # before the newest rows are found, which sorts all that is left; a semi-join
        # would be made once for every version
        stored = stored.join(only_keys, only_keys.columns).select(*stored.columns)
    if len(rows) == 1:
        return stored.drop(VERSION)
    columns = [c for c in stored.columns if c != VERSION]
    others = [c for c in columns if c not in key]
    return (stored.groupBy(*key)
            .agg(F.max_by(F.struct(*others), F.struct(*(newest_by or []), VERSION)).alias("_row"))
            .select(*key, "_row.*").select(*columns))


def write_version(df: DataFrame, path: str, bucket_by: list[str], buckets: int,
                  full: bool) -> None:
    """Write ``df`` as the table's next version.  A folder left by a run that
    stopped keeps its number and is not written again."""
    spark = df.sparkSession
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = hadoop_path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    taken = [int(f.getPath().getName().split("-")[0]) for f in fs.listStatus(root)] \
        if fs.exists(root) else []
    name = f"{max(taken, default=0) + 1:09d}-{'full' if full else 'part'}"
    (df.withColumn(BUCKET, bucket_of(bucket_by, buckets)).hint("rebalance", F.col(BUCKET))
     .sortWithinPartitions(BUCKET).write.parquet(f"{path}/{name}"))


def write_keyed(df: DataFrame, path: str, key: list[str], buckets: int,
                bucket_by: list[str] | None = None) -> None:
    """Write a keyed table whole (its first version, or a full rebuild).

    Rows are bucketed by ``bucket_by`` (default: the key); bucketing by a
    prefix of the key keeps all rows of, say, one member in one bucket."""
    write_version(df, path, bucket_by or key, buckets, full=True)


def read_for(spark: SparkSession, path: str, keys: DataFrame, key: list[str],
             bucket_by: list[str], buckets: int, newest_by: list[str] | None = None) -> DataFrame:
    """Rows of a keyed table whose ``bucket_by`` values are in ``keys``,
    reading only the buckets those values hash to."""
    wanted = [r[0] for r in keys.select(bucket_of(bucket_by, buckets).alias(BUCKET))
              .distinct().collect()]
    return read_keyed(spark, path, key, newest_by, wanted, keys.select(*bucket_by).distinct())


def upsert_keyed(updates: DataFrame, path: str, key: list[str], buckets: int,
                 newest_by: list[str] | None = None, bucket_by: list[str] | None = None
                 ) -> None:
    """Insert or replace ``updates`` (same columns as the table) by ``key``.

    A table that does not exist yet is created from the updates.  Readers that
    pass ``newest_by`` keep the row greatest in those columns, so replaying old
    updates never rolls a row back.
    """
    spark = updates.sparkSession
    versions = complete_versions(spark, path)
    write_version(updates, path, bucket_by or key, buckets, full=not versions)
    if len(versions) >= COMPACT_AFTER:
        write_keyed(read_keyed(spark, path, key, newest_by), path, key, buckets, bucket_by)
