"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gymledger.session import run_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared work folder and
    return it read back: later steps neither recompute it nor depend on the
    executors that made it."""
    return df.sparkSession.read.schema(df.schema).parquet(staged_path(df, purpose))


# Folders that this process has staged tables in.
_made: set[str] = set()


def discard(*tables: DataFrame) -> None:
    """Delete staged tables that nothing reads any more."""
    for table in tables:
        context = table.sparkSession.sparkContext
        for folder in {file.rsplit("/", 1)[0] for file in table.inputFiles()}:
            path = context._jvm.org.apache.hadoop.fs.Path(folder)
            if path.toUri().getPath() in _made:
                path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def staged_path(df: DataFrame, purpose: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` to a new folder in the shared work folder; its path."""
    path = f"{run_dir(df.sparkSession, purpose)}/rows"
    df.write.partitionBy(*partition_by).parquet(path)
    _made.add(df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path).toUri().getPath())
    return path


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply session settings for the duration of a block."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def text_or_empty(name: str) -> Column:
    """A text column with NULL read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))
