"""Batch jobs: what they write, and that re-running them is safe."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gymledger.sources import keyed


def test_upsert_ignores_a_version_that_was_never_finished(spark, scratch):
    path, rows = f"{scratch}/keyed", "id long, v string"
    keyed.upsert_keyed(spark.createDataFrame([(1, "a"), (2, "b")], rows), path, ["id"], 4)
    keyed.upsert_keyed(spark.createDataFrame([(2, "lost"), (3, "lost")], rows), path, ["id"], 4)
    last = keyed.complete_versions(spark, path)[-1]
    os.rename(f"{path}/{last}/_SUCCESS", f"{path}/{last}/_stopped")
    current = lambda: sorted(map(tuple, keyed.read_keyed(spark, path, ["id"]).collect()))
    assert current() == [(1, "a"), (2, "b")]
    keyed.upsert_keyed(spark.createDataFrame([(2, "c"), (3, "d")], rows), path, ["id"], 4)
    assert current() == [(1, "a"), (2, "c"), (3, "d")]


def test_small_upsert_adds_one_file_and_reads_only_its_keys(spark, scratch):
    path, key = f"{scratch}/small", ["id", "part"]
    table = spark.range(500).select("id", F.lit(1).alias("part"), F.lit("old").alias("v"))
    keyed.write_keyed(table, path, key, 64, bucket_by=["id"])
    keyed.upsert_keyed(table.where("id < 200").withColumn("v", F.lit("new")), path, key, 64, bucket_by=["id"])
    last = keyed.complete_versions(spark, path)[-1]
    assert len(list(Path(path, last).rglob("*.parquet"))) == 1
    wanted = spark.createDataFrame([(7,), (7,), (300,), (900,)], "id long")
    found = keyed.read_for(spark, path, wanted, key, ["id"], 64)
    assert sorted(map(tuple, found.collect())) == [(7, 1, "new"), (300, 1, "old")]
