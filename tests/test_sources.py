"""Reading and writing tables: fixed schemas, round trips in both formats,
refusing to overwrite, and a malformed CSV failing the strict read."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.errors import AnalysisException

from gymledger.schemas import ALL_TABLES, SCHEMAS
from gymledger.sources import load_table, load_tables, write_table


def test_tables_load_under_fixed_schemas(spark, odd):
    for name, df in load_tables(spark, odd).items():
        assert [(f.name, f.dataType) for f in df.schema.fields] == \
               [(f.name, f.dataType) for f in SCHEMAS[name].fields]


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_round_trip_keeps_rows_and_types(spark, odd, scratch, fmt):
    for name in ALL_TABLES:
        source = load_table(spark, odd, name)
        write_table(source, f"{scratch}/{name}.{fmt}", fmt=fmt)
        back = load_table(spark, scratch, name, fmt=fmt)
        assert back.schema == load_table(spark, odd, name).schema
        assert source.exceptAll(back).isEmpty() and back.exceptAll(source).isEmpty()


def test_csv_tells_empty_text_from_null(spark, scratch):
    rooms = spark.createDataFrame([(1, "", 5), (2, None, 5), (3, " ", None)], SCHEMAS["rooms"])
    write_table(rooms, f"{scratch}/rooms.csv", fmt="csv")
    assert sorted(load_table(spark, scratch, "rooms", fmt="csv").collect()) == sorted(rooms.collect())


def test_write_refuses_existing_path(spark, odd, scratch):
    df = load_table(spark, odd, "rooms")
    write_table(df, f"{scratch}/rooms.parquet")
    with pytest.raises(AnalysisException):
        write_table(df, f"{scratch}/rooms.parquet")


def test_malformed_csv_fails_strict_read(spark, scratch):
    os.makedirs(f"{scratch}/rooms.csv")
    with open(f"{scratch}/rooms.csv/part-0.csv", "w") as f:
        # made-up export with a capacity that is not a number
        f.write("room_id,room_name,capacity\n1,Hall,twelve\n")
    with pytest.raises(Exception):
        load_table(spark, scratch, "rooms", fmt="csv").collect()


def test_command_line_writes_a_report(scratch, sf0001):
    out = f"{scratch}/bills"
    env = {**os.environ, "PYSPARK_SUBMIT_ARGS": "--master local[2] pyspark-shell"}
    subprocess.run([sys.executable, "-m", "gymledger", "report", "member_bills", "--input",
                    sf0001, "--output", out], check=True, env=env, timeout=600,
                   cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    assert any(p.endswith(".parquet") for p in os.listdir(out))
