"""Load the snapshot tables under fixed schemas and write tables or results.

A table ``name`` lives at ``<root>/<name>.<format>``: a single file or a folder
of part files, as Spark writes it.  Schemas are never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from gymledger.schemas import ALL_TABLES, SCHEMAS

# Stands for a quoted empty field while CSV is read, which is text and not NULL.
EMPTY_TEXT = "\ue000"
_SUFFIX = {"parquet": "parquet", "csv": "csv", "json": "json", "orc": "orc"}


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{_SUFFIX.get(fmt, fmt)}"


def load_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table under its fixed schema.

    CSV is read with a header line, empty fields as NULL, quoted empty ones as
    empty text, and FAILFAST, so a malformed line stops the read rather than
    becoming a silent NULL.
    """
    reader = spark.read.schema(SCHEMAS[name]).format(fmt)
    if fmt == "csv":
        reader = (reader.option("header", "true").option("mode", "FAILFAST")
                  .option("multiLine", "true").option("escape", '"')
                  .option("emptyValue", EMPTY_TEXT))
    rows = reader.load(table_path(root, name, fmt))
    texts = [f.name for f in SCHEMAS[name].fields if isinstance(f.dataType, StringType)]
    return rows.replace(EMPTY_TEXT, "", subset=texts) if fmt == "csv" and texts else rows


def load_tables(spark: SparkSession, root: str, names: list[str] | None = None,
                fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read the named tables (all nine by default) from ``root``."""
    return {n: load_table(spark, root, n, fmt) for n in (names or ALL_TABLES)}


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Persist a table or a result; refuses to overwrite unless asked."""
    writer = df.write.format(fmt).mode(mode)
    if fmt == "csv":
        writer = (writer.option("header", "true").option("escape", '"')
                  .option("ignoreLeadingWhiteSpace", "false")
                  .option("ignoreTrailingWhiteSpace", "false"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
