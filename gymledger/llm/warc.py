"""WARC archives written from and read into a chunked record table.

Pages are written as WARC/1.1 records by Spark's text writer, so archives can
live in any store Spark reaches.  A payload longer than a chunk continues in
``continuation`` records, and reading gives one row per record and chunk with
the digest and length so far: neither side holds a whole oversized record.

Of pages with equal payloads one is stored as a ``response``; the others are
``revisit`` records that refer to it and store no payload.
"""

from __future__ import annotations

import hashlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gymledger.llm.common import text_or_empty
from gymledger.session import run_dir

CHUNK_CHARS = 4 << 20
RECORD_START = "WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
# What a revisit record means: the payload is that of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNKS = ("page_id string, url string, record_type string, refers_to string, chunk_no int, "
          "is_last boolean, chunk binary, bytes_so_far long, digest_so_far string")


def base32_of_hex(digest: Column) -> Column:
    """RFC 4648 base32 of a hexadecimal digest of 40 digits: every five hex
    digits make four base32 digits."""
    groups = [F.translate(F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0"),
                          "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                          "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567") for i in range(1, 41, 5)]
    return F.concat(*groups)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html",
                   revisit_from: int = 0, chunk_chars: int = CHUNK_CHARS) -> None:
    """Write a record for every page to gzipped WARC files in ``folder``.

    Among equal payloads of at least ``revisit_from`` bytes, the page with the
    largest id is the response (all of them if the id repeats).  NULL payloads
    are empty; NULL ids are written as an empty id and sort first.  The date of a
    record is that of writing.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"),
                        F.regexp_replace(text_or_empty(url_col), r"[\x00-\x20]", "").alias("url"),
                        text_or_empty(payload_col).alias("payload"))
    rows = rows.withColumns({"sha1": F.sha1("payload"), "bytes": F.octet_length("payload")})
    stored = (rows.filter(F.col("bytes") >= revisit_from).groupBy("sha1", "bytes")
              .agg(F.max("id").alias("stored_id"), F.count("*").alias("n"))
              .filter("n > 1").drop("n"))
    rows = rows.join(stored, ["sha1", "bytes"], "left")
    revisit = F.col("stored_id").isNotNull() & ~F.col("id").eqNullSafe(F.col("stored_id"))

    chunks = F.when(revisit, 1).otherwise(
        F.greatest(F.lit(1), F.ceil(F.length("payload") / chunk_chars)))
    rows = (rows.withColumns({"revisit": revisit, "chunks": chunks.cast("int")})
            .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("chunks")))))
    first = F.col("k") == 1
    part = F.when(F.col("revisit"), "").otherwise(
        F.substring("payload", (F.col("k") - 1) * chunk_chars + 1, F.lit(chunk_chars)))
    http = F.when(first, F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Length: "), "bytes",
                                  F.lit(RECORD_END))).otherwise("")
    block = F.concat(http, part)
    own_id = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    kind = F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")
    fields = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", F.concat(own_id, F.when(first, ">").otherwise(
            F.concat(F.lit(":"), "k", F.lit(">"))))),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                    "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_of_hex(F.col("sha1")))),
        ("WARC-Profile", F.when(F.col("revisit"), SAME_PAYLOAD)),
        ("WARC-Refers-To", F.when(F.col("revisit"), F.concat(
            F.lit("<urn:page:"), "stored_id", F.lit(">")))),
        ("WARC-Segment-Number", F.when(F.col("chunks") > 1, F.col("k").cast("string"))),
        ("WARC-Segment-Origin-ID", F.when(~first, F.concat(own_id, F.lit(">")))),
        ("WARC-Segment-Total-Length", F.when((F.col("k") == F.col("chunks")) & ~first,
                                             F.col("bytes").cast("string"))),
        ("Content-Type", F.when(first, "application/http;msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    header = F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
                        for name, value in fields])
    rows.select(F.concat(F.lit(RECORD_START), header, F.lit("\r\n"), block)).write.option(
        "lineSep", RECORD_END).text(folder, compression="gzip")


class RecordReader:
    """Turns the pieces of a file between record starts into chunk rows."""

    def __init__(self, with_payload: bool):
        self.with_payload = with_payload
        self.pending = b""
        self.sha1, self.length = hashlib.sha1(), 0

    def feed(self, piece: bytes) -> tuple | None:
        """The chunk row that ``piece`` completes.  A payload may itself hold
        the text that starts a record; then more pieces belong to the record."""
        data = self.pending + piece
        head, _, rest = data.partition(RECORD_END.encode())
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n") if ": " in line)
        if not fields or len(rest) < int(fields["Content-Length"]) + len(RECORD_END):
            self.pending = data + RECORD_START.encode() if data else b""
            return None
        self.pending = b""
        return self.chunk(fields, rest[:int(fields["Content-Length"])])

    def chunk(self, fields: dict[str, str], block: bytes) -> tuple:
        kind = fields["WARC-Type"]
        if kind != "continuation":
            http, _, block = block.partition(RECORD_END.encode())
            self.sha1, self.length = hashlib.sha1(), 0
            self.kind, self.total = kind, int(http.rpartition(b": ")[2])
        self.sha1.update(block)
        self.length += len(block)
        digest = (fields["WARC-Payload-Digest"].removeprefix("sha1:") if kind == "revisit"
                  else b32encode(self.sha1.digest()).decode())
        origin = fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"])
        refers = fields.get("WARC-Refers-To")
        length = self.total if kind == "revisit" else self.length
        return (page_of(origin), fields.get("WARC-Target-URI"), self.kind,
                page_of(refers) if refers else None, int(fields.get("WARC-Segment-Number", 1)),
                length == self.total, block if self.with_payload else None, length, digest)


def page_of(record_id: str) -> str | None:
    return record_id.removeprefix("<urn:page:").removesuffix(">") or None


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The chunk table of the archives in ``folder``: one row per record and
    chunk.  The row with ``is_last`` carries the digest and length of the whole
    payload, for a revisit those of the payload it refers to."""
    names = [column.split()[0] for column in CHUNKS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = RecordReader(with_payload)
        schema = pa.schema([("page_id", pa.string()), ("url", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.string()),
                            ("chunk_no", pa.int32()), ("is_last", pa.bool_()),
                            ("chunk", pa.binary()), ("bytes_so_far", pa.int64()),
                            ("digest_so_far", pa.string())])
        for batch in batches:
            rows = [row for piece in batch.column(0) if (row := reader.feed(piece.as_py()))]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema)

    pieces = spark.read.option("lineSep", RECORD_START).text(folder)
    return pieces.select(F.col("value").cast("binary")).mapInArrow(read, CHUNKS)


def archived(pages: DataFrame, **options) -> DataFrame:
    """Write ``pages`` to new archives in the shared work folder and return
    the summary of every record as read back."""
    spark = pages.sparkSession
    folder = f"{run_dir(spark, 'warc')}/archives"
    write_archives(pages, folder, **options)
    return read_archives(spark, folder, with_payload=False).filter("is_last")
