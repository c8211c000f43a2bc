"""WARC archives: exact round trips and digests against hashlib."""

from __future__ import annotations

import base64
import hashlib
from datetime import datetime

from pyspark.sql import functions as F

from gymledger.llm import warc

PAGES = [(1, "http://a/", "<p>same</p>"), (2, "http://b/", "<p>same</p>"), (3, None, None),
         (4, "http://c d/\r\n", ""), (5, "u", "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\ny"),
         (6, "u", "é🙂\n" * 40), (7, "u", "WARC/1.1\r\nWARC/1.1\r\n"), (8, "u", "tail\r\n\r\n"),
         (9, "u", "once"), (9, "u", "once")]


def expected(revisit_from=0):
    rows = []
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        last = max(p for p, _, h in PAGES if (h or "") == (html or ""))
        revisit = last != page_id and len(data) >= revisit_from
        rows.append((str(page_id), len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     "revisit" if revisit else "response", str(last) if revisit else None))
    return sorted(rows, key=str)


def summary(df):
    return sorted(((r.page_id, r.bytes_so_far, r.digest_so_far, r.record_type, r.refers_to)
                   for r in df.collect()), key=str)


def test_records_read_back(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn(
        "sha1", F.lit("clash")).repartition(2)
    assert summary(warc.archived(pages)) == expected()
    assert summary(warc.archived(pages, revisit_from=5)) == expected(5)
    assert summary(warc.archived(pages, chunk_chars=7)) == expected()
    assert warc.archived(pages.filter("false")).count() == 0


def test_payloads_survive_chunking(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/w", chunk_chars=9, revisit_from=1 << 40)
    parts = {}
    for r in warc.read_archives(spark, f"{scratch}/w").orderBy("chunk_no").collect():
        parts[r.page_id] = parts.get(r.page_id, b"") + r.chunk
    want = {str(p): (h or "").encode() for p, _, h in PAGES}
    want["9"] *= 2
    assert parts == want


def test_every_record_has_the_required_fields(spark, scratch):
    pages = spark.createDataFrame(PAGES[:4], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/f", chunk_chars=9)
    records = spark.read.option("lineSep", warc.RECORD_START).text(f"{scratch}/f").collect()
    heads = [dict(line.split(": ", 1) for line in r.value.split(warc.RECORD_END)[0].split("\r\n"))
             for r in records if r.value]
    assert {h["WARC-Type"] for h in heads} == {"response", "revisit", "continuation"}
    for head in heads:
        assert {"WARC-Record-ID", "WARC-Date", "Content-Length"} <= head.keys()
        datetime.strptime(head["WARC-Date"], "%Y-%m-%dT%H:%M:%SZ")
        assert ("WARC-Profile" in head) == (head["WARC-Type"] == "revisit")
        assert ("Content-Type" in head) == (head["WARC-Type"] != "continuation")
