"""Removal of runs of lines that an earlier document already has.

The lines of a document are hashed and winnowed: of every window of lines the
smallest hash is a fingerprint, so two equal runs of at least a window share
one at the same place.  Fingerprints that occur once are done with.  Around
the others the match is extended both ways to the whole window, and a window
that occurs earlier marks its lines; marked windows that touch make up the
later run, which is cut out.  A long line, often a whole paragraph, is a window
by itself.

Everything is grouped by hash with counts and minima that combine within
tasks, and no two occurrences are ever paired, so a line that is everywhere
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gymledger.llm.common import staged, text_or_empty
from gymledger.llm.exact_dedup import file_backed, place

# Lines a repeated run needs, which is also the winnowing window.
RUN_LINES = 2
# Words that make a single line long enough to be a run by itself.
LONG_LINE_WORDS = 50


def windows(lines: Column, size: int) -> Column:
    """Every window of ``size`` lines and every long line: its first and last
    line, its fingerprint (the smallest line hash) and a 128-bit hash of all
    of its lines."""
    def window(start: Column, length: int) -> Column:
        inside = F.slice(lines, start + 1, length)
        return F.struct(start.alias("start"), (start + length - 1).alias("end"),
                        F.array_min(F.transform(inside, lambda line: F.xxhash64(line)))
                        .alias("fingerprint"),
                        F.md5(F.to_json(inside)).alias("extended"))

    starts = F.sequence(F.lit(0), F.size(lines) - 1)
    full = F.filter(starts, lambda i: i + size <= F.size(lines))
    long = F.filter(starts, lambda i: F.regexp_count(F.get(lines, i), F.lit(r"\S+"))
                    >= LONG_LINE_WORDS)
    return F.concat(F.transform(full, lambda i: window(i, size)),
                    F.transform(long, lambda i: window(i, 1)))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   run_lines: int = RUN_LINES) -> DataFrame:
    """``file``, ``row`` and ``repeated`` (sorted line numbers from 0) of each
    document with lines in a run of at least ``run_lines`` lines, or one long
    line, that also starts earlier: in a smaller id, or higher up in the same
    document."""
    file, row = place(docs)
    lines = F.split(text_or_empty(text_col), "\n", -1)
    found = staged(docs.select(F.col(id_col).alias("id"), file.alias("file"), row.alias("row"),
                               lines.alias("lines"))
                   .select("id", "file", "row", F.inline(windows(F.col("lines"), run_lines))),
                   "line-windows")
    shared = found.groupBy("fingerprint").agg(F.count("*").alias("n")).filter("n > 1")
    matched = found.join(shared.drop("n"), "fingerprint", "left_semi")
    where = F.struct("id", "file", "row", "start")
    first = (matched.groupBy("extended").agg(F.min(where).alias("first"), F.count("*").alias("n"))
             .filter("n > 1").drop("n"))
    later = matched.join(first, "extended").filter(where != F.col("first"))
    return later.groupBy("file", "row").agg(F.array_sort(F.array_distinct(F.flatten(
        F.collect_list(F.sequence("start", "end"))))).alias("repeated"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        run_lines: int = RUN_LINES) -> DataFrame:
    """``docs`` without repeated runs of lines, and with the column
    ``removed_lines`` that lists the line numbers cut out.

    Runs are judged on the input, not on what is left.  Lines end at a line
    feed.  NULL texts stay NULL; a text whose lines all repeat becomes empty.
    Rows that repeat an id and a text are ordered by their place in the files.
    """
    docs = file_backed(docs)
    repeated = repeated_lines(docs, id_col, text_col, run_lines)
    file, row = place(docs)
    removed = F.coalesce(repeated["repeated"], F.array().cast("array<int>"))
    text = docs[text_col]
    left = F.array_join(F.filter(F.split(text, "\n", -1),
                                 lambda line, i: ~F.array_contains(removed, i)), "\n")
    columns = [F.when(repeated["repeated"].isNull(), text).otherwise(left).alias(c)
               if c == text_col else docs[c] for c in docs.columns if c != "removed_lines"]
    return docs.join(repeated, (file == repeated["file"]) & (row == repeated["row"]), "left") \
        .select(*columns, removed.alias("removed_lines"))
