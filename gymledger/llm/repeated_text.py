"""Removal of byte strings that occur earlier in the corpus.

Every position whose next ``LENGTH`` bytes also start earlier is found by
ordering suffixes to that depth, one bucket of the order at a time, so the disk
in use depends on a bucket and not on the corpus:

* Documents are packed in order of their id into blocks of a few megabytes.
  A place in the corpus is a block and an offset, and blocks exchange packed
  arrays instead of a row per suffix.
* A difference cover samples positions by their remainder modulo ``PERIOD``.
  For any two positions some shift below ``PERIOD`` puts both on the sample, so
  two equal strings of ``LENGTH`` bytes always share an equal sampled string.
  Text without a repeated sample in reach is settled: nothing there can repeat,
  and its suffixes are never sorted.
* The suffixes left are sorted by fingerprint.  Of equal ones, the first in the
  corpus stays.

A block sends each string once, however often it holds it, so a string that a
third of all documents share is no large group anywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gymledger.llm.common import discard, session_conf, staged, text_or_empty
from gymledger.llm.exact_dedup import file_backed, place

LENGTH = 100
# Powers of two modulo 73: every difference modulo 73 occurs between two.
PERIOD, COVER = 73, sorted(pow(2, k, 73) for k in range(9))
SAMPLE_LENGTH = LENGTH - PERIOD + 1
# Bytes of text in a block, of blocks in a task, and of fingerprints in a part
# of a bucket when every suffix is in question.
BLOCK_BYTES, TASK_BYTES, PART_BYTES = 2 << 20, 32 << 20, 64 << 20
# Buckets of the order that are sorted one after the other.
BUCKETS = 4
SEGMENT = 1 << 16
BYTE_CODES = np.random.default_rng(73).integers(0, 1 << 63, 256, dtype=np.uint64)
MIX = np.uint64(0x9E3779B97F4A7C15)

CONF = {
    # A batch holds few blocks, as each is large.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
    # The shuffled part of a bucket goes when the bucket is done.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def string_hashes(data: bytes, length: int) -> np.ndarray:
    """Two 64-bit hashes for every position: one of its ``length`` bytes, built
    by joining hashes of half the length, and one of the first of these parts."""
    hashes = part = BYTE_CODES[np.frombuffer(data, np.uint8)]
    done = 1
    while done < length:
        step = min(done, length - done)
        joined = hashes[:-step] * MIX
        joined ^= joined >> np.uint64(29)
        hashes, part, done = joined + hashes[step:], hashes, done + step
    return np.stack([hashes, part[:len(hashes)]], axis=1)


def fingerprints(data: bytes, at: np.ndarray) -> np.ndarray:
    """Both hashes of the strings of ``LENGTH`` bytes at the sorted positions ``at``."""
    found = [np.empty((0, 2), np.uint64)]
    edges = np.searchsorted(at, np.arange(0, len(data) + SEGMENT, SEGMENT))
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        if low < high:
            start = i * SEGMENT
            hashes = string_hashes(data[start:start + SEGMENT + LENGTH - 1], LENGTH)
            found.append(hashes[at[low:high] - start])
    return np.concatenate(found)


def sample_hashes(data: bytes, at: np.ndarray) -> np.ndarray:
    """One hash of the sampled string at each position, taken in words of eight
    bytes; a collision only leaves more suffixes to sort."""
    hashes = np.full(len(at), SAMPLE_LENGTH, np.uint64)
    if len(at):
        words = np.ndarray(len(data) - 7, "<u8", data, 0, 1)
        for offset in (*range(0, SAMPLE_LENGTH - 7, 8), SAMPLE_LENGTH - 8):
            hashes = (hashes ^ words[at + offset]) * MIX
            hashes ^= hashes >> np.uint64(29)
    return hashes.reshape(-1, 1)


def ordered(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of fingerprints, them in that order, and which differ from the
    one before."""
    def sort(order: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        in_order = prints[order]
        return order, in_order, in_order[1:] != in_order[:-1]

    order, in_order, differs = sort(np.argsort(prints[:, 0]))
    if (differs[:, -1] & ~differs[:, 0]).any():
        order, in_order, differs = sort(np.lexsort(prints.T[::-1]))
    first = np.ones(min(1, len(order)), bool)
    return order, in_order, np.concatenate((first, differs[:, 0] | differs[:, -1]))


def again(order: np.ndarray, new: np.ndarray, group: np.ndarray, first_too: bool) -> np.ndarray:
    """Which of the ordered fingerprints have an equal one at a smaller place
    (at any other, with ``first_too``)."""
    starts = np.flatnonzero(new)
    if first_too:
        return (np.diff(starts, append=len(order)) > 1)[group]
    return order != np.minimum.reduceat(order, starts)[group]


def part_of(prints: np.ndarray, parts: int) -> np.ndarray:
    """The part of the order, from 0, that each fingerprint falls into."""
    return ((prints[:, 0] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in one of the ranges."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(depth[:size]) > 0


def fitting(lengths: np.ndarray, size: int) -> np.ndarray:
    """Which places of a block start ``size`` bytes of a document that has at
    least ``LENGTH``."""
    ends = np.cumsum(lengths)
    long = lengths >= LENGTH
    return covered(int(lengths.sum()), (ends - lengths)[long], ends[long] - size + 1)


def samples(data: bytes, lengths: np.ndarray, near: bytes | None
            ) -> tuple[np.ndarray, np.ndarray]:
    """Positions of a block on the difference cover, and their hashes."""
    cover = np.zeros(PERIOD, bool)
    cover[COVER] = True
    fit = fitting(lengths, SAMPLE_LENGTH)
    at = np.flatnonzero(fit & np.resize(cover, len(fit)))
    return at, sample_hashes(data, at)


def suffixes(data: bytes, lengths: np.ndarray, near: bytes | None
             ) -> tuple[np.ndarray, np.ndarray]:
    """Positions of a block that start ``LENGTH`` bytes and have a repeated
    sample in reach, and their fingerprints."""
    fit = fitting(lengths, LENGTH)
    at = np.flatnonzero(fit & np.unpackbits(np.frombuffer(near, np.uint8), count=len(fit))
                        .astype(bool))
    return at, fingerprints(data, at)


def near_samples(size: int, samples: np.ndarray) -> bytes:
    """One bit per place: whether a string there would hold one of the samples."""
    return np.packbits(covered(size, np.maximum(samples - PERIOD + 1, 0), samples + 1)).tobytes()


def repeated(at: np.ndarray, prints: np.ndarray, marks: bytes, first_too: bool) -> np.ndarray:
    """The positions of ``at`` whose string another block has, as ``marks`` say
    for each string, or this block has before (or anywhere, with ``first_too``)."""
    if not len(at):
        return at
    order, _, new = ordered(prints)
    group = np.cumsum(new) - 1
    elsewhere = np.frombuffer(marks, np.uint8).astype(bool)[group]
    found = np.zeros(len(at), bool)
    found[order] = elsewhere | again(order, new, group, first_too)
    return at[found]


def exchange(blocks: DataFrame, find: Callable, parts: int, first_too: bool) -> DataFrame:
    """``block`` and ``marks``: for each distinct string that ``find`` gives for
    the block, in order of fingerprint, whether an earlier block has it too (any
    other block, with ``first_too``)."""
    hashes = 1 if find is samples else 2

    def send(bucket: int) -> Callable:
        low, high = bucket * parts // BUCKETS, (bucket + 1) * parts // BUCKETS

        def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for block, data, lengths, near in batch.itertuples(index=False):
                    _, prints = find(data, lengths, near)
                    part = part_of(prints, parts)
                    _, prints, new = ordered(prints[(part >= low) & (part < high)])
                    prints = prints[new]
                    edges = np.searchsorted(part_of(prints, parts), np.arange(low, high + 1))
                    rows = [(low + i, block, prints[a:b].tobytes())
                            for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
                    yield pd.DataFrame(rows, columns=["part", "block", "strings"])
        return strings

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block")
        order, _, new = ordered(np.frombuffer(b"".join(rows["strings"]), np.uint64)
                                .reshape(-1, hashes))
        marks = np.empty(len(order), np.uint8)
        marks[order] = again(order, new, np.cumsum(new) - 1, first_too)
        ends = np.cumsum(rows["strings"].str.len().to_numpy() // (8 * hashes))
        packed = marks.tobytes()
        return pd.DataFrame({"part": rows["part"], "block": rows["block"],
                             "marks": [packed[a:b] for a, b in zip([0, *ends], ends)]})

    found = [staged(blocks.select("block", "data", "lengths", "near")
                    .mapInPandas(send(bucket), "part long, block long, strings binary")
                    .groupBy("part").applyInPandas(compare, "part long, block long, marks binary"),
                    "string-marks") for bucket in range(BUCKETS)]
    return reduce(DataFrame.union, found).groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("part", "marks")))["marks"].alias("marks"))


def packed(texts: DataFrame, tasks: int) -> DataFrame:
    """Documents in order of their id as blocks, numbered in that order:
    ``data``, and ``ids`` and ``lengths`` of the documents in it."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, data, size = [], [], 0
        for batch in batches:
            for id_, text in zip(batch["id"], batch["data"]):
                ids.append(id_)
                data.append(text)
                size += len(text)
                if size >= BLOCK_BYTES:
                    yield block(ids, data)
                    ids, data, size = [], [], 0
        if ids:
            yield block(ids, data)

    def block(ids: list[int], data: list[bytes]) -> pd.DataFrame:
        return pd.DataFrame({"data": [b"".join(data)], "ids": [ids],
                             "lengths": [[len(text) for text in data]]})

    order = ["id", "file", "row"]
    return staged(texts.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
                  .select("id", "data")
                  .mapInPandas(pack, "data binary, ids array<long>, lengths array<long>")
                  .withColumns({"block": F.monotonically_increasing_id(),
                                "near": F.lit(None).cast("binary")}), "text-blocks")


def with_near(blocks: DataFrame, marks: DataFrame) -> DataFrame:
    """The blocks with ``near``, the places that have a repeated sample in reach."""
    def near(data: pd.Series, lengths: pd.Series, marks: pd.Series) -> pd.Series:
        return pd.Series([near_samples(len(d), repeated(*samples(d, n, None), joined(m), True))
                          for d, n, m in zip(data, lengths, marks)], dtype=object)

    return staged(blocks.drop("near").join(marks, "block", "left").withColumn(
        "near", F.pandas_udf(near, "binary")("data", "lengths", "marks")).drop("marks"),
        "text-blocks")


def joined(marks: np.ndarray | None) -> bytes:
    return b"" if marks is None else b"".join(marks)


def cut(data: bytes, starts: np.ndarray) -> tuple[bytes, list[int]]:
    """What is left without the strings at ``starts``, and the removed runs as
    flat ``[start, end, ...]``."""
    removed = covered(len(data), starts, starts + LENGTH)
    edges = np.flatnonzero(np.diff(np.concatenate(([0], removed, [0]))))
    return np.frombuffer(data, np.uint8)[~removed].tobytes(), edges.tolist()


def without_repeated(blocks: DataFrame, marks: DataFrame) -> DataFrame:
    """The documents of the blocks, cut."""
    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data, ids, lengths, near, marks in batch.itertuples(index=False):
                starts = repeated(*suffixes(data, lengths, near), joined(marks), False)
                ends = np.cumsum(lengths)
                edges = np.searchsorted(starts, np.concatenate(([0], ends)))
                rows = [(id_, n, *cut(data[end - n:end], starts[a:b] - (end - n)))
                        for id_, n, end, a, b in zip(ids, lengths, ends, edges, edges[1:])]
                yield pd.DataFrame(rows, columns=["id", "n_bytes", "kept", "removed"])

    return staged(blocks.join(marks, "block", "left")
                  .select("data", "ids", "lengths", "near", "marks")
                  .mapInPandas(documents, "id long, n_bytes long, kept binary, removed array<int>"),
                  "cut-documents")


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the bytes of strings that also start earlier, in
    a smaller id or higher up in the same document.

    Returns one row per input row: ``id``, ``n_bytes``, ``kept`` (the bytes
    left, as binary, since a cut may fall within a character) and ``removed``,
    the removed runs as flat ``[start, end, ...]`` byte offsets.  Strings are
    judged on the input and never span documents.  NULL texts are empty; rows
    that repeat an id are ordered by their place in the files, and a NULL id
    comes first, as the smallest number.
    """
    docs = file_backed(docs)
    file, row = place(docs)
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"),
                        file.alias("file"), row.alias("row"),
                        text_or_empty(text_col).cast("binary").alias("data"))
    spark = docs.sparkSession
    size = texts.agg(F.sum(F.length("data").cast("long"))).first()[0] or 0
    tasks = max(2 * spark.sparkContext.defaultParallelism, size // TASK_BYTES)
    parts = BUCKETS * (1 + 16 * size // (BUCKETS * PART_BYTES))
    with session_conf(spark, CONF):
        plain = packed(texts, tasks)
        marks = exchange(plain, samples, parts, True)
        blocks = with_near(plain, marks)
        discard(plain, marks)
        marks = exchange(blocks, suffixes, parts, False)
        left = without_repeated(blocks, marks)
        discard(blocks, marks)
    return left
