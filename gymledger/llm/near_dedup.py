"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles.  Every permutation of the hashed
shingles gives two sketch values, its minimum and its maximum, so half as many
permutations are evaluated as with minima alone.  Runs of sketch values are
bands; documents that share a band are candidates and are linked only after
their full sets have been compared.

A group of copies may hold a large part of all documents, so documents that
are already in one group are not paired with each other.  Equal sets are
merged first.  In each band bucket all documents are compared with the one
that shares most bands with others, the centre of its group.  Further rounds
take new centres among the documents that have not been one, four times as many
each time, and compare them with the documents of other groups.  A bucket is
done when those left are all in one group: every two of its documents are then
linked, directly or through others, or have been compared.

Most documents of a bucket that stay apart are told apart without their sets.
Each set has a bit vector of parities: a shingle turns over one bit.  Two vectors
differ in no more bits than the sets in shingles, so a pair whose vectors differ
too much is no link, and the join that looks for pairs leaves it out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gymledger.llm.common import discard, session_conf, staged, text_or_empty
from gymledger.llm.exact_dedup import file_backed, place

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# 2 x 96 sketch values in 32 bands of 6: a pair of similarity 0.8 shares no
# band with probability 6e-5, one of 0.85 with 3e-7.
PERMUTATIONS, BANDS = 96, 32
# Parities of a set, in 64-bit words.
PARITY_WORDS = 16

MULTIPLIERS, OFFSETS = np.random.default_rng(20240229).integers(
    0, 1 << 63, (2, PERMUTATIONS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words, ASCII
    letters in lower case; a shorter text is one run, an empty one none."""
    found = text.encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    length = min(words, len(hashes))
    if not length:
        return hashes
    runs = np.full(len(hashes) - length + 1, length, np.uint64)
    for i in range(length):
        runs = (runs ^ hashes[i:i + len(runs)]) * MIX
        runs ^= runs >> np.uint64(31)
    return np.unique(runs)


def band_hashes(shingled: np.ndarray) -> np.ndarray:
    """One hash per band of the sketch of a non-empty set of shingles."""
    lows, highs = [], []
    for start in range(0, len(shingled), 4096):
        part = shingled[start:start + 4096] * MULTIPLIERS[:, None] + OFFSETS[:, None]
        lows.append(part.min(axis=1))
        highs.append(part.max(axis=1))
    sketch = np.concatenate([np.min(lows, axis=0), np.max(highs, axis=0)])
    bands = np.arange(BANDS, dtype=np.uint64)
    for row in sketch.reshape(-1, BANDS):
        bands = (bands ^ row) * MIX
        bands ^= bands >> np.uint64(29)
    return bands


def parities(shingled: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each bit."""
    bits = 64 * PARITY_WORDS
    odd = np.bincount((shingled >> np.uint64(40)).astype(np.int64) % bits, minlength=bits) % 2
    return np.packbits(odd.astype(bool)).view(np.int64)


def may_be_similar(a: Column, b: Column, percent: int) -> Column:
    """False only if two sets, given as (n_shingles, parities), are not similar
    enough for certain."""
    apart = reduce(Column.__add__, [F.bit_count(a["parities"][i].bitwiseXOR(b["parities"][i]))
                                    for i in range(PARITY_WORDS)])
    n_a, n_b = a["n_shingles"], b["n_shingles"]
    return ((100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b))
            & ((100 + percent) * apart <= (100 - percent) * (n_a + n_b)))


def sketches(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """Per row its id, locator, number of shingles, digest of the set, band
    hashes and parities, with a number ``node`` for the row."""
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                found = shingles(text, words)
                rows.append((len(found), blake2b(found.tobytes(), digest_size=16).digest(),
                             band_hashes(found).view(np.int64) if len(found) else [],
                             parities(found)))
            yield pd.DataFrame(rows, columns=["n_shingles", "set", "bands", "parities"])

    file, row = place(docs)
    made = F.pandas_udf(sketch, "n_shingles long, set binary, bands array<long>, parities array<long>")(
        text_or_empty(text_col))
    return staged(docs.select(F.col(id_col).alias("id"), file.alias("file"), row.alias("row"),
                              made.alias("sketch"))
                  .select("id", "file", "row", "sketch.*")
                  .withColumn("node", F.monotonically_increasing_id()), "sketches")


def bucket_members(sketched: DataFrame) -> DataFrame:
    """Band buckets of two or more distinct sets: ``band``, ``node`` and the
    node's ``weight``, larger the more and the larger buckets it is in."""
    distinct = (sketched.filter("n_shingles > 0").groupBy("set")
                .agg(F.min(F.struct("node", "n_shingles", "bands")).alias("first")))
    banded = staged(distinct.select("first.node", F.explode("first.bands").alias("band")), "bands")
    shared = banded.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    members = staged(banded.join(shared, "band"), "buckets")
    discard(banded)
    weights = members.groupBy("node").agg(F.sum(F.log2("size")).alias("weight"))
    weighted = staged(members.join(weights, "node").select("band", "node", "weight"),
                      "weighted-buckets")
    discard(members)
    return weighted


def shingle_sets(docs: DataFrame, sketched: DataFrame, members: DataFrame, text_col: str,
                 words: int) -> DataFrame:
    """The full shingle sets of the documents in ``members``."""
    def pack(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(text, words).tobytes() for text in texts], dtype=object)

    file, row = place(docs)
    wanted = sketched.select("node", "file", "row", "n_shingles").join(members, "node", "left_semi")
    texts = docs.select(file.alias("file"), row.alias("row"), text_or_empty(text_col).alias("text"))
    return staged(texts.join(wanted, ["file", "row"]).select(
        "node", "n_shingles", F.pandas_udf(pack, "binary")("text").alias("shingles")), "shingles")


def heaviest(rows: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` rows of each bucket, as ``band`` and ``centre``."""
    part = F.pmod(F.xxhash64("node"), F.lit(most))
    return rows.groupBy("band", part.alias("part")).agg(
        F.max(F.struct("weight", -F.col("node"), "node", "label")).alias("centre")).drop("part")


def new_centres(waiting: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` centres of each bucket whose ``waiting`` documents are in
    more than one group.  The group with most of them provides none, as its
    documents are compared with all the others by the others' turns."""
    groups = waiting.groupBy("band", "label").agg(F.count("*").alias("n"))
    largest = groups.groupBy("band").agg(F.max(F.struct("n", "label")).alias("largest"))
    outside = waiting.join(largest, "band").filter(F.col("label") != F.col("largest.label"))
    return staged(heaviest(outside, most), "centres")


def first_candidates(members: DataFrame, centres: DataFrame, facts: DataFrame, percent: int
                     ) -> DataFrame:
    """Pairs (a, b) of a bucket's centre and its other documents."""
    pairs = (members.join(centres, "band").filter(F.col("node") != F.col("centre.node"))
             .select(F.col("centre.node").alias("a"), F.col("node").alias("b")).distinct())
    return (pairs.join(facts.toDF("a", "facts_a"), "a").join(facts.toDF("b", "facts_b"), "b")
            .filter(may_be_similar(F.col("facts_a"), F.col("facts_b"), percent)).select("a", "b"))


def candidates(waiting: DataFrame, centres: DataFrame, facts: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a centre and a waiting document of its bucket that are in
    different groups and may be similar."""
    here = waiting.join(facts, "node").alias("here")
    there = (centres.select("band", "centre.node", "centre.label").join(facts, "node")).alias("there")
    pair = ((F.col("here.band") == F.col("there.band")) & (F.col("here.label") != F.col("there.label"))
            & may_be_similar(F.col("here.facts"), F.col("there.facts"), percent))
    return here.join(there, pair).select(F.col("there.node").alias("a"), F.col("here.node").alias("b")) \
        .distinct()


def without(waiting: DataFrame, centres: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents of each bucket that have not been a centre, with their
    present groups."""
    done = centres.select("band", F.col("centre.node").alias("node"))
    return staged(waiting.select("band", "node", "weight").join(done, ["band", "node"], "left_anti")
                  .join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")),
                  "waiting")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        found = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            found.append(100 * both >= percent * (len(a) + len(b) - both))
        return pd.Series(found, dtype=bool)

    pairs = staged(pairs, "pairs")
    if pairs.isEmpty():
        return pairs
    named = pairs.select("a").union(pairs.select("b")).distinct().toDF("node")
    wanted = sets.join(named, "node", "left_semi")

    def side(name: str) -> DataFrame:
        return wanted.select(F.col("node").alias(name), F.col("shingles").alias(f"set_{name}"))

    with session_conf(pairs.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        links = staged(pairs.join(side("b"), "b").join(side("a"), "a")
                       .filter(F.pandas_udf(similar, "boolean")("set_a", "set_b"))
                       .select("a", "b"), "links")
    discard(pairs)
    return links


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node it is linked to, directly or
    through others: each round takes the smallest label next to a node, then
    the label that this label has itself, which halves long chains."""
    both = links.select("a", "b").union(links.select("b", "a"))
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")) \
        .withColumn("label", F.least("node", "label"))
    labels = staged(labels, "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        step = labels.join(near, "node").select("node", F.col("label").alias("old"),
                                                F.least("label", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("label").alias("jump"))
        moved = staged(step.join(jump, "next").select(
            "node", "old", F.least("next", "jump").alias("label")), "labels")
        discard(labels)
        labels = moved.select("node", "label")
        if moved.filter("label != old").isEmpty():
            return labels


def groups(members: DataFrame, sketched: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``label`` of the documents linked with another one."""
    facts = sketched.select("node", F.struct("n_shingles", "parities").alias("facts"))
    waiting, most = members.withColumn("label", F.col("node")), 1
    centres = staged(heaviest(waiting, most), "centres")
    links = confirmed(first_candidates(waiting, centres, facts, percent), sets, percent)
    labels = components(links)
    while True:
        before, most = (waiting, centres), 4 * most
        waiting = without(waiting, centres, labels)
        discard(*before)
        centres = new_centres(waiting, most)
        if centres.isEmpty():
            return labels
        more = confirmed(candidates(waiting.drop("weight"), centres, facts, percent), sets, percent)
        if not more.isEmpty():
            links = links.union(more)
            discard(labels)
            labels = components(links)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The group of every document: rows are linked when their shingle sets
    have a Jaccard similarity of at least ``percent`` in a hundred.

    Returns one row per input row: ``id``, its locator ``file`` and ``row``,
    ``n_shingles``, ``component_id`` (the smallest id reachable over links) and
    ``kept``, true for one row of each group.  NULL, empty and blank texts are
    linked with nothing.  A NULL id sorts first.
    """
    docs = file_backed(docs)
    sketched = sketches(docs, id_col, text_col, words)
    members = bucket_members(sketched)
    sets = shingle_sets(docs, sketched, members, text_col, words)
    labels = groups(members, sketched, sets, percent)
    discard(sets)

    first = sketched.filter("n_shingles > 0").groupBy("set").agg(F.min("node").alias("twin"))
    grouped = (sketched.drop("bands", "parities")
               .join(first, (sketched["set"] == first["set"]) & (sketched["n_shingles"] > 0), "left")
               .drop(first["set"])
               .join(labels.withColumnRenamed("node", "twin"), "twin", "left")
               .withColumn("label", F.coalesce("label", "twin", "node")))
    smallest = grouped.groupBy("label").agg(F.min(F.struct("id", "node")).alias("smallest"))
    return grouped.join(smallest, "label").select(
        "id", "file", "row", "n_shingles", F.col("smallest.id").alias("component_id"),
        (F.col("node") == F.col("smallest.node")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         words: int = SHINGLE_WORDS,
                         percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` with one row of every group of near-duplicates."""
    docs = file_backed(docs)
    copies = near_duplicates(docs, id_col, text_col, words, percent).filter("not kept")
    file, row = place(docs)
    return docs.join(copies, (file == copies["file"]) & (row == copies["row"]), "left_anti")
