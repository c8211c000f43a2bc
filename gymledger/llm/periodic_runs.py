"""Runs of periodic text: stretches of words that repeat with a fixed period,
such as a sentence that a generator or a broken page writes over and over.

In a run of period q at least 2q words equal the word q places further on, so
some k-gram with k <= 2q recurs at lag q.  K-grams of twice the length are
indexed level by level, each level for the lags from half its length up to its
length.  A k-gram that recurs more often than every k/3 words is itself part of
a run of a smaller period, and another k-gram of the longer run is not; so each
place only needs pairing with its next three occurrences.  A pair is a seed: it
is extended both ways along its lag while the words match.  For every lag a
table holds how far the text has been covered, and seeds before that place are
not extended again.

The index only proposes seeds; words are compared exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gymledger.llm.common import text_or_empty

MIN_LENGTH, MIN_REPEATS = 24, 3
# Words indexed at once; a longer text is indexed by itself.
WORDS_AT_ONCE = 200_000
NEXT_OCCURRENCES = (1, 2, 3)
MIX = np.uint64(0x9E3779B97F4A7C15)


def joined(grams: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the grams of twice the size."""
    both = (grams[:-size] ^ (grams[size:] + (grams[:-size] << np.uint64(7)))) * MIX
    return both ^ (both >> np.uint64(31))


def seeds(codes: np.ndarray, shortest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lags and places at which a k-gram recurs, by ascending ranges of lags.
    ``shortest`` is the overlap that every run guarantees."""
    grams, size = codes.astype(np.uint64) * MIX, 1
    while 2 * size <= shortest and len(grams) > size:
        grams, size = joined(grams, size), 2 * size
    places, lowest = np.arange(len(grams)), 1
    while len(places) > 1:
        order = np.argsort(grams[places], kind="stable")
        at = places[order]
        keys = grams[at]
        repeated = np.zeros(len(at), bool)
        lags, starts = [], []
        for step in NEXT_OCCURRENCES:
            same = keys[step:] == keys[:-step]
            repeated[step:] |= same
            repeated[:-step] |= same
            lag = at[step:] - at[:-step]
            near = same & (lag >= lowest) & (lag < size)
            lags.append(lag[near])
            starts.append(at[:-step][near])
        yield np.concatenate(lags), np.concatenate(starts)
        if len(grams) <= size:
            return
        places = np.sort(at[repeated])
        grams, size, lowest = joined(grams, size), 2 * size, size
        places = places[places < len(grams)]


def matching(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading items are equal."""
    done, block = 0, 64
    while done < len(left):
        differ = np.flatnonzero(left[done:done + block] != right[done:done + block])
        if len(differ):
            return done + int(differ[0])
        done, block = done + block, 2 * block
    return len(left)


def find_runs(codes: np.ndarray, min_length: int = MIN_LENGTH) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start and period, in words
    given as numbers.  A run has its smallest period, at least ``min_length``
    words and three periods, and no neighbouring word extends it."""
    covered: dict[int, int] = {}
    found: dict[tuple[int, int], int] = {}
    for lags, places in seeds(codes, 2 * min_length // MIN_REPEATS):
        order = np.lexsort((places, lags))
        lags, places = lags[order], places[order]
        # of seeds side by side the first one covers the others
        first = np.ones(len(lags), bool)
        first[1:] = (np.diff(lags) != 0) | (np.diff(places) != 1)
        for lag, place in zip(lags[first].tolist(), places[first].tolist()):
            if place < covered.get(lag, 0):
                continue
            start = place - matching(codes[:place][::-1], codes[lag:place + lag][::-1])
            end = place + matching(codes[place:len(codes) - lag], codes[place + lag:])
            covered[lag] = end
            length = end - start + lag
            if length >= max(min_length, MIN_REPEATS * lag):
                # a multiple of the period covers the same words, and comes later
                found.setdefault((start, length), lag)
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(texts: list[str], min_length: int) -> Iterator[tuple]:
    """Per text its number of words, its runs as three lists, and its words
    without those that repeat an earlier period of a run."""
    numbers, split = count(), []
    for text in texts:
        split.append(text.encode("utf-8", "surrogatepass").split())
    ends = np.cumsum([len(words) for words in split])
    # words of different texts get different numbers, so no run crosses texts
    codes = np.fromiter((code for words in split
                         for code in map(defaultdict(numbers.__next__).__getitem__, words)),
                        np.int64, ends[-1])
    runs = np.array(find_runs(codes, min_length), np.int64).reshape(-1, 3)
    edges = np.zeros(len(codes) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(edges[:-1]) == 0
    owners = np.searchsorted(runs[:, 0], np.concatenate(([0], ends)))
    for i, words in enumerate(split):
        begin = ends[i] - len(words)
        own = runs[owners[i]:owners[i + 1]]
        if len(own):
            words = [word for word, stays in zip(words, kept[begin:ends[i]].tolist()) if stays]
        yield (ends[i] - begin, own[:, 0] - begin, own[:, 1], own[:, 2],
               b" ".join(words).decode("utf-8", "surrogatepass"))


def portions(texts: pd.Series) -> Iterator[list[str]]:
    """The texts in lists of about ``WORDS_AT_ONCE`` words."""
    portion, size = [], 0
    for text in texts:
        portion.append(text)
        size += len(text)
        if size > 6 * WORDS_AT_ONCE:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def collapse_runs(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH
                  ) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` (array of start, length and period in
    words, by start and period) and ``collapsed``: the text's words, one space
    between them, with the first period of each run and without its repeats.

    A run has at least ``min_length`` words and three periods.  Words are what
    stands between ASCII white space.  NULL, empty and blank texts have no
    words and collapse to the empty text.  Every row is looked at by itself, so
    repeated rows give equal results.  Existing columns of those names are
    replaced.
    """
    if min_length < MIN_REPEATS:
        raise ValueError(f"min_length must be at least {MIN_REPEATS}")

    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([row for portion in portions(texts)
                                for row in collapsed(portion, min_length)],
                               columns=["n_words", "start", "length", "period", "collapsed"])

    found = F.pandas_udf(search, "n_words long, start array<long>, length array<long>, "
                                 "period array<long>, collapsed string")(text_or_empty(text_col))
    return docs.withColumn("__found", found).withColumns({
        "n_words": F.col("__found.n_words"),
        "runs": F.arrays_zip(*[F.col(f"__found.{part}").alias(part)
                               for part in ("start", "length", "period")]),
        "collapsed": F.col("__found.collapsed")}).drop("__found")
