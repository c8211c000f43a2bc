"""Removal of benchmark passages from training documents.

The words of every benchmark item, in windows of ten, go into a hash set that
is broadcast.  A document window is looked up only where all of its words
occur in the benchmark at all, and a hit is an equal window word by word.

The benchmark is read in blocks of a bounded number of words.  One block
holds any usual benchmark; a larger one takes one pass over the documents per
block, and the passes add up their hits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gymledger.llm.common import staged

# Words in lower-cased UTF-8: digits, a-z and every character beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
WINDOW = 10
BLOCK_WORDS = 2_000_000

FOUND = "n_words long, spans array<int>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


class Vocabulary(dict):
    def __missing__(self, word: bytes) -> int:
        return -1


class Windows:
    """The windows of a block of benchmark items and what they belong to."""

    def __init__(self, items: list[tuple[str, list[bytes]]], size: int = WINDOW):
        self.words = Vocabulary()
        self.owners: dict[tuple[int, ...], set[str]] = {}
        for item, words in items:
            ids = [self.words.setdefault(w, len(self.words)) for w in words]
            length = min(size, len(ids))
            for i in range(len(ids) - length + 1):
                self.owners.setdefault(tuple(ids[i:i + length]), set()).add(item)
        self.lengths = sorted({len(w) for w in self.owners})

    def search(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in an occurring window, and the items hit."""
        ids = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        known = np.concatenate(([0], np.cumsum(ids >= 0)))
        hit, items = np.zeros(len(words), bool), set()
        for length in self.lengths:
            starts = np.flatnonzero(known[length:] - known[:-length] == length) \
                if length <= len(words) else ()
            for i in starts:
                if owners := self.owners.get(tuple(ids[i:i + length].tolist())):
                    hit[i:i + length] = True
                    items |= owners
        return hit, items


def blocks(benchmark: DataFrame, id_col: str, text_col: str,
           block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items with words, in blocks of at most ``block_words`` or one item."""
    block, size = [], 0
    for row in benchmark.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        words = words_of(row[1])
        if block and size + len(words) > block_words:
            yield block
            block, size = [], 0
        if words:
            block.append((str(row[0]), words))
            size += len(words)
    yield block


def searcher(shared):
    """A function over batches of (text, hits so far) that adds the hits of
    the broadcast windows."""
    def search(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        windows = shared.value
        for texts, before in batches:
            rows = []
            for i, text in enumerate(texts):
                words = words_of(text)
                hit, items = windows.search(words)
                for start, end in np.reshape(before["spans"].iloc[i], (-1, 2)).astype(int):
                    hit[start:end] = True
                edges = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0]))))
                rows.append((len(words), edges.tolist(),
                             sorted(items | set(before["items"].iloc[i]))))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return search


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text",
                   block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with a column ``benchmark_hits``: the number of words, the hit
    runs as flat ``[start, end, ...]`` word positions, and the items hit.

    An item of fewer than ten words is one window; one without words never
    matches.  NULL and empty texts have no words.
    """
    context = docs.sparkSession.sparkContext
    found = None
    for block in blocks(benchmark, item_col, item_text_col, block_words):
        shared = context.broadcast(Windows(block))

        if found is None:
            found = docs.withColumn("benchmark_hits", F.expr(
                "named_struct('n_words', 0L, 'spans', cast(array() as array<int>), "
                "'items', cast(array() as array<string>))"))
        else:
            found = staged(found, "benchmark-hits")
        found = found.withColumn("benchmark_hits", F.pandas_udf(searcher(shared), FOUND)(
            text_col, "benchmark_hits"))
    return found


def without_spans(text: str, spans: list[int]) -> str:
    """The text without the words at the given positions and what lies
    between the words of one run."""
    data = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in WORD.finditer(data.lower())]
    kept, last = [], 0
    for start, end in np.reshape(spans, (-1, 2)):
        kept.append(data[last:places[start][0]])
        last = places[end - 1][1]
    return b"".join([*kept, data[last:]]).decode("utf-8", "surrogatepass")


def remove_spans(found: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents of ``find_benchmark`` with the hit words cut out."""
    def cut(texts: pd.Series, hits: pd.DataFrame) -> pd.Series:
        return pd.Series([without_spans(t, s) for t, s in zip(texts, hits["spans"])])

    cleaned = F.when(F.size("benchmark_hits.spans") > 0,
                     F.pandas_udf(cut, "string")(F.coalesce(text_col, F.lit("")),
                                                 "benchmark_hits"))
    return found.withColumn(text_col, F.coalesce(cleaned, F.col(text_col))).drop("benchmark_hits")


def remove_documents(found: DataFrame) -> DataFrame:
    """The documents of ``find_benchmark`` without a hit."""
    return found.filter(F.size("benchmark_hits.spans") == 0).drop("benchmark_hits")
