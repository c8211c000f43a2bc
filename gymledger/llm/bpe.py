"""Byte-level BPE encoding and decoding of documents.

A word is held as its part boundaries beside the ranks of its adjacent pairs:
the encoder scans for the smallest rank, deletes the boundary inside that pair
and refreshes the two neighbouring ranks, until no pair can merge.  Words
recur, so each worker keeps the ids of the words it has met.

The tokenizer file is read once by the caller and broadcast; it is a fixed
vocabulary of a few MB whatever the corpus.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gymledger.llm.common import text_or_empty

# How byte-level BPE splits text into words before merging.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NO_PAIR = 1 << 60
# Parts above which a word's equal pairs are merged in one pass.
LONG_WORD = 64
# Words a worker remembers before it starts afresh, and their longest length.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 1_000_000, 40


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary:
    itself if it is a visible Latin-1 character, else the next one from 256."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class KnownWords(dict):
    """The ids of words met so far; a new word is merged when first asked for."""

    def __init__(self, merge):
        super().__init__()
        self.merge = merge

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.merge(word.encode())
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class ByteBpe:
    """Encoder and decoder for one vocabulary, from the text of a tokenizer
    file in the JSON form of the ``tokenizers`` library."""

    def __init__(self, file_text: str):
        spec = json.loads(file_text)
        to_byte = {c: b for b, c in byte_symbols().items()}
        vocab = {bytes(map(to_byte.__getitem__, token)): i
                 for token, i in spec["model"]["vocab"].items() if set(token) <= to_byte.keys()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        # Each token has one pair it is merged from, so its bytes name the pair.
        self.ranks = {bytes(map(to_byte.__getitem__, "".join(pair))): rank
                      for rank, pair in enumerate(pairs)}
        self.ids = vocab
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.token_bytes = ({i: token for token, i in vocab.items()}
                            | {i: content.encode() for content, i in self.added.items()})
        self.split_added = (re.compile("(" + "|".join(
            re.escape(c) for c in sorted(self.added, key=len, reverse=True)) + ")")
            if self.added else None)
        self.known = KnownWords(self.merge)

    def merge(self, data: bytes) -> tuple[int, ...]:
        """Ids of one word."""
        rank = self.ranks.get
        bounds = list(range(len(data) + 1))
        ranks = [rank(data[i:i + 2], NO_PAIR) for i in range(len(data) - 1)]
        while ranks and (least := min(ranks)) < NO_PAIR:
            if len(ranks) > LONG_WORD:
                bounds = self.merge_everywhere(bounds, ranks, least)
                ranks = [rank(data[a:b], NO_PAIR) for a, b in zip(bounds, bounds[2:])]
                continue
            i = ranks.index(least)
            del bounds[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank(data[bounds[i]:bounds[i + 2]], NO_PAIR)
            if i:
                ranks[i - 1] = rank(data[bounds[i - 1]:bounds[i + 1]], NO_PAIR)
        return tuple([self.ids[data[a:b]] for a, b in zip(bounds, bounds[1:])])

    @staticmethod
    def merge_everywhere(bounds: list[int], ranks: list[int], least: int) -> list[int]:
        """The boundaries after merging every pair of the smallest rank, left
        to right.  A merge never makes a pair of smaller rank, so the order is
        the same as one by one, without a scan of the whole word for each."""
        kept, i = [0], 0
        while i < len(bounds) - 1:
            i += 2 if i < len(ranks) and ranks[i] == least else 1
            kept.append(bounds[i])
        return kept

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; the strings of added tokens become their ids."""
        ids: list[int] = []
        for part in self.split_added.split(text) if self.split_added else [text]:
            if part in self.added:
                ids.append(self.added[part])
            else:
                ids.extend(chain.from_iterable(map(self.known.__getitem__, WORDS.findall(part))))
        return ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


def coded(docs: DataFrame, tokenizer_file: str, result, schema: str,
          text_col: str = "text") -> DataFrame:
    """Encode and decode every text and add what ``result(ids, decoded)``
    makes of it, a tuple with the columns of ``schema``."""
    with open(tokenizer_file, encoding="utf-8") as f:
        file_text = docs.sparkSession.sparkContext.broadcast(f.read())
    cache: dict[str, ByteBpe] = {}

    def rows(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer = cache.setdefault("it", ByteBpe(file_text.value))
        names = [part.split()[0] for part in schema.split(",")]
        for batch in texts:
            made = [result(ids := tokenizer.encode(t), tokenizer.decode(ids)) for t in batch]
            yield pd.DataFrame(made, columns=names)

    return docs.withColumn("__coded", F.pandas_udf(rows, schema)(text_or_empty(text_col)))


def digests(ids: list[int], decoded: str) -> tuple[int, str, str]:
    return (len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(decoded.encode()).hexdigest())


def tokenized(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded`` for every text.

    NULL and empty texts have no ids and decode to the empty text.  Columns
    of those names are replaced.
    """
    df = coded(docs, tokenizer_file, lambda ids, text: (ids, text),
               "token_ids array<int>, decoded string", text_col)
    return df.withColumns({"token_ids": F.col("__coded.token_ids"),
                           "decoded": F.col("__coded.decoded")}).drop("__coded")


def token_digests(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of the
    comma-joined ids and of the decoded text."""
    df = coded(docs.select(F.col(id_col).alias(id_col), F.col(text_col).alias(text_col)),
               tokenizer_file, digests, "n_tokens long, ids_sha256 string, decoded_sha256 string",
               text_col)
    return df.select(id_col, "__coded.*")
