"""Toxicity of documents by two Kneser-Ney language models, one of toxic and one
of ordinary texts.

The models predict each character of a word from those before it, so new forms
of an offensive word are recognised by their stem.  Each class has its own
counts; what a class has rarely or never seen is smoothed with backoff counts
that both share: in how many different places a string of characters occurs in
all documents, labelled or not.  A word speaks for toxic text by its
log-likelihood ratio, and a document by the mean of it over its words, beside
the means of what single words have above two thresholds: most words of a toxic
document are ordinary.  A logistic curve through labelled documents that the
counts have not seen turns these into a probability.

Counting and smoothing run on all documents in Spark.  Weights are broadcast
only for strings of the labelled sample, whose size is bounded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gymledger.llm.common import staged, text_or_empty

WORD = re.compile(r"[^\W\d_]+")
# Characters of a string that is counted, the last one predicted from the others.
ORDER = 6
DISCOUNT = 0.9
# A word's log-likelihood ratio counts once more above each of these.
THRESHOLDS = (2.0, 4.0)
# Labelled documents to learn from, and strings in them, at most.
LABELLED_ROWS, LABELLED_STRINGS = 100_000, 4_000_000
# Words looked at together.
WORDS_AT_ONCE = 500_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def word_strings(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The strings of all words, as rows of code points, and each one's word.
    A word is preceded by blanks and followed by a full stop."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    text = "".join([" " * (ORDER - 1) + word + "." for word in words])
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(words)), sizes)
    first = np.arange(len(owner)) + owner * (ORDER - 1)
    return codes[first[:, None] + np.arange(ORDER)], owner


def keys(strings: np.ndarray) -> np.ndarray:
    """64-bit hashes of rows of code points."""
    found = np.zeros(len(strings), np.uint64)
    for column in strings.T:
        found = (found ^ column) * MIX
        found ^= found >> np.uint64(29)
    return found


def words_of(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For portions of the texts: their places, and for all their words the
    text each stands in and its place among the distinct words."""
    start, words, sizes = 0, [], []
    for i, text in enumerate(texts):
        found = WORD.findall(text)
        words += found
        sizes.append(len(found))
        if len(words) > WORDS_AT_ONCE or i == len(texts) - 1:
            which, distinct = pd.factorize(np.array(words, object))
            yield np.arange(start, i + 1), np.repeat(np.arange(len(sizes)), sizes), which, distinct
            start, words, sizes = i + 1, [], []


def count_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Strings of the texts, with how often toxic and ordinary ones have them."""
    for batch in batches:
        toxic = batch["toxic"].to_numpy()
        for places, owner, which, distinct in words_of(batch["text"]):
            strings, word = word_strings(distinct)
            _, first, same = np.unique(keys(strings), return_index=True, return_inverse=True)
            found = np.ascontiguousarray(strings[first]).view(f"<U{ORDER}").ravel()
            counts = {name: np.bincount(same, np.bincount(
                which, toxic[places][owner] == kind, len(distinct))[word], len(first))
                for name, kind in (("toxic", 1), ("ordinary", 0))}
            yield pd.DataFrame({"string": found, **counts})


def string_weights(strings: DataFrame) -> DataFrame:
    """``string`` and ``weight``, the log-likelihood ratio of its last character
    after the others, for the strings of labelled texts; and for each string
    without its last character the ratio of characters that neither class has
    after it."""
    history, ending = F.substring("string", 1, ORDER - 1), F.substring("string", 2, ORDER - 1)
    shared = strings.groupBy(ending.alias("ending")).agg(F.count("*").alias("places"))
    inner = F.substring("ending", 1, ORDER - 2).alias("inner")
    before = shared.groupBy(inner).agg(F.sum("places").alias("all_places"))
    seen = strings.filter("toxic + ordinary > 0").withColumns({"history": history, "ending": ending})
    after = seen.groupBy("history").agg(*[part for name in ("toxic", "ordinary") for part in (
        F.sum(name).alias(f"{name}_all"), F.count(F.when(F.col(name) > 0, 1)).alias(f"{name}_kinds"))])

    def left_over(name: str) -> Column:
        """The share of its likelihood that a class leaves to the backoff."""
        return F.when(F.col(f"{name}_all") > 0, DISCOUNT * F.col(f"{name}_kinds")
                      / F.col(f"{name}_all")).otherwise(1.0)

    def likelihood(name: str) -> Column:
        own = F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)) / F.greatest(f"{name}_all", F.lit(1))
        return own + left_over(name) * F.col("places") / F.col("all_places")

    known = (seen.join(after, "history").join(shared, "ending")
             .withColumn("inner", F.substring("ending", 1, ORDER - 2)).join(before, "inner")
             .select("string", F.log(likelihood("toxic") / likelihood("ordinary")).alias("weight")))
    return known.union(after.select("history", F.log(left_over("toxic") / left_over("ordinary"))))


def keyed_weights(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Weights with the keys of their strings in place of the strings."""
    for batch in batches:
        sizes = batch["string"].str.len()
        for size in (ORDER, ORDER - 1):
            part = batch[sizes == size]
            codes = part["string"].to_numpy(f"<U{size}").view(np.uint32).reshape(-1, size)
            yield pd.DataFrame({"key": keys(codes).view(np.int64),
                                "weight": part["weight"].to_numpy(np.float32)})


@dataclass(frozen=True)
class Model:
    """Weights by the sorted keys of their strings, and the logistic curve's
    factors for the features and its constant."""

    strings: np.ndarray
    weights: np.ndarray
    curve: np.ndarray

    def ratios(self, words: np.ndarray) -> np.ndarray:
        """The log-likelihood ratio of each word."""
        strings, owner = word_strings(words)
        total = np.zeros(len(strings))
        missing = np.ones(len(strings), bool)
        for part in (strings, strings[:, :-1]):
            wanted = keys(part[missing])
            place = np.minimum(np.searchsorted(self.strings, wanted), len(self.strings) - 1)
            found = self.strings[place] == wanted
            total[np.flatnonzero(missing)[found]] = self.weights[place[found]]
            missing[missing] = ~found
        return np.bincount(owner, total, len(words))

    def features(self, texts: pd.Series) -> np.ndarray:
        """Per text the mean ratio of its words and the mean excesses."""
        found = np.zeros((len(texts), 1 + len(THRESHOLDS)))
        for places, owner, which, distinct in words_of(texts) if len(self.strings) else ():
            ratios = self.ratios(distinct)
            size = np.maximum(np.bincount(owner, minlength=len(places)), 1)
            for i, part in enumerate([ratios, *(np.maximum(ratios - t, 0) for t in THRESHOLDS)]):
                found[places, i] = np.bincount(owner, part[which], len(places)) / size
        return found

    def probabilities(self, texts: pd.Series) -> np.ndarray:
        return logistic(self.features(texts) @ self.curve[:-1] + self.curve[-1])


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fitted_curve(features: np.ndarray, toxic: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Factors and constant of a logistic regression, by Newton's method."""
    scale = features.std(axis=0) if len(features) else np.zeros(features.shape[1])
    scale[scale == 0] = 1
    rows = np.column_stack([features / scale, np.ones(len(features))])
    curve = np.zeros(rows.shape[1])
    for _ in range(50):
        p = logistic(rows @ curve)
        slope = rows.T @ (p - toxic) + ridge * curve
        curve -= np.linalg.solve((rows.T * (p * (1 - p))) @ rows + ridge * np.eye(len(curve)), slope)
    return curve / np.append(scale, 1)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          toxic_col: str = "toxic", most_rows: int = LABELLED_ROWS,
          most_strings: int = LABELLED_STRINGS) -> Model:
    """Learn from ``labels`` (id and 1 for toxic, 0 for ordinary) of ``docs``.

    Of more than ``most_rows`` labelled documents a random sample is used, and
    half of it again while it has more than ``most_strings`` different strings;
    the shared counts cover all documents.  Four fifths of the sample are
    counted, the rest places the logistic curve.  NULL labels and labels without
    a document are left out; a document with several labels is toxic if one of
    them says so.  With nothing to learn from, every score is 0.5.
    """
    known = staged(labels.filter(F.col(id_col).isNotNull() & F.col(toxic_col).isNotNull())
                   .groupBy(F.col(id_col).alias("id")).agg(F.max(toxic_col).cast("int").alias("toxic"))
                   .withColumn("draw", F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)), "labels")
    texts = docs.select(F.col(id_col).alias("id"), F.lower(text_or_empty(text_col)).alias("text"))
    share = min(1.0, most_rows / max(known.count(), 1))
    while True:
        sample = known.filter(F.col("draw") < share)
        counted = F.broadcast(sample.filter(F.col("draw") < 0.8 * share).select("id", "toxic"))
        strings = staged(
            texts.join(counted, "id", "left").select("text", F.coalesce("toxic", F.lit(-1)).alias("toxic"))
            .mapInPandas(count_strings, "string string, toxic double, ordinary double")
            .groupBy("string").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")),
            "strings")
        if strings.filter("toxic + ordinary > 0").count() <= most_strings:
            break
        share /= 2
    # as Arrow columns of numbers: as rows, millions of strings would fill the driver's memory
    table = string_weights(strings).mapInPandas(keyed_weights, "key long, weight float").toArrow()
    found, weights = table["key"].to_numpy().view(np.uint64), table["weight"].to_numpy()
    order = np.argsort(found)
    model = Model(found[order], weights[order], np.zeros(2 + len(THRESHOLDS)))

    unseen = F.broadcast(sample.filter(F.col("draw") >= 0.8 * share).select("id", "toxic"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def features(batch: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.features(batch)))

    rows = texts.join(unseen, "id").select(features("text").alias("features"), "toxic").toPandas()
    values = np.array(rows["features"].tolist()).reshape(-1, 1 + len(THRESHOLDS))
    return Model(model.strings, model.weights, fitted_curve(values, rows["toxic"].to_numpy(float)))


def score(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "toxicity"
          ) -> DataFrame:
    """``docs`` with the probability that each text is toxic.  Only the text is
    looked at.  Texts without letters, NULL ones included, all get the same
    score.  An existing column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.probabilities(texts))

    return docs.withColumn(score_col, probability(F.lower(text_or_empty(text_col))))
