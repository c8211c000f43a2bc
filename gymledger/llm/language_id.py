"""Language identification by multinomial naive Bayes over hashed character
n-grams.

Training counts n-grams per language on the executors and adds them up in
Spark; what reaches the driver is one count per language and hash bucket, so
its size depends on the number of languages alone.  The matrix of
log-probabilities is broadcast, and texts are scored in numpy a batch at a
time by adding up the matrix rows of their n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gymledger.llm.common import staged

UNDETERMINED = "und"
BUCKET_BITS = 16
LONGEST_GRAM = 3
# Characters hashed at once; longer texts are scored piece by piece.
PIECE = 500_000
# Largest matrix that is broadcast, in languages x buckets.
MOST_CELLS = 1000 << BUCKET_BITS


@dataclass(frozen=True)
class Model:
    """Learned languages, log P(n-gram bucket | language), bucket by row, and
    the mean of it over the n-grams each language was learned from."""

    languages: list[str]
    log_probabilities: np.ndarray
    typical: np.ndarray


@cache
def letters() -> np.ndarray:
    """Each character up to U+FFFF as itself if it is a letter, else a space."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(1 << 16)], np.uint32)


def gram_buckets(text: str) -> list[np.ndarray]:
    """Hash buckets of the n-grams of each length, for lower-case text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(codes < 1 << 16, letters()[codes & 0xFFFF], codes)
    grams, found = codes, []
    for n in range(1, LONGEST_GRAM + 1):
        if n > 1:
            grams = grams[:-1] * np.uint32(0x01000193) + codes[n - 1:]
        mixed = (grams + np.uint32(n)) * np.uint32(0x9E3779B1)
        found.append(mixed >> np.uint32(32 - BUCKET_BITS))
    return found


def pieces(text: str) -> Iterator[str]:
    return (text[i:i + PIECE] for i in range(0, len(text), PIECE))


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Fit the model on every row whose text and language are not NULL.

    Without such rows the model knows no language and every prediction is
    ``und``.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                total = totals.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
                for piece in pieces(text):
                    total += np.bincount(np.concatenate(gram_buckets(piece)),
                                         minlength=len(total))
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": total[used]})

    rows = labelled.select(F.col(lang_col).alias("lang"),
                           F.lower(F.col(text_col)).alias("text")).dropna()
    counts = staged(rows.mapInPandas(count, "lang string, bucket int, n long")
                    .groupBy("lang", "bucket").agg(F.sum("n").alias("n")), "gram-counts")
    if counts.count() > MOST_CELLS:
        raise ValueError("too many distinct language labels to broadcast their model")
    table = counts.toPandas()
    languages = sorted(table["lang"].unique())
    matrix = np.zeros((1 << BUCKET_BITS, len(languages)))
    matrix[table["bucket"], np.searchsorted(languages, table["lang"])] = table["n"]
    logs = np.log((matrix + 0.5) / (matrix + 0.5).sum(axis=0))
    typical = (matrix * logs).sum(axis=0) / np.maximum(matrix.sum(axis=0), 1)
    return Model(languages, logs.astype(np.float32), typical)


def scores(texts: pd.Series, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood of each lower-case text under each language, and the
    text's number of n-grams."""
    total, grams = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
    for i, text in enumerate(texts):
        for piece in pieces(text):
            for buckets in gram_buckets(piece):
                total[i] += model.log_probabilities[buckets].sum(axis=0, dtype=np.float64)
                grams[i] += len(buckets)
    return total, grams


def identify(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, the posterior of the
    predicted language with equal priors.

    NULL, empty and letterless texts, and all texts under a model without
    languages, are ``und`` with score 0.  Only the text is looked at.
    Existing columns of those names are replaced.
    """
    return identify_with_fit(docs, model, text_col, "__fit").drop("__fit")


def identify_with_fit(docs: DataFrame, model: Model, text_col: str = "text",
                      fit_col: str = "lang_fit") -> DataFrame:
    """As ``identify``, with how well the text fits the predicted language.

    The posterior only weighs the learned languages against each other, so a
    text in none of them can still have a high one.  The fit is the mean
    log-probability of the text's n-grams on a scale where 1 is that of the
    language's training texts and 0 that of n-grams spread evenly.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for texts in batches:
            total, grams = scores(texts, known)
            best = total.argmax(axis=1)
            odds = np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            even = -BUCKET_BITS * np.log(2)
            fit = (total.max(axis=1) / np.maximum(grams, 1) - even) / (known.typical[best] - even)
            yield pd.DataFrame({"lang": [known.languages[b] for b in best], "score": 1 / odds,
                                "fit": fit})

    text = F.col(text_col)
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        lettered = lettered & F.lit(False)
        found = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"),
                         F.lit(0.0).alias("fit"))
    else:
        found = F.pandas_udf(predict, "lang string, score double, fit double")(
            F.lower(F.coalesce(text, F.lit(""))))
    return docs.withColumn("__found", found).withColumns({
        "lang_pred": F.when(lettered, F.col("__found.lang")).otherwise(UNDETERMINED),
        "lang_score": F.when(lettered, F.col("__found.score")).otherwise(0.0),
        fit_col: F.when(lettered, F.col("__found.fit")).otherwise(0.0),
    }).drop("__found")


def held_out(id_col: str) -> Column:
    """A third of the documents, by a hash of the id, kept from training."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % 3 == 1
