"""Toxicity scores against a plain Kneser-Ney model and held-out documents."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from gymledger.llm import toxicity

ORDER, DISCOUNT = toxicity.ORDER, toxicity.DISCOUNT


def strings_of(word):
    padded = " " * (ORDER - 1) + word + "."
    return [padded[i:i + ORDER] for i in range(len(word) + 1)]


def word_ratio(word, texts):
    """Log-likelihood ratio of a word, from (text, toxic or None) pairs."""
    places, counts = defaultdict(set), (Counter(), Counter())
    for text, toxic in texts:
        for string in (s for w in text.split() for s in strings_of(w)):
            places[string[1:]].add(string[0])
            if toxic is not None:
                counts[toxic][string] += 1

    def likelihood(string, kind):
        after = {s: n for s, n in counts[kind].items() if s[:-1] == string[:-1]}
        # what follows nowhere has the same share of both backoffs
        shared = len(places.get(string[1:], "x")) / max(1, sum(
            len(found) for ending, found in places.items() if ending[:-1] == string[1:-1]))
        if not after:
            return shared
        total = sum(after.values())
        return max(after.get(string, 0) - DISCOUNT, 0) / total + DISCOUNT * len(after) / total * shared

    return sum(math.log(likelihood(s, 1) / likelihood(s, 0)) for s in strings_of(word))


def made_up(rng, toxic):
    """Random syllables, with made-up insults in toxic texts."""
    words = ["".join(rng.choice(("ba", "lo", "ti", "re", "mu")) for _ in range(rng.randrange(1, 4)))
             for _ in range(60)]
    for _ in range(4 if toxic else 0):
        words[rng.randrange(60)] = "zorgl" + rng.choice(("", "ba", "lo", "ti"))
    return " ".join(words)


@pytest.fixture()
def corpus(spark):
    rng = random.Random(3)
    rows = [(i, made_up(rng, i % 4 == 0)) for i in range(600)]
    rows += [(600, None), (601, ""), (602, "12 ?"), (603, "Zorgl " * 100_000), (604, "zorglmu")]
    docs = spark.createDataFrame([(*row, 7, "x") for row in rows],
                                 "doc_id long, text string, toxic int, id string").repartition(3)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)]
                                   + [(0, 1), (4, 0), (5, None), (None, 1), (99_999, 1)],
                                   "doc_id long, toxic int")
    return docs, labels


def test_word_ratios_match_a_plain_model(documents, spark):
    texts = [("you zorgl lot", 1), ("you are late", 0), ("zorgling lots", None), ("a lot", 0),
             ("lot of zorgls", 1), ("are you a lot", 0)]
    table = pd.DataFrame([(text, -1 if toxic is None else toxic) for text, toxic in texts],
                         columns=["text", "toxic"])
    strings = spark.createDataFrame(pd.concat(toxicity.count_strings([table]))).groupBy("string").sum() \
        .toDF("string", "toxic", "ordinary")
    weights = {row.string: row.weight for row in toxicity.string_weights(strings).collect()}
    for word in ["zorgl", "zorgling", "you", "lot", "unseen", "are", "lots"]:
        got = sum(weights.get(s, weights.get(s[:-1], 0.0)) for s in strings_of(word))
        assert got == pytest.approx(word_ratio(word, texts))


def test_held_out_documents_are_told_apart(corpus):
    docs, labels = corpus
    scored = toxicity.score(docs, toxicity.train(docs, labels))
    assert scored.columns == [*docs.columns, "toxicity"]
    got = {r.doc_id: r.toxicity for r in scored.collect()}
    toxic = {i for i in range(400, 600) if got[i] >= 0.7}
    assert toxic == {i for i in range(400, 600) if i % 4 == 0}
    assert got[600] == got[601] == got[602] < 0.5
    assert min(got[603], got[604]) > 0.9


def test_a_small_sample_of_labels_still_learns(corpus):
    docs, labels = corpus
    model = toxicity.train(docs, labels, most_rows=300, most_strings=400)
    assert 0 < len(model.strings) < 2 * 400
    assert toxicity.score(docs, model).filter("toxicity >= 0").count() == docs.count()


def test_training_holds_few_bytes_a_string_on_the_driver(spark):
    rng = random.Random(5)
    rows = [(i, " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(100)))
            for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, toxic int")
    tracemalloc.start()
    try:
        model = toxicity.train(docs, labels)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(model.strings) > 100_000
    assert most < 60 * len(model.strings)


def test_without_labels_every_score_is_even(corpus):
    docs, labels = corpus
    for known in (labels.filter("false"), labels.filter("doc_id > 99998")):
        model = toxicity.train(docs, known)
        assert {r.toxicity for r in toxicity.score(docs, model).collect()} == {0.5}
    assert toxicity.score(docs.filter("false"), toxicity.train(docs.filter("false"), labels)).count() == 0


def test_curve_follows_the_shares():
    features = np.repeat([[0.0], [1.0]], 100, axis=0)
    toxic = np.r_[np.arange(100) < 20, np.arange(100) < 90]
    curve = toxicity.fitted_curve(features, toxic)
    assert toxicity.logistic(np.array([0, 1]) * curve[0] + curve[1]) == pytest.approx([0.2, 0.9], abs=0.01)
