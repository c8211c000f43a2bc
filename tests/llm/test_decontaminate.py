"""Benchmark hits against a search of every window in plain Python."""

from __future__ import annotations

import random
import re

import pytest

from gymledger.llm import decontaminate


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, items):
    words, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        own = plain_words(item_text)
        n = min(10, len(own))
        windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if own else ()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_words", [2_000_000, 15])
def test_hits_match_plain_python(spark, documents, block_words):
    rng = random.Random(3)
    make = lambda n: " ".join(rng.choices(["a", "B", "cé", "d1", "É"], k=n))
    items = [(1, make(14)), (2, make(30)), (3, "only Three words"), (4, None), (5, "--"), (5, make(9))]
    rows = [(i, make(80)) for i in range(20)]
    rows += [(50, items[1][1].replace("a", "A") + ", x"), (51, None), (52, ""), (53, "-only-three WORDS!"),
             (53, "-only-three WORDS!"), (54, "a " * 5000 + items[0][1])]
    docs = documents(rows)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_benchmark(docs, benchmark, block_words=block_words)
    got = sorted((r.doc_id, r.benchmark_hits.n_words,
                  sum(e - s for s, e in zip(r.benchmark_hits.spans[::2], r.benchmark_hits.spans[1::2])),
                  r.benchmark_hits["items"]) for r in found.collect())
    assert got == sorted((i, *expected(t, items)) for i, t in rows)

    cleaned = decontaminate.remove_spans(found)
    assert cleaned.columns == docs.columns
    texts = {r.doc_id: r.text for r in cleaned.collect()}
    assert texts[50] == ", x" and texts[51] is None and texts[53] == "-!"
    kept = decontaminate.remove_documents(found)
    assert {r.doc_id for r in kept.collect()} == {i for i, t in rows if not expected(t, items)[1]}


def test_empty_tables(spark, documents):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    docs = documents([(1, "a b c")])
    assert decontaminate.remove_documents(
        decontaminate.find_benchmark(docs, benchmark)).count() == 1
    assert decontaminate.find_benchmark(docs.filter("false"), benchmark).count() == 0
