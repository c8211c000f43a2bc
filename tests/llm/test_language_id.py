"""Language identification: accuracy on held-out documents and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from gymledger.llm import language_id


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    split = language_id.held_out("doc_id")
    model = language_id.train(docs.filter(~split))
    found = language_id.identify(docs.filter(split).filter("lang is not null"), model)
    right, rows = found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")),
                            F.count("*")).first()
    assert rows > 200 and right > 0.98


def test_odd_rows(documents):
    rows = [(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, None, "en"),
            (4, "", "fr"), (5, "123 !!", "en"), (6, "the dog", None), (6, "the dog", None),
            (7, "the " * 300_000, None)]
    docs = documents(rows)
    model = language_id.train(docs.limit(8).filter("doc_id < 6"))
    assert model.languages == ["en", "fr"]
    got = language_id.identify(docs, model)
    assert got.columns == [*docs.columns, "lang_pred", "lang_score"]
    found = {r.doc_id: (r.lang_pred, r.lang_score) for r in got.collect()}
    assert [found[i][0] for i in range(1, 8)] == ["en", "fr", "und", "und", "und", "en", "en"]
    assert all(0 <= s <= 1 for _, s in found.values())


def test_nothing_to_learn_from(documents):
    docs = documents([(1, "words", None)])
    model = language_id.train(docs)
    assert [r.lang_pred for r in language_id.identify(docs, model).collect()] == ["und"]
    assert language_id.identify(docs.filter("false"), model).count() == 0
