"""The corpus pipeline end to end on the small tables."""

from __future__ import annotations

import corpus_pipeline
from gymledger.llm import exact_dedup, near_dedup
from gymledger.llm.common import staged


def test_stages_keep_clean_documents_and_their_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, kept = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, sf0001), "stage")
        assert docs.columns == columns, name
        kept.append(docs.count())
    assert kept == sorted(kept, reverse=True) and kept[-1] > 0.5 * kept[0]
    assert exact_dedup.duplicate_groups(docs).filter("not kept").isEmpty()
    assert near_dedup.near_duplicates(docs).filter("not kept").isEmpty()
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert tokens.count() == kept[-1] and tokens.filter("not decodes_to_text").isEmpty()


def test_texts_in_unlearned_languages_are_left_out(spark, sf001):
    # made-up texts without a language label: three in learned languages, then
    # Russian, Polish, Finnish, Chinese and keys hit at random
    texts = ["This morning we went to the gym because the weather was bad and we wanted to play.",
             "Esta mañana fuimos al gimnasio porque hacía mal tiempo y los niños querían jugar.",
             "Ce matin nous sommes allés à la salle de sport parce que le temps était mauvais.",
             "Сегодня утром мы пошли в зал, потому что погода была плохая и дети хотели играть.",
             "Dzisiaj rano poszliśmy na siłownię, ponieważ pogoda była brzydka, a dzieci się nudziły.",
             "Tänään aamulla menimme kuntosalille, koska sää oli huono ja lapset halusivat leikkiä.",
             "今天早上我们去了健身房，因为天气不好，孩子们想玩。",
             "qwjk xzpv ghtq wlkj zxcv bnmq pqow jfhg vbzx kqjw lkjh gfdq zmxn cbvq"]
    added = spark.createDataFrame([(-1 - i, text) for i, text in enumerate(texts)],
                                  "doc_id long, text string")
    labelled = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = corpus_pipeline.known_language(
        spark, labelled.unionByName(added, allowMissingColumns=True), sf001)
    assert sorted(r.doc_id for r in kept.filter("doc_id < 0").collect()) == [-3, -2, -1]
    assert kept.filter("doc_id >= 0").count() > 0.95 * labelled.count()
