"""Exact deduplication against a grouping done in plain Python."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from gymledger.llm import exact_dedup

ROWS = [(5, "a b"), (3, "a \t b"), (9, "a\n\nb"), (4, "a  b "), (7, None), (8, ""), (10, " "),
        (11, " x"), (12, "x"), (13, "long " * 5000), (14, "long  " * 5000),
        (15, "same"), (15, "same"), (None, "x")]


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    order = lambda d: (d is not None, d)
    return sorted((order(d), min(g, key=order), len(g)) for g in groups.values() for d in g)


def result(df):
    return sorted(((r.id is not None, r.id), r.keep_id, r.group_size) for r in df.collect())


def test_groups_match_plain_python(documents):
    df = exact_dedup.duplicate_groups(documents(ROWS))
    assert result(df) == expected(ROWS)
    assert df.filter("kept").count() == len({re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
                                             for _, t in ROWS})


def test_colliding_digests_are_told_apart_by_their_texts(documents):
    df = exact_dedup.duplicate_groups(documents(ROWS), digest=lambda t: F.unhex(F.lit("00")))
    assert result(df) == expected(ROWS)


def test_small_batches_continue_from_the_kept_state(documents):
    df = exact_dedup.duplicate_groups(documents(ROWS), bytes_per_batch=1)
    assert result(df) == expected(ROWS)


def test_dropping_keeps_all_columns_and_one_row_per_text(documents):
    docs = documents(ROWS)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 4, 7, 10, 11, 13, 15]


def test_empty_table(documents):
    assert exact_dedup.duplicate_groups(documents(ROWS).filter("false")).count() == 0
