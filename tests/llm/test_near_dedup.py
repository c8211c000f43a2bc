"""Near-duplicate groups against a comparison of all pairs in plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest

from gymledger.llm import near_dedup


def word_sets(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size, percent):
    sets = [word_sets(t, size) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return sorted((rows[i][0], len(sets[i]), min(rows[j][0] for j in range(len(rows))
                                                if group[j] == group[i])) for i in range(len(rows)))


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_groups_match_all_pairs(documents, size, percent):
    rng = random.Random(size)
    bases = [" ".join(f"v{rng.randrange(3000)}" for _ in range(150)) for _ in range(4)]
    rows = [(100 + i, edited(rng, rng.choice(bases), rng.randrange(7))) for i in range(120)]
    chain = bases[0]
    for i in range(12):
        chain = edited(rng, chain, 2)
        rows.append((50 - i, chain))
    rows += [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one  two"), (6, "one two three"),
             (7, "a " * 20_000), (8, "a " * 30_000), (9, "one"), (9, "one")]
    got = near_dedup.near_duplicates(documents(rows), words=size, percent=percent)
    assert sorted((r.id, r.n_shingles, r.component_id) for r in got.collect()) == \
        expected(rows, size, percent)


def test_all_pairs_of_one_bucket_are_found(documents, monkeypatch):
    monkeypatch.setattr(near_dedup, "band_hashes", lambda shingled: np.zeros(1, np.uint64))
    # made-up texts: six pairs that have nothing in common with each other
    texts = [" ".join(f"v{pair}x{i}" for i in range(20)) for pair in range(6)]
    rows = list(enumerate(texts + [f"{text} more" for text in texts]))
    got = near_dedup.near_duplicates(documents(rows), words=1)
    assert sorted((r.id, r.component_id) for r in got.collect()) == [(i, i % 6) for i in range(12)]


def test_one_row_of_each_group_stays(documents):
    docs = documents([(2, "a b c d e f"), (1, "A b c d e f"), (3, None), (4, None), (5, "x"), (5, "x")])
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5]
    assert near_dedup.drop_near_duplicates(docs.filter("false")).count() == 0


@pytest.mark.parametrize("percent", [80, 85])
def test_parities_rule_out_no_similar_pair(spark, percent):
    rng = np.random.default_rng(percent)
    rows = []
    for _ in range(300):
        base = rng.integers(0, 1 << 63, rng.integers(1, 3000), dtype=np.uint64)
        other = np.unique(np.r_[base[rng.random(len(base)) < rng.uniform(0.7, 1)],
                                rng.integers(0, 1 << 63, rng.integers(0, 1 + len(base) // 5), dtype=np.uint64)])
        both = len(np.intersect1d(base, other))
        rows.append((*[(len(s), near_dedup.parities(s).tolist()) for s in (base, other)],
                     bool(100 * both >= percent * (len(base) + len(other) - both))))
    kind = "struct<n_shingles:long,parities:array<long>>"
    pairs = spark.createDataFrame(rows, f"a {kind}, b {kind}, similar boolean")
    may = near_dedup.may_be_similar(pairs["a"], pairs["b"], percent)
    assert pairs.filter(~may & pairs["similar"]).isEmpty()
    assert pairs.filter(~may).count() > 50 and pairs.filter("similar").count() > 50
