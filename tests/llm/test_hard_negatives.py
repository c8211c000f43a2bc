"""Hard negatives against plain Python over all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gymledger.llm import hard_negatives as module
from gymledger.llm.hard_negatives import hard_negatives

SCHEMA = "id long, label string, embedding array<float>, score long, rank int"


def expected(rows, is_anchor):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, *_ in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    for anchor, own, a in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, label) for i, label, v in rows)
        for minus, positive, _ in [s for s in scored if s[2] == own and s[1] != anchor][:5]:
            fits = [s for s in scored if s[2] != own and -50 * minus <= -100 * s[0] <= -95 * minus]
            for rank, (score, negative, _) in enumerate(fits[:3], 1):
                yield anchor, positive, rank, negative, -minus, -score


@pytest.fixture()
def vectors():
    """Made-up vectors with few distinct values, so that many scores tie."""
    rng = random.Random(5)
    rows = [(i * 3 % 400, f"l{rng.randrange(4)}", [rng.choice((-0.3, 0.1, 0.2, 0.5)) for _ in range(6)],
             i, i) for i in range(400)]
    return rows + [(None, "l0", [1.0] * 6, 0, 0), (900, None, [1.0] * 6, 0, 0), (910, "l1", None, 0, 0),
                   (920, "l1", [1.0, None] * 3, 0, 0), (930, "l1", [float("nan")] * 6, 0, 0),
                   (940, "l1", [float("inf")] * 6, 0, 0), (950, "alone", [0.5] * 6, 0, 0),
                   (960, "l2", [0.5] * 3, 0, 0), (970, "l3", [], 0, 0)]


@pytest.mark.parametrize("block", [100, 2_000_000])
def test_negatives_match_all_pairs(spark, vectors, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK_COMPONENTS", block)
    table = spark.createDataFrame(vectors, SCHEMA).repartition(3)
    got = hard_negatives(table, F.col("id") % 10 == 0)
    want = sorted(expected(vectors, lambda i: i % 10 == 0))
    assert sorted(tuple(r) for r in got.collect()) == want and len(want) > 100


def test_no_anchor_or_no_rows_give_no_negatives(spark, vectors):
    table = spark.createDataFrame(vectors, SCHEMA)
    assert hard_negatives(table, F.lit(False)).count() == 0
    assert hard_negatives(table.filter("false"), F.lit(True)).count() == 0


@pytest.mark.parametrize("largest", [0, 1, 115, 10**6, 10**9])
def test_packed_scores_are_exact(largest):
    rng = np.random.default_rng(largest)
    anchors = rng.integers(-largest, largest, (7, 5), endpoint=True)
    rows = rng.integers(-largest, largest, (11, 5), endpoint=True)
    assert (module.packed_scores(anchors, rows) == anchors @ rows.T).all()
