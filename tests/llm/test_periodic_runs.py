"""Runs of periodic text against a search of every stretch and period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from gymledger.llm import periodic_runs
from gymledger.llm.queries import periodic_run_digests


def all_runs(words, min_length):
    """Every maximal stretch with its smallest period, by trying each lag."""
    found = {}
    for lag in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - lag + 1):
            if i == len(words) - lag or words[i] != words[i + lag]:
                if i > start and i - start + lag >= max(min_length, 3 * lag):
                    found.setdefault((start, i - start + lag), lag)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def repetitive(rng, size):
    """Made-up words in nested repetitions, some broken by a changed word."""
    words = []
    while len(words) < size:
        unit = [rng.randrange(3) for _ in range(rng.randrange(1, 6))]
        for _ in range(rng.randrange(3)):
            unit = unit * rng.randrange(1, 5) + [rng.randrange(3) for _ in range(rng.randrange(3))]
        words += unit * rng.randrange(1, 6)
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = 9
    return words


@pytest.mark.parametrize("min_length", [3, 7, 24, 40])
def test_runs_match_a_search_of_all_lags(min_length):
    rng = random.Random(min_length)
    for _ in range(400):
        words = repetitive(rng, rng.randrange(1, 400))
        assert periodic_runs.find_runs(np.array(words), min_length) == all_runs(words, min_length)


def test_a_period_made_of_repeated_parts():
    # every 16-gram of the period occurs in it twice
    part, other = list(range(40)), [*range(20), *range(50, 75)]
    words = (part * 2 + other * 2) * 4
    assert periodic_runs.find_runs(np.array(words)) == all_runs(words, 24)


def test_long_repetitive_text_takes_one_pass():
    words = np.zeros(1_000_000, np.int64)
    assert periodic_runs.find_runs(words) == [(0, 1_000_000, 1)]
    words[::1000] = 1
    assert (0, 1_000_000, 1000) in periodic_runs.find_runs(words)


def test_documents_keep_the_first_period(documents):
    chorus = "la la li " * 9
    docs = documents([(1, f"start {chorus}end"), (2, None), (3, ""), (4, " \n\t"), (5, chorus),
                      (5, chorus), (6, "a b c"), (7, "x " * 300_000), (8, "é è " * 24)])
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert set(docs.columns) < set(got[1].asDict())
    assert got[1].collapsed == "start la la li end"
    assert [tuple(run) for run in got[1].runs] == [(1, 27, 3)]
    assert [(got[i].n_words, got[i].runs, got[i].collapsed) for i in (2, 3, 4)] == [(0, [], "")] * 3
    assert got[5].collapsed == "la la li"
    assert got[6].collapsed == "a b c"
    assert (got[7].n_words, got[7].collapsed) == (300_000, "x")
    assert got[8].collapsed == "é è"
    assert periodic_runs.collapse_runs(docs.filter("false")).count() == 0


def test_digests_report_the_most_repeated_run(documents):
    text = " ".join(["a b c d"] * 6 + ["-"] + ["e f"] * 12 + ["-"] + ["g h"] * 12)
    row, empty = periodic_run_digests(documents([(1, text), (2, None)])).orderBy("doc_id").collect()
    assert row[1:6] == (3, 25, 24, 2, 12000)
    assert empty[1:6] == (0, None, None, None, None)
    assert empty.runs_sha256 == empty.collapsed_sha256 is not None
