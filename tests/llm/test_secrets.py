"""Secrets against matches found in plain Python.  All credentials here are
made up for the test."""

from __future__ import annotations

import re

from gymledger.llm import secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.I | re.A)
OPAQUE = "Zz9" + "Qk4" * 8

ROWS = [(1, "é🙂 password = 'abc123' x token: token: abcdef"), (2, "secret:api_key=\"abcdefgh\""),
        (3, "AKIA" + "A1" * 8 + " AKIAAKIA " + "0af" * 8), (4, None), (5, ""), (6, "token=short"),
        (7, "token=abc PASSWD:" + "ab12" * 7), (7, "token=abc PASSWD:" + "ab12" * 7),
        (8, "deadbeef" * 3 + "xAKIA" + "Z" * 15), (9, "token=abcdef " * 2000),
        (10, f"key {OPAQUE} here", "en", "owner1"), (11, "a" * 30 + " " + "1" * 23)]


def expected(text):
    text, found = text or "", []
    for m in ASSIGN.finditer(text):
        found += [(m.start(), 0, m.end())] if len(m[2]) >= 6 else []
    for m in re.finditer("AKIA[A-Z0-9]+", text):
        found += [(m.start(), 1, m.end())] if len(m[0]) >= 20 else []
    for m in re.finditer("[0-9a-f]+", text):
        found += [(m.start(), 2, m.end())] if len(m[0]) >= 24 else []
    return sorted(found)


def test_base_matches(documents):
    got = secrets.find_secrets(documents(ROWS)).collect()
    found = sorted((r.id, [(s.start, s.kind, s.end) for s in r.secrets if s.kind < 3]) for r in got)
    assert found == sorted((r[0], expected(r[1])) for r in ROWS)


def test_copied_values_are_examples_and_rare_ones_live(documents):
    own = "Yy8" + "Wm5" * 8
    rows = [(i, f"see {OPAQUE} and {own if i == 1 else ''} token={'ab' * 5}", "en", f"o{i % 4}")
            for i in range(8)]
    got = {r.id: [(s.kind, s.live) for s in r.secrets]
           for r in secrets.find_secrets(documents(rows)).collect()}
    assert got[0] == [(0, False)] and got[1] == [(3, True), (0, False)]
    assert secrets.find_secrets(documents(rows).filter("false")).count() == 0
