"""Repeated line runs against a comparison of all windows in plain Python."""

from __future__ import annotations

import random

import pytest

from gymledger.llm import line_dedup


def expected(rows, size):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        lines, cut = (text or "").split("\n"), set()
        for i in range(len(lines) - size + 1):
            window = tuple(lines[i:i + size])
            if window in seen:
                cut |= set(range(i, i + size))
            seen.add(window)
        out[doc_id] = (sorted(cut), None if text is None else
                       "\n".join(line for i, line in enumerate(lines) if i not in cut))
    return out


@pytest.mark.parametrize("size", [1, 2, 3])
def test_runs_match_plain_python(documents, size):
    rng = random.Random(size)
    rows = [(i, "\n".join(rng.choices(["a", "b b", "", "c,c", "d", "é"], k=rng.randrange(1, 9))))
            for i in range(30)]
    rows += [(90, "same\n" * 3000), (91, "x"), (92, "")]
    docs = documents(rows)
    got = line_dedup.drop_repeated_lines(docs, run_lines=size)
    assert got.columns == [*docs.columns, "removed_lines"]
    assert {r.doc_id: (r.removed_lines, r.text) for r in got.collect()} == expected(rows, size)


def test_a_long_line_is_a_run_by_itself(documents):
    long, short = " ".join(["word"] * 50), " ".join(["word"] * 49)
    got = line_dedup.drop_repeated_lines(documents([
        (1, f"a\n{long}\nb\n{short}"), (2, f"c\n{long}\nd"), (3, f"e\n{short}\nf"), (4, long)]))
    assert {r.doc_id: r.removed_lines for r in got.collect()} == {1: [], 2: [1], 3: [], 4: [0]}


def test_odd_rows(documents):
    got = line_dedup.drop_repeated_lines(documents([(1, None), (2, "a\nb"), (2, "a\nb"), (None, "b\nc")]))
    assert sorted((r.text is None, r.text or "", r.removed_lines) for r in got.collect()) == [
        (False, "", [0, 1]), (False, "a\nb", []), (False, "b\nc", []), (True, "", [])]
    assert line_dedup.drop_repeated_lines(documents([(1, "a")]).filter("false")).count() == 0
