"""Repeated byte strings against a set of all strings in plain Python."""

from __future__ import annotations

import random

from gymledger.llm import repeated_text

SIZE = repeated_text.LENGTH


def expected(rows):
    seen, out = set(), []
    for doc_id, text in sorted(rows):
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - SIZE + 1):
            if data[i:i + SIZE] in seen:
                gone |= set(range(i, i + SIZE))
            seen.add(data[i:i + SIZE])
        runs = sum(i - 1 not in gone for i in gone)
        out.append((doc_id, len(data), runs, bytes(b for i, b in enumerate(data) if i not in gone)))
    return out


def test_cover_holds_every_difference():
    cover = repeated_text.COVER
    assert {(a - b) % 73 for a in cover for b in cover} == set(range(73))


def test_removed_bytes_match_plain_python(documents):
    rng = random.Random(4)
    make = lambda n: "".join(rng.choices("abcdé fg\n", k=n))
    shared = [make(n) for n in (99, 100, 101, 180, 400)]
    rows = [(i, make(rng.randrange(150)) + rng.choice(shared)[rng.randrange(30):]
             + make(rng.randrange(150)) + rng.choice(shared)) for i in range(60)]
    rows += [(70, None), (71, ""), (72, "z" * 5000), (73, "xy" * 90), (74, "short"), (75, "short"),
             (76, "q" * 99), (77, "q" * 99), (78, "q" * 100), (79, "q" * 100)]
    got = repeated_text.remove_repeated(documents(rows)).collect()
    assert sorted((r.id, r.n_bytes, len(r.removed) // 2, bytes(r.kept)) for r in got) == expected(rows)


def test_repeated_rows_and_empty_table(documents):
    docs = documents([(1, "ab" * 100), (1, "ab" * 100)])
    assert sorted(len(r.kept) for r in repeated_text.remove_repeated(docs).collect()) == [0, 2]
    assert repeated_text.remove_repeated(docs.filter("false")).count() == 0


def test_blocks_and_parts_make_no_difference(documents, monkeypatch):
    rng = random.Random(5)
    shared = ["".join(rng.choices("abcd", k=300)) for _ in range(4)]
    rows = [(i, "".join(rng.choices("ab", k=rng.randrange(90))) + rng.choice(shared)[i % 50:])
            for i in range(80)]
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", 700)
    monkeypatch.setattr(repeated_text, "PART_BYTES", 5000)
    got = repeated_text.remove_repeated(documents(rows)).collect()
    assert sorted((r.id, r.n_bytes, len(r.removed) // 2, bytes(r.kept)) for r in got) == expected(rows)
