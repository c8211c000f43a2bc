"""The change replay on a made-up feed where one pair gets most changes,
spread over many minutes and several within the same minute, against a
plain sequential replay."""

from __future__ import annotations

import datetime as dt
import random

from gymledger.operators.changes import merged_enrollments, replayed_changes
from gymledger.schemas import SCHEMAS

START = dt.datetime(2026, 1, 1, 8, 0, 0)


def made_up_feed(seed: int = 5):
    rng = random.Random(seed)
    rows, change_id = [], 0
    pairs = [(1, 10)] * 300 + [(2, 10), (3, 11), (1, 11)] * 20
    rng.shuffle(pairs)
    for member, activity in pairs:
        change_id += 1
        at = START + dt.timedelta(seconds=rng.randrange(0, 1800))
        action = rng.choice(["join", "leave", "join", "leave", "pause"])
        rows.append((change_id, member, activity, action, at, at, "app"))
    rows += rows[:15]  # delivered twice
    return rows


def sequential(snapshot: set, rows):
    held, out = set(snapshot), {}
    for cid, m, a, action, at, _, _ in sorted(set(rows), key=lambda r: (r[4], r[0])):
        before = (m, a) in held
        if action == "join":
            held.add((m, a))
        elif action == "leave":
            held.discard((m, a))
        out[cid] = (before, (action == "join" and not before) or (action == "leave" and before))
    return out, held


def test_replay_matches_sequential(spark):
    rows = made_up_feed()
    snapshot = {(1, 10), (3, 11)}
    enrollments = spark.createDataFrame([(m, a, START) for m, a in snapshot],
                                        SCHEMAS["enrollments"])
    changes = spark.createDataFrame(rows, SCHEMAS["enrollment_changes"]).repartition(5)
    want, final = sequential(snapshot, rows)
    got = {r.change_id: (r.held_before, r.effective)
           for r in replayed_changes(enrollments, changes).collect()}
    assert got == want
    held = {(r.member_id, r.activity_id) for r in merged_enrollments(enrollments, changes)
            .collect()}
    assert held == final
