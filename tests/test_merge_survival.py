"""Merged members and survival in activities against plain Python."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from gymledger.operators import membership
from gymledger.operators.survival import enrollment_survival, stays
from gymledger.plans import history_jobs, reports
from gymledger.schemas import SCHEMAS
from gymledger.sources import load_tables

WEEK = timedelta(days=7)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_members_are_merged_once(spark, request, scratch, folder):
    root = request.getfixturevalue(folder)
    got = {r.member_id: r for r in history_jobs.member_merge(spark, root, scratch).collect()}
    tables = load_tables(spark, root, ["members", "enrollments"])
    rows = {r.member_id: r for r in tables["members"].collect()}
    people, survivor = defaultdict(list), {}
    for i, r in sorted(rows.items()):
        key = tuple((v or "").strip().lower() for v in (r.email, r.member_name))
        people[key if all(key) else i].append(i)
    for ids in people.values():
        survivor.update(dict.fromkeys(ids, ids[0]))
    moved = defaultdict(set)
    for r in tables["enrollments"].collect():
        moved[survivor.get(r.member_id, r.member_id), r.activity_id].add(r.enrolled_at)
    assert set(got) == set(survivor.values())
    for ids in people.values():
        r = got[ids[0]]
        assert tuple(r)[:5] == tuple(rows[ids[0]]) and r.merged_ids == ids[1:]
        assert r.activities == sum(member == ids[0] for member, _ in moved) if len(ids) > 1 else True
    stored = spark.read.parquet(f"{scratch}/enrollments").collect()
    assert {(r.member_id, r.activity_id): r.enrolled_at for r in stored} == {
        pair: min(filter(None, times), default=None) for pair, times in moved.items()}
    assert len(stored) == len(moved) and any(r.merged_ids for r in got.values())
    assert membership.merged_ids(spark.read.parquet(f"{scratch}/members")).isEmpty()


def expected_survival(enrollments, changes, first, end):
    began, stays = {}, []
    for r in enrollments:
        pair, old = (r.member_id, r.activity_id), began.get((r.member_id, r.activity_id))
        began[pair] = min(filter(None, (old, r.enrolled_at)), default=None)
    for when, _, *pair, action in sorted({(r.changed_at, r.change_id, r.member_id, r.activity_id, r.action)
                                          for r in changes}):
        pair = tuple(pair)
        if action == "join" and pair not in began:
            began[pair] = when
        elif action == "leave" and pair in began:
            stays.append((pair[1], began.pop(pair), when))
    stays += [(activity, start, None) for (_, activity), start in began.items()]
    rows = defaultdict(lambda: [0, 0])
    for activity, start, stop in stays:
        week = 1 if start is None else max(1, (first - start) // WEEK)
        while start is not None and start + week * WEEK <= end:
            opens = start + (week - 1) * WEEK
            if opens >= first and (stop is None or stop >= opens):
                rows[activity, week][0] += 1
                rows[activity, week][1] += stop is not None and stop < opens + WEEK
            week += 1
    for (activity, week), (at_risk, ended) in rows.items():
        share = 1.0
        for k in range(1, week + 1):
            n, gone = rows.get((activity, k), (0, 0))
            share = share * (1 - gone / n) if n and share is not None else None
        yield activity, week, at_risk, ended, share


def test_survival_matches_a_look_at_every_stay(spark, sf0001):
    t = load_tables(spark, sf0001, ["enrollments", "enrollment_changes"])
    want = sorted(expected_survival(t["enrollments"].collect(), t["enrollment_changes"].collect(),
                                    datetime(2026, 1, 1), datetime(2026, 4, 1)))
    got = sorted(tuple(r) for r in reports.enrollment_survival(spark, sf0001).collect())
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert [r[4] for r in got] == [pytest.approx(r[4]) for r in want]
    assert any(r[4] is None for r in want) and any(r[3] for r in want)


def test_stays_by_hand(spark):
    at = lambda day, hour=0: datetime(2026, 1, day, hour)
    enrolled = spark.createDataFrame([(1, 7, datetime(2025, 12, 30)), (2, 7, None)], SCHEMAS["enrollments"])
    changes = spark.createDataFrame([
        (1, 1, 7, "leave", at(6), at(6), "app"),      # at the start of its second week
        (2, 2, 7, "leave", at(7), at(7), "app"),      # began at an unknown time
        (3, 2, 7, "join", at(8), at(8), "app"), (4, 2, 7, "join", at(9), at(9), "app"),
        (5, 3, 7, "join", at(8), at(8), "app"), (6, 3, 7, "leave", at(8), at(8), "app")],
        SCHEMAS["enrollment_changes"])
    got = enrollment_survival(enrolled, changes, at(1).date(), at(23).date())
    assert sorted(tuple(r) for r in got.collect()) == [(7, 1, 2, 1, 0.5), (7, 2, 2, 1, 0.25)]


def test_survival_replays_the_changes_once(spark, sf0001):
    t = load_tables(spark, sf0001, ["enrollments", "enrollment_changes"])
    read = stays(t["enrollments"], t["enrollment_changes"]).inputFiles()
    assert read and not [f for f in read if "enrollment_changes" in f]
