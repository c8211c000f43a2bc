"""Counts from monthly summaries against exact ones, and similar names against a
comparison of all pairs."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gymledger.operators import reach
from gymledger.plans import reports
from gymledger.sources import load_tables


def test_period_counts_are_close(spark, sf001):
    rows = load_tables(spark, sf001, ["enrollments"])["enrollments"]
    members = defaultdict(set)
    for r in rows.where("enrolled_at is not null").collect():
        place = 12 * r.enrolled_at.year + r.enrolled_at.month - 1
        members[r.activity_id, place].add(r.member_id)
        members[None, place].add(r.member_id)
    got = {(r.activity_id, 12 * int(r.month[:4]) + int(r.month[5:]) - 1): (r.members_month, r.members_year)
           for r in reports.members_any_period(spark, sf001).collect()}
    assert got.keys() == members.keys()
    for (activity, month), counts in got.items():
        year = set().union(*(members.get((activity, month - i), ()) for i in range(12)))
        for count, exact in zip(counts, (len(members[activity, month]), len(year))):
            assert abs(count - exact) <= max(1, 0.05 * exact)

    chosen = F.col("activity_id").isin(101, 102) & (F.col("month") >= "2025-01")
    exact = set().union(*(found for (a, m), found in members.items() if a in (101, 102) and m >= 12 * 2025))
    count = reach.members_reached(reach.monthly_summaries(rows), chosen).first().members
    assert abs(count - len(exact)) <= 0.05 * len(exact)
    assert reach.members_reached(reach.monthly_summaries(rows), F.lit(False)).first().members == 0


def slips(a, b):
    """0 or 1 as defined, else None, by trying every single slip."""
    if a == b:
        return 0
    if min(len(a), len(b)) < 6:
        return None
    a, b = sorted((a, b), key=len)
    dropped = any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    swapped = any(a[:i] + a[i + 1:i + 2] + a[i:i + 1] + a[i + 2:] == b for i in range(len(a) - 1))
    return 1 if dropped or replaced or swapped else None


def expected_pairs(rows):
    known = [(r.member_id, r.member_name, " ".join((r.member_name or "").lower().split()),
              (r.email or "").strip().lower()) for r in sorted(set(rows), key=lambda r: r.member_id)]
    for i, (a, name_a, norm_a, mail_a) in enumerate(known):
        for b, name_b, norm_b, mail_b in known[i + 1:]:
            if norm_a and norm_b and abs(len(norm_a) - len(norm_b)) < 2 and not (mail_a and mail_a == mail_b):
                if (found := slips(norm_a, norm_b)) is not None:
                    yield a, b, name_a, name_b, found


def test_similar_names_match_all_pairs_of_a_table(spark, sf0001):
    rows = load_tables(spark, sf0001, ["members"])["members"].collect()
    got = sorted(tuple(r) for r in reports.similar_member_names(spark, sf0001).collect())
    assert got == sorted(expected_pairs(rows))


@pytest.mark.parametrize("name", ["similar_member_names", "members_any_period"])
def test_odd_tables_do_not_stop_it(spark, odd, name):
    assert getattr(reports, name)(spark, odd).count() > 0
