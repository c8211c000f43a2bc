"""Reports whose answer may be approximate or random, checked against exact
counts computed by DuckDB within the bounds each one promises."""

from __future__ import annotations

import math

import pytest

from gymledger.plans import reports
from tests.compare import duck

FOLDERS = ["sf001", "odd"]


@pytest.fixture(params=FOLDERS)
def root(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_members_within_bound(spark, root):
    exact = dict(duck(root).execute(
        "SELECT activity_id, count(DISTINCT member_id) FROM enrollments GROUP BY 1").fetchall())
    got = {r.activity_id: r.members_est
           for r in reports.approx_distinct_members_by_activity(spark, root).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n < 100:
            assert got[key] == n, key
        else:
            assert abs(got[key] - n) <= 0.05 * n, key


def test_heavy_hitters_bounds(spark, root):
    con = duck(root)
    total = con.execute("SELECT count(*) FROM enrollments").fetchone()[0]
    exact = dict(con.execute(
        "SELECT activity_id, count(*) FROM enrollments GROUP BY 1").fetchall())
    got = {r.activity_id: r.rows_est
           for r in reports.enrollment_heavy_hitters(spark, root).collect()}
    for key, n in exact.items():
        if n >= 0.01 * total:
            assert key in got, key
        if n < 0.009 * total:
            assert key not in got, key
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * total


def _bills_by_type(root):
    from gymledger.statements import statement

    rows = duck(root).execute(
        f"SELECT member_type, total_due FROM ({statement('member_bills')}) "
        "WHERE total_due IS NOT NULL AND member_type IS NOT NULL").fetchall()
    out: dict[str, list[float]] = {}
    for t, v in rows:
        out.setdefault(t, []).append(float(v))
    return {t: sorted(v) for t, v in out.items()}


def test_bill_quantiles_rank_error(spark, root):
    want = _bills_by_type(root)
    got = reports.bill_quantiles(spark, root).collect()
    assert {r.member_type for r in got} == set(want)
    for r in got:
        values = want[r.member_type]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r.member_type, q, v)
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (r.member_type, q)


def test_audit_sample_strata_and_seed(spark, root):
    from gymledger.statements import statement

    bills = {r[0]: (r[1], r[2]) for r in duck(root).execute(
        f"SELECT member_id, member_type, total_due FROM ({statement('member_bills')})")
        .fetchall()}
    first = reports.audit_sample(spark, root, seed=11).collect()
    again = reports.audit_sample(spark, root, seed=11).collect()
    other = reports.audit_sample(spark, root, seed=12).collect()
    assert sorted(first) == sorted(again)
    assert sorted(first) != sorted(other) or not first
    ids = [r.member_id for r in first]
    assert len(ids) == len(set(ids))
    strata: dict = {}
    for t, _ in bills.values():
        strata[t] = strata.get(t, 0) + 1
    taken: dict = {}
    for r in first:
        assert bills[r.member_id][0] == r.member_type
        assert bills[r.member_id][1] == r.total_due
        taken[r.member_type] = taken.get(r.member_type, 0) + 1
    for t, n in strata.items():
        assert abs(taken.get(t, 0) - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1, t
