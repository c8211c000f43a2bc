"""Bills on random small tables equal a plain-Python computation of the same
rules, and do not change when enrollments repeat or slots are added."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gymledger.operators.billing import member_bills
from gymledger.schemas import SCHEMAS

CENT = Decimal("0.01")
TYPES = [("gold", Decimal("50.00"), True), ("basic", Decimal("25.50"), False)]

fees = st.one_of(st.none(), st.integers(0, 10000).map(lambda c: Decimal(c) / 100))
rates = st.one_of(st.none(), st.integers(0, 10000).map(lambda r: Decimal(r) / 10000))
member_rows = st.lists(st.tuples(st.integers(1, 12),
                                 st.sampled_from(["gold", "basic", "Gold", None])),
                       max_size=12, unique_by=lambda r: r[0])
activity_rows = st.lists(st.tuples(st.integers(100, 110), fees, rates), max_size=8,
                         unique_by=lambda r: r[0])
enrollment_rows = st.lists(st.tuples(st.integers(1, 14), st.integers(100, 112)), max_size=40)


def expected(members, activities, enrollments):
    types = {t: (fee, gold) for t, fee, gold in TYPES}
    prices = {a: (fee, rate) for a, fee, rate in activities}
    out = {}
    for m, mtype in members:
        fee, gold = types.get(mtype, (None, None))
        lines = sorted({a for mm, a in enrollments if mm == m and a in prices})
        gross = discount = Decimal("0.00")
        for a in lines:
            extra, rate = prices[a]
            if extra is None or gross is None:
                gross = discount = None
                continue
            saving = (extra * (rate or 0)).quantize(CENT, ROUND_HALF_UP)
            gross += extra
            discount += saving if gold else Decimal("0.00")
        total = None if fee is None or gross is None else fee + gross - discount
        out[m] = (fee, len(lines), gross, discount, total)
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.too_slow,
                                                                  HealthCheck.function_scoped_fixture])
@given(member_rows, activity_rows, enrollment_rows, st.integers(1, 3))
def test_bills_match_plain_python(spark, members, activities, enrollments, repeat):
    member_df = spark.createDataFrame([(m, f"n{m}", t, None, None) for m, t in members],
                                      SCHEMAS["members"])
    types_df = spark.createDataFrame(TYPES, SCHEMAS["member_types"])
    activity_df = spark.createDataFrame([(a, f"a{a}", f, r, None) for a, f, r in activities],
                                        SCHEMAS["activities"])
    enroll_df = spark.createDataFrame([(m, a, None) for m, a in enrollments] * repeat,
                                      SCHEMAS["enrollments"])
    got = {r.member_id: (r.base_fee, r.n_activities, r.extras_gross, r.discount_total,
                         r.total_due)
           for r in member_bills(member_df, types_df, enroll_df, activity_df).collect()}
    assert got == expected(members, activities, enrollments)
