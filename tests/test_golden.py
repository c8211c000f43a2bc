"""Hand-checked amounts on tiny tables built here, then the same tables with
dirty rows added: repeats, an unknown type, a NULL price, bad ranges."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from gymledger.operators import billing
from gymledger.schemas import SCHEMAS

TS = dt.datetime(2025, 1, 2, 3, 4, 5)

# Small made-up club: five members, six activities, two rooms, three professors.
GOLDEN = {
    "member_types": [("gold", D("50.00"), True), ("standard", D("30.00"), False),
                     ("student", D("20.00"), False)],
    "members": [(1, "Alex", "gold", "a@x.org", None), (2, "Sam", "standard", None, None),
                (3, "Robin", "gold", None, None), (4, "Sam", "student", None, None),
                (5, "Kim", "gold", None, None)],
    "activities": [(10, "Yoga", D("20.00"), D("0.2500"), None),
                   (11, "Spinning", D("10.05"), D("0.1000"), None),
                   (12, "Rowing", D("12.25"), D("0.1000"), None),
                   (13, "Boxing", D("15.00"), None, None),
                   (14, "Pilates", D("8.00"), D("1.0000"), None),
                   (15, "Stretching", D("0.00"), D("0.0000"), None)],
    "rooms": [(100, "Studio", 20), (101, "Hall", None)],
    "timetable": [(1, 10, 100, 1, 540, 600), (2, 10, 101, 3, 540, 600),
                  (3, 11, 101, 1, 1080, 1125), (4, 12, 101, 2, 1080, 1140),
                  (5, 13, 100, 5, 1140, 1230), (6, 14, 100, 6, 600, 660)],
    "professors": [(200, "Charlie"), (201, "Dana"), (202, "Eli")],
    "teaching": [(200, 10), (200, 14), (201, 10), (201, 11)],
    "enrollments": [(1, 10, TS), (1, 11, TS), (1, 12, TS), (2, 10, TS), (2, 11, TS),
                    (4, 15, TS), (5, 13, TS), (5, 14, TS)],
}

# Made-up dirty rows appended to the tables above.
DIRT = {
    "enrollments": [(1, 10, TS), (2, 99, None)],
    "members": [(6, "Lee", "platinum", None, None), (7, "Ann", "gold", None, None)],
    "activities": [(16, "Dance", None, D("0.1000"), None),
                   (17, "Judo", D("9.00"), D("1.5000"), None)],
    "timetable": [(7, 10, 100, 2, 600, 540)],
}
DIRT["enrollments"].append((7, 16, TS))

BILLS = {1: (D("50.00"), 3, D("42.30"), D("7.24"), D("85.06")),
         2: (D("30.00"), 2, D("30.05"), D("0.00"), D("60.05")),
         3: (D("50.00"), 0, D("0.00"), D("0.00"), D("50.00")),
         4: (D("20.00"), 1, D("0.00"), D("0.00"), D("20.00")),
         5: (D("50.00"), 2, D("23.00"), D("8.00"), D("65.00"))}


def frames(spark, dirty: bool):
    rows = {k: list(v) + (DIRT.get(k, []) if dirty else []) for k, v in GOLDEN.items()}
    return {k: spark.createDataFrame(v, SCHEMAS[k]) for k, v in rows.items()}


def bills_of(t):
    df = billing.member_bills(t["members"], t["member_types"], t["enrollments"],
                              t["activities"])
    assert df.columns == billing.BILL_COLUMNS
    return {r.member_id: (r.base_fee, r.n_activities, r.extras_gross, r.discount_total,
                          r.total_due) for r in df.collect()}


def test_golden_bills(spark):
    assert bills_of(frames(spark, dirty=False)) == BILLS


def test_golden_prices_and_charges(spark):
    t = frames(spark, dirty=False)
    prices = {r.activity_id: (r.gold_saving, r.gold_fee)
              for r in billing.activity_prices(t["activities"]).collect()}
    assert prices[11] == (D("1.01"), D("9.04")) and prices[12] == (D("1.23"), D("11.02"))
    assert prices[13] == (D("0.00"), D("15.00")) and prices[14] == (D("8.00"), D("0.00"))
    charges = billing.activity_charges(t["members"], t["member_types"], t["enrollments"],
                                       t["activities"]).collect()
    assert len(charges) == 8 and sum(r.charge for r in charges) == D("80.11")


def test_dirty_rows_keep_clean_bills_and_poison_only_their_own(spark):
    bills = bills_of(frames(spark, dirty=True))
    for member, bill in BILLS.items():
        assert bills[member] == bill
    assert bills[6] == (None, 0, D("0.00"), D("0.00"), None)
    # an enrollment in an activity without a price makes the amounts unknown
    assert bills[7] == (D("50.00"), 1, None, None, None)


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_bills_do_not_depend_on_partitioning(spark, parts):
    t = frames(spark, dirty=True)
    t = {k: v.repartition(parts) for k, v in t.items()}
    bills = bills_of(t)
    assert {k: bills[k] for k in BILLS} == BILLS
