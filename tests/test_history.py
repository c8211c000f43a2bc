"""Billing over time against plain Python that looks at every day, on the sample
tables and on rows worked out by hand."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from gymledger.operators import history
from gymledger.plans import history_jobs, reports
from gymledger.schemas import SCHEMAS
from gymledger.sources import load_tables

CENT = Decimal("0.01")


def cents(amount):
    return amount.quantize(CENT, ROUND_HALF_UP)


class Histories:
    """Everything in force on any day, by looking through all versions."""

    def __init__(self, tables):
        self.versions = {name: defaultdict(list) for name in history.TRACKED}
        for name, (_, key, values) in history.TRACKED.items():
            for row in set(tables[name].collect()):
                self.versions[name][row[key]].append(
                    ((row.valid_from, row.version_id), tuple(row[v] for v in values)))

    def on(self, name, key, day):
        began = [v for v in self.versions[name].get(key, ()) if v[0][0] <= day]
        return max(began)[1] if began else None

    def bill(self, member, activities, day):
        """Type, fee, lines, gross and discounts, or None before the member exists."""
        found = self.on("member_type_history", member, day)
        if found is None:
            return None
        fee, gold = self.on("base_fee_history", found[0], day) or (None, False)
        lines = [p for a in activities if (p := self.on("activity_price_history", a, day))]
        if any(price is None for price, _ in lines):
            return found[0], fee, len(lines), None, None
        discounts = sum((cents(p * (rate or 0)) for p, rate in lines if gold), Decimal(0))
        return found[0], fee, len(lines), sum((p for p, _ in lines), Decimal(0)), discounts


def expected_months(tables, months):
    known, held = Histories(tables), defaultdict(set)
    for row in tables["enrollments"].collect():
        held[row.member_id].add(row.activity_id)
    changes = sorted({(r.changed_at.replace(tzinfo=timezone.utc), r.change_id, r.member_id, r.activity_id, r.action)
                      for r in tables["enrollment_changes"].collect()}, reverse=True)
    rows = {}
    for month in months:
        days = [month + timedelta(i) for i in range(31) if (month + timedelta(i)).month == month.month]
        sums = defaultdict(lambda: [Decimal(0), Decimal(0)])
        for day in days:
            midnight = datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + timedelta(1)
            while changes and changes[-1][0] < midnight:
                *_, member, activity, action = changes.pop()
                {"join": held[member].add, "leave": held[member].discard}[action](activity)
            for member in known.versions["member_type_history"]:
                if bill := known.bill(member, held[member], day):
                    _, fee, _, gross, discounts = bill
                    total = sums[member]
                    total[0] = None if None in (total[0], fee) else total[0] + fee
                    total[1] = None if None in (total[1], gross) else total[1] + gross - discounts
        for member, amounts in sums.items():
            fee, extras = (None if a is None else cents(a / len(days)) for a in amounts)
            rows[f"{month:%Y-%m}", member] = (fee, extras, None if None in (fee, extras) else fee + extras)
    return rows


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_prorated_bills_match_a_look_at_every_day(spark, request, scratch, folder):
    root = request.getfixturevalue(folder)
    tables = load_tables(spark, root, ["enrollments", "enrollment_changes", *history.TRACKED])
    if folder == "odd":
        some = [r.member_id for r in tables["member_type_history"].select("member_id").distinct()
                .orderBy(F.xxhash64("member_id")).limit(300).collect()]
        tables = {name: table.where(F.col("member_id").isin(some)) if "member_id" in table.columns
                  else table for name, table in tables.items()}
    got = history.prorated_bills(*tables.values(), reports.BILLED_MONTHS) if folder == "odd" \
        else history_jobs.prorated_billing(spark, root, scratch, reports.BILLED_MONTHS)
    rows = {(r.month, r.member_id): tuple(r)[2:] for r in got.collect()}
    assert rows == expected_months(tables, reports.BILLED_MONTHS)


def test_a_month_billed_again_replaces_its_bills(spark, sf0001, scratch):
    january, february = reports.BILLED_MONTHS[:2]
    both = history_jobs.prorated_billing(spark, sf0001, scratch, [january, february]).count()
    again = history_jobs.prorated_billing(spark, sf0001, scratch, [february]).count()
    assert spark.read.parquet(f"{scratch}/bills").count() == both
    assert 0 < again < both


def test_bill_history_matches_each_date_looked_up(spark, sf0001):
    tables = load_tables(spark, sf0001, ["past_enrollments", "enrollments", *history.TRACKED])
    known, held = Histories(tables), defaultdict(set)
    for row in tables["past_enrollments"].collect():
        held[row.billing_date, row.member_id].add(row.activity_id)
    for row in tables["enrollments"].collect():
        held[reports.SNAPSHOT_DAY, row.member_id].add(row.activity_id)
    dates, want = sorted({day for day, _ in held}), {}
    for place, day in enumerate(dates):
        for member in known.versions["member_type_history"]:
            if bill := known.bill(member, held[day, member], day):
                fee, gross, discounts = bill[1], *bill[3:]
                due = None if None in (fee, gross) else fee + gross - discounts
                before = want.get((dates[place - 1], member), (None,) * 7)[5] if place else None
                want[day, member] = (*bill, due, before, None if None in (due, before) else due - before)
    got = {(r.billing_date, r.member_id): tuple(r)[2:] for r in reports.member_bill_history(spark, sf0001).collect()}
    assert got == want and len(dates) == 3


def test_corrections_and_gaps_by_hand(spark):
    def table(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    d, money = date, Decimal
    types = table("member_type_history", [(1, 1, d(2026, 1, 1), "basic"), (2, 1, d(2026, 1, 11), "gold"),
                                          (9, 1, d(2026, 1, 11), "basic"), (3, 2, d(2026, 1, 22), "odd")])
    fees = table("base_fee_history", [(1, "basic", d(2025, 1, 1), money("31.00"), False),
                                      (2, "basic", d(2026, 1, 31), money("62.00"), False),
                                      (3, "odd", d(2026, 2, 1), money("28.00"), True)])
    prices = table("activity_price_history", [(1, 7, d(2026, 1, 1), money("10.05"), money("0.5"))])
    enrolled = table("enrollments", [(2, 7, None), (2, 8, None), (5, 7, None)])
    at = lambda day, hour: datetime(2026, 1, day, hour)
    changes = table("enrollment_changes", [
        (1, 1, 7, "join", at(30, 9), at(30, 9), "app"), (2, 1, 7, "leave", at(30, 10), at(30, 10), "app"),
        (3, 1, 7, "join", at(31, 23), at(31, 23), "app"), (3, 1, 7, "join", at(31, 23), at(31, 23), "app")])
    got = history.prorated_bills(enrolled, changes, types, fees, prices, [d(2026, 1, 1), d(2026, 2, 1)])
    assert sorted(tuple(map(str, row)) for row in got.collect()) == [
        # 30 days at 31.00 and one at 62.00; enrolled on the last evening only
        ("2026-01", "1", "32.00", "0.32", "32.32"),
        # no fee for the type in January; ten days of a full price, as nobody knows it as gold
        ("2026-01", "2", "None", "3.24", "None"),
        ("2026-02", "1", "62.00", "10.05", "72.05"),
        # gold in February: half of 10.05 is 5.025, a saving of 5.03
        ("2026-02", "2", "28.00", "5.02", "33.02")]
    on = history.versions_on(types, "member_id", [d(2026, 1, 10), d(2026, 1, 11)])
    assert sorted((r.billing_date.day, r.member_id, r.member_type) for r in on.collect()) == [
        (10, 1, "basic"), (11, 1, "basic")]


def test_history_update_appends_once(spark, sf0001, scratch):
    first = history_jobs.history_update(spark, sf0001, scratch, reports.SNAPSHOT_DAY).collect()
    tables = load_tables(spark, sf0001, ["members", "member_types", "activities", *history.TRACKED])
    known, want = Histories(tables), set()
    for name, (table, key, values) in history.TRACKED.items():
        for row in set(tables[table].select(key, *values).collect()):
            old = known.on(name, row[0], reports.SNAPSHOT_DAY)
            if old != tuple(row)[1:]:
                want.add((name, str(row[0]), "changed" if old else "new"))
        after = spark.read.parquet(f"{scratch}/{name}")
        assert after.count() == tables[name].count() + sum(f[0] == name for f in first)
        assert after.exceptAll(tables[name]).select("version_id").distinct().count() == \
            sum(f[0] == name for f in first)
        assert tables[name].exceptAll(after).isEmpty()
    assert {tuple(row) for row in first} == want and len(first) == len(want) > 0
    assert history_jobs.history_update(spark, sf0001, scratch, reports.SNAPSHOT_DAY).isEmpty()
