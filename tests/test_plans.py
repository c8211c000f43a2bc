"""Physical plans of the reports: no Cartesian products or nested-loop joins,
no Python evaluation, and the Parquet scans read only the columns needed."""

from __future__ import annotations

import re

import pytest

from gymledger.operators import base, history
from gymledger.plans import reports
from gymledger.sources import load_tables

JOBS = {"billing_run", "enrollment_merge", "incremental_rebill", "schedule_publish",
        "quarantine_run", "snapshot_archive", "member_statement_documents",
        "member_segments"}
REPORTS = sorted(n for n, f in vars(reports).items()
                 if callable(f) and not n.startswith("_") and getattr(f, "__module__", "")
                 == reports.__name__ and n not in JOBS)
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_cartesian_product_or_python(spark, sf0001, name):
    plan = plan_text(getattr(reports, name)(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in plan, f"{name}: {op}"


def test_billing_scans_only_needed_columns(spark, sf0001):
    plan = plan_text(reports.member_bills(spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        assert "email" not in schema and "description" not in schema
        assert "activity_name" not in schema and "enrolled_at" not in schema


def test_member_conflicts_send_a_slot_once_however_long_it_is(spark, sf0001):
    plan = reports.member_conflicts(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan and "sequence(" not in plan


def test_profile_reads_one_column_at_a_time(spark, sf0001):
    plan = plan_text(reports.table_profile(spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert len(schemas) > 9 and all(schema.count(":") == 1 for schema in schemas)
    assert "Expand" not in plan


def test_bills_over_time_spread_a_larger_club_over_more_tasks(spark, sf0001, monkeypatch):
    monkeypatch.setattr(base, "ROWS_A_TASK", 50)
    t = load_tables(spark, sf0001, ["past_enrollments", "enrollments", "enrollment_changes", *history.TRACKED])
    histories = [t[name] for name in history.TRACKED]
    rows = {name: t[name].count() for name in ("past_enrollments", "enrollments", "enrollment_changes")}
    by_the_day = history.prorated_bills(t["enrollments"], t["enrollment_changes"], *histories, reports.BILLED_MONTHS)
    for bills, dealt in ((reports.member_bill_history(spark, sf0001), "past_enrollments"),
                         (by_the_day, "enrollment_changes")):
        tasks = {int(n) for n in re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan_text(bills))}
        assert tasks == {(rows["enrollments"] + rows[dealt]) // 50}
