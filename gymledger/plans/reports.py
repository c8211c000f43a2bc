"""Reports over a folder of snapshot tables.

Each function takes the session and the folder holding the tables
(``<root>/<table>.parquet``), reads only the tables it needs under their
fixed schemas and returns the report as a lazy DataFrame; nothing runs until
the caller acts on it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gymledger.operators import (billing, catalogue, changes, conflicts, history, membership,
                                 names, popularity, schedule, survival, teams)
from gymledger.plans import history_jobs, jobs
from gymledger.session import run_dir
from gymledger.sources import load_tables

_BILLING_INPUTS = ["members", "member_types", "enrollments", "activities"]


def _bills(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, _BILLING_INPUTS)
    return billing.member_bills(t["members"], t["member_types"], t["enrollments"],
                                t["activities"])


def _billing_args(spark: SparkSession, root: str) -> tuple[DataFrame, ...]:
    t = load_tables(spark, root, _BILLING_INPUTS)
    return t["members"], t["member_types"], t["enrollments"], t["activities"]


# --- pricing and billing ---------------------------------------------------

def activity_prices(spark: SparkSession, root: str) -> DataFrame:
    return billing.activity_prices(load_tables(spark, root, ["activities"])["activities"])


def membership_fees(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["members", "member_types"])
    return billing.membership_fees(t["members"], t["member_types"])


def activity_charges(spark: SparkSession, root: str) -> DataFrame:
    return billing.activity_charges(*_billing_args(spark, root))


def member_bills(spark: SparkSession, root: str) -> DataFrame:
    return _bills(spark, root)


def billing_control_totals(spark: SparkSession, root: str) -> DataFrame:
    return billing.billing_control_totals(_bills(spark, root))


def revenue_by_member_type(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["members", "member_types"])
    return billing.revenue_by_member_type(t["members"], t["member_types"], _bills(spark, root))


def revenue_by_activity(spark: SparkSession, root: str) -> DataFrame:
    return billing.revenue_by_activity(*_billing_args(spark, root))


def revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    return billing.revenue_rollup(*_billing_args(spark, root))


def top_activities_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return billing.top_activities_by_revenue(*_billing_args(spark, root))


def top_bills_per_type(spark: SparkSession, root: str) -> DataFrame:
    return billing.top_bills_per_type(_bills(spark, root))


def gold_upgrade_savings(spark: SparkSession, root: str) -> DataFrame:
    return billing.gold_upgrade_savings(*_billing_args(spark, root))


def member_statements(spark: SparkSession, root: str) -> DataFrame:
    return billing.member_statements(*_billing_args(spark, root))


def bill_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return billing.bill_quantiles(_bills(spark, root))


def audit_sample(spark: SparkSession, root: str, fraction: float = 0.01,
                 seed: int = 7) -> DataFrame:
    return billing.audit_sample(_bills(spark, root), fraction, seed)


# --- membership --------------------------------------------------------------

def member_roster(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["members", "member_types"])
    return membership.member_roster(t["members"], t["member_types"])


def member_activities(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["members", "enrollments", "activities"])
    return membership.member_activities(t["members"], t["enrollments"], t["activities"])


def inactive_members(spark: SparkSession, root: str) -> DataFrame:
    return membership.inactive_members(*_billing_args(spark, root))


def member_duplicate_candidates(spark: SparkSession, root: str) -> DataFrame:
    return membership.member_duplicate_candidates(
        load_tables(spark, root, ["members"])["members"])


def member_type_variants(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["members", "member_types"])
    return membership.member_type_variants(t["members"], t["member_types"])


def members_by_join_month(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["members", "enrollments", "activities"])
    return membership.members_by_join_month(t["members"], t["enrollments"], t["activities"])


def activities_per_member_histogram(spark: SparkSession, root: str) -> DataFrame:
    return membership.activities_per_member_histogram(*_billing_args(spark, root))


# --- scheduling ----------------------------------------------------------------

def activity_timetable(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["activities", "timetable", "rooms"])
    return schedule.activity_timetable(t["activities"], t["timetable"], t["rooms"])


def professor_activities(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["professors", "teaching", "activities"])
    return schedule.professor_activities(t["professors"], t["teaching"], t["activities"])


def published_schedule(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["timetable", "activities", "rooms", "teaching", "professors"])
    return schedule.published_schedule(t["timetable"], t["activities"], t["rooms"],
                                       t["teaching"], t["professors"])


def professor_weekly_load(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["professors", "teaching", "activities", "timetable"])
    return schedule.professor_weekly_load(t["professors"], t["teaching"], t["activities"],
                                          t["timetable"])


def room_usage_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["rooms", "timetable"])
    return schedule.room_usage_by_weekday(t["rooms"], t["timetable"])


def room_free_windows(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["rooms", "timetable"])
    return schedule.room_free_windows(t["rooms"], t["timetable"])


def hourly_room_load(spark: SparkSession, root: str) -> DataFrame:
    return schedule.hourly_room_load(load_tables(spark, root, ["timetable"])["timetable"])


def expected_attendance_by_hour(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["timetable", "enrollments", "members", "activities"])
    return schedule.expected_attendance_by_hour(t["timetable"], t["enrollments"], t["members"],
                                                t["activities"])


def capacity_pressure(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["activities", "enrollments", "members", "timetable", "rooms"])
    return schedule.capacity_pressure(t["activities"], t["enrollments"], t["members"],
                                      t["timetable"], t["rooms"])


def untaught_activities(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["activities", "timetable", "teaching", "professors"])
    return schedule.untaught_activities(t["activities"], t["timetable"], t["teaching"],
                                        t["professors"])


def member_weekly_hours(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["members", "enrollments", "activities", "timetable"])
    return schedule.member_weekly_hours(t["members"], t["enrollments"], t["activities"],
                                        t["timetable"])


def empty_classes(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["activities", "timetable", "enrollments", "members"])
    return schedule.empty_classes(t["activities"], t["timetable"], t["enrollments"],
                                  t["members"])


def unscheduled_paid_activities(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["activities", "enrollments", "members", "timetable"])
    return schedule.unscheduled_paid_activities(t["activities"], t["enrollments"],
                                                t["members"], t["timetable"])


# --- data quality ----------------------------------------------------------------

def validate_tables(spark: SparkSession, root: str) -> DataFrame:
    from gymledger.operators.validate import validate_tables as audit
    from gymledger.schemas import SNAPSHOT_TABLES

    return audit(load_tables(spark, root, SNAPSHOT_TABLES))


# --- enrollment changes -------------------------------------------------------------

def merged_enrollments(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["enrollments", "enrollment_changes"])
    return changes.merged_enrollments(t["enrollments"], t["enrollment_changes"])


def activity_flow(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["enrollments", "enrollment_changes"])
    return changes.activity_flow(t["enrollments"], t["enrollment_changes"])


def member_churn(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["enrollments", "enrollment_changes", "members"])
    return changes.member_churn(t["enrollments"], t["enrollment_changes"], t["members"])


def daily_enrollment_flow(spark: SparkSession, root: str) -> DataFrame:
    return changes.daily_enrollment_flow(
        load_tables(spark, root, ["enrollment_changes"])["enrollment_changes"])


def change_log_audit(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["enrollment_changes", "enrollments", "members", "activities"])
    return changes.change_log_audit(t["enrollment_changes"], t["enrollments"], t["members"],
                                    t["activities"])


def bill_changes(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, _BILLING_INPUTS + ["enrollment_changes"])
    return changes.bill_changes(t["members"], t["member_types"], t["enrollments"],
                                t["enrollment_changes"], t["activities"])


# --- overlapping slots -------------------------------------------------------------

def room_double_bookings(spark: SparkSession, root: str) -> DataFrame:
    return conflicts.room_double_bookings(load_tables(spark, root, ["timetable"])["timetable"])


def professor_conflicts(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["teaching", "timetable", "professors", "activities"])
    return conflicts.professor_conflicts(t["teaching"], t["timetable"], t["professors"],
                                         t["activities"])


def professor_substitutes(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["timetable", "activities", "teaching", "professors"])
    return conflicts.professor_substitutes(t["timetable"], t["activities"], t["teaching"],
                                           t["professors"])


def member_conflicts(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["enrollments", "members", "activities", "timetable"])
    return conflicts.member_conflicts(t["enrollments"], t["members"], t["activities"],
                                      t["timetable"])


# --- popularity and catalogue -------------------------------------------------------

def activity_popularity_rank(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["enrollments", "members", "activities"])
    return popularity.activity_popularity_rank(t["enrollments"], t["members"], t["activities"])


def approx_distinct_members_by_activity(spark: SparkSession, root: str) -> DataFrame:
    return popularity.approx_distinct_members_by_activity(
        load_tables(spark, root, ["enrollments"])["enrollments"])


def enrollment_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    return popularity.enrollment_heavy_hitters(
        load_tables(spark, root, ["enrollments"])["enrollments"])


def activity_pair_affinity(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["enrollments", "members", "activities"])
    return popularity.activity_pair_affinity(t["enrollments"], t["members"], t["activities"])


def duplicate_activity_names(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.duplicate_activity_names(
        load_tables(spark, root, ["activities"])["activities"])


def teaching_groups(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["teaching", "professors", "activities"])
    return teams.teaching_groups(t["teaching"], t["professors"], t["activities"])


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    from gymledger.operators.validate import table_profile as profile

    return profile(load_tables(spark, root))


# --- billing over time --------------------------------------------------------------------

SNAPSHOT_DAY = date(2026, 1, 1)
BILLED_MONTHS = [date(2026, 1, 1), date(2026, 2, 1), date(2026, 3, 1)]


def member_bill_history(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["past_enrollments", "enrollments", *history.TRACKED])
    return history.member_bill_history(
        t["past_enrollments"], t["enrollments"], SNAPSHOT_DAY, t["member_type_history"],
        t["base_fee_history"], t["activity_price_history"]).select(
        "billing_date", "member_id", "member_type", "base_fee", "n_activities", "extras_gross",
        "discount_total", "total_due", "previous_due", "change")


def prorated_bills(spark: SparkSession, root: str) -> DataFrame:
    return history_jobs.prorated_billing(spark, root, run_dir(spark, "prorated_bills"), BILLED_MONTHS)


def history_update(spark: SparkSession, root: str) -> DataFrame:
    return history_jobs.history_update(spark, root, run_dir(spark, "history_update"), SNAPSHOT_DAY)


def member_merge(spark: SparkSession, root: str) -> DataFrame:
    return history_jobs.member_merge(spark, root, run_dir(spark, "member_merge"))


def members_any_period(spark: SparkSession, root: str) -> DataFrame:
    return history_jobs.members_any_period(spark, root, run_dir(spark, "members_any_period"))


def similar_member_names(spark: SparkSession, root: str) -> DataFrame:
    return names.similar_member_names(load_tables(spark, root, ["members"])["members"])


def enrollment_survival(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["enrollments", "enrollment_changes"])
    return survival.enrollment_survival(t["enrollments"], t["enrollment_changes"], SNAPSHOT_DAY,
                                        date(2026, 4, 1))


# --- batch jobs, each writing into a fresh folder under the session's shared folder ---

SNAPSHOT_PERIOD = "2026-01"


def billing_run(spark: SparkSession, root: str) -> DataFrame:
    return jobs.billing_run(spark, root, run_dir(spark, "billing_run"), SNAPSHOT_PERIOD)


def enrollment_merge(spark: SparkSession, root: str) -> DataFrame:
    return jobs.enrollment_merge(spark, root, run_dir(spark, "enrollment_merge"))


def incremental_rebill(spark: SparkSession, root: str) -> DataFrame:
    return jobs.incremental_rebill(spark, root, run_dir(spark, "incremental_rebill"))


def schedule_publish(spark: SparkSession, root: str) -> DataFrame:
    return jobs.schedule_publish(spark, root, run_dir(spark, "schedule_publish"))


def quarantine_run(spark: SparkSession, root: str) -> DataFrame:
    return jobs.quarantine_run(spark, root, run_dir(spark, "quarantine_run"))


def snapshot_archive(spark: SparkSession, root: str) -> DataFrame:
    return jobs.snapshot_archive(spark, root, run_dir(spark, "snapshot_archive"),
                                 SNAPSHOT_PERIOD)


def member_statement_documents(spark: SparkSession, root: str) -> DataFrame:
    return jobs.write_statements(spark, root, run_dir(spark, "member_statements"))


# --- models -----------------------------------------------------------------------------

def member_segments(spark: SparkSession, root: str) -> DataFrame:
    from gymledger.operators.segments import member_segments as segment

    return segment(*_billing_args(spark, root))


def activity_recommendations(spark: SparkSession, root: str) -> DataFrame:
    from gymledger.operators.recommend import activity_recommendations as recommend

    t = load_tables(spark, root, ["enrollments", "members", "activities"])
    return recommend(t["enrollments"], t["members"], t["activities"])


def join_forecast(spark: SparkSession, root: str) -> DataFrame:
    from gymledger.operators.forecast import join_forecast as predict

    t = load_tables(spark, root, ["enrollment_changes", "enrollments"])
    return predict(t["enrollment_changes"], t["enrollments"])


def room_capacity_by_slot(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["activities", "enrollments", "members", "timetable", "rooms"])
    return schedule.room_capacity_by_slot(t["activities"], t["enrollments"], t["members"],
                                          t["timetable"], t["rooms"])
