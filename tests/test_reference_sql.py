"""Each query with reference SQL gives the same rows in Spark and in DuckDB."""

from __future__ import annotations

import pytest

from rollcall import entrypoints as q
from rollcall.plans import reference_sql as ref
from tests.conftest import assert_same_rows, duck, duck_rows, rows_of

COMPARED = [
    "parse_attendance_records", "dim_employee", "dim_shift", "dim_department", "dim_date",
    "fact_attendance", "fact_attendance_normalized_keys", "monthly_summary", "daily_attendance",
    "employee_stats", "employee_stats_all", "shift_stats", "quarterly_summary",
    "employee_monthly_stats", "monthly_overtime_by_department", "attendance_by_location",
    "attendance_by_employment_type", "weekend_attendance", "department_shift_mix",
    "lateness_minutes", "overtime_minutes", "clock_rule_disagreements", "audit_minutes_mismatch",
    "audit_checkout_before_checkin", "audit_unknown_status", "audit_duplicate_codes",
    "audit_department_conflicts", "audit_dimension_key_repeats", "audit_repeated_employee_days",
    "audit_invalid_times", "dropped_records", "flag_resent_records", "employees_with_facts",
    "employees_without_facts", "calendar_range", "workday_calendar", "expected_roster",
    "missing_attendance", "monthly_trend", "shift_lateness", "status_distribution",
    "weekday_heatmap_long", "audit_primary_key", "audit_not_null", "audit_foreign_keys",
    "audit_lengths", "verify_employees", "reconcile_departments", "display_names",
    "lateness_leaderboard", "stream_employee_lateness", "late_record_quarantine",
    "stream_dedupe_records", "shift_roster_coverage", "monthly_timesheets", "absence_streaks",
    "unplanned_shifts", "short_rest_breaks", "site_occupancy", "shared_clock_ins", "likely_same_person",
    "payroll_release_run", "stream_closed_days",
]
ORDERED = {"monthly_summary", "daily_attendance", "employee_stats", "shift_stats",
           "monthly_trend", "shift_lateness", "reconcile_departments", "display_names"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, duck(folder)


@pytest.mark.parametrize("name", COMPARED)
def test_matches_reference_sql(spark, source, name):
    folder, con = source
    got = rows_of(getattr(q, name)(spark, folder))
    want = duck_rows(con, getattr(ref, name.upper()))
    assert_same_rows(got, want, ordered=name in ORDERED)
