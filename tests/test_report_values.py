"""Reports, clock rules and audits of the hand-made fixture against values worked out by hand."""

from __future__ import annotations

import pytest

from rollcall.operators import clock, quality
from rollcall.operators.star import build_star
from rollcall.plans import reports
from tests.conftest import rows_of
from tests.fixtures import ATTENDANCE, golden_tables


@pytest.fixture(scope="module")
def star(spark):
    return build_star(golden_tables(spark))


def test_quarters_hold_both_months(star):
    assert rows_of(reports.quarterly_summary(star.facts)) == [
        (2025, 2, "FINANCE", 4, 2, 1, 0, 1, 11.7, 5.0, 75.0),
        (2025, 2, "IT", 4, 1, 2, 1, 0, 11.7, 25.0, 75.0)]


def test_employee_months(star):
    assert rows_of(reports.employee_monthly_stats(star.facts)) == [
        ("EMP0001", 2025, 5, 1, 1, 0, 0, 0, 0, 0.8), ("EMP0001", 2025, 6, 2, 0, 2, 0, 0, 35, 0.5),
        ("EMP0002", 2025, 5, 1, 0, 0, 0, 1, None, None), ("EMP0002", 2025, 6, 1, 1, 0, 0, 0, 0, 0.3),
        ("EMP0003", 2025, 6, 2, 1, 1, 0, 0, 35, 0.0), ("EMP0004", 2025, 6, 1, 0, 0, 1, 0, None, None)]


def test_overtime_by_department(star):
    assert rows_of(reports.monthly_overtime_by_department(star.facts)) == [
        (2025, 5, "FINANCE", 1, 0, None, None), (2025, 5, "IT", 1, 1, 45, 0.8),
        (2025, 6, "FINANCE", 3, 1, 15, 0.3), (2025, 6, "IT", 3, 1, 30, 0.5)]


def test_sites(star):
    assert rows_of(reports.attendance_by_location(star.facts)) == [
        (2025, 5, "HARBOUR", 1, 0, 0, None, 0.0), (2025, 5, "NORTH GATE", 1, 1, 0, 0.0, 100.0),
        (2025, 6, "HARBOUR", 3, 2, 1, 11.7, 100.0), (2025, 6, "NORTH GATE", 3, 0, 2, 17.5, 66.67)]


def test_employment_types(star):
    assert rows_of(reports.attendance_by_employment_type(star.facts)) == [
        ("CONTRACT", "MANAGER", 2, 1, 0, 0, 1, 0.0, 15.0, 50.0),
        ("CONTRACT", "STAFF", 2, 1, 1, 0, 0, 17.5, 0.0, 100.0),
        ("PERMANENT", "STAFF", 3, 1, 2, 0, 0, 11.7, 25.0, 100.0),
        ("PERMANENT", "SUPERVISOR", 1, 0, 0, 1, 0, None, None, 0.0)]


def test_weekend_and_shift_mix(star):
    assert rows_of(reports.weekend_attendance(star.facts)) == [("FINANCE", "Saturday", 1, 1, 0, 100.0)]
    assert rows_of(reports.department_shift_mix(star.facts)) == [
        ("FINANCE", "D7", 1, 1, 0, 0.0, 0.0, 100.0), ("FINANCE", "L2", 2, 1, 0, 0.0, 15.0, 50.0),
        ("FINANCE", "N10", 1, 0, 1, 35.0, 0.0, 100.0), ("IT", "D7", 3, 1, 1, 12.5, 22.5, 66.67),
        ("IT", "N10", 1, 0, 1, 10.0, 30.0, 100.0)]


def test_clock_rules_differ_after_midnight_only(spark):
    # A night shift that starts at 22:30 is clocked in at 00:10: 100 minutes late, but 0 on the same day.
    late = ATTENDANCE[5][:5] + ("00:10",) + ATTENDANCE[5][6:]
    star = build_star(golden_tables(spark, attendance=[ATTENDANCE[0], late]))
    assert rows_of(clock.clock_rule_disagreements(star)) == [(2, "N10", 10, 390, 0, 100, 0, 0)]
    # Its delivered 35 minutes agree with neither rule.
    assert rows_of(clock.audit_minutes_mismatch(star)) == [(2, 35, 0, 0, 0)]


def test_repeated_employee_days(spark):
    again = (20, *ATTENDANCE[1][1:3], "L2", *ATTENDANCE[1][4:])
    star = build_star(golden_tables(spark, attendance=[*ATTENDANCE, again]))
    assert rows_of(quality.audit_repeated_employee_days(star)) == [("EMP0001", "2025-06-02", 2)]


def test_normalized_codes_recover_a_record(spark):
    star = build_star(golden_tables(spark), normalize_keys=True)
    assert rows_of(star.facts.where("src_ord = 10").select("employee_code", "shift_code")) == [("EMP0001", "D7")]
    assert star.fact_attendance.count() == 9
