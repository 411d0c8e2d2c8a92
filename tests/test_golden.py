"""The hand-made fixture end to end: star, reports, charts and validation."""

from __future__ import annotations

import pytest

from rollcall.operators import clock, quality
from rollcall.operators.star import build_star
from rollcall.plans import reports
from tests.conftest import rows_of
from tests.fixtures import golden_tables


@pytest.fixture(scope="module")
def star(spark):
    return build_star(golden_tables(spark))


def test_facts_and_dates(star):
    assert star.fact_attendance.count() == 8
    dates = [(r["date_id"], r["work_date"].isoformat(), r["is_workday"])
             for r in star.dim_date.orderBy("date_id").collect()]
    assert [d for _, d, _ in dates] == ["2025-05-30", "2025-06-02", "2025-06-09", "2025-06-07",
                                        "2025-06-03", "2025-06-04"]
    assert [w for _, _, w in dates] == [True, True, True, False, True, True]
    ids = [r[0] for r in star.fact_attendance.orderBy("attendance_id").collect()]
    assert ids == list(range(1, 9))


def test_monthly_summary(star):
    got = rows_of(reports.monthly_summary(star.facts).drop("month_name", "year"))
    assert got == [
        ("June 2025", "FINANCE", 3, 2, 1, 0, 0, 11.7, 5.0, 100.0),
        ("June 2025", "IT", 3, 0, 2, 1, 0, 17.5, 15.0, 66.67),
        ("May 2025", "FINANCE", 1, 0, 0, 0, 1, None, None, 0.0),
        ("May 2025", "IT", 1, 1, 0, 0, 0, 0.0, 45.0, 100.0),
    ]


def test_daily_attendance(star):
    got = rows_of(reports.daily_attendance(star.facts))
    assert got == [
        ("2025-05-30", "Friday", "FINANCE", 1, 0, 0, None, 0.0),
        ("2025-05-30", "Friday", "IT", 1, 1, 0, 0.0, 100.0),
        ("2025-06-02", "Monday", "FINANCE", 2, 1, 1, 17.5, 100.0),
        ("2025-06-02", "Monday", "IT", 2, 0, 1, 25.0, 50.0),
        ("2025-06-07", "Saturday", "FINANCE", 1, 1, 0, 0.0, 100.0),
        ("2025-06-09", "Monday", "IT", 1, 0, 1, 10.0, 100.0),
    ]


def test_employee_stats_order_and_ties(star):
    got = rows_of(reports.employee_stats(star.facts).drop("job_title"))
    assert got == [
        ("EMP0001", "ANI", "IT", 3, 1, 2, 0, 35, 11.7, 1.3),
        ("EMP0003", "ANI", "FINANCE", 2, 1, 1, 0, 35, 17.5, 0.0),
        ("EMP0002", "BUDI", "FINANCE", 2, 1, 0, 0, 0, 0.0, 0.3),
        ("EMP0004", "CITRA", "IT", 1, 0, 0, 1, None, None, None),
    ]


def test_shift_stats(star):
    got = rows_of(reports.shift_stats(star.facts).drop("description"))
    assert got == [("D7", 4, 2, 1, 8.3, 15.0, 75.0), ("L2", 2, 1, 0, 0.0, 15.0, 50.0),
                   ("N10", 2, 0, 2, 22.5, 15.0, 100.0)]


def test_overnight_checkout_audit(star):
    got = rows_of(clock.audit_checkout_before_checkin(star).select("shift_code", "is_overnight"))
    assert got == [("N10", True), ("N10", True)]


def test_clean_star_passes_constraint_audits(star):
    tables = star.tables()
    assert quality.audit_primary_key(tables).count() == 0
    assert quality.audit_not_null(tables).count() == 0
    assert quality.audit_foreign_keys(tables).count() == 0
    assert quality.audit_lengths(tables).count() == 0


def test_dropped_records_reasons(spark, star):
    raw = golden_tables(spark)
    got = dict((r["src_ord"], r["reason"]) for r in quality.dropped_records(raw.attendance, star)
               .collect())
    assert got == {9: "unknown_department", 10: "unknown_employee", 11: "invalid_date",
                   12: "unknown_shift"}


def test_planted_faults_are_found(spark, star):
    tables = star.tables()
    fact = tables["fact_attendance"]
    from pyspark.sql import functions as F
    bad = dict(tables, fact_attendance=fact.unionByName(fact.where("attendance_id = 1")))
    assert rows_of(quality.audit_primary_key(bad)) == [("fact_attendance", 1, 2)]
    bad = dict(tables, fact_attendance=fact.withColumn(
        "status", F.when(F.col("attendance_id") == 2, None).otherwise(F.col("status"))))
    assert rows_of(quality.audit_not_null(bad)) == [("fact_attendance", "status", 1)]
    bad = dict(tables, fact_attendance=fact.withColumn(
        "shift_id", F.when(F.col("attendance_id") == 3, 99).otherwise(F.col("shift_id"))))
    assert rows_of(quality.audit_foreign_keys(bad)) == [(3, "shift_id", 99)]
    emp = tables["dim_employee"].withColumn(
        "employee_code", F.when(F.col("employee_id") == 2, "E" * 21)
        .otherwise(F.col("employee_code")))
    assert rows_of(quality.audit_lengths(dict(tables, dim_employee=emp))) == [
        ("dim_employee", "employee_code", 2, 21)]


def test_repeated_code_multiplies_facts(spark):
    from tests.fixtures import EMPLOYEES
    extra = EMPLOYEES + [(6, "EMP0002", "Bambang", "Finance", "Staff", "Contract", "2024-01-01")]
    star = build_star(golden_tables(spark, employees=extra))
    assert rows_of(quality.audit_duplicate_codes(star.dim_employee)) == [("EMP0002", 2)]
    assert star.fact_attendance.count() == 10


def test_chronological_months_and_null_token(spark, star):
    from rollcall.operators.star import dim_employee
    months = [r[0] for r in reports.monthly_summary(star.facts, chronological=True)
              .select("month_label").collect()]
    assert months == ["May 2025", "May 2025", "June 2025", "June 2025"]
    from tests.fixtures import EMPLOYEES
    rows = [(6, "EMP0006", None, None, "Staff", "Contract", None)]
    emp = golden_tables(spark, employees=EMPLOYEES + rows).employees
    last = dim_employee(emp, null_token="NONE").orderBy("employee_id").collect()[-1]
    assert (last["employee_name"], last["department"], last["hire_date"]) == ("NONE", "NONE", None)
    assert dim_employee(emp).orderBy("employee_id").collect()[-1]["employee_name"] is None


def test_invalid_times_audit(spark, star):
    from tests.fixtures import ATTENDANCE
    raw = golden_tables(spark)
    assert quality.audit_invalid_times(raw.attendance, star.dim_shift).count() == 0
    broken = [ATTENDANCE[0][:6] + ("25:00",) + ATTENDANCE[0][7:]] + ATTENDANCE[1:]
    bad = golden_tables(spark, attendance=broken)
    got = rows_of(quality.audit_invalid_times(bad.attendance, star.dim_shift)
                  .select("src_ord", "clock_out", "reason"))
    assert got == [(1, "25:00", "malformed")]
    # A day shift clocked out before it was clocked in is reversed; a night
    # shift doing the same is expected and not flagged.
    swapped = [ATTENDANCE[0][:5] + ("16:45", "08:00") + ATTENDANCE[0][7:]] + ATTENDANCE[1:]
    got = rows_of(quality.audit_invalid_times(golden_tables(spark, attendance=swapped).attendance,
                                              star.dim_shift).select("src_ord", "reason"))
    assert got == [(1, "reversed")]


def test_other_status_vocabulary(spark, star):
    from rollcall.operators.star import parse_attendance_records
    from rollcall.schemas import StatusVocabulary
    from tests.fixtures import ATTENDANCE
    words = {"Hadir": "Present", "Terlambat": "LATE", "Absen": "absent", "Izin": "Leave"}
    english = [r[:4] + (words[r[4]],) + r[5:] for r in ATTENDANCE]
    vocab = StatusVocabulary(on_time="present", late="late", absent="absent", on_leave="leave")
    other = build_star(golden_tables(spark, attendance=english))
    for report in (reports.monthly_summary, reports.daily_attendance, reports.shift_stats):
        assert rows_of(report(other.facts, vocabulary=vocab)) == rows_of(report(star.facts))
    assert rows_of(reports.employee_stats(other.facts, vocabulary=vocab)) == \
        rows_of(reports.employee_stats(star.facts))
    raw = golden_tables(spark, attendance=english).attendance
    assert quality.audit_unknown_status(raw, vocab).count() == 0
    masked = parse_attendance_records(raw, vocab).where("clock_in IS NULL").count()
    assert masked == parse_attendance_records(golden_tables(spark).attendance) \
        .where("clock_in IS NULL").count()


def test_reports_roll_up_from_partial_sums(star):
    from rollcall.plans.jobs import CALENDAR_KEYS, PERSON_KEYS
    from rollcall.plans.measures import partial_sums
    by_day, by_person = partial_sums(star.facts, CALENDAR_KEYS), partial_sums(star.facts, PERSON_KEYS)
    for report in (reports.monthly_summary, reports.daily_attendance, reports.shift_stats):
        assert rows_of(report(by_day)) == rows_of(report(star.facts))
    assert rows_of(reports.employee_stats(by_person)) == rows_of(reports.employee_stats(star.facts))
