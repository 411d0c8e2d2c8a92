"""Laws that hold on the real tables, approximation bounds, and plan shape."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from rollcall import entrypoints as q
from rollcall.operators import approx, calendar, keys, quality
from rollcall.operators.star import build_star
from rollcall.plans import reports
from rollcall.sources.raw import RawTables, read_raw_tables
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def star(spark, folder):
    return build_star(read_raw_tables(spark, folder))


def test_counts_add_up(star):
    facts = star.fact_attendance.count()
    monthly = reports.monthly_summary(star.facts)
    bad = monthly.where(F.col("on_time") + F.col("late") + F.col("absent") + F.col("on_leave")
                        > F.col("records")).count()
    assert bad == 0
    for report in (reports.monthly_summary, reports.daily_attendance, reports.shift_stats,
                   reports.employee_stats_all):
        column = "scheduled_days" if report is reports.employee_stats_all else "records"
        assert report(star.facts).agg(F.sum(column)).first()[0] == facts


def test_keys_are_one_to_n(star):
    for name, table in star.tables().items():
        key = {"dim_employee": "employee_id", "dim_date": "date_id", "dim_shift": "shift_id",
               "dim_department": "department_id", "fact_attendance": "attendance_id"}[name]
        n, lo, hi, distinct = table.agg(F.count("*"), F.min(key), F.max(key),
                                        F.count_distinct(key)).first()
        assert (lo, hi, distinct) == (1, n, n), name


def test_repartitioned_input_changes_nothing(spark, folder, star):
    raw = read_raw_tables(spark, folder)
    shuffled = RawTables(raw.employees.repartition(3), raw.shifts, raw.departments,
                         raw.attendance.repartition(7, "employee_code"))
    other = build_star(shuffled)
    assert rows_of(other.fact_attendance.orderBy("attendance_id")) == \
        rows_of(star.fact_attendance.orderBy("attendance_id"))
    small_buckets = build_star(raw, bucket_width=100)
    assert rows_of(small_buckets.fact_attendance.orderBy("attendance_id")) == \
        rows_of(star.fact_attendance.orderBy("attendance_id"))


def test_records_are_either_facts_or_dropped(spark, folder, star):
    raw = read_raw_tables(spark, folder)
    dropped = quality.dropped_records(raw.attendance, star).count()
    with_facts = star.facts.select("src_ord").distinct().count()
    assert raw.attendance.count() == with_facts + dropped


def test_roster_is_codes_times_workdays(spark, folder, star):
    lo, hi = calendar.valid_date_bounds(read_raw_tables(spark, folder).attendance)
    days = calendar.workday_calendar(spark, lo, hi).count()
    codes = star.dim_employee.where("employee_code IS NOT NULL").select("employee_code") \
        .distinct().count()
    assert calendar.expected_roster(star, lo, hi).count() == codes * days
    assert calendar.calendar_range(spark, hi, lo).count() == 0


def test_workday_example(spark):
    import datetime as dt
    start, end = dt.date(2025, 5, 22), dt.date(2025, 6, 21)
    assert calendar.calendar_range(spark, start, end).count() == 31
    assert calendar.workday_calendar(spark, start, end).count() == 22


def test_approx_distinct_within_five_percent(star):
    est = approx.approx_distinct_employees_daily(star.facts)
    exact = star.facts.groupBy("work_date", "department").agg(
        F.count_distinct("employee_code").alias("exact"))
    worst = est.join(exact, ["work_date", "department"]).agg(
        F.max(F.abs(F.col("estimated_employees") - F.col("exact")) / F.col("exact"))).first()[0]
    assert worst <= 0.05


def test_approx_quantile_rank_error(star):
    got = {r["department"]: r for r in approx.approx_late_minutes_quantiles(star.facts).collect()}
    late = star.facts.where("late_min > 0").select("department", "late_min").collect()
    by_dept: dict[str, list[int]] = {}
    for r in late:
        by_dept.setdefault(r["department"], []).append(r["late_min"])
    for dept, values in by_dept.items():
        values.sort()
        n = len(values)
        for q_, col in ((0.5, "p50_late_min"), (0.9, "p90_late_min")):
            target = math.ceil(q_ * n)
            v = got[dept][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_resent_records_hold_each_content_once(spark, folder):
    raw = read_raw_tables(spark, folder)
    flagged = quality.flag_resent_records(raw.attendance)
    kept = raw.attendance.join(flagged, "src_ord", "left_anti")
    assert kept.count() == kept.dropDuplicates(quality.RESENT_CONTENT).count()


def test_plans_stay_in_the_jvm_and_prune_columns(spark, folder):
    plan = q.monthly_summary(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
    scan = [line for line in plan.splitlines() if "attendance.parquet" in line]
    assert scan and all("received_at" not in line for line in scan)


def test_fact_numbering_is_partitioned(star):
    import re
    plan = star.fact_attendance._jdf.queryExecution().executedPlan().toString()
    specs = re.findall(r"row_number\(\) windowspecdefinition\((\w+)", plan)
    assert specs and all(s.startswith("_key_bucket") for s in specs)
    assert "EvalPython" not in plan


@pytest.mark.parametrize("in_groups", [False, True])
def test_keys_of_record_numbers_far_apart(spark, monkeypatch, in_groups):
    monkeypatch.setattr(keys, "BUCKETS_PER_GROUP", 8)
    numbers = sorted({k ** 3 * 1_000_003 % (1 << 62) for k in range(500)} | set(range(70_000, 70_050)))
    got = keys.with_dense_key(spark.createDataFrame([(n,) for n in numbers], "src_ord long"), "key", ["src_ord"], in_groups=in_groups)
    assert sorted((r.src_ord, r.key) for r in got.collect()) == list(zip(numbers, range(1, len(numbers) + 1)))
