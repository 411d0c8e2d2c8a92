"""Load, publish, report and export jobs on the hand-made fixture."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from rollcall.operators.star import build_star, star_from_tables
from rollcall.plans import jobs, reports
from rollcall.plans.restatement import read_monthly_summary, restate_months
from rollcall.sources import warehouse
from tests.conftest import rows_of
from tests.fixtures import ATTENDANCE, EMPLOYEES, golden_tables, write_source


def test_load_publishes_and_replaces(spark, workdir):
    source = write_source(golden_tables(spark), f"{workdir}/raw")
    wh = f"{workdir}/wh"
    summary = dict((r[0], (r[1], r[2])) for r in
                   jobs.attendance_etl_run(spark, source, wh).collect())
    assert summary["fact_attendance"] == (8, True) and summary["dim_date"] == (6, True)
    first = warehouse.newest_published_run(spark, wh)
    jobs.attendance_etl_run(spark, source, wh)
    second = warehouse.newest_published_run(spark, wh)
    assert second != first
    tables = warehouse.read_published(spark, wh)
    assert tables["fact_attendance"].count() == 8  # replaced, not appended


def test_failed_audit_keeps_previous_run(spark, workdir):
    wh = f"{workdir}/wh"
    good = write_source(golden_tables(spark), f"{workdir}/good")
    jobs.attendance_etl_run(spark, good, wh)
    published = warehouse.newest_published_run(spark, wh)
    # A NULL employee name breaks the NOT NULL rule of the employee table.
    broken = [(1, " emp0001 ", None, "it", "Staff", "Permanent", "2024-01-15")] + EMPLOYEES[1:]
    bad = write_source(golden_tables(spark, employees=broken), f"{workdir}/bad")
    with pytest.raises(jobs.LoadAuditError) as err:
        jobs.attendance_etl_run(spark, bad, wh)
    assert "audit_not_null" in str(err.value)
    assert warehouse.newest_published_run(spark, wh) == published
    with pytest.raises(jobs.LoadAuditError):
        jobs.etl_and_dashboard_run(spark, bad, wh, f"{workdir}/charts")
    assert not os.path.exists(f"{workdir}/charts")


def test_etl_and_dashboard(spark, workdir):
    source = write_source(golden_tables(spark), f"{workdir}/raw")
    got = dict(rows_of(jobs.etl_and_dashboard_run(spark, source, f"{workdir}/wh",
                                                  f"{workdir}/charts")))
    assert got == {"monthly_trend": 4, "status_distribution": 8, "shift_lateness": 3,
                   "lateness_leaderboard": 4, "weekday_heatmap": 3}


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_export_round_trip(spark, workdir, fmt):
    star = build_star(golden_tables(spark))
    target = f"{workdir}/out"
    jobs.export_chart_datasets(spark, star, target, fmt)
    again = jobs.export_chart_datasets(spark, star, target, fmt)  # replaces earlier output
    assert dict((r[0], r[2]) for r in again.collect())["status_distribution"] == 8
    board = warehouse.read_dataset(spark, f"{target}/lateness_leaderboard", fmt)
    assert set(board.columns) == {"display_name", "total_late_min", "department",
                                  "employee_code", "job_title", "scheduled_days",
                                  "avg_late_min", "overtime_hours"}
    citra = board.where(F.col("employee_code") == "EMP0004").first()
    assert citra["total_late_min"] is None  # NULL stays NULL, never the text null
    if fmt != "parquet":
        text = "".join(open(os.path.join(root, f)).read()
                       for root, _, files in os.walk(f"{target}/lateness_leaderboard")
                       for f in files if not f.startswith((".", "_")))
        # JSON has a null of its own and names every column on every line.
        assert ('"null"' if fmt == "json" else "null") not in text
        if fmt == "json":
            assert all(json.loads(line).keys() == set(board.columns) for line in text.splitlines())


def test_dashboard_without_facts_writes_empty_datasets(spark, workdir):
    star = build_star(golden_tables(spark, attendance=[]))
    got = dict(rows_of(jobs.dashboard_report_run(spark, star, f"{workdir}/charts")))
    assert set(got) == set(jobs.CHART_DATASETS) and set(got.values()) == {0}
    heat = spark.read.parquet(f"{workdir}/charts/weekday_heatmap")
    assert heat.columns == ["day_name", "FINANCE", "HR", "IT"]


def test_reports_on_published_run_match_in_memory(spark, workdir):
    source = write_source(golden_tables(spark), f"{workdir}/raw")
    jobs.attendance_etl_run(spark, source, f"{workdir}/wh")
    stored = star_from_tables(warehouse.read_published(spark, f"{workdir}/wh"))
    memory = build_star(golden_tables(spark))
    assert rows_of(reports.monthly_summary(stored.facts)) == \
        rows_of(reports.monthly_summary(memory.facts))


def test_restatement_equals_full_recompute(spark, workdir):
    raw = golden_tables(spark)
    store = f"{workdir}/store"
    early = [r for r in ATTENDANCE if r[9].isoformat() < "2025-06-05"]
    late = [r for r in ATTENDANCE if r[9].isoformat() >= "2025-06-05"]
    att = golden_tables(spark).attendance
    first = restate_months(spark, spark.createDataFrame(early, att.schema), raw.employees,
                           raw.shifts, raw.departments, store, "run1")
    may_before = [r for r in rows_of(first) if r[0].startswith("May")]
    final = restate_months(spark, spark.createDataFrame(late, att.schema), raw.employees,
                           raw.shifts, raw.departments, store, "run2")
    # A rerun of the same delivery changes nothing.
    final = restate_months(spark, spark.createDataFrame(late, att.schema), raw.employees,
                           raw.shifts, raw.departments, store, "run2")
    full = reports.monthly_summary(build_star(raw).facts)
    assert rows_of(final) == rows_of(full)
    assert [r for r in rows_of(final) if r[0].startswith("May")] == may_before


def test_restatement_stopped_before_its_switch_leaves_the_old_month(spark, workdir, monkeypatch):
    raw, store = golden_tables(spark), f"{workdir}/store"
    def restate(records, tag):
        return rows_of(restate_months(spark, records, raw.employees, raw.shifts, raw.departments, store, tag))
    before = restate(raw.attendance.where("src_ord <= 6"), "run1")
    with monkeypatch.context() as patch:
        def stop(*_):
            raise InterruptedError
        patch.setattr(warehouse, "write_marker", stop)
        with pytest.raises(InterruptedError):
            restate(raw.attendance.where("src_ord > 6"), "run2")
    assert rows_of(read_monthly_summary(spark, store)) == before
    after = restate(raw.attendance.where("src_ord > 6"), "run2")
    assert after == rows_of(reports.monthly_summary(build_star(raw).facts)) != before


def test_command_line_load_and_report(spark, workdir):
    from rollcall.__main__ import main
    source = write_source(golden_tables(spark), f"{workdir}/raw")
    assert main(["load", source, f"{workdir}/wh"]) == 0
    assert main(["report", f"{workdir}/wh", f"{workdir}/charts", "--format", "csv"]) == 0
    trend = spark.read.option("header", True).csv(f"{workdir}/charts/monthly_trend")
    assert trend.count() == 4
    broken = [(1, " emp0001 ", None, "it", "Staff", "Permanent", "2024-01-15")] + EMPLOYEES[1:]
    bad = write_source(golden_tables(spark, employees=broken), f"{workdir}/bad")
    assert main(["run", bad, f"{workdir}/wh2", f"{workdir}/charts2"]) == 2
