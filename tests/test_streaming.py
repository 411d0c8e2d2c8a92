"""Streaming jobs fed in several files, stopped and restarted part way.

The feed is split into files in record order; each run of a job processes
what has arrived, and a later run on the same checkpoint picks up the rest.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rollcall.operators import quality
from rollcall.operators.star import build_star, dim_department, dim_employee, dim_shift
from rollcall.plans import reports
from rollcall.sources.raw import read_raw_tables
from rollcall.streaming import day_close, jobs as stream_jobs
from rollcall.streaming.feed import read_attendance_stream
from tests.conftest import assert_same_rows, rows_of

PARTS = 4


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return read_raw_tables(spark, f"{data_root}/sf0.001")


def deliver(raw, feed_dir, start, upto):
    """Write record-ordered slices ``start`` to ``upto - 1`` (of PARTS) as new feed files."""
    n = raw.attendance.agg({"src_ord": "max"}).first()[0] + 1
    for i in range(start, upto):
        part = raw.attendance.where(f"src_ord >= {i * n // PARTS} AND src_ord < {(i + 1) * n // PARTS}")
        part.coalesce(1).write.mode("overwrite").parquet(f"{feed_dir}/part{i:02d}")


def stream(spark, feed_dir):
    return read_attendance_stream(spark, f"{feed_dir}/*", max_files_per_trigger=1)


def dims(raw):
    return dim_employee(raw.employees), dim_shift(raw.shifts), dim_department(raw.departments)


def test_live_daily_report_survives_restart(spark, raw, workdir):
    feed, ck, out = f"{workdir}/feed", f"{workdir}/ck", f"{workdir}/out"
    deliver(raw, feed, 0, 2)
    order = ["work_date", "department"]
    stream_jobs.stream_report(spark, stream(spark, feed), dims(raw), reports.daily_attendance,
                              ck, out, order)
    deliver(raw, feed, 2, PARTS)
    got = stream_jobs.stream_report(spark, stream(spark, feed), dims(raw),
                                    reports.daily_attendance, ck, out, order)
    want = reports.daily_attendance(build_star(raw).facts)
    assert rows_of(got) == rows_of(want)


@pytest.mark.parametrize("broadcast", [500_000, 0])
def test_live_monthly_report_joins_employees_either_way(spark, raw, workdir, monkeypatch, broadcast):
    monkeypatch.setattr(stream_jobs, "BROADCAST_EMPLOYEES", broadcast)
    feed, order = f"{workdir}/feed", ["year", "month_name", "department"]
    for start, upto in ((0, 3), (3, PARTS)):
        deliver(raw, feed, start, upto)
        got = stream_jobs.stream_report(spark, stream(spark, feed), dims(raw), reports.monthly_summary,
                                        f"{workdir}/ck", f"{workdir}/out", order)
    assert rows_of(got) == rows_of(reports.monthly_summary(build_star(raw).facts))


def test_dedupe_and_incremental_append_survive_restart(spark, raw, workdir):
    feed = f"{workdir}/feed"
    deliver(raw, feed, 0, 1)
    stream_jobs.stream_dedupe_records(spark, stream(spark, feed), f"{workdir}/ck1",
                                      f"{workdir}/dedupe")
    stream_jobs.attendance_incremental_append(spark, stream(spark, feed), dims(raw),
                                              f"{workdir}/ck2", f"{workdir}/append")
    deliver(raw, feed, 1, PARTS)
    kept = stream_jobs.stream_dedupe_records(spark, stream(spark, feed), f"{workdir}/ck1",
                                             f"{workdir}/dedupe")
    resent = quality.flag_resent_records(raw.attendance).select("src_ord")
    assert_same_rows(rows_of(kept), rows_of(raw.attendance.join(resent, "src_ord", "left_anti")))
    facts, dates = stream_jobs.attendance_incremental_append(
        spark, stream(spark, feed), dims(raw), f"{workdir}/ck2", f"{workdir}/append")
    star = build_star(raw)
    assert_same_rows(rows_of(facts), rows_of(star.fact_attendance))
    assert_same_rows(rows_of(dates), rows_of(star.dim_date))


def test_copies_are_grouped_without_sorting_the_records(raw, capsys):
    firsts = stream_jobs.first_records(raw.attendance)
    resent = quality.flag_resent_records(raw.attendance).select("src_ord")
    assert_same_rows(rows_of(firsts), rows_of(raw.attendance.join(resent, "src_ord", "left_anti")))
    firsts.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Sort" not in plan


def test_quarantine_lists_late_records_once(spark, raw, workdir):
    feed = f"{workdir}/feed"
    deliver(raw, feed, 0, 2)
    stream_jobs.late_record_quarantine(spark, stream(spark, feed), f"{workdir}/ck",
                                       f"{workdir}/q")
    deliver(raw, feed, 2, PARTS)
    got = stream_jobs.late_record_quarantine(spark, stream(spark, feed), f"{workdir}/ck",
                                             f"{workdir}/q")
    want = stream_jobs.late_records(raw.attendance)
    assert_same_rows(rows_of(got), rows_of(want))
    assert all(r["days_late"] >= 8 for r in got.collect())


def test_empty_first_delivery(spark, raw, workdir):
    feed = f"{workdir}/feed"
    raw.attendance.limit(0).coalesce(1).write.mode("overwrite").parquet(f"{feed}/part00")
    facts, dates = stream_jobs.attendance_incremental_append(
        spark, stream(spark, feed), dims(raw), f"{workdir}/ck", f"{workdir}/append")
    assert facts.count() == 0 and dates.count() == 0
    kept = stream_jobs.stream_dedupe_records(spark, stream(spark, feed), f"{workdir}/ck2",
                                             f"{workdir}/dedupe")
    assert kept.count() == 0
    deliver(raw, feed, 1, PARTS)
    facts, _ = stream_jobs.attendance_incremental_append(
        spark, stream(spark, feed), dims(raw), f"{workdir}/ck", f"{workdir}/append")
    # Slice 0 was never delivered, so compare with a build over the delivered slices.
    n = raw.attendance.agg({"src_ord": "max"}).first()[0] + 1
    delivered = raw.attendance.where(f"src_ord >= {n // PARTS}")
    from rollcall.sources.raw import RawTables
    expected = build_star(RawTables(raw.employees, raw.shifts, raw.departments, delivered))
    assert_same_rows(rows_of(facts), rows_of(expected.fact_attendance))


def test_days_close_once_over_several_runs(spark, raw, workdir):
    whole, feed = f"{workdir}/whole", f"{workdir}/feed"
    raw.attendance.write.parquet(f"{whole}/all")
    want = rows_of(day_close.stream_closed_days(spark, stream(spark, whole), dims(raw), f"{workdir}/ck1", f"{workdir}/out1"))
    assert len(want) > 1000
    edges = raw.attendance.selectExpr("percentile_approx(received_at, array(0.2, 0.4, 0.6, 0.8))").first()[0]
    issued = []
    for k, (start, end) in enumerate(zip([None, *edges], [*edges, None])):
        part = raw.attendance
        part = part if start is None else part.where(F.col("received_at") > F.lit(start))
        part = part if end is None else part.where(F.col("received_at") <= F.lit(end))
        part.coalesce(1).write.parquet(f"{feed}/part{k}")
        if k % 2 == 0:  # two files arrive between some runs
            got = day_close.stream_closed_days(spark, stream(spark, feed), dims(raw), f"{workdir}/ck2", f"{workdir}/out2")
            rows = rows_of(got)
            assert set(issued) <= set(rows)  # what was issued stands
            issued = rows
    assert_same_rows(issued, want)
