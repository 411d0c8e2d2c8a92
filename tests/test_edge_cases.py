"""Odd values that have slipped through before: line feeds, quotes, empty deliveries, many findings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rollcall.functions.times import parse_clock, parse_date
from rollcall.operators.approx import approx_distinct_employees_daily
from rollcall.operators.star import build_star
from rollcall.plans import jobs
from rollcall.plans.restatement import restate_months
from rollcall.sources import warehouse
from tests.fixtures import ATTENDANCE, EMPLOYEES, golden_tables, write_source


def test_dates_and_clocks_with_a_final_line_feed_are_malformed(spark):
    row = spark.range(1).select(parse_date(F.lit("2025-01-01\n")), parse_clock(F.lit("08:00\n")),
                                parse_date(F.lit("2025-01-01")).isNotNull(), parse_clock(F.lit("08:00"))).first()
    assert tuple(row) == (None, None, True, 480)


def test_line_feeds_reach_neither_dates_nor_facts(spark):
    odd = [r[:2] + (r[2] + "\n",) + r[3:] if r[0] == 1 else r for r in ATTENDANCE]
    star, usual = (build_star(golden_tables(spark, attendance=a)) for a in (odd, ATTENDANCE))
    assert star.fact_attendance.count() == usual.fact_attendance.count() - 1


def test_a_failed_load_keeps_every_finding(spark, workdir):
    nameless = EMPLOYEES + [(k, f"EMP9{k:03d}", "x" * 150, "IT", "Lead", "Intern", "2025-01-01") for k in range(100, 130)]
    source = write_source(golden_tables(spark, employees=nameless), f"{workdir}/raw")
    with pytest.raises(jobs.LoadAuditError) as error:
        jobs.attendance_etl_run(spark, source, f"{workdir}/warehouse")
    stored = {name: spark.read.parquet(f"{error.value.store}/{name}").count() for name in error.value.findings}
    assert stored == error.value.findings and max(stored.values()) >= 30
    assert error.value.store in str(error.value)


@pytest.mark.parametrize("fmt", ["csv", "parquet", "json"])
def test_exports_read_back_exactly(spark, workdir, fmt):
    rows = [("a\nb", 1), ('say "hi", ok', 2), ("", 3), (None, 4), (" padded ", 5), ("back\\slash", 6), ("`", 7)]
    df = spark.createDataFrame(rows, "name string, n int")
    warehouse.write_dataset(df, f"{workdir}/out", fmt)
    assert sorted(map(tuple, warehouse.read_dataset(spark, f"{workdir}/out", fmt, df.schema).collect()), key=lambda r: r[1]) == rows


def test_deliveries_without_a_valid_record_change_nothing(spark, workdir):
    raw = golden_tables(spark)
    def run(records, tag):
        return restate_months(spark, records, raw.employees, raw.shifts, raw.departments, f"{workdir}/store", tag)
    assert run(raw.attendance.limit(0), "d0").count() == 0
    full = sorted(map(str, run(raw.attendance, "d1").collect()))
    assert full and sorted(map(str, run(raw.attendance.where("work_date = '2025-02-30'"), "d2").collect())) == full


def test_small_groups_are_counted_exactly(spark):
    facts = spark.range(200_000).select((F.col("id") / 10).cast("long").alias("work_date"), F.lit("IT").alias("department"),
                                        F.concat(F.lit("EMP"), "id").alias("employee_code"))
    assert approx_distinct_employees_daily(facts).where("estimated_employees <> 10").count() == 0
