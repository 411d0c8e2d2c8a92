"""The join paths used at scale: no broadcasts, and adaptive execution told to
split any partition it can. The feed is skewed on purpose: one employee code
(a shared badge, as in the source data) carries over a third of all records.
Results must still equal the reference SQL."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from rollcall import entrypoints as q
from rollcall.plans import reference_sql as ref
from rollcall.sources.raw import RawTables, read_raw_tables
from tests.conftest import assert_same_rows, duck, duck_rows, rows_of
from tests.fixtures import write_source

AT_SCALE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
}


@pytest.fixture(scope="module")
def skewed(spark, data_root, tmp_path_factory):
    raw = read_raw_tables(spark, f"{data_root}/sf0.001")
    # Every record whose number is divisible by 3 is moved to the shared
    # badge, on top of the records the badge already has.
    attendance = raw.attendance.withColumn(
        "employee_code", F.when(F.col("src_ord") % 3 == 0, F.lit("EMP0000000"))
        .otherwise(F.col("employee_code")))
    # As delivered over time: a partition can only be split by the files that fed it.
    attendance = attendance.repartition(8)
    folder = str(tmp_path_factory.mktemp("skewed"))
    write_source(RawTables(raw.employees, raw.shifts, raw.departments, attendance), folder)
    return folder


@pytest.fixture()
def at_scale(spark):
    saved = {k: spark.conf.get(k, None) for k in AT_SCALE}
    for k, v in AT_SCALE.items():
        spark.conf.set(k, v)
    yield
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", ["fact_attendance", "monthly_summary", "employee_stats_all",
                                  "dropped_records", "flag_resent_records",
                                  "audit_repeated_employee_days", "missing_attendance",
                                  "lateness_leaderboard", "audit_foreign_keys"])
def test_results_hold_without_broadcasts(spark, skewed, at_scale, name):
    share = spark.read.parquet(f"{skewed}/attendance.parquet").agg(
        F.avg((F.col("employee_code") == "EMP0000000").cast("double"))).first()[0]
    assert share > 1 / 3
    df = getattr(q, name)(spark, skewed)
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The only broadcasts left have a bounded side: the date table, and the name
    # repair of the top list (at most k rows).
    joined_on = set(re.findall(r"BroadcastHashJoin \[(\w+)#", plan))
    assert joined_on <= {"work_date"} or name == "lateness_leaderboard"
    assert_same_rows(rows_of(df), duck_rows(duck(skewed), getattr(ref, name.upper())))


def test_hot_employee_partitions_are_split(spark, skewed, at_scale):
    df = q.monthly_summary(spark, skewed)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true)" in plan
