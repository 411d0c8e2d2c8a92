"""Calendars and the expected roster.

Date ranges come from ``sequence`` over explicit bounds; a start after the end
yields no rows rather than a backwards range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from rollcall.functions.times import day_name, is_workday
from rollcall.operators.star import Star, valid_records


def valid_date_bounds(attendance: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """Smallest and largest valid work date (a two-value aggregate)."""
    row = valid_records(attendance).agg(F.min("work_date").alias("lo"),
                                        F.max("work_date").alias("hi")).first()
    return row["lo"], row["hi"]


def _dates_between(start: dt.date | None, end: dt.date | None) -> F.Column:
    if start is None or end is None or start > end:
        return F.array().cast("array<date>")
    return F.sequence(F.lit(start), F.lit(end))


def calendar_range(spark: SparkSession, start: dt.date | None,
                   end: dt.date | None) -> DataFrame:
    """One row per date from start to end, both included, with day name and
    workday flag. No rows when a bound is missing or start is after end."""
    days = spark.range(1).select(F.explode(_dates_between(start, end)).alias("work_date"))
    return days.select("work_date", day_name("work_date").alias("day_name"),
                       is_workday("work_date").alias("is_workday"))


def workday_calendar(spark: SparkSession, start: dt.date | None,
                     end: dt.date | None) -> DataFrame:
    """Monday-to-Friday dates between two dates; there is no holiday list."""
    return (calendar_range(spark, start, end).where(F.col("is_workday"))
            .select("work_date", "day_name"))


def _employee_workdays(codes: DataFrame, start: dt.date | None,
                       end: dt.date | None) -> DataFrame:
    # Each employee row expands its own workdays, so the roster is generated
    # where the employee rows already are, with no join or shuffle.
    days = F.explode(_dates_between(start, end)).alias("work_date")
    return codes.select("*", days).where(is_workday("work_date"))


def expected_roster(star: Star, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Every distinct employee code paired with every workday of the period."""
    codes = (star.dim_employee.where(F.col("employee_code").isNotNull())
             .select("employee_code").distinct())
    return _employee_workdays(codes, start, end).select("employee_code", "work_date")


def missing_attendance(star: Star, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Expected employee workdays with no fact, skipping days before the
    code's earliest hire date (codes with no hire date keep every day)."""
    codes = (star.dim_employee.where(F.col("employee_code").isNotNull())
             .groupBy("employee_code").agg(F.min("hire_date").alias("_hired")))
    expected = _employee_workdays(codes, start, end).where(
        F.col("_hired").isNull() | (F.col("work_date") >= F.col("_hired")))
    present = star.facts.select("employee_code", "work_date").distinct()
    return (expected.join(present, ["employee_code", "work_date"], "left_anti")
            .select("employee_code", "work_date"))
