"""Lateness and overtime from the clocks, under two readings of midnight.

* same-day: scheduled and actual times are put on the same date, as the time
  clock does; after midnight an arrival scores 0 late and a departure can
  score almost a day of overtime.
* nearest: the actual time is read as the occurrence nearest to the scheduled
  time within 12 hours, which handles shifts that cross midnight.

Both are 0 when negative and NULL when a time is missing; there is no grace
period and the status plays no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from rollcall.functions.times import nearest_minutes_after, same_day_minutes_after
from rollcall.operators.star import Star


def with_clock_rules(numbered: DataFrame) -> DataFrame:
    """Add late_same_day, late_nearest, overtime_same_day and overtime_nearest."""
    return numbered.select(
        "*",
        same_day_minutes_after("clock_in", "start_time").alias("late_same_day"),
        nearest_minutes_after("clock_in", "start_time").alias("late_nearest"),
        same_day_minutes_after("clock_out", "end_time").alias("overtime_same_day"),
        nearest_minutes_after("clock_out", "end_time").alias("overtime_nearest"),
    )


def lateness_minutes(star: Star) -> DataFrame:
    return with_clock_rules(star.numbered).select("attendance_id", "late_same_day",
                                                  "late_nearest")


def overtime_minutes(star: Star) -> DataFrame:
    return with_clock_rules(star.numbered).select("attendance_id", "overtime_same_day",
                                                  "overtime_nearest")


def clock_rule_disagreements(star: Star) -> DataFrame:
    """Facts where the two rules differ on lateness or overtime (non-NULL pairs)."""
    ruled = with_clock_rules(star.numbered)
    late_differs = F.coalesce(F.col("late_same_day") != F.col("late_nearest"), F.lit(False))
    overtime_differs = F.coalesce(F.col("overtime_same_day") != F.col("overtime_nearest"),
                                  F.lit(False))
    return ruled.where(late_differs | overtime_differs).select(
        "attendance_id", "shift_code", "clock_in", "clock_out", "late_same_day",
        "late_nearest", "overtime_same_day", "overtime_nearest")


def audit_minutes_mismatch(star: Star) -> DataFrame:
    """Facts whose delivered minutes differ from the same-day rule (NULL = NULL)."""
    ruled = with_clock_rules(star.numbered)
    return ruled.where(~F.col("late_min").eqNullSafe(F.col("late_same_day"))
                       | ~F.col("overtime_min").eqNullSafe(F.col("overtime_same_day"))
                       ).select("attendance_id", "late_min", "late_same_day", "overtime_min",
                                "overtime_same_day")


def audit_checkout_before_checkin(star: Star) -> DataFrame:
    """Facts whose clock-out time of day is before the clock-in, flagged when
    the shift crosses midnight (where it is expected)."""
    return star.numbered.where(F.col("clock_out") < F.col("clock_in")).select(
        "attendance_id", "shift_code", "clock_in", "clock_out",
        (F.col("end_time") < F.col("start_time")).alias("is_overnight"))
