"""Rosters, timesheets and absence runs for planners, payroll and personnel staff."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from rollcall.functions.measures import attended, is_status
from rollcall.functions.text import normalize_text
from rollcall.functions.times import MINUTES_PER_DAY, is_workday, parse_date
from rollcall.operators.keys import in_tasks
from rollcall.operators.presence import worked_records
from rollcall.operators.quality import first_copies
from rollcall.operators.star import Star, valid_records
from rollcall.schemas import DEFAULT_STATUSES, StatusVocabulary


def _planned_periods(roster: DataFrame, star: Star, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct periods of known employees on known shifts, cut to the days from ``start`` to ``end``."""
    last = F.when(F.col("last_day").isNull(), F.lit(end)).otherwise(parse_date("last_day"))
    periods = roster.select(
        normalize_text("employee_code").alias("employee_code"),
        normalize_text("shift_code").alias("shift_code"),
        parse_date("first_day").alias("given_first"), last.alias("given_last"))
    # Clipped and distinct, an employee's periods number at most the day pairs of the range.
    return (periods.where("given_first <= given_last")
            .select("employee_code", "shift_code",
                    F.greatest("given_first", F.lit(start)).alias("first_day"),
                    F.least("given_last", F.lit(end)).alias("last_day"))
            .where("first_day <= last_day").distinct()
            .join(star.dim_employee.select("employee_code"), "employee_code", "left_semi")
            .join(star.dim_shift.select("shift_code"), "shift_code", "left_semi"))


def _planned_headcount(roster: DataFrame, star: Star, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct employees planned per workday and shift code.

    Periods are never expanded per employee. Of each employee's periods on a shift,
    sorted by start, only the days that no earlier one covers count, so a period is
    one arrival and one departure. Their running total per shift is the headcount.
    """
    clipped = _planned_periods(roster, star, start, end)
    earlier = (Window.partitionBy("employee_code", "shift_code").orderBy("first_day", "last_day")
               .rowsBetween(Window.unboundedPreceding, -1))
    uncovered = (clipped.withColumn("covered", F.max("last_day").over(earlier))
                 .withColumn("first_day", F.greatest("first_day", F.date_add("covered", 1)))
                 .where("first_day <= last_day"))
    moves = F.array(F.struct(F.col("first_day").alias("day"), F.lit(1).alias("change")),
                    F.struct(F.date_add("last_day", 1).alias("day"), F.lit(-1).alias("change")))
    changes = (uncovered.select("shift_code", F.inline(moves))
               .groupBy("shift_code", "day").agg(F.sum("change").alias("change")))
    # At most one row per shift code and day from here on.
    in_order = Window.partitionBy("shift_code").orderBy("day")
    levels = changes.select(
        "shift_code", "day", F.sum("change").over(in_order).alias("expected"),
        F.date_sub(F.lead("day").over(in_order), 1).alias("until"))
    return (levels.where("expected > 0")
            .select("shift_code", "expected", F.explode(F.sequence("day", "until")).alias("work_date"))
            .where(is_workday("work_date")))


def shift_roster_coverage(roster: DataFrame, star: Star, start: dt.date | None, end: dt.date | None,
                          vocabulary: StatusVocabulary = DEFAULT_STATUSES, records: int = 0) -> DataFrame:
    """Expected and actual headcount per day and shift code.

    ``expected`` counts the employees whom ``roster`` plans on a workday from ``start``
    to ``end``; a period without a last day is open, one with an invalid day or an end
    before its start plans nothing. ``actual`` counts the employees with an attended
    fact, planned or not, on any day of the week. Repeats count once. ``records`` says about
    how many facts there are, which are then dealt out over enough tasks.
    """
    present = star.facts.where(attended("status", vocabulary)).select("work_date", "shift_code", "employee_code")
    if records:
        present = in_tasks(present, records, *present.columns)
    actual = (present.distinct().groupBy("work_date", "shift_code")
              .agg(F.count("employee_code").alias("actual")))
    if start is None or end is None:  # no valid work date, so nothing is expected or done
        return actual.select("work_date", "shift_code", F.lit(0).cast("long").alias("expected"), "actual")
    expected = _planned_headcount(roster, star, start, end)
    return (expected.join(actual, ["work_date", "shift_code"], "full")
            .select("work_date", "shift_code", F.coalesce("expected", F.lit(0)).alias("expected"),
                    F.coalesce("actual", F.lit(0)).alias("actual")))


def unplanned_shifts(attendance: DataFrame, roster: DataFrame, star: Star, start: dt.date | None, end: dt.date | None,
                     vocabulary: StatusVocabulary = DEFAULT_STATUSES) -> DataFrame:
    """Attended records with a fact whose employee ``roster`` doesn't plan on that shift and date.

    ``reason`` is ``no_roster`` for employees that are never planned, ``not_planned`` where
    they aren't on that date, and ``other_shift`` where only other shifts are. Resent copies
    are left out. The roster plans workdays only, as for its coverage.

    Periods are cut at the ends of quarters and gathered by employee and quarter. A record looks
    up its quarter's few periods, so no employee's records meet all of the employee's periods.
    """
    employees = star.dim_employee.join(star.dim_department.select("department"), "department", "left_semi")
    worked = (valid_records(first_copies(attendance)).where(attended("status", vocabulary))
              .join(employees.select("employee_code"), "employee_code", "left_semi")
              .join(star.dim_shift.select("shift_code"), "shift_code", "left_semi")
              .select("src_ord", "employee_code", "work_date", "shift_code", F.trunc("work_date", "quarter").alias("quarter")))
    if start is None or end is None:  # no valid work date, so there is no record either
        return worked.select("src_ord", "employee_code", "work_date", "shift_code", F.lit("no_roster").alias("reason"))

    # Three days in a row hold a workday, and shorter periods do if their first or last day is one.
    periods = _planned_periods(roster, star, start, end).where(
        (F.datediff("last_day", "first_day") > 1) | is_workday("first_day") | is_workday("last_day"))
    quarters = F.explode(F.sequence(F.trunc("first_day", "quarter"), F.col("last_day"), F.expr("interval 3 months")))
    planned = (periods.select("employee_code", F.struct("shift_code", "first_day", "last_day").alias("period"), quarters.alias("quarter"))
               .groupBy("employee_code", "quarter").agg(F.collect_list("period").alias("periods")))
    rostered = periods.select("employee_code").distinct().withColumn("rostered", F.lit(True))
    that_day = F.filter(F.coalesce("periods", F.array()), lambda p: is_workday("work_date") & F.col("work_date").between(p["first_day"], p["last_day"]))
    reason = (F.when(F.col("rostered").isNull(), "no_roster").when(F.size("that_day") == 0, "not_planned")
              .when(~F.exists("that_day", lambda p: p["shift_code"] == F.col("shift_code")), "other_shift"))
    return (worked.join(planned, ["employee_code", "quarter"], "left").join(rostered, "employee_code", "left")
            .withColumn("that_day", that_day).withColumn("reason", reason).where("reason is not null")
            .select("src_ord", "employee_code", "work_date", "shift_code", "reason"))


def monthly_timesheets(attendance: DataFrame, employees_dim: DataFrame,
                       vocabulary: StatusVocabulary = DEFAULT_STATUSES) -> DataFrame:
    """Days and minutes worked per known employee code and month of the work date.

    Resent copies count once. A clock-out before the clock-in is on the next day.
    Records without both clock times add no minutes and count as incomplete.
    """
    passed = F.col("clock_out") - F.col("clock_in")
    worked = F.when(passed < 0, passed + MINUTES_PER_DAY).otherwise(passed)
    day = F.expr("shiftleft(1, day(work_date) - 1)")  # a bit for each day of the month, so no dates are gathered
    return (worked_records(attendance, employees_dim, vocabulary)
            .groupBy("employee_code", F.year("work_date").alias("year"), F.month("work_date").alias("month"))
            .agg(F.bit_count(F.bit_or(day)).cast("long").alias("days_worked"), F.sum(worked).alias("worked_min"),
                 F.count_if(worked.isNull()).alias("incomplete_records")))


def absence_streaks(facts: DataFrame, vocabulary: StatusVocabulary = DEFAULT_STATUSES) -> DataFrame:
    """Runs of consecutive workdays on which an employee code was absent.

    A workday counts as absent with an absent fact and no attended one; weekends are
    bridged and any other workday ends the run. The window sees one row per code and
    absent day, however many facts there are.
    """
    absent = (facts.where(is_workday("work_date") & is_status("status", vocabulary.absent, *vocabulary.attended))
              .groupBy("employee_code", "work_date")
              .agg(F.bool_or(attended("status", vocabulary)).alias("came")).where("not came"))
    # Workdays numbered without gaps: five a week, counted from a Monday.
    weekday = F.weekday("work_date")
    week = F.call_function("div", F.datediff(F.date_sub("work_date", weekday), F.lit(dt.date(1970, 1, 5))), F.lit(7))
    place = F.row_number().over(Window.partitionBy("employee_code").orderBy("work_date"))
    return (absent.withColumn("streak", week * 5 + weekday - place).groupBy("employee_code", "streak")
            .agg(F.min("work_date").alias("first_day"), F.max("work_date").alias("last_day"),
                 F.count(F.lit(1)).alias("workdays")).drop("streak"))
