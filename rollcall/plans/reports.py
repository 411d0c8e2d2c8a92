"""Reports over the attendance facts.

Each takes the ``facts`` view of a :class:`~rollcall.operators.star.Star`
(fact rows with their employee, shift, department and calendar attributes) and
returns a small, sorted aggregate. Counting conventions:

* ``records`` counts every fact, whatever its status; the four status counts
  compare the lower-cased (not trimmed) status, so unknown statuses count only
  in ``records``.
* Means are over non-NULL minutes, whatever the status, rounded half away from
  zero from the exact value; NULL when there are none.
* ``attendance_pct`` is on-time plus late over all records, to 2 decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from rollcall.functions.text import concat_label
from rollcall.functions.times import weekday_ordinal
from rollcall.plans.measures import summarize
from rollcall.schemas import DEFAULT_STATUSES, StatusVocabulary

ALL_STATUS_MEASURES = ["records", "on_time", "late", "absent", "on_leave",
                       "avg_late_min", "avg_overtime_min", "attendance_pct"]
EMPLOYEE_MEASURES = ["scheduled_days", "on_time", "late", "absent", "total_late_min",
                     "avg_late_min", "overtime_hours"]
EMPLOYEE_KEYS = ["employee_code", "employee_name", "department", "job_title"]


def monthly_summary(facts: DataFrame, chronological: bool = False,
                    vocabulary: StatusVocabulary = DEFAULT_STATUSES) -> DataFrame:
    """Status counts, mean minutes and attendance rate per year, month and department.

    Months sort by name within a year (April before January), the order the
    monthly trend chart uses; ``chronological`` sorts January to December.
    """
    out = summarize(facts, ["month_name", "year", "department"], ALL_STATUS_MEASURES,
                    vocabulary)
    out = out.select(concat_label(F.col("month_name"), F.lit(" "),
                                  F.col("year").cast("string")).alias("month_label"), "*")
    month = (F.month(F.to_date(F.concat_ws(" ", F.lit("1"), F.col("month_name"), F.lit("2000")),
                               "d MMMM yyyy")) if chronological else F.col("month_name"))
    return out.orderBy("year", month, "department")


def daily_attendance(facts: DataFrame,
                     vocabulary: StatusVocabulary = DEFAULT_STATUSES) -> DataFrame:
    """On-time and late counts, mean lateness and rate per date and department."""
    out = summarize(facts, ["work_date", "day_name", "department"],
                    ["records", "on_time", "late", "avg_late_min", "attendance_pct"], vocabulary)
    return out.orderBy("work_date", "department")


def _employee_groups(facts: DataFrame,
                     vocabulary: StatusVocabulary = DEFAULT_STATUSES) -> DataFrame:
    # Groups by the employee's attributes, not the id: records with equal
    # attributes merge and NULL attributes form their own group.
    return summarize(facts.withColumn("department", F.col("employee_department")),
                     EMPLOYEE_KEYS, EMPLOYEE_MEASURES, vocabulary)


def _lateness_order() -> list:
    return [F.col("total_late_min").desc_nulls_last(),
            *[F.col(k).asc_nulls_last() for k in EMPLOYEE_KEYS]]


def employee_stats_all(facts: DataFrame,
                       vocabulary: StatusVocabulary = DEFAULT_STATUSES) -> DataFrame:
    """Day counts, lateness and overtime hours for every employee group."""
    return _employee_groups(facts, vocabulary)


def employee_stats(facts: DataFrame, k: int = 20,
                   vocabulary: StatusVocabulary = DEFAULT_STATUSES) -> DataFrame:
    """The ``k`` employee groups with the most late minutes (NULL totals last,
    ties broken by code, name, department and title). Spark plans the sort plus
    limit as a per-task top-k, so only ``k`` rows per task are shuffled."""
    return _employee_groups(facts, vocabulary).orderBy(*_lateness_order()).limit(k)


def shift_stats(facts: DataFrame,
                vocabulary: StatusVocabulary = DEFAULT_STATUSES) -> DataFrame:
    """Counts, mean minutes and rate per shift code and description."""
    out = summarize(facts, ["shift_code", "description"],
                    ["records", "on_time", "late", "avg_late_min", "avg_overtime_min",
                     "attendance_pct"], vocabulary)
    return out.orderBy(F.col("records").desc(), F.col("shift_code").asc_nulls_last(),
                       F.col("description").asc_nulls_last())


def quarterly_summary(facts: DataFrame,
                      vocabulary: StatusVocabulary = DEFAULT_STATUSES) -> DataFrame:
    """As the monthly summary, per year, quarter and department."""
    return (summarize(facts, ["year", "quarter", "department"], ALL_STATUS_MEASURES,
                      vocabulary)
            .orderBy("year", "quarter", "department"))


def employee_monthly_stats(facts: DataFrame,
                           vocabulary: StatusVocabulary = DEFAULT_STATUSES) -> DataFrame:
    """Per employee code and calendar month: status counts, late minutes and
    overtime hours. Employee records sharing a code merge."""
    return (summarize(facts, ["employee_code", "year", "month"],
                      ["records", "on_time", "late", "absent", "on_leave", "total_late_min",
                       "overtime_hours"], vocabulary)
            .orderBy("employee_code", "year", "month"))


def monthly_overtime_by_department(facts: DataFrame,
                                   vocabulary: StatusVocabulary = DEFAULT_STATUSES) -> DataFrame:
    """Overtime volume per department and calendar month; status plays no part."""
    return (summarize(facts, ["year", "month", "department"],
                      ["records", "overtime_records", "total_overtime_min", "overtime_hours"],
                      vocabulary)
            .orderBy("year", "month", "department"))


def attendance_by_location(facts: DataFrame,
                           vocabulary: StatusVocabulary = DEFAULT_STATUSES) -> DataFrame:
    """Counts, mean lateness and rate per site and calendar month (NULL site is a group)."""
    return (summarize(facts, ["year", "month", "location"],
                      ["records", "on_time", "late", "avg_late_min", "attendance_pct"], vocabulary)
            .orderBy("year", "month", F.col("location").asc_nulls_last()))


def attendance_by_employment_type(facts: DataFrame,
                                  vocabulary: StatusVocabulary = DEFAULT_STATUSES) -> DataFrame:
    """Status counts, minutes and rate per employment type and job title."""
    return (summarize(facts, ["employment_type", "job_title"], ALL_STATUS_MEASURES, vocabulary)
            .orderBy(F.col("employment_type").asc_nulls_last(),
                     F.col("job_title").asc_nulls_last()))


def weekend_attendance(facts: DataFrame,
                       vocabulary: StatusVocabulary = DEFAULT_STATUSES) -> DataFrame:
    """Attendance on Saturdays and Sundays per department and day name."""
    weekend = facts.where(~F.col("is_workday"))
    return (summarize(weekend, ["department", "day_name"],
                      ["records", "on_time", "late", "attendance_pct"], vocabulary)
            .orderBy("department", weekday_ordinal("day_name")))


def department_shift_mix(facts: DataFrame,
                         vocabulary: StatusVocabulary = DEFAULT_STATUSES) -> DataFrame:
    """Attendance, lateness and overtime per department and shift code."""
    return (summarize(facts, ["department", "shift_code"],
                      ["records", "on_time", "late", "avg_late_min", "avg_overtime_min",
                       "attendance_pct"], vocabulary)
            .orderBy("department", "shift_code"))

