"""Data-quality audits.

Each audit returns the offending rows as a DataFrame (empty when all is well)
instead of logging a warning, so a load can be gated on them and the findings
kept. Audits over the warehouse stand in for the constraints a relational
store would enforce (primary keys, NOT NULL, foreign keys, VARCHAR lengths);
the others look at the raw feed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from rollcall.functions.measures import attended, status_is_known
from rollcall.functions.times import is_valid_date_text, parse_clock
from rollcall.operators.keys import in_tasks
from rollcall.operators.star import Star, valid_records
from rollcall.schemas import (DEFAULT_STATUSES, FOREIGN_KEYS, NULLABLE_COLUMNS, PRIMARY_KEYS,
                              TEXT_LENGTHS, StatusVocabulary)

RESENT_CONTENT = ["employee_code", "work_date", "shift_code", "status", "clock_in",
                  "clock_out", "late_min", "overtime_min"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# --------------------------------------------------------- warehouse constraints
def audit_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Surrogate keys that are NULL or held by more than one row, per table."""
    found = []
    for name, key in PRIMARY_KEYS.items():
        counts = tables[name].groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        found.append(counts.where(F.col(key).isNull() | (F.col("rows") > 1)).select(
            F.lit(name).alias("table_name"), F.col(key).cast("long").alias("key_value"),
            "rows"))
    return _union(found)


def audit_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Required columns holding NULLs, with how many; one pass per table."""
    found = []
    for name, df in tables.items():
        required = [c for c in df.columns if c not in NULLABLE_COLUMNS.get(name, ())]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
        long = counts.unpivot([], required, "column_name", "null_rows")
        found.append(long.where(F.col("null_rows") > 0).select(
            F.lit(name).alias("table_name"), "column_name", "null_rows"))
    return _union(found)


def audit_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose dimension key is NULL or matches no dimension row.

    One pass over the fact table: each key is looked up in its dimension's
    distinct keys (a left join, which Spark broadcasts for small dimensions),
    and only the failing keys of a row are emitted.
    """
    checked = tables["fact_attendance"].select("attendance_id", *FOREIGN_KEYS)
    for key, dim in FOREIGN_KEYS.items():
        known = tables[dim].select(key).distinct().withColumn(f"_has_{key}", F.lit(True))
        checked = checked.join(known, key, "left")
    failing = F.filter(
        F.array(*[F.struct(F.lit(key).alias("column_name"),
                           F.col(key).cast("long").alias("key_value"),
                           F.col(f"_has_{key}").isNull().alias("_bad"))
                  for key in FOREIGN_KEYS]),
        lambda s: s["_bad"])
    return (checked.select("attendance_id", F.explode(failing).alias("_f"))
            .select("attendance_id", "_f.column_name", "_f.key_value"))


def audit_lengths(tables: dict[str, DataFrame]) -> DataFrame:
    """Text values longer (in characters) than their declared column length; one pass per table."""
    found = []
    for name, limits in TEXT_LENGTHS.items():
        df, key = tables[name], PRIMARY_KEYS[name]
        lengths = F.array(*[
            F.struct(F.lit(column).alias("column_name"), F.char_length(column).alias("length"),
                     F.lit(limit).alias("limit")) for column, limit in limits.items()])
        found.append(df.select(F.col(key).cast("long").alias("row_id"), F.inline(lengths))
                     .where("length > limit")
                     .select(F.lit(name).alias("table_name"), "column_name", "row_id", "length"))
    return _union(found)


def audit_dimension_key_repeats(star: Star) -> DataFrame:
    """Normalized natural keys held by more than one dimension row."""
    found = []
    for name, df, key in (("dim_employee", star.dim_employee, "employee_code"),
                          ("dim_shift", star.dim_shift, "shift_code"),
                          ("dim_department", star.dim_department, "department")):
        counts = (df.where(F.col(key).isNotNull()).groupBy(key)
                  .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= 2))
        found.append(counts.select(F.lit(name).alias("table_name"),
                                   F.col(key).alias("natural_key"), "rows"))
    return _union(found)


# ------------------------------------------------------------- employee records
def audit_duplicate_codes(employees_dim: DataFrame) -> DataFrame:
    """Normalized employee codes held by two or more employee records."""
    return (employees_dim.where(F.col("employee_code").isNotNull())
            .groupBy("employee_code").agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") >= 2))


def audit_department_conflicts(employees_dim: DataFrame) -> DataFrame:
    """Names carried under two or more departments, one row per name and department."""
    pairs = (employees_dim.where(F.col("employee_name").isNotNull()
                                 & F.col("department").isNotNull())
             .groupBy("employee_name", "department").agg(F.count(F.lit(1)).alias("rows")))
    # One row per (name, department): a name's partition is at most the number
    # of departments, however many employees share the name.
    departments = F.count(F.lit(1)).over(Window.partitionBy("employee_name"))
    return (pairs.withColumn("_departments", departments)
            .where(F.col("_departments") >= 2).drop("_departments"))


# -------------------------------------------------------------- the raw feed
def audit_unknown_status(attendance: DataFrame,
                         vocabulary: StatusVocabulary = DEFAULT_STATUSES) -> DataFrame:
    """Delivered statuses outside the four known ones (NULL included), with counts."""
    return (attendance.where(~status_is_known("status", vocabulary))
            .groupBy("status").agg(F.count(F.lit(1)).alias("records")))


def audit_invalid_times(attendance: DataFrame, shifts_dim: DataFrame,
                        vocabulary: StatusVocabulary = DEFAULT_STATUSES) -> DataFrame:
    """Attended records with a missing, malformed or (on a same-day shift)
    reversed clock pair, with the first reason that applies."""
    records = valid_records(attendance).where(
        F.coalesce(attended("status", vocabulary), F.lit(False)))
    day_codes = (shifts_dim.where(F.col("end_time") > F.col("start_time"))
                 .select("shift_code").distinct().withColumn("_day_shift", F.lit(True)))
    cin, cout = parse_clock("clock_in"), parse_clock("clock_out")
    reason = (F.when(F.col("clock_in").isNull() | F.col("clock_out").isNull(), "missing")
              .when(cin.isNull() | cout.isNull(), "malformed")
              .when((cout < cin) & F.coalesce(F.col("_day_shift"), F.lit(False)), "reversed"))
    return (records.join(day_codes, "shift_code", "left")
            .withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("src_ord", "employee_code", "work_date", "shift_code", "clock_in",
                    "clock_out", "reason"))


def dropped_records(attendance: DataFrame, star: Star) -> DataFrame:
    """Attendance records that give no fact row, with the first reason that applies."""
    departments = star.dim_department.select("department").distinct().withColumn(
        "_dept_known", F.lit(True))
    codes = (star.dim_employee.where(F.col("employee_code").isNotNull())
             .join(departments, "department", "left")
             .groupBy("employee_code")
             .agg(F.bool_or(F.coalesce(F.col("_dept_known"), F.lit(False))).alias("_dept_ok"))
             .withColumn("_emp_known", F.lit(True)))
    shifts = (star.dim_shift.where(F.col("shift_code").isNotNull()).select("shift_code")
              .distinct().withColumn("_shift_known", F.lit(True)))
    checked = (attendance.withColumn("_date_ok", is_valid_date_text("work_date"))
               .join(codes, "employee_code", "left")
               .join(shifts, "shift_code", "left"))
    reason = (F.when(~F.col("_date_ok"), "invalid_date")
              .when(F.col("_emp_known").isNull(), "unknown_employee")
              .when(F.col("_shift_known").isNull(), "unknown_shift")
              .when(~F.col("_dept_ok"), "unknown_department"))
    return (checked.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("src_ord", "employee_code", "work_date", "shift_code", "reason"))


def _by_content(attendance: DataFrame):
    # All copies of a record have the same employee code and date.
    return in_tasks(attendance, attendance.count(), "employee_code", "work_date").groupBy(*RESENT_CONTENT)


def first_copies(attendance: DataFrame) -> DataFrame:
    """Each content once, with the lowest ``src_ord`` of its records."""
    return _by_content(attendance).agg(F.min("src_ord").alias("src_ord"))


def flag_resent_records(attendance: DataFrame) -> DataFrame:
    """Records repeating the content of an earlier record, with the first one's number.

    The first ``src_ord`` per content comes from an aggregation, joined back on
    the content with NULL equal to NULL. Adaptive execution splits the join if
    one content is very common.
    """
    # Nearly all contents occur once; only repeated ones are joined.
    firsts = (_by_content(attendance)
              .agg(F.min("src_ord").alias("first_src_ord"), F.count(F.lit(1)).alias("copies"))
              .where("copies > 1").drop("copies"))
    a, f = attendance.alias("a"), firsts.alias("f")
    on = [F.col(f"a.{c}").eqNullSafe(F.col(f"f.{c}")) for c in RESENT_CONTENT]
    return (a.join(f, on).where(F.col("a.src_ord") > F.col("f.first_src_ord"))
            .select(F.col("a.src_ord").alias("src_ord"), "first_src_ord"))


def audit_repeated_employee_days(star: Star) -> DataFrame:
    """Employee code and date pairs with more than one fact row."""
    return (star.facts.groupBy("employee_code", "work_date")
            .agg(F.count(F.lit(1)).alias("records")).where(F.col("records") >= 2))
