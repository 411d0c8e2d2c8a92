"""Star-schema construction: four raw tables in, five warehouse tables out.

* Dimension text is normalized (upper-case, edge whitespace removed); the
  attendance feed's own codes are matched as delivered unless
  ``normalize_keys`` is set, so a lower-case or padded code finds nothing.
* Repeated natural keys in a dimension are kept and multiply fact rows; the
  audits make both effects visible instead of hiding them.
* Every table gets a dense 1..N surrogate key in source order.

Joins are plain equi-joins with no hints: Spark broadcasts a dimension when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise
shuffles both sides, with adaptive execution splitting a skewed employee key
(such as a shared agency badge holding a large share of the records).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F

from rollcall.functions.measures import mask_unless_attended
from rollcall.functions.text import normalize_text
from rollcall.functions.times import calendar_attributes, parse_clock, parse_date
from rollcall.operators.keys import DEFAULT_BUCKET_WIDTH, key_bucket, with_dense_key
from rollcall.schemas import DEFAULT_STATUSES, StatusVocabulary
from rollcall.sources.raw import RawTables

FACT_COLUMNS = ["attendance_id", "employee_id", "date_id", "shift_id", "department_id",
                "status", "clock_in", "clock_out", "late_min", "overtime_min"]

#: Resolved columns that numbered facts keep: the stored ones and those of the shift.
NUMBERED_COLUMNS = ["src_ord", "work_date", "employee_id", "shift_id", "department_id", "status",
                    "clock_in", "clock_out", "late_min", "overtime_min", "shift_code", "start_time",
                    "end_time"]


# ----------------------------------------------------------------- records
def valid_records(attendance: DataFrame) -> DataFrame:
    """Attendance records whose work_date is a real ``yyyy-MM-dd`` date, as a DATE.

    All other columns stay exactly as delivered.
    """
    parsed = parse_date("work_date")
    return (attendance.withColumn("work_date", parsed)
            .where(F.col("work_date").isNotNull()))


def parse_attendance_records(attendance: DataFrame,
                             vocabulary: StatusVocabulary = DEFAULT_STATUSES) -> DataFrame:
    """Typed, cleaned records: valid dates only, clocks as minutes of day, and
    clocks and minutes masked to NULL unless the record is attended."""
    v = valid_records(attendance)

    def masked(c):
        return mask_unless_attended(c, "status", vocabulary)

    return v.select(
        "src_ord", "employee_code", "work_date", "shift_code", "status",
        masked(parse_clock("clock_in")).alias("clock_in"),
        masked(parse_clock("clock_out")).alias("clock_out"),
        masked("late_min").alias("late_min"),
        masked("overtime_min").alias("overtime_min"),
    )


# -------------------------------------------------------------- dimensions
def employee_values(null_token: str | None = None) -> dict[str, Column]:
    """The values of an employee row, in order, from the columns of a raw record."""
    text = ("employee_code", "employee_name", "department", "job_title", "employment_type")
    return {c: normalize_text(c, null_token) for c in text} | {"hire_date": parse_date("hire_date")}


def shift_values() -> dict[str, Column]:
    """The values of a shift row, in order, from the columns of a raw record."""
    return {"shift_code": normalize_text("shift_code"), "start_time": parse_clock("start_time"),
            "end_time": parse_clock("end_time"), "description": normalize_text("description")}


def department_values() -> dict[str, Column]:
    """The values of a department row, in order, from the columns of a raw record."""
    return {c: normalize_text(c) for c in ("department", "location")}


def _cleaned(raw: DataFrame, values: dict[str, Column]) -> DataFrame:
    return raw.select("src_ord", *[value.alias(name) for name, value in values.items()])


def dim_employee(employees: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH,
                 null_token: str | None = None) -> DataFrame:
    """Every raw employee record, normalized, with a strict hire date and a dense key.

    Missing text stays NULL unless ``null_token`` names a replacement.
    """
    cleaned = _cleaned(employees, employee_values(null_token))
    keyed = with_dense_key(cleaned, "employee_id", ["src_ord"], bucket_width=bucket_width)
    return keyed.select("employee_id", "employee_code", "employee_name", "department",
                        "job_title", "employment_type", "hire_date")


def dim_shift(shifts: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Every raw shift record: normalized code and description, times as minutes."""
    cleaned = _cleaned(shifts, shift_values())
    keyed = with_dense_key(cleaned, "shift_id", ["src_ord"], bucket_width=bucket_width)
    return keyed.select("shift_id", "shift_code", "start_time", "end_time", "description")


def dim_department(departments: DataFrame,
                   bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Every raw department record with normalized name and location."""
    cleaned = _cleaned(departments, department_values())
    keyed = with_dense_key(cleaned, "department_id", ["src_ord"], bucket_width=bucket_width)
    return keyed.select("department_id", "department", "location")


def dim_date(attendance: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """One row per distinct valid work date, numbered by first appearance.

    Dates are numbered by the smallest ``src_ord`` carrying them, not by the
    calendar, and include dates whose records never become facts. The
    aggregation is partial per task, so a date held by a huge share of records
    costs one row per task before the shuffle.
    """
    first_seen = (valid_records(attendance).groupBy("work_date")
                  .agg(F.min("src_ord").alias("first_src_ord")))
    keyed = with_dense_key(first_seen, "date_id", ["first_src_ord"],
                           bucket_of="first_src_ord", bucket_width=bucket_width)
    return keyed.select("date_id", "work_date", *calendar_attributes("work_date"))


# ------------------------------------------------------------------- facts
def resolve_facts(attendance: DataFrame, employees_dim: DataFrame, shifts_dim: DataFrame,
                  departments_dim: DataFrame, normalize_keys: bool = False,
                  parts: int | None = None) -> DataFrame:
    """Valid records joined to their employee, shift and department rows.

    Returns one row per matching combination with the dimension ids and the
    attributes reports need (employee, shift, department and calendar). It has
    neither ``date_id`` nor ``attendance_id``, so reports that only aggregate
    skip the date join and the numbering shuffle. Clocks are minutes of day and
    are not masked by status; status and minutes pass through.

    With ``parts``, ``employees_dim`` holds each employee once for every ``part`` from 0
    on, and a record is joined within its own part, which spreads a very common code.
    """
    records = valid_records(attendance)
    emp_key = normalize_text("employee_code") if normalize_keys else F.col("employee_code")
    shift_key = normalize_text("shift_code") if normalize_keys else F.col("shift_code")
    att = records.select(
        "src_ord", emp_key.alias("_emp_key"), shift_key.alias("_shift_key"), "work_date",
        "status",
        parse_clock("clock_in").alias("clock_in"),
        parse_clock("clock_out").alias("clock_out"),
        "late_min", "overtime_min",
        *([F.pmod("src_ord", F.lit(parts)).alias("_part")] if parts else []),
    )
    shift = shifts_dim.select(
        "shift_id", F.col("shift_code").alias("_shift_key"), "shift_code", "description",
        "start_time", "end_time")
    emp = employees_dim.select(
        "employee_id", F.col("employee_code").alias("_emp_key"), "employee_code",
        "employee_name", F.col("department").alias("_dept_key"),
        F.col("department").alias("employee_department"), "job_title", "employment_type",
        "hire_date", *([F.col("part").alias("_part")] if parts else []))
    dept = departments_dim.select(
        "department_id", F.col("department").alias("_dept_key"), "department", "location")
    joined = (att.join(shift, "_shift_key")
              .join(emp, ["_emp_key", "_part"] if parts else "_emp_key")
              .join(dept, "_dept_key")
              .drop("_shift_key", "_emp_key", "_dept_key", "_part"))
    return joined.select("*", F.month("work_date").alias("month"),
                         *calendar_attributes("work_date"))


def in_buckets(attendance: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Records dealt out as numbering needs their facts, while they are still few and narrow."""
    return attendance.repartition(key_bucket("src_ord", bucket_width))


def number_facts(resolved: DataFrame, dates_dim: DataFrame,
                 bucket_width: int = DEFAULT_BUCKET_WIDTH,
                 stage: Callable[[DataFrame], DataFrame] = lambda ranked: ranked) -> DataFrame:
    """Resolved rows with their ``date_id`` and an ``attendance_id`` numbering
    them by src_ord, then the employee, shift and department ids. All resolved
    attributes are kept; select :data:`FACT_COLUMNS` for the stored table.

    Numbering needs the rows twice; ``stage`` may store them in between, so that the
    joins behind ``resolved`` run once."""
    # Years of four digits allow 3.7 million dates at most, so this is small at any size.
    dates = F.broadcast(dates_dim.select("date_id", "work_date"))
    with_date = resolved.join(dates, "work_date")
    return with_dense_key(with_date, "attendance_id",
                          ["src_ord", "employee_id", "shift_id", "department_id"],
                          bucket_width=bucket_width, in_groups=True, stage=stage)


# -------------------------------------------------------------------- star
@dataclass
class Star:
    """The five warehouse tables, plus two wide views. ``facts`` holds fact rows
    with the attributes reports group by (codes, names, department, location,
    shift, calendar) but not necessarily the ids ``attendance_id`` and
    ``date_id``, so aggregate-only reports skip numbering. ``numbered`` has both
    ids and the attributes of the shift. All are lazy DataFrames."""

    dim_employee: DataFrame
    dim_date: DataFrame
    dim_shift: DataFrame
    dim_department: DataFrame
    fact_attendance: DataFrame
    facts: DataFrame = field(repr=False)
    numbered: DataFrame = field(repr=False)

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_employee": self.dim_employee, "dim_date": self.dim_date,
                "dim_shift": self.dim_shift, "dim_department": self.dim_department,
                "fact_attendance": self.fact_attendance}


def build_star(raw: RawTables, normalize_keys: bool = False,
               bucket_width: int = DEFAULT_BUCKET_WIDTH,
               stage: Callable[[DataFrame], DataFrame] = lambda facts: facts,
               stage_dims: Callable[[list[DataFrame]], list[DataFrame]] = lambda dims: dims) -> Star:
    """Build the warehouse from the raw tables.

    Nothing runs until an action, unless ``stage`` stores the dates, and the facts while
    they are numbered, so that the joins run once, or ``stage_dims`` the employee, shift
    and department tables. Spark then knows their sizes and can send small ones to the
    records, instead of shuffling the records to them.
    """
    emp, shift, dept = stage_dims([dim_employee(raw.employees, bucket_width), dim_shift(raw.shifts, bucket_width),
                                   dim_department(raw.departments, bucket_width)])
    dates = stage(dim_date(raw.attendance, bucket_width))
    resolved = resolve_facts(raw.attendance, emp, shift, dept, normalize_keys)
    by_bucket = resolve_facts(in_buckets(raw.attendance, bucket_width), emp, shift, dept, normalize_keys)
    numbered = number_facts(by_bucket.select(*NUMBERED_COLUMNS), dates, bucket_width, stage)
    return Star(emp, dates, shift, dept, numbered.select(*FACT_COLUMNS), resolved, numbered)


def star_from_tables(tables: dict[str, DataFrame]) -> Star:
    """A star over stored warehouse tables; ``facts`` joins the fact table to
    its dimensions by surrogate key."""
    emp, dates, shift, dept, fact = (tables[n] for n in (
        "dim_employee", "dim_date", "dim_shift", "dim_department", "fact_attendance"))
    facts = (fact
             .join(dates.select("date_id", "work_date"), "date_id")
             .join(shift.select("shift_id", "shift_code", "description", "start_time",
                                "end_time"), "shift_id")
             .join(emp.select("employee_id", "employee_code", "employee_name",
                              F.col("department").alias("employee_department"),
                              "job_title", "employment_type", "hire_date"), "employee_id")
             .join(dept.select("department_id", "department", "location"), "department_id"))
    facts = facts.select("*", F.month("work_date").alias("month"),
                         *calendar_attributes("work_date"))
    return Star(emp, dates, shift, dept, fact, facts, facts)
