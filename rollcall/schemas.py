"""Declared schemas of the raw inputs and the warehouse tables, with the
status vocabulary and the declared text lengths the warehouse enforces."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# ---------------------------------------------------------------- raw inputs
RAW_EMPLOYEES = T.StructType([
    T.StructField("src_ord", T.LongType(), False),
    T.StructField("employee_code", T.StringType()),
    T.StructField("employee_name", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("job_title", T.StringType()),
    T.StructField("employment_type", T.StringType()),
    T.StructField("hire_date", T.StringType()),
])

RAW_SHIFTS = T.StructType([
    T.StructField("src_ord", T.LongType(), False),
    T.StructField("shift_code", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
    T.StructField("description", T.StringType()),
])

RAW_DEPARTMENTS = T.StructType([
    T.StructField("src_ord", T.LongType(), False),
    T.StructField("department", T.StringType()),
    T.StructField("location", T.StringType()),
])

RAW_ATTENDANCE = T.StructType([
    T.StructField("src_ord", T.LongType(), False),
    T.StructField("employee_code", T.StringType()),
    T.StructField("work_date", T.StringType()),
    T.StructField("shift_code", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("clock_in", T.StringType()),
    T.StructField("clock_out", T.StringType()),
    T.StructField("late_min", T.IntegerType()),
    T.StructField("overtime_min", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

RAW_SHIFT_ROSTER = T.StructType([
    T.StructField("src_ord", T.LongType(), False),
    T.StructField("employee_code", T.StringType()),
    T.StructField("shift_code", T.StringType()),
    T.StructField("first_day", T.StringType()),
    T.StructField("last_day", T.StringType()),
])

RAW_SCHEMAS = {
    "employees": RAW_EMPLOYEES,
    "shifts": RAW_SHIFTS,
    "departments": RAW_DEPARTMENTS,
    "attendance": RAW_ATTENDANCE,
    "shift_roster": RAW_SHIFT_ROSTER,
}

# ---------------------------------------------------------- warehouse tables
DIM_EMPLOYEE = T.StructType([
    T.StructField("employee_id", T.LongType()),
    T.StructField("employee_code", T.StringType()),
    T.StructField("employee_name", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("job_title", T.StringType()),
    T.StructField("employment_type", T.StringType()),
    T.StructField("hire_date", T.DateType()),
])

DIM_DATE = T.StructType([
    T.StructField("date_id", T.LongType()),
    T.StructField("work_date", T.DateType()),
    T.StructField("day_name", T.StringType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("is_workday", T.BooleanType()),
    T.StructField("quarter", T.IntegerType()),
])

DIM_SHIFT = T.StructType([
    T.StructField("shift_id", T.LongType()),
    T.StructField("shift_code", T.StringType()),
    T.StructField("start_time", T.IntegerType()),
    T.StructField("end_time", T.IntegerType()),
    T.StructField("description", T.StringType()),
])

DIM_DEPARTMENT = T.StructType([
    T.StructField("department_id", T.LongType()),
    T.StructField("department", T.StringType()),
    T.StructField("location", T.StringType()),
])

FACT_ATTENDANCE = T.StructType([
    T.StructField("attendance_id", T.LongType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("date_id", T.LongType()),
    T.StructField("shift_id", T.LongType()),
    T.StructField("department_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("clock_in", T.IntegerType()),
    T.StructField("clock_out", T.IntegerType()),
    T.StructField("late_min", T.IntegerType()),
    T.StructField("overtime_min", T.IntegerType()),
])

WAREHOUSE_SCHEMAS = {
    "dim_employee": DIM_EMPLOYEE,
    "dim_date": DIM_DATE,
    "dim_shift": DIM_SHIFT,
    "dim_department": DIM_DEPARTMENT,
    "fact_attendance": FACT_ATTENDANCE,
}

#: Surrogate primary key of each warehouse table.
PRIMARY_KEYS = {
    "dim_employee": "employee_id",
    "dim_date": "date_id",
    "dim_shift": "shift_id",
    "dim_department": "department_id",
    "fact_attendance": "attendance_id",
}

#: Columns that may hold NULL; every other warehouse column is required.
NULLABLE_COLUMNS = {
    "fact_attendance": ("clock_in", "clock_out", "late_min", "overtime_min"),
}

#: Fact foreign keys and the dimension table each one references.
FOREIGN_KEYS = {
    "employee_id": "dim_employee",
    "date_id": "dim_date",
    "shift_id": "dim_shift",
    "department_id": "dim_department",
}

#: Declared text lengths, in characters, of the warehouse's VARCHAR columns.
TEXT_LENGTHS = {
    "dim_employee": {"employee_code": 20, "employee_name": 100, "department": 50,
                     "job_title": 50, "employment_type": 20},
    "dim_date": {"day_name": 10, "month_name": 10},
    "dim_shift": {"shift_code": 10, "description": 100},
    "dim_department": {"department": 50, "location": 50},
    "fact_attendance": {"status": 20},
}

# ------------------------------------------------------------ status vocabulary
# Attendance statuses as the time clock writes them (Indonesian), lower-cased:
# on time, late, absent, on leave. The first two count as attended. Other
# feeds pass their own StatusVocabulary.
STATUS_ON_TIME = "hadir"
STATUS_LATE = "terlambat"
STATUS_ABSENT = "absen"
STATUS_ON_LEAVE = "izin"


@dataclass(frozen=True)
class StatusVocabulary:
    """The four status words a feed uses, lower-case. Statuses are compared
    after lower-casing, never trimmed."""

    on_time: str = STATUS_ON_TIME
    late: str = STATUS_LATE
    absent: str = STATUS_ABSENT
    on_leave: str = STATUS_ON_LEAVE

    @property
    def attended(self) -> tuple[str, str]:
        return (self.on_time, self.late)

    @property
    def known(self) -> tuple[str, str, str, str]:
        return (self.on_time, self.late, self.absent, self.on_leave)


DEFAULT_STATUSES = StatusVocabulary()

#: Day names Monday to Sunday, for weekday ordering of reports.
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
