"""A small hand-made attendance fixture with known answers.

Names, codes and times are made up for the tests. Each row exercises one rule:
normalization, a shared name, an unknown department, a lower-case code at the
clock, an impossible date, an unknown shift, a night shift and a Saturday.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from rollcall.schemas import RAW_ATTENDANCE, RAW_DEPARTMENTS, RAW_EMPLOYEES, RAW_SHIFTS
from rollcall.sources.raw import RawTables

EMPLOYEES = [
    (1, " emp0001 ", "Ani", "it", "Staff", "Permanent", "2024-01-15"),
    (2, "EMP0002", "Budi", " Finance", "Manager", "Contract", "2024-03-01"),
    (3, "EMP0003", "ani", "Finance", "Staff", "Contract", "2024-06-30"),
    (4, "EMP0004", "Citra", "IT", "Supervisor", "Permanent", "2024-09-09"),
    (5, "EMP0005", "Dewi", "Legal", "Staff", "Contract", "2025-01-02"),
]
SHIFTS = [
    (1, "D7", "07:30", "15:30", "within one day"),
    (2, "L2", "14:15", "22:15", "ends late on the same day"),
    (3, "N10", "22:30", "06:30", "crosses midnight"),
]
DEPARTMENTS = [
    (1, "IT", "North gate"),
    (2, "Finance", "Harbour"),
    (3, "HR", "Mill lane"),
]


def _ts(day: str):
    import datetime as dt
    return dt.datetime.fromisoformat(day + " 18:00:00")


ATTENDANCE = [
    (1, "EMP0001", "2025-05-30", "D7", "Hadir", "07:30", "16:15", 0, 45, _ts("2025-05-30")),
    (2, "EMP0001", "2025-06-02", "D7", "Terlambat", "07:55", "15:10", 25, 0, _ts("2025-06-02")),
    (3, "EMP0001", "2025-06-09", "N10", "Terlambat", "22:40", "07:00", 10, 30, _ts("2025-06-10")),
    (4, "EMP0002", "2025-05-30", "L2", "Izin", None, None, None, None, _ts("2025-05-30")),
    (5, "EMP0002", "2025-06-02", "L2", "Hadir", "14:15", "22:30", 0, 15, _ts("2025-06-02")),
    (6, "EMP0003", "2025-06-02", "N10", "Terlambat", "23:05", "06:30", 35, 0, _ts("2025-06-03")),
    (7, "EMP0003", "2025-06-07", "D7", "Hadir", "07:30", "15:30", 0, 0, _ts("2025-06-20")),
    (8, "EMP0004", "2025-06-02", "D7", "Absen", None, None, None, None, _ts("2025-06-02")),
    (9, "EMP0005", "2025-06-03", "D7", "Hadir", "07:30", "15:30", 0, 0, _ts("2025-06-03")),
    (10, "emp0001", "2025-06-04", "D7", "Hadir", "07:30", "15:30", 0, 0, _ts("2025-06-04")),
    (11, "EMP0002", "2025-02-30", "D7", "Hadir", "07:30", "15:30", 0, 0, _ts("2025-03-01")),
    (12, "EMP0002", "2025-06-09", "X0", "Hadir", "08:00", "16:00", 0, 0, _ts("2025-06-09")),
]


def golden_tables(spark: SparkSession, attendance=None, employees=None) -> RawTables:
    return RawTables(
        spark.createDataFrame(employees if employees is not None else EMPLOYEES, RAW_EMPLOYEES),
        spark.createDataFrame(SHIFTS, RAW_SHIFTS),
        spark.createDataFrame(DEPARTMENTS, RAW_DEPARTMENTS),
        spark.createDataFrame(attendance if attendance is not None else ATTENDANCE,
                              RAW_ATTENDANCE),
    )


def write_source(raw: RawTables, folder: str) -> str:
    """Write the raw tables as ``<folder>/<table>.parquet`` folders."""
    for name in ("employees", "shifts", "departments", "attendance"):
        getattr(raw, name).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
