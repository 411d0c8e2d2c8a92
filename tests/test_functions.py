"""Scalar building blocks on edge cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from rollcall.functions import (add_minutes, format_clock, format_code, is_valid_date_text,
                                nearest_minutes_after, normalize_text, parse_clock, parse_date,
                                round_half_away, same_day_minutes_after)
from rollcall.functions.measures import count_status


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_normalize_text(spark):
    df = spark.createDataFrame([("\tit\n",), ("straße ",), ("　x y ",), (None,),
                                ("\x1cab\x1f",)], "s string")
    got = [r[0] for r in df.select(normalize_text("s")).collect()]
    assert got == ["IT", "STRASSE", "X Y", None, "AB"]


def test_format_code_never_truncates(spark):
    assert one(spark, format_code(F.lit(12345))) == "EMP12345"
    assert one(spark, format_code(F.lit(7))) == "EMP0007"


def test_clock_parsing_and_formatting(spark):
    df = spark.createDataFrame([("08:05",), ("25:00",), ("8:5",), ("",), (None,), ("23:59",),
                                (" 08:00",)], "c string")
    assert [r[0] for r in df.select(parse_clock("c")).collect()] == [485, None, None, None,
                                                                     None, 1439, None]
    assert one(spark, format_clock(add_minutes(F.lit(10), -30))) == "23:40"
    assert one(spark, format_clock(F.lit(None).cast("int"))) is None


def test_strict_dates(spark):
    df = spark.createDataFrame([("2025-02-30",), ("2024-02-29",), ("31/12/2025",), ("",),
                                (" 2025-01-01",), ("2025-1-01",), (None,)], "d string")
    got = [(r[0], r[1]) for r in df.select(parse_date("d").cast("string"),
                                           is_valid_date_text("d")).collect()]
    assert got == [(None, False), ("2024-02-29", True), (None, False), (None, False),
                   (None, False), (None, False), (None, False)]


def test_exact_rounding(spark):
    # 23 of 160 is 14.375 percent: half away from zero gives 14.38, doubles 14.37.
    assert one(spark, round_half_away(F.lit(23), F.lit(160), 2, scale=100)) == 14.38
    assert one(spark, round_half_away(F.lit(15), F.lit(60), 1)) == 0.3
    assert one(spark, round_half_away(F.lit(-15), F.lit(60), 1)) == -0.3
    assert one(spark, round_half_away(F.lit(5), F.lit(0), 1)) is None
    assert one(spark, round_half_away(F.lit(None).cast("long"), F.lit(3), 1)) is None


def test_same_day_and_nearest_minutes(spark):
    cases = [(480, 470, 0, 0), (1260, 10, 0, 190), (300, 1410, 1110, 0), (1320, 39, 0, 159),
             (480, None, None, None)]
    df = spark.createDataFrame([(s, a) for s, a, _, _ in cases], "s int, a int")
    got = df.select(same_day_minutes_after("a", "s"), nearest_minutes_after("a", "s")).collect()
    assert [tuple(r) for r in got] == [(x, y) for _, _, x, y in cases]


def test_status_compares_lower_case_without_trimming(spark):
    df = spark.createDataFrame([("HADIR",), ("Hadir ",), ("hadir",), (None,)], "status string")
    assert df.agg(count_status("status", "hadir")).first()[0] == 2


def test_date_offsets_and_timestamps(spark):
    import datetime as dt
    from rollcall.functions import combine_date_clock, minutes_between, offset_date
    df = spark.createDataFrame([(dt.date(2025, 6, 21), 1270, dt.date(2025, 6, 22), 5)],
                               "d date, m int, e date, late int")
    row = df.select(
        offset_date("d", 30).alias("start"),
        combine_date_clock("d", "m").alias("at"),
        minutes_between(combine_date_clock("d", "m"),
                        combine_date_clock("e", "late")).alias("gap"),
        minutes_between(combine_date_clock("e", "late"),
                        combine_date_clock("d", "m")).alias("back")).first()
    assert row["start"] == dt.date(2025, 5, 22)
    assert row["at"] == dt.datetime(2025, 6, 21, 21, 10)
    assert row["gap"] == 175 and row["back"] == -175


def test_conform_casts_to_declared_types(spark):
    import datetime as dt
    import pytest
    from rollcall.schemas import RAW_EMPLOYEES
    from rollcall.sources.raw import conform
    df = spark.createDataFrame([(7, "E1", "N", "D", "T", "X", dt.date(2024, 1, 2))],
                               "src_ord int, employee_code string, employee_name string, "
                               "department string, job_title string, employment_type string, "
                               "hire_date date")
    out = conform(df, RAW_EMPLOYEES)
    assert out.schema.simpleString() == RAW_EMPLOYEES.simpleString()
    assert out.first()["hire_date"] == "2024-01-02"
    with pytest.raises(ValueError):
        conform(df.drop("job_title"), RAW_EMPLOYEES)
