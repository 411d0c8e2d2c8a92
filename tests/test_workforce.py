"""Roster coverage, timesheets and absence runs against values worked out by hand."""

from __future__ import annotations

import datetime as dt

from rollcall.operators.star import build_star
from rollcall.plans import workforce
from rollcall.schemas import RAW_SHIFT_ROSTER
from tests.conftest import rows_of
from tests.fixtures import ATTENDANCE, golden_tables


def _record(n, code, day, status, clock_in="07:30", clock_out="15:30"):
    return (n, code, day, "D7", status, clock_in, clock_out, 0, 0, dt.datetime(2025, 7, 1))


def test_timesheets_cross_midnight_and_skip_copies(spark):
    more = [(20, *ATTENDANCE[0][1:9], dt.datetime(2025, 8, 1)),  # the first record, sent again
            _record(21, "EMP0005", "2025-07-01", "Hadir", clock_out=None),
            _record(22, "EMP0003", "2025-06-07", "hadir", clock_out="25:00"),
            _record(23, "EMP0003", "2025-06-10", "Hadir", "09:00", "09:00")]
    raw = golden_tables(spark, attendance=ATTENDANCE + more)
    got = rows_of(workforce.monthly_timesheets(raw.attendance, build_star(raw).dim_employee))
    assert sorted(got, key=lambda r: r[:3]) == [
        ("EMP0001", 2025, 5, 1, 525, 0), ("EMP0001", 2025, 6, 2, 935, 0), ("EMP0002", 2025, 6, 2, 975, 0),
        ("EMP0003", 2025, 6, 3, 925, 1), ("EMP0005", 2025, 6, 1, 480, 0), ("EMP0005", 2025, 7, 1, None, 1)]


def test_absence_runs_bridge_weekends_only(spark):
    days = ["2025-06-06", "2025-06-09", "2025-06-10", "2025-06-11", "2025-06-13", "2025-06-13", "2025-06-14"]
    absent = [_record(n, "EMP0001", day, "Absen") for n, day in enumerate(days, 1)]
    came = [_record(20, "EMP0001", "2025-06-10", "Terlambat"), _record(21, "EMP0002", "2025-06-09", "Hadir")]
    facts = build_star(golden_tables(spark, attendance=absent + came)).facts
    assert sorted(rows_of(workforce.absence_streaks(facts))) == [
        ("EMP0001", "2025-06-06", "2025-06-09", 2), ("EMP0001", "2025-06-11", "2025-06-11", 1),
        ("EMP0001", "2025-06-13", "2025-06-13", 1)]


def test_roster_coverage_counts_overlapping_periods_once(spark):
    roster = spark.createDataFrame([
        (1, "EMP0001", "D7", "2025-06-04", "2025-06-05"), (2, "emp0001 ", "d7", "2025-06-05", "2025-06-09"),
        (3, "EMP0002", "D7", "2025-06-06", None), (4, "EMP0002", "L2", "2020-01-01", "2025-06-04"),
        (5, "EMP0003", "D7", "2025-06-06", "2025-06-05"), (6, "EMP0003", "D7", None, None),
        (7, "EMP0003", "D7", "2025-06-04", "2025-06-31"), (8, "EMP9999", "D7", "2025-06-04", None),
        (9, "EMP0003", "X0", "2025-06-04", None)], RAW_SHIFT_ROSTER)
    work = [_record(1, "EMP0004", "2025-06-04", "Hadir"), _record(2, "EMP0004", "2025-06-04", "Terlambat"),
            _record(3, "EMP0001", "2025-06-05", "Absen"), _record(4, "EMP0004", "2025-06-07", "Hadir"),
            _record(5, "EMP0001", "2025-06-10", "Izin")]
    star = build_star(golden_tables(spark, attendance=work))
    got = workforce.shift_roster_coverage(roster, star, dt.date(2025, 6, 4), dt.date(2025, 6, 10))
    assert sorted(rows_of(got)) == [
        ("2025-06-04", "D7", 1, 1), ("2025-06-04", "L2", 1, 0), ("2025-06-05", "D7", 1, 0),
        ("2025-06-06", "D7", 2, 0), ("2025-06-07", "D7", 0, 1), ("2025-06-09", "D7", 2, 0),
        ("2025-06-10", "D7", 1, 0)]
    assert workforce.shift_roster_coverage(roster, star, None, None).columns == got.columns
