"""Rest breaks, occupancy, shared clock-ins, unplanned shifts and payroll, against hand-worked values and brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from rollcall.operators import keys, name_matching, phases, presence, quality
from rollcall.operators.star import build_star
from rollcall.plans import payroll, workforce
from rollcall.schemas import DIM_EMPLOYEE, RAW_SHIFT_ROSTER
from rollcall.sources import warehouse
from tests.conftest import rows_of
from tests.fixtures import golden_tables


def record(n, code, day, clock_in, clock_out, shift="D7", status="Hadir"):
    return (n, code, day, shift, status, clock_in, clock_out, 0, 0, dt.datetime(2025, 7, 1))


def placed(spark, records):
    raw = golden_tables(spark, attendance=records)
    star = build_star(raw)
    return presence.placed_records(raw.attendance, star.dim_employee, star.dim_shift), star, raw


def test_night_shifts_are_placed_on_the_right_day(spark):
    # N10 starts at 22:30; X0 has no known start.
    got, _, _ = placed(spark, [record(1, "EMP0001", "2025-06-02", "00:10", "06:30", "N10"),
                               record(2, "EMP0001", "2025-06-03", "22:20", "06:30", "N10"),
                               record(3, "EMP0002", "2025-06-02", "00:10", "00:05", "X0"),
                               record(4, "EMP0002", "2025-06-02", "07:30", None)])
    midnight = (dt.date(2025, 6, 2) - dt.date(1970, 1, 1)).days * 1440
    assert sorted((r.src_ord, r.started - midnight, r.ended - midnight) for r in got.collect()) == [
        (1, 1450, 1830), (2, 2780, 3270), (3, 10, 1445)]


def test_breaks_reach_over_several_days(spark):
    # The first record of EMP0002 ends after those that start later.
    got, _, _ = placed(spark, [
        record(1, "EMP0001", "2025-06-02", "22:30", "06:30", "N10"), record(2, "EMP0001", "2025-06-03", "14:15", "22:15", "L2"),
        record(3, "EMP0001", "2025-06-04", "09:15", "15:30"), record(4, "EMP0001", "2025-06-05", "02:29", "03:00", "X0"),
        record(5, "EMP0002", "2025-06-02", "07:30", "07:29"), record(6, "EMP0002", "2025-06-02", "08:00", "09:00"),
        record(7, "EMP0002", "2025-06-03", "07:00", "15:00"), record(8, "EMP0002", "2025-06-03", "07:00", "15:00", "X0")])
    assert sorted((r[0], *r[4:]) for r in rows_of(presence.short_rest_breaks(got))) == [
        (2, "2025-06-03T14:15:00", 465), (4, "2025-06-05T02:29:00", 659), (6, "2025-06-02T08:00:00", -1409), (7, "2025-06-03T07:00:00", -29),
        (8, "2025-06-03T07:00:00", -480)]


def test_people_who_leave_and_arrive_at_once_dont_meet(spark):
    got, star, _ = placed(spark, [
        record(1, "EMP0001", "2025-06-02", "07:30", "09:00"), record(2, "EMP0004", "2025-06-02", "09:00", "10:30"),
        record(3, "EMP0004", "2025-06-02", "10:10", "10:20"), record(4, "EMP0002", "2025-06-02", "08:00", "08:00"),
        record(5, "EMP0005", "2025-06-02", "08:00", "12:00")])  # its department has no site
    assert sorted(rows_of(presence.site_occupancy(got, star.dim_employee, star.dim_department))) == [
        ("NORTH GATE", f"2025-06-02T{hour}:00:00", people) for hour, people in (("07", 1), ("08", 1), ("09", 1), ("10", 2))]


def brute_shared(dates, min_days):
    days = {code: len(x) for code, x in dates.items()}
    found = []
    for a, b in combinations(sorted(dates), 2):
        shared = sum(dates[b].get(day) == minute for day, minute in dates[a].items())
        if shared >= min_days and 2 * shared >= max(days[a], days[b]):
            found.append((a, b, shared, days[a], days[b]))
    return found


def test_shared_clock_ins_equal_brute_force(spark):
    rng = random.Random(8)
    dates = {}
    for k in range(60):
        first = {dt.date(2025, 1, 1) + dt.timedelta(d): rng.randrange(440, 455) for d in rng.sample(range(90), rng.randint(5, 40))}
        dates[f"A{k:02}"] = first
        other = {day: minute if rng.random() < 0.6 else rng.randrange(440, 455) for day, minute in first.items() if rng.random() < 0.9}
        other |= {dt.date(2025, 6, 1) + dt.timedelta(d): 450 for d in rng.sample(range(60), rng.randint(0, len(first) // 2))}
        dates[f"B{k:02}"] = other
    # Common dates spread as evenly as half of each one's allows.
    dates["C1"] = {dt.date(2025, 1, 1) + dt.timedelta(d): 450 for d in range(20)}
    dates["C2"] = {dt.date(2025, 1, 1) + dt.timedelta(d): 450 + d % 2 for d in range(20)}
    rows = [(code, day, minute) for code, x in dates.items() for day, minute in x.items()]
    rows += [("A00", min(dates["A00"]), dates["A00"][min(dates["A00"])])]  # a repeated record
    worked = spark.createDataFrame(rows, "employee_code string, work_date date, clock_in int")
    want = brute_shared(dates, 10)
    assert sorted(tuple(r) for r in presence.shared_clock_ins(worked).collect()) == want and len(want) > 10
    assert ("C1", "C2", 10, 20, 20) in want
    assert sorted(tuple(r) for r in presence.shared_clock_ins(worked, 5).collect()) == brute_shared(dates, 5)
    with pytest.raises(ValueError):
        presence.shared_clock_ins(worked, min_days=3)


def test_codes_that_meet_twice_by_chance_are_not_paired(spark):
    # All 100 clock in alike on the first two dates, and never again.
    dates = spark.createDataFrame([(f"E{k:03}", dt.date(2025, 1, 1) + dt.timedelta(d), 450 if d < 2 else 451 + k)
                                   for k in range(100) for d in range(12)], "employee_code string, work_date date, clock_in int")
    assert presence._meetings(dates, 10).count() < 50


def test_unplanned_shifts_give_the_first_reason(spark):
    roster = spark.createDataFrame([
        (1, "emp0001 ", "d7", "2025-05-20", "2025-06-03"), (2, "EMP0001", "L2", "2025-06-03", None),
        (3, "EMP0002", "D7", "2025-06-07", "2025-06-08"), (4, "EMP0003", "X0", "2025-06-02", None)], RAW_SHIFT_ROSTER)
    work = [record(1, "EMP0001", "2025-06-02", "07:30", "15:30"), record(2, "EMP0001", "2025-06-04", "07:30", "15:30"),
            record(3, "EMP0001", "2025-06-07", "07:30", "15:30"), record(4, "EMP0001", "2025-06-03", "07:30", "15:30", "N10"),
            record(5, "EMP0002", "2025-06-07", "07:30", "15:30"), record(6, "EMP0003", "2025-06-02", "07:30", "15:30"),
            record(7, "EMP0003", "2025-06-02", "07:30", "15:30"), record(8, "EMP0005", "2025-06-02", "07:30", "15:30"),
            record(9, "EMP0003", "2025-06-03", None, None, status="Absen"), record(10, "EMP0001", "2025-06-03", "14:15", "22:15", "L2")]
    raw = golden_tables(spark, attendance=work)
    got = workforce.unplanned_shifts(raw.attendance, roster, build_star(raw), dt.date(2025, 6, 2), dt.date(2025, 6, 7))
    assert sorted((r.src_ord, r.reason) for r in got.collect()) == [
        (2, "other_shift"), (3, "not_planned"), (4, "other_shift"), (5, "no_roster"), (6, "no_roster")]


def test_payroll_run_replaces_the_one_before(spark, workdir):
    work = [record(1, "EMP0001", "2025-06-02", "07:30", "15:30"), record(2, "EMP0001", "2025-06-02", "15:00", "16:00"),
            record(3, "EMP0002", "2025-06-02", "07:30", None), record(4, "EMP0004", "2025-06-02", "07:30", "15:30")]
    _, star, raw = placed(spark, work)
    for _ in range(2):
        sheets = payroll.payroll_release_run(spark, raw.attendance, star.dim_employee, star.dim_shift, workdir)
        assert sorted((r.employee_code, r.incomplete_records, r.overlapping_records, r.released) for r in sheets.collect()) == [
            ("EMP0001", 0, 1, False), ("EMP0002", 1, 0, False), ("EMP0004", 0, 0, True)]
        outputs = payroll.read_payroll(spark, workdir)
        assert sorted((r.src_ord, r.reason) for r in outputs["corrections"].collect()) == [(2, "overlapping"), (3, "incomplete")]
        assert outputs["held"].count() == 2 and outputs["released"].count() == 1
    # A run without its marker is not read.
    warehouse.write_tables({"released": outputs["held"]}, warehouse.run_folder(workdir, warehouse.new_run_id()))
    assert payroll.read_payroll(spark, workdir)["released"].count() == 1


def slow_phases(months, min_score):
    def score(a, b):
        (n1, l1), (n2, l2) = ([sum(x) for x in zip(*part)] for part in (a, b))
        n, late = n1 + n2, l1 + l2
        return Fraction(n * (l2 * n1 - l1 * n2) ** 2, n1 * n2 * late * (n - late)) if 0 < late < n else Fraction(0)
    scores = [score(months[:k], months[k:]) for k in range(1, len(months))]
    if not scores or max(scores) < min_score:
        return [months]
    cut = scores.index(max(scores)) + 1
    return slow_phases(months[:cut], min_score) + slow_phases(months[cut:], min_score)


def test_phases_equal_a_direct_search(spark):
    rng = random.Random(9)
    history = {f"E{k}": [(n, rng.randint(0, n) if rng.random() < 0.4 else n // 5) for n in (rng.randint(1, 23) for _ in range(rng.randint(1, 24)))]
               for k in range(40)}
    history["BADGE"] = [(10 ** 10 + k, 10 ** 9 * (k // 12 + 1)) for k in range(24)]
    rows = [(code, 2024 + k // 12, k % 12 + 1, n - late, late) for code, months in history.items() for k, (n, late) in enumerate(months)]
    rows += [("E0", 2023, 5, 0, 0), ("NONE", 2024, 1, 0, 0)]
    monthly = spark.createDataFrame(rows, "employee_code string, year int, month int, on_time long, late long")
    got = defaultdict(list)
    for r in sorted(phases.lateness_phases(monthly).collect(), key=lambda r: r.first_month):
        got[r.employee_code].append((r.worked, r.late))
    assert got == {code: [tuple(map(sum, zip(*part))) for part in slow_phases(months, 10)] for code, months in history.items()}
    assert Counter(map(len, got.values()))[1] < 35


def test_similar_names_equal_brute_force(spark):
    rng = random.Random(10)
    names = [None, "", "Å", "AB", "AB", "SRI WAHYUNI", "SRI WAHYUNI"]
    for _ in range(150):
        name = " ".join("".join(rng.choice("AEIOUNRSTÉ") for _ in range(rng.randint(2, 7))) for _ in range(rng.randint(1, 4)))
        spelt = list(name)
        spelt[rng.randrange(len(spelt))] = rng.choice("AEX")
        names += [name, "".join(spelt), name + rng.choice(["", "A", " JR"])]
    rows = [(k, f"EMP{k // 2 if k % 7 == 0 else k}", name, rng.choice(["IT", "HR", None]), None, None, rng.choice([dt.date(2025, 1, 1), None]))
            for k, name in enumerate(names)]
    pieces = lambda name: {name[k:k + 3] for k in range(max(len(name) - 2, 1))}
    want = []
    for a, b in combinations([r for r in rows if r[2]], 2):
        similarity = len(pieces(a[2]) & pieces(b[2])) / len(pieces(a[2]) | pieces(b[2]))
        if a[1] != b[1] and similarity >= 0.6:
            want.append((a[0], b[0], similarity, a[3] == b[3] is not None, a[6] == b[6] is not None))
    got = name_matching.likely_same_person(spark.createDataFrame(rows, DIM_EMPLOYEE))
    assert sorted(tuple(r) for r in got.collect()) == sorted(want) and len(want) > 150


def test_names_with_very_many_pieces_are_compared_too(spark):
    # Names made up for the test.
    long = "".join(chr(0x4E00 + k) for k in range(60))
    names = [long, long[:45] + "X", long[10:42], long[12:41], "ANNA LEE", "ANNA LEA", "ANN", "ANNA", "AN"]
    pieces = lambda name: {name[k:k + 3] for k in range(max(len(name) - 2, 1))}
    for least in (0.3, 0.5, 0.9):
        want = {tuple(sorted(p)) for p in combinations(names, 2)
                if len(pieces(p[0]) & pieces(p[1])) >= least * len(pieces(p[0]) | pieces(p[1]))}
        got = name_matching.similar_names(spark.createDataFrame([(n,) for n in names], "name string"), least)
        assert sorted((r.name_1, r.name_2) for r in got.collect()) == sorted(want)


def test_names_meet_only_where_several_common_pieces_agree(spark):
    rng = random.Random(4)
    sounds = ["KA", "LO", "MI", "TU", "RE", "SA"]
    names = sorted({"".join(rng.choice(sounds) for _ in range(5)) for _ in range(400)})
    pieces = spark.createDataFrame([(n, [n[k:k + 3] for k in range(8)], 8, 5) for n in names if len(set(n)) > 5],
                                   "name string, pieces array<string>, n int, fewest int")
    keys = [r["count"] for r in name_matching._filed(pieces, 0.6).groupBy("together", "filed").count().collect()]
    assert max(keys) < pieces.count() / 4  # every single piece is in more names than that


def test_tasks_grow_in_number_with_the_records(spark, monkeypatch):
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 50)
    records = [record(n, f"EMP{n % 40}", f"2025-06-{n % 28 + 1:02d}", "07:00", "15:00") for n in range(1000)]
    raw = golden_tables(spark, attendance=records)
    firsts = quality.first_copies(raw.attendance)
    assert firsts.rdd.getNumPartitions() == 21
    assert max(firsts.rdd.glom().map(len).collect()) < 100
    assert firsts.count() == len({r[1:-1] for r in records})
