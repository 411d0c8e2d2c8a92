"""Phases of steady lateness in an employee's months, cut where the late share changes most."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from rollcall.functions.measures import round_half_away

#: Score from which a change counts, about three standard deviations.
MIN_SCORE = 10


def phase_bounds(months: list[tuple[int, int]], min_score: int | Fraction = MIN_SCORE) -> list[tuple[int, int]]:
    """First and last index of each phase in ``months``, given as records worked and late.

    A phase is cut where the late shares before and after differ most, by the chi-square
    score of the two, compared exactly; both parts are then cut likewise.
    """
    worked = [0, *accumulate(n for n, _ in months)]
    late = [0, *accumulate(n for _, n in months)]
    found, waiting = [], [(0, len(months))]
    while waiting:
        start, end = waiting.pop()
        n, of = worked[end] - worked[start], late[end] - late[start]
        best, at = Fraction(0), 0
        if 0 < of < n:
            for cut in range(start + 1, end):
                n1, l1 = worked[cut] - worked[start], late[cut] - late[start]
                score = Fraction(n * ((of - l1) * n1 - l1 * (n - n1)) ** 2, n1 * (n - n1) * of * (n - of))
                if score > best:
                    best, at = score, cut
        if at and best >= min_score:
            waiting += [(at, end), (start, at)]
        else:
            found.append((start, end - 1))
    return found


def _phases(min_score: int | Fraction) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for code, months in zip(batch.employee_code, batch.months):
                for a, b in phase_bounds([(int(m["worked"]), int(m["late"])) for m in months], min_score):
                    part = months[a:b + 1]
                    rows.append((code, part[0]["month"], part[-1]["month"], sum(m["worked"] for m in part), sum(m["late"] for m in part)))
            yield pd.DataFrame(rows, columns=["employee_code", "first_month", "last_month", "worked", "late"])
    return run


def lateness_phases(monthly: DataFrame, min_score: int | Fraction = MIN_SCORE) -> DataFrame:
    """Phases of each employee code, from its ``on_time`` and ``late`` records by ``year`` and ``month``.

    Months without attended records are skipped. An employee's months are few at any
    size of the company, so they are handled together, many employees at a time.
    """
    month = F.struct(F.make_date("year", "month", F.lit(1)).alias("month"),
                     (F.col("on_time") + F.col("late")).alias("worked"), "late")
    histories = (monthly.where("on_time + late > 0").groupBy("employee_code")
                 .agg(F.sort_array(F.collect_list(month)).alias("months")))
    found = histories.mapInPandas(
        _phases(min_score), "employee_code string, first_month date, last_month date, worked long, late long")
    return found.withColumn("late_pct", round_half_away(F.col("late"), F.col("worked"), 2, scale=100))
