"""The aggregate measures reports share.

Each report groups fact rows and computes a subset of these. Aggregates are
kept as integer sums and counts (partial per task, merged after the shuffle);
rounded means and percentages are derived afterwards with exact integer
arithmetic, so the result never depends on partitioning or task order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from rollcall.functions.measures import count_status, round_half_away
from rollcall.schemas import DEFAULT_STATUSES, StatusVocabulary

# Aggregates by name, given the status vocabulary (built lazily: Columns need
# an active session).
_AGGS: dict[str, Callable[[StatusVocabulary], Column]] = {
    "records": lambda v: F.count(F.lit(1)),
    "on_time": lambda v: count_status("status", v.on_time),
    "late": lambda v: count_status("status", v.late),
    "absent": lambda v: count_status("status", v.absent),
    "on_leave": lambda v: count_status("status", v.on_leave),
    "_late_sum": lambda v: F.sum("late_min"),
    "_late_n": lambda v: F.count("late_min"),
    "_ot_sum": lambda v: F.sum("overtime_min"),
    "_ot_n": lambda v: F.count("overtime_min"),
    "_ot_pos": lambda v: F.count_if(F.coalesce(F.col("overtime_min") > 0, F.lit(False))),
}

# Measures derived from aggregates: name -> (aggregates needed, expression).
_DERIVED: dict[str, tuple[tuple[str, ...], Callable[[], Column]]] = {
    "avg_late_min": (("_late_sum", "_late_n"),
                     lambda: round_half_away(F.col("_late_sum"), F.col("_late_n"), 1)),
    "avg_overtime_min": (("_ot_sum", "_ot_n"),
                         lambda: round_half_away(F.col("_ot_sum"), F.col("_ot_n"), 1)),
    "attendance_pct": (("on_time", "late", "records"),
                       lambda: round_half_away(F.col("on_time") + F.col("late"),
                                               F.col("records"), 2, scale=100)),
    "total_late_min": (("_late_sum",), lambda: F.col("_late_sum").cast("long")),
    "total_overtime_min": (("_ot_sum",), lambda: F.col("_ot_sum").cast("long")),
    "overtime_hours": (("_ot_sum",), lambda: round_half_away(F.col("_ot_sum"), F.lit(60), 1)),
    "scheduled_days": (("records",), lambda: F.col("records")),
    "overtime_records": (("_ot_pos",), lambda: F.col("_ot_pos")),
}


def partial_sums(facts: DataFrame, keys: list[str],
                 vocabulary: StatusVocabulary = DEFAULT_STATUSES) -> DataFrame:
    """All sums and counts behind the measures, per ``keys``.

    Reports that group by some of the keys give the same result on this as on ``facts``.
    """
    return facts.groupBy(*keys).agg(*[agg(vocabulary).alias(name) for name, agg in _AGGS.items()])


def summarize(facts: DataFrame, keys: list[str], measures: list[str],
              vocabulary: StatusVocabulary = DEFAULT_STATUSES) -> DataFrame:
    """Group ``facts``, or their ``partial_sums``, by ``keys``; return the keys, then ``measures``."""
    needed: dict[str, Column] = {}
    for m in measures:
        for n in (_DERIVED[m][0] if m in _DERIVED else (m,)):
            summed = F.sum(n) if n in facts.columns else _AGGS[n](vocabulary)
            needed.setdefault(n, summed.alias(n))
    grouped = facts.groupBy(*keys).agg(*needed.values())
    return grouped.select(*keys, *[
        (_DERIVED[m][1]() if m in _DERIVED else F.col(m)).alias(m) for m in measures])
