"""Brute-force checks of the exact arithmetic and clock helpers over many
generated inputs, evaluated in one Spark job per property."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from rollcall.functions import (format_clock, nearest_minutes_after, parse_clock,
                                round_half_away, same_day_minutes_after)

PAIRS = st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**7)),
                 min_size=200, max_size=200)


def expected(n: int, d: int, digits: int, scale: int) -> float:
    q = Decimal(n * scale) / Decimal(d)
    return float(q.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


@settings(max_examples=5, deadline=None)
@given(PAIRS)
def test_rounding_matches_decimal_half_up(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select(round_half_away(F.col("n"), F.col("d"), 1).alias("a"),
                    round_half_away(F.col("n"), F.col("d"), 2, scale=100).alias("b")).collect()
    for (n, d), row in zip(pairs, got):
        assert row["a"] == expected(n, d, 1, 1)
        assert row["b"] == expected(n, d, 2, 100)


def test_every_clock_round_trips(spark):
    df = spark.range(1440).select(F.col("id").cast("int").alias("m"))
    bad = df.where(parse_clock(format_clock("m")) != F.col("m")).count()
    assert bad == 0


def test_minute_rules_against_brute_force(spark):
    # Every scheduled time on a 10-minute grid against every actual time on a
    # 7-minute grid, compared with a direct search over day offsets.
    pairs = [(s, a) for s in range(0, 1440, 10) for a in range(0, 1440, 7)]
    df = spark.createDataFrame(pairs, "s int, a int")
    got = df.select(same_day_minutes_after("a", "s").alias("same"),
                    nearest_minutes_after("a", "s").alias("near")).collect()
    for (s, a), row in zip(pairs, got):
        nearest = min((a + k * 1440 - s for k in (-1, 0, 1)), key=lambda x: (abs(x), -x))
        if nearest == 720 or nearest == -720:
            nearest = -720
        assert row["same"] == max(0, a - s)
        assert row["near"] == max(0, nearest)


def test_heatmap_forms_agree(spark, data_root):
    from rollcall import entrypoints as q
    folder = f"{data_root}/sf0.001"
    wide = q.weekday_heatmap(spark, folder)
    cells = {(r["day_name"], c): r[c] for r in wide.collect() for c in wide.columns[1:]
             if r[c] is not None}
    long = {(r["day_name"], r["department"]): r["avg_attendance_pct"]
            for r in q.weekday_heatmap_long(spark, folder).collect()}
    assert cells == long
