"""Dates and clock times.

Clock times are integer minutes of the day (0 to 1439): the inputs have minute
precision and Spark's TIME type is not enabled by default. ``HH:mm`` text is
only produced at the edges.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from rollcall.schemas import DAY_NAMES

# \z, unlike $, does not match before a final line feed.
_ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_CLOCK_SHAPE = r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"
MINUTES_PER_DAY = 1440
HALF_DAY = 720


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_date_text(c: Column | str) -> Column:
    """True when text is exactly ten characters ``yyyy-MM-dd`` naming a real date.

    Spaces around the value make it invalid. NULL input gives false.
    """
    return F.coalesce(parse_date(c).isNotNull(), F.lit(False))


def parse_date(c: Column | str) -> Column:
    """Strict ISO date: a DATE for valid ``yyyy-MM-dd`` text, else NULL.

    A cast alone accepts other shapes (a bare year, one-digit months, padding),
    so the exact shape is checked first; the cast then rejects impossible days
    such as 30 February. This is several times cheaper than a pattern-based
    parser.
    """
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE_SHAPE), c.try_cast("date"))


def parse_clock(c: Column | str) -> Column:
    """Minutes of day, 60*HH + mm, for text exactly ``HH:mm`` (00-23, 00-59); else NULL."""
    c = _col(c)
    return F.when(c.rlike(_CLOCK_SHAPE),
                  F.substring(c, 1, 2).cast("int") * 60 + F.substring(c, 4, 2).cast("int"))


def format_clock(minutes: Column | str) -> Column:
    """``HH:mm`` text for minutes of day; NULL stays NULL (never 'null:null')."""
    m = _col(minutes)
    return F.when(m.isNotNull(), F.format_string("%02d:%02d", F.floor(m / 60).cast("int"),
                                                 F.pmod(m, F.lit(60))))


def add_minutes(minutes: Column | str, delta: Column | int) -> Column:
    """Add signed minutes to a clock time, wrapping at midnight (00:10 - 30 = 23:40)."""
    d = F.lit(delta) if isinstance(delta, int) else delta
    return F.pmod(_col(minutes) + d, F.lit(MINUTES_PER_DAY))


def clamp_at_zero(x: Column) -> Column:
    """Negative values become 0; NULL stays NULL (``greatest`` would turn NULL into 0)."""
    return F.when(x < 0, F.lit(0)).otherwise(x)


def same_day_minutes_after(actual: Column | str, scheduled: Column | str) -> Column:
    """Minutes from scheduled to actual with both put on the same day, at least 0.

    This is how the time clock computes lateness and overtime: after midnight
    an arrival scores 0 and a departure may score a large overtime.
    """
    return clamp_at_zero(_col(actual) - _col(scheduled))


def nearest_minutes_after(actual: Column | str, scheduled: Column | str) -> Column:
    """Minutes from scheduled to the nearest occurrence of actual within 12 hours, at least 0."""
    d = F.pmod(_col(actual) - _col(scheduled) + F.lit(HALF_DAY), F.lit(MINUTES_PER_DAY)) - HALF_DAY
    return clamp_at_zero(d)


def offset_date(as_of: Column | str, days: int | Column) -> Column:
    """The date ``days`` before ``as_of`` (a DATE or timestamp; time of day dropped)."""
    d = F.lit(days) if isinstance(days, int) else days
    return F.date_sub(_col(as_of).cast("date"), d)


def combine_date_clock(d: Column | str, minutes: Column | str) -> Column:
    """A TIMESTAMP_NTZ at ``minutes`` past midnight of date ``d``; NULL if either is NULL."""
    return F.timestamp_add("MINUTE", _col(minutes), _col(d).cast("timestamp_ntz"))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end``, rounded down.

    Both are read as zone-free timestamps, so a daylight-saving change in the
    session time zone cannot shift the result.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(start).cast("timestamp_ntz"),
                              _col(end).cast("timestamp_ntz"))
    return F.call_function("div", micros - F.pmod(micros, F.lit(60_000_000)),
                           F.lit(60_000_000)).cast("long")


def day_name(d: Column | str) -> Column:
    """Full English day name, such as Monday."""
    return F.date_format(_col(d), "EEEE")


def month_name(d: Column | str) -> Column:
    """Full English month name, such as January."""
    return F.date_format(_col(d), "MMMM")


def is_workday(d: Column | str) -> Column:
    """True Monday to Friday; there is no holiday calendar."""
    return F.weekday(_col(d)) < 5


def weekday_ordinal(day: Column | str) -> Column:
    """1 for Monday to 7 for Sunday, from a full day name; for sorting."""
    return F.array_position(F.array(*[F.lit(n) for n in DAY_NAMES]), _col(day))


def calendar_attributes(d: Column | str) -> list[Column]:
    """The date dimension's attributes of a DATE column, in table order."""
    d = _col(d)
    return [
        day_name(d).alias("day_name"),
        month_name(d).alias("month_name"),
        F.year(d).alias("year"),
        is_workday(d).alias("is_workday"),
        F.quarter(d).alias("quarter"),
    ]
