"""Status predicates and exactly rounded measures."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from rollcall.schemas import DEFAULT_STATUSES, StatusVocabulary


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_status(status: Column | str, *values: str) -> Column:
    """Status membership ignoring case only: the value is lower-cased, never trimmed."""
    return F.lower(_col(status)).isin(*values)


def attended(status: Column | str = "status",
             vocabulary: StatusVocabulary = DEFAULT_STATUSES) -> Column:
    """True for on-time and late records (NULL status gives NULL)."""
    return is_status(status, *vocabulary.attended)


def status_is_known(status: Column | str = "status",
                    vocabulary: StatusVocabulary = DEFAULT_STATUSES) -> Column:
    """True when the lower-cased status is one of the four known values."""
    return F.coalesce(is_status(status, *vocabulary.known), F.lit(False))


def count_status(status: Column | str, *values: str) -> Column:
    """Aggregate: rows whose status is one of ``values``; 0 for none (never NULL)."""
    return F.count_if(F.coalesce(is_status(status, *values), F.lit(False)))


def mask_unless_attended(value: Column | str, status: Column | str = "status",
                         vocabulary: StatusVocabulary = DEFAULT_STATUSES) -> Column:
    """The value for attended records, NULL otherwise."""
    return F.when(attended(status, vocabulary), _col(value))


def round_half_away(numerator: Column, denominator: Column, digits: int,
                    scale: int = 1) -> Column:
    """``round(scale * numerator / denominator, digits)``, exactly, half away from zero.

    Integer inputs are divided with integer arithmetic, so the result equals the
    decimal rounding of the exact quotient (doubles would turn 14.375 into
    14.37). NULL when the denominator is 0 or NULL. Returns DOUBLE.
    """
    n = numerator.cast("long")
    d = denominator.cast("long")
    factor = 10 ** digits * scale
    magnitude = F.call_function("div", F.abs(n) * F.lit(2 * factor) + d, d * F.lit(2))
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10 ** digits)))
