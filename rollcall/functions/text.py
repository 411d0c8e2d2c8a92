"""Text cleanup and labels."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Leading or trailing whitespace in the Unicode sense (tabs, newlines, no-break
# and ideographic spaces included) plus the ASCII separators 0x1C-0x1F, which
# Python's str.strip also removes.
_EDGE_WHITESPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str, null_token: str | None = None) -> Column:
    """Upper-case (full Unicode, so 'ß' becomes 'SS') and strip edge whitespace.

    Inner spaces stay and NULL stays NULL, so required-value audits still see
    missing values. ``null_token`` (for example "NONE") replaces NULL for
    consumers that expect text in every row.
    """
    out = F.upper(F.regexp_replace(_col(c), _EDGE_WHITESPACE, ""))
    return out if null_token is None else F.coalesce(out, F.lit(null_token))


def format_code(n: Column | str, prefix: str = "EMP", width: int = 4) -> Column:
    """A prefixed number padded to at least ``width`` digits: 12345 -> EMP12345.

    ``format_string`` never truncates, unlike ``lpad``.
    """
    return F.format_string(f"{prefix}%0{width}d", _col(n))


def concat_label(*parts: Column) -> Column:
    """Concatenate Columns; NULL when any part is NULL (unlike ``concat_ws``).

    Used for labels such as "June 2025" and "NAME (CODE)".
    """
    return F.concat(*parts)
