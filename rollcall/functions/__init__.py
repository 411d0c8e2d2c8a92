"""Column-to-Column building blocks: text cleanup, dates and clock times,
status predicates and exactly rounded measures. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from rollcall.functions.text import concat_label, format_code, normalize_text
from rollcall.functions.times import (
    add_minutes, calendar_attributes, clamp_at_zero, combine_date_clock, day_name,
    format_clock, is_valid_date_text, is_workday, minutes_between,
    month_name, nearest_minutes_after, offset_date, parse_clock, parse_date,
    same_day_minutes_after, weekday_ordinal,
)
from rollcall.functions.measures import (
    attended, count_status, is_status, mask_unless_attended, round_half_away,
    status_is_known,
)

__all__ = [
    "add_minutes", "attended", "calendar_attributes", "clamp_at_zero", "combine_date_clock",
    "concat_label", "minutes_between", "offset_date", "weekday_ordinal",
    "count_status", "day_name", "format_clock", "format_code", "is_status",
    "is_valid_date_text", "is_workday", "mask_unless_attended",
    "month_name", "nearest_minutes_after", "normalize_text", "parse_clock", "parse_date",
    "round_half_away", "same_day_minutes_after", "status_is_known",
]
