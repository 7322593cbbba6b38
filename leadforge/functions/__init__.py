"""Column -> Column helpers built only from native Spark expressions."""

from leadforge.functions.scalars import (
    CHANNEL_RULES,
    INTEGER_TEXT_PATTERN,
    ISO_INSTANT_PATTERN,
    age_in_days,
    calendar_date,
    cast_int,
    cast_timestamp,
    classify_channel,
    count_if,
    elapsed_days,
    has_text,
    hour_of_day,
    instant_to_iso,
    instant_to_millis,
    is_integer_text,
    parse_change_time,
    parse_iso_instant,
    safe_divide,
    trim_white_space,
    weekday_name,
)

__all__ = [
    "CHANNEL_RULES",
    "INTEGER_TEXT_PATTERN",
    "ISO_INSTANT_PATTERN",
    "age_in_days",
    "calendar_date",
    "cast_int",
    "cast_timestamp",
    "classify_channel",
    "count_if",
    "elapsed_days",
    "has_text",
    "hour_of_day",
    "instant_to_iso",
    "instant_to_millis",
    "is_integer_text",
    "parse_change_time",
    "parse_iso_instant",
    "safe_divide",
    "trim_white_space",
    "weekday_name",
]
