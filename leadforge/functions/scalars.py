"""Scalar column functions used by the contact reports and loaders.

All of them compose built-in expressions, so they stay inside whole-stage code generation
and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marketing channel rules: lower-cased substring -> channel label, tried in this order,
# first match wins; text matching none keeps its original value.
CHANNEL_RULES: tuple[tuple[str, str], ...] = (
    ("google", "Google"),
    ("fb", "Facebook"),
    ("facebook", "Facebook"),
    ("tiktok", "Tik Tok"),
    ("tik tok", "Tik Tok"),
    ("youtube", "YouTube"),
    ("bing", "Bing"),
    ("quora", "Quora"),
    ("snapchat", "Snapchat"),
    ("instagram", "Instagram"),
)

# Optional sign followed by ASCII digits, nothing else (no spaces, no fraction).
INTEGER_TEXT_PATTERN = r"^[+-]?[0-9]+$"

# ISO-8601 date-time with seconds, an optional fraction and a zone (Z or a numeric offset).
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})$"

_DIGITS_PATTERN = r"^[0-9]+$"
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c: Column | str) -> Column:
    """True when the text is a signed 64-bit integer literal (false for NULL)."""
    c = _col(c)
    return c.rlike(INTEGER_TEXT_PATTERN) & c.try_cast("long").isNotNull()


def cast_int(c: Column | str, strict: bool = True) -> Column:
    """Integer text -> bigint.

    Strict mode fails the query on any non-NULL value that is not an integer literal (the
    empty string and ``3.0`` included); lenient mode returns NULL for such values.
    """
    c = _col(c)
    value = F.when(is_integer_text(c), c.try_cast("long"))
    if not strict:
        return value
    return F.when(c.isNull(), F.lit(None).cast("long")).when(
        is_integer_text(c), c.try_cast("long")
    ).otherwise(F.raise_error(F.concat(F.lit("not an integer: '"), c, F.lit("'"))).cast("long"))


def parse_iso_instant(c: Column | str) -> Column:
    """ISO-8601 date-time text with a zone -> instant; anything else -> NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_INSTANT_PATTERN), c.try_cast("timestamp"))


def cast_timestamp(c: Column | str) -> Column:
    """Strict ISO-8601 text -> instant: NULL stays NULL, unreadable text fails the query."""
    c = _col(c)
    parsed = parse_iso_instant(c)
    return F.when(c.isNull(), F.lit(None).cast("timestamp")).when(
        parsed.isNotNull(), parsed
    ).otherwise(F.raise_error(F.concat(F.lit("not an ISO-8601 instant: '"), c, F.lit("'"))).cast("timestamp"))


def parse_change_time(c: Column | str) -> Column:
    """Change-time text -> instant.

    All-digit text is epoch milliseconds; other text is read as an ISO-8601 instant; missing
    or unreadable text gives NULL. Digits are tested first because epoch text does not cast.
    """
    c = _col(c)
    millis = c.try_cast("long")
    return F.when(c.rlike(_DIGITS_PATTERN), F.when(millis.isNotNull(), F.timestamp_millis(millis))).otherwise(
        parse_iso_instant(c)
    )


def instant_to_millis(c: Column | str) -> Column:
    """Instant -> epoch milliseconds, truncating finer digits."""
    return F.unix_millis(_col(c))


def instant_to_iso(c: Column | str) -> Column:
    """Instant -> ``yyyy-MM-ddTHH:mm:ss.SSSZ`` text (the session zone must be UTC)."""
    return F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def calendar_date(c: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(_col(c))


def age_in_days(c: Column | str, as_of: dt.date | str | None = None) -> Column:
    """Calendar days from the date of an instant to ``as_of`` (today when omitted)."""
    end = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return F.datediff(end, F.to_date(_col(c)))


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero; may be negative."""
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    # A double -> long cast truncates toward zero; doubles hold these quotients exactly
    # enough for any span under a few centuries.
    return (diff / F.lit(float(_MICROS_PER_DAY))).cast("long")


def hour_of_day(c: Column | str) -> Column:
    """Hour of an instant in UTC, 0 to 23."""
    return F.hour(_col(c))


def weekday_name(c: Column | str) -> Column:
    """Full English weekday name of an instant (``Monday``)."""
    return F.date_format(_col(c), "EEEE")


def classify_channel(c: Column | str, rules: tuple[tuple[str, str], ...] = CHANNEL_RULES) -> Column:
    """Marketing channel of a free-text traffic source.

    Lower-cases the text and returns the label of the first rule whose substring it contains;
    text matching no rule is returned unchanged, and NULL stays NULL.
    """
    c = _col(c)
    lowered = F.lower(c)
    expr = None
    for needle, label in rules:
        cond = lowered.contains(needle)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return c if expr is None else expr.otherwise(c)


def safe_divide(a: Column | str, b: Column | str) -> Column:
    """Double division that gives NULL when the divisor is 0 or either side is NULL."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (0 when none)."""
    return F.count(F.when(cond, F.lit(1)))


def trim_white_space(text: Column | str) -> Column:
    """Text without leading and trailing white space (tabs and line breaks as well as spaces)."""
    return F.btrim(F.col(text) if isinstance(text, str) else text, F.lit(" \t\n\x0b\x0c\r"))


def has_text(text: Column | str) -> Column:
    """True where a text holds anything but white space; false for NULL."""
    return F.coalesce(trim_white_space(text) != "", F.lit(False))
