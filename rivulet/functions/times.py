"""Event-time parsing and epoch-aligned flooring, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# ISO-8601 date-time: 'T' or a space between date and time, seconds required,
# an optional fraction of up to six digits and an optional zone (Z or +hh:mm).
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"


def parse_iso_time(text: Column, allow_bare_date: bool = False) -> Column:
    """Parse ISO-8601 text to a TIMESTAMP; text without a zone is UTC.

    Anything that is not such a date-time (or, with ``allow_bare_date``, a
    bare date meaning midnight UTC) gives null, as do impossible dates.
    """
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    parsed = F.when(text.rlike(ISO_DATE_TIME), F.try_to_timestamp(zoned))
    if allow_bare_date:
        parsed = parsed.when(
            text.rlike(ISO_DATE), F.try_to_timestamp(F.concat(text, F.lit("T00:00:00Z")))
        )
    return parsed


def floor_time(ts: Column, step_micros: int) -> Column:
    """Round a timestamp down to a whole multiple of ``step_micros`` since 1970-01-01 UTC."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step_micros)))


def shift_time(ts: Column, micros: int) -> Column:
    """Add ``micros`` microseconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(micros))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def truncate_to_millis(ts: Column) -> Column:
    """Drop the sub-millisecond part of a timestamp, as watermarks do."""
    return F.timestamp_millis(F.unix_millis(ts))


def duration_micros(text: str) -> int:
    """Microseconds in a duration such as '2 minutes', '30 seconds' or '1 day'."""
    amount, unit = text.split()
    unit = unit.lower().rstrip("s")
    scale = {
        "microsecond": 1,
        "millisecond": 1000,
        "second": MICROS_PER_SECOND,
        "minute": MICROS_PER_MINUTE,
        "hour": MICROS_PER_HOUR,
        "day": MICROS_PER_DAY,
        "week": 7 * MICROS_PER_DAY,
    }[unit]
    return int(float(amount) * scale)
