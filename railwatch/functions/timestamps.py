"""Arithmetic on UTC timestamps stored as ``timestamp_ntz``.

Casts and ``date_trunc`` use the session time zone and shift or skip hours when it is not UTC.
These functions return the same results regardless of the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1)

# Date with a nonzero year, T or a space, HH:mm:ss, then optional fractional seconds and UTC offset.
ISO_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?\z"
)
PLAIN_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def time_literal(value: datetime | None) -> Column:
    """Convert a naive UTC datetime to a ``timestamp_ntz`` literal; None becomes null."""
    return F.lit(value.isoformat(sep=" ") if value else None).cast("timestamp_ntz")


def format_duration(length: timedelta) -> str:
    """Format a duration as an interval string for ``window`` and ``withWatermark``."""
    return f"{length // MICROSECOND} microseconds"


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers without loss of precision, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return F.call_function(
        "div", _to_column(end) - _to_column(start), F.lit(MICROSECOND)
    )


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down even when negative."""
    return floor_div(micros_between(start, end), 1000)


def epoch_micros(timestamp: Column | str) -> Column:
    """Return the microseconds since the Unix epoch."""
    return micros_between(time_literal(EPOCH), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC ``timestamp_ntz``. Inverse of :func:`epoch_micros`."""
    return F.timestamp_add("MICROSECOND", micros, time_literal(EPOCH))


def to_instant(timestamp: Column | str) -> Column:
    """Convert to Spark's time-zone-aware timestamp type, the only one that supports watermarks."""
    return F.timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: Column | str) -> Column:
    """Convert a time-zone-aware timestamp to a UTC ``timestamp_ntz``. Inverse of :func:`to_instant`."""
    return from_epoch_micros(F.unix_micros(instant))


def time_slot(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned window of length ``duration`` that contains ``timestamp``."""
    return floor_div(epoch_micros(timestamp), duration // MICROSECOND)


def slot_start(slot: Column, duration: timedelta) -> Column:
    """Return the start timestamp for a window index from :func:`time_slot`."""
    return from_epoch_micros(slot * (duration // MICROSECOND))


def floor_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned window of length ``duration`` that contains ``timestamp``."""
    return slot_start(time_slot(timestamp, duration), duration)


def is_aligned(timestamp: Column | str, duration: timedelta) -> Column:
    """Return whether ``timestamp`` is an exact multiple of ``duration`` since the epoch."""
    return epoch_micros(timestamp) % (duration // MICROSECOND) == 0


def day_of(timestamp: Column | str) -> Column:
    """Return the calendar date."""
    return _to_column(timestamp).cast("date")


def month_of(timestamp: Column | str) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(day_of(timestamp), "month")


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp to UTC, truncated to milliseconds. Return null for invalid input.

    Spark's own cast also accepts bare years and dates and words such as ``now``, so the format is
    validated first. The cast then rejects invalid dates.
    """
    has_offset = F.substring(text, -6, 1).isin("+", "-")
    timestamp_ltz = F.regexp_replace(text, r"(\.\d{3})\d+", "$1").try_cast("timestamp")
    timestamp_ntz = F.substring(text, 1, len("yyyy-MM-ddTHH:mm:ss.SSS")).try_cast(
        "timestamp_ntz"
    )
    return F.when(
        text.rlike(ISO_TIME_PATTERN),
        F.when(has_offset, from_instant(timestamp_ltz)).otherwise(timestamp_ntz),
    )


def parse_plain_time(text: Column) -> Column:
    """Parse exactly ``yyyy-MM-dd HH:mm:ss``. Return null for any other input."""
    return F.when(text.rlike(PLAIN_TIME_PATTERN), text.try_cast("timestamp_ntz"))
