"""The shifted event-time clock used for watermarking.

Spark's watermark starts at 1970, so earlier events would be late even in a stream's first batch. Streams
therefore shift event time forward by 2000 years, and shift window bounds back on output.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railwatch.functions.timestamps import (
    EPOCH,
    format_duration,
    from_instant,
    to_instant,
)
from railwatch.operators.metrics import filter_with_event_time

CLOCK_COLUMN = "instant"

# The calendar repeats every 400 years (146,097 days).
CLOCK_OFFSET_YEARS = 2000
_CLOCK_OFFSET = timedelta(days=146_097 * CLOCK_OFFSET_YEARS // 400)


def with_watermark(payments: DataFrame, delay: timedelta) -> DataFrame:
    """Drop payments without an event time and add ``CLOCK_COLUMN``, watermarked with ``delay``."""
    instant = to_instant(F.col("event_time") + _CLOCK_OFFSET)
    return (
        filter_with_event_time(payments)
        .withColumn(CLOCK_COLUMN, instant)
        .withWatermark(CLOCK_COLUMN, format_duration(delay))
    )


def clock_window(
    column: str, length: timedelta, slide: timedelta | None = None
) -> Column:
    """Build windows over a shifted time or window column so that they are epoch-aligned once shifted back."""
    slide = slide or length
    return F.window(
        column,
        format_duration(length),
        format_duration(slide),
        format_duration(_CLOCK_OFFSET % slide),
    )


def with_window_between(stream: DataFrame, start: Column, end: Column) -> DataFrame:
    """Replace ``CLOCK_COLUMN`` with a ``window`` column built from arbitrary event-time bounds.

    The window closes when the watermark reaches its end: as with built-in windows, Spark finalises groups based on
    whichever grouping key has the watermark's column metadata.
    """
    bounds = F.struct(
        to_instant(start + _CLOCK_OFFSET).alias("start"),
        to_instant(end + _CLOCK_OFFSET).alias("end"),
    )
    return stream.select(
        "*", bounds.alias("window", metadata=stream.schema[CLOCK_COLUMN].metadata)
    ).drop(CLOCK_COLUMN)


def to_event_time(column: str) -> Column:
    """Convert a shifted timestamp column back to event time."""
    return from_instant(column) - _CLOCK_OFFSET


def parse_watermark(text: str | None) -> datetime | None:
    """Parse a progress report's watermark as event time. Return None if the stream has no watermark yet."""
    if not text or text.startswith(EPOCH.isoformat()):
        return None
    year, rest = text.split("-", 1)
    if int(year) - CLOCK_OFFSET_YEARS < datetime.min.year:
        return datetime.min
    return datetime.fromisoformat(
        f"{int(year) - CLOCK_OFFSET_YEARS:04d}-{rest}"
    ).replace(tzinfo=None)
