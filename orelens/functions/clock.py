"""Date and time arithmetic on timezone-naive plant timestamps.

No function converts to a timezone-aware timestamp, so results do not depend on the session time zone.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from orelens.functions.numbers import ColumnOrName, as_column

DateLike = date | str
TimestampLike = datetime | date | str

# Timestamp resolution.
ONE_MICROSECOND = timedelta(microseconds=1)


def timestamp_literal(value: TimestampLike) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(str(value)).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current UTC time as a timezone-naive literal, as stored in the audit log."""
    return timestamp_literal(datetime.now(UTC).replace(tzinfo=None))


def minutes_interval(minutes: float) -> Column:
    return F.lit(timedelta(minutes=minutes))


def day_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def start_of_day(day: ColumnOrName) -> Column:
    return as_column(day).cast("timestamp_ntz")


def period_start(timestamp: ColumnOrName, window_minutes: int) -> Column:
    """Return the tumbling window start. Selecting it drops rows with a null timestamp."""
    return F.window(timestamp, f"{window_minutes} minutes").start


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return fractional minutes from ``start`` to ``end``, with microsecond precision."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(20,6)")
    return seconds.cast("double") / 60
