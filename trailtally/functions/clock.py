"""As-of times for reporting and UTC calendar arithmetic.

The expressions use a timestamp's epoch offset, so results do not depend on the time zone
of the Spark session or the machine.
"""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

Instant = datetime | date | str

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def instant(value: Instant | None = None) -> datetime:
    """Return ``value`` as a UTC datetime, or the current time for ``None``.

    Strings are parsed as ISO 8601. Naive datetimes are treated as UTC, and dates as midnight UTC.
    """
    if value is None:
        return datetime.now(timezone.utc)
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def format_path_timestamp(value: Instant | None = None) -> str:
    """Format an instant as a path-safe string that sorts chronologically."""
    return f"{instant(value):%Y%m%dT%H%M%S.%f}"


def days_before(as_of: Instant | None, days: int) -> datetime:
    """Return the instant ``days`` 24-hour periods before ``as_of``."""
    return instant(as_of) - days * DAY


def next_month_start(day: date) -> date:
    """Return the first day of the month following ``day``."""
    return date(day.year + day.month // 12, day.month % 12 + 1, 1)


def month_starts(start: Instant, end: Instant) -> list[date]:
    """Return the first day of every month that overlaps ``[start, end)``."""
    if instant(start) >= instant(end):
        raise ValueError(f"The period from {start} to {end} is empty")
    months = [instant(start).date().replace(day=1)]
    while instant(next_month_start(months[-1])) < instant(end):
        months.append(next_month_start(months[-1]))
    return months


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def epoch_micros(value: Instant) -> int:
    """Convert an instant to epoch microseconds, which round-trip between Spark and Python unchanged."""
    return duration_micros(instant(value) - instant("1970-01-01"))


def timestamp_literal(microseconds: int) -> Column:
    """Build a timestamp literal from epoch microseconds."""
    return F.timestamp_micros(F.lit(microseconds))


def as_of_literals(as_of: Instant | None = None) -> tuple[Column, Column]:
    """Return ``as_of`` as timestamp and date literals, which allow predicate pushdown."""
    as_of_ts = instant(as_of)
    return F.lit(as_of_ts), F.lit(as_of_ts.date())


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp, counted from the epoch."""
    if width < timedelta(seconds=1):
        raise ValueError("A time slot must be at least one second long")
    return F.floor(F.unix_seconds(timestamp) / int(width.total_seconds()))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_year(timestamp: Column | str) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(utc_date(timestamp))


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by an exact duration, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + duration_micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def days_inactive(as_of: Instant | None, last_seen: Column | str) -> Column:
    """Return the number of UTC calendar days from ``last_seen`` to ``as_of``."""
    _, as_of_date = as_of_literals(as_of)
    return F.datediff(as_of_date, utc_date(last_seen))
