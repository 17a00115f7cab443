"""Time windows and year-partition filters on nested events.

All bounds are literals, so they are pushed down to the Parquet scan. A timestamp filter alone does not
prune partitions; add a year filter wherever it is acceptable to skip rows stored in the wrong partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailtally.functions.clock import Instant, days_before, instant
from trailtally.schemas import YEAR_COLUMN


def filter_since(events: DataFrame, start: Instant) -> DataFrame:
    """Return events at or after ``start``."""
    return events.filter(F.col("timestamp") >= instant(start))


def filter_before(events: DataFrame, as_of: Instant | None) -> DataFrame:
    """Return events strictly before ``as_of``."""
    return events.filter(F.col("timestamp") < instant(as_of))


def between(events: DataFrame, start: Instant, end: Instant) -> DataFrame:
    """Return events from ``start`` (inclusive) to ``end`` (exclusive)."""
    return filter_before(filter_since(events, start), end)


def trailing_window(
    events: DataFrame, as_of: Instant | None, days: int, until: Instant | None = None
) -> DataFrame:
    """Return events at or after ``as_of`` minus ``days``.

    By default there is no upper bound, so future timestamps are included. Historical reruns must pass
    ``until`` to set an exclusive upper bound.
    """
    recent_events = filter_since(events, days_before(as_of, days))
    return recent_events if until is None else filter_before(recent_events, until)


def filter_recent_partitions(
    events: DataFrame, as_of: Instant | None, days: int = 0
) -> DataFrame:
    """Filter to the year partition in which the trailing window starts and all later ones."""
    return events.filter(F.col(YEAR_COLUMN) >= days_before(as_of, days).year)


def filter_current_year_partition(
    events: DataFrame, as_of: Instant | None
) -> DataFrame:
    """Filter to the year partition that contains ``as_of``."""
    return events.filter(F.col(YEAR_COLUMN) == instant(as_of).year)


def pruned_window(
    events: DataFrame, as_of: Instant | None, days: int, until: Instant | None = None
) -> DataFrame:
    """Return events in a trailing window, pruning earlier year partitions."""
    as_of_ts = instant(as_of)
    return trailing_window(
        filter_recent_partitions(events, as_of_ts, days), as_of_ts, days, until
    )
