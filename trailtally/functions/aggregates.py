"""First-value and last-value aggregates over flattened events.

Each is the minimum or maximum of a struct. Unlike ``first``, ``last`` or a window, this is independent of
row order and partially aggregates before the shuffle, so a skewed visitor key shuffles one row per task.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailtally.functions.marketing import acquisition_channel, is_registration


def last_observation(column: str) -> Column:
    """Return the latest non-null value as an ``(event_ts, event_id, value)`` struct, mergeable with ``max``.

    Ties are broken by the greatest event id (nulls sort lowest), then by the greatest value.
    """
    value = F.col(column)
    return F.max(
        F.when(
            value.isNotNull(), F.struct("event_ts", "event_id", value.alias("value"))
        )
    )


def last_non_null_value(column: str) -> Column:
    """Return the column's latest non-null value by event time."""
    return last_observation(column)["value"]


def timestamped_value(column: str) -> Column:
    """Return an ``(event_ts, value)`` struct for use with ``min`` or ``max``, or null if the value is null."""
    value = F.col(column)
    return F.when(value.isNotNull(), F.struct("event_ts", value.alias("value")))


def first_event_timestamp(condition: Column) -> Column:
    """Return the timestamp of the earliest event that meets the condition."""
    return F.min(F.when(condition, F.col("event_ts")))


def last_event_timestamp(condition: Column) -> Column:
    """Return the timestamp of the latest event that meets the condition."""
    return F.max(F.when(condition, F.col("event_ts")))


def first_registration() -> Column:
    """Return the earliest registration as ``(event_ts, acquisition_channel)``, breaking ties by ascending channel."""
    channel = acquisition_channel(F.col("utm_medium"), F.col("referrer_url"))
    return F.min(
        F.when(
            is_registration(),
            F.struct("event_ts", channel.alias("acquisition_channel")),
        )
    )
