"""Exact counts of active visitors.

Each report first aggregates events to one row per visitor and period. This allows partial aggregation
before the shuffle and limits skew, since even the most active visitor has at most one row per period.
"""

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailtally.functions.clock import (
    DAY,
    HOUR,
    Instant,
    instant,
    time_bucket,
    utc_date,
    utc_week,
)
from trailtally.operators.events import visitor_events
from trailtally.operators.quantiles import exact_quantiles
from trailtally.operators.timeframe import filter_before, between, pruned_window
from trailtally.workspace import checkpoint_eagerly

DAILY_KEYS = ("event_date", "device_type", "channel")
WEEK_DAYS = 7
MONTH_DAYS = 30


def visitor_days(
    events: DataFrame, dimensions: Sequence[str] = ("device_type", "channel")
) -> DataFrame:
    """Count ``events`` by date, ``dimensions`` and visitor."""
    return (
        visitor_events(events)
        .groupBy(utc_date("event_ts").alias("event_date"), *dimensions, "ecid")
        .agg(F.count("*").alias("events"))
    )


def aggregate_daily_totals(daily_activity: DataFrame) -> DataFrame:
    """Roll ``visitor_days`` up to distinct visitors and events per date, device and channel."""
    return daily_activity.groupBy(*DAILY_KEYS).agg(
        F.count("*").alias("unique_users"), F.sum("events").alias("total_events")
    )


def daily_active_users(
    events: DataFrame,
    as_of: Instant | None = None,
    days: int = 30,
    until: Instant | None = None,
) -> DataFrame:
    """Count events and distinct visitors per date, device and channel in a trailing window, newest first.

    Anonymous events are excluded from both counts. A visitor on two devices counts for both, so
    ``unique_users`` is not additive; use ``active_users_subtotals`` for deduplicated totals.
    """
    totals = aggregate_daily_totals(
        visitor_days(pruned_window(events, as_of, days, until))
    )
    return totals.orderBy(F.desc("event_date"), F.desc("unique_users"))


def active_users_subtotals(
    events: DataFrame,
    as_of: Instant | None = None,
    days: int = 30,
    until: Instant | None = None,
) -> DataFrame:
    """Compute the daily active users report for all eight grouping sets of its dimensions.

    The ``by_`` flags distinguish a rolled-up dimension from one whose value is null.
    """
    flags = dict(zip(("by_date", "by_device", "by_channel"), DAILY_KEYS, strict=True))
    return (
        visitor_days(pruned_window(events, as_of, days, until))
        .cube(*DAILY_KEYS)
        .agg(
            *[
                (F.grouping(dimension) == 0).alias(flag)
                for flag, dimension in flags.items()
            ],
            F.count_distinct("ecid").alias("unique_users"),
            F.sum("events").alias("total_events"),
        )
        .select(*flags, *DAILY_KEYS, "unique_users", "total_events")
    )


def rolling_active_users(
    events: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active visitors and stickiness (DAU/MAU) for each date in a range.

    Each active day opens an interval that ends by the visitor's next active day, which prevents double counting.
    Intervals are aggregated by start date and length before being exploded into the dates they cover,
    which keeps the 30x fan-out independent of the number of visitors.
    """
    active_days = visitor_days(
        between(events, first_day - (MONTH_DAYS - 1) * DAY, last_day + DAY),
        dimensions=(),
    )
    next_active = F.lead("event_date").over(
        Window.partitionBy("ecid").orderBy("event_date")
    )
    intervals = (
        active_days.select(
            "event_date",
            F.least(F.datediff(next_active, "event_date"), F.lit(MONTH_DAYS)).alias(
                "length"
            ),
        )
        .groupBy("event_date", "length")
        .agg(F.count("*").alias("visitors"))
    )
    interval_days = intervals.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
    ).select(F.date_add("event_date", "age").alias("event_date"), "age", "visitors")
    date_spine = events.sparkSession.range(1, numPartitions=1).select(
        _explode_date_range(first_day, last_day)
    )

    def count_active_within(days: int) -> Column:
        return F.sum(F.when(F.col("age") < days, F.col("visitors")).otherwise(0))

    return (
        interval_days.filter(F.col("event_date").between(first_day, last_day))
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(
            count_active_within(1).alias("dau"),
            count_active_within(WEEK_DAYS).alias("wau"),
            count_active_within(MONTH_DAYS).alias("mau"),
        )
        .withColumn("stickiness", F.try_divide("dau", "mau"))
    )


def channel_calendar(events: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count distinct visitors per channel for each date in a range, filling gaps with 0.

    Channels with events only outside the range are included. ``first_seen`` is the date of the
    channel's earliest event.
    """
    event_date = utc_date("event_ts")
    in_period = event_date.between(first_day, last_day)
    daily_counts = (
        visitor_events(events)
        .groupBy("channel", event_date.alias("event_date"))
        .agg(F.count_distinct(F.when(in_period, F.col("ecid"))).alias("unique_users"))
    )
    nonzero_entry = F.when(
        F.col("unique_users") > 0, F.struct("event_date", "unique_users")
    )
    series = daily_counts.groupBy("channel").agg(
        F.min("event_date").alias("first_seen"),
        F.map_from_entries(F.collect_list(nonzero_entry)).alias("by_date"),
    )
    return series.select("*", _explode_date_range(first_day, last_day)).select(
        "channel",
        "first_seen",
        "event_date",
        F.coalesce(F.col("by_date")[F.col("event_date")], F.lit(0)).alias(
            "unique_users"
        ),
    )


def active_users_trend(
    events: DataFrame, first_day: date, last_day: date, baseline_days: int = 28
) -> DataFrame:
    """Compare each channel's daily visitors with the same day a week earlier and the mean of the preceding days.

    ``z_score`` is the difference from that mean in sample standard deviations, or null for a constant baseline.
    """
    channel_window = Window.partitionBy("channel").orderBy("event_date")
    baseline_window = channel_window.rowsBetween(-baseline_days, -1)
    users = F.col("unique_users")
    baseline = F.avg(users).over(baseline_window)
    return (
        channel_calendar(
            events, first_day - max(baseline_days, WEEK_DAYS) * DAY, last_day
        )
        .select(
            "channel",
            "event_date",
            users,
            F.lag(users, WEEK_DAYS).over(channel_window).alias("week_before"),
            baseline.alias("baseline"),
            F.try_divide(
                users - baseline, F.stddev_samp(users).over(baseline_window)
            ).alias("z_score"),
        )
        .filter(F.col("event_date") >= first_day)
    )


def growth_accounting(events: DataFrame, until: Instant | None = None) -> DataFrame:
    """Count new, retained, returned and lapsed visitors for each Monday-based week starting before ``until``."""
    end = instant(until)
    visitor_weeks = (
        visitor_events(filter_before(events, end))
        .select("ecid", utc_week("event_ts").alias("week"))
        .distinct()
    )
    visitor_window = Window.partitionBy("ecid").orderBy("week")
    gaps = visitor_weeks.select(
        "week",
        F.datediff("week", F.lag("week").over(visitor_window)).alias("since_previous"),
        F.datediff(F.lead("week").over(visitor_window), "week").alias("until_next"),
    )
    active_status = (
        F.when(F.col("since_previous").isNull(), "new")
        .when(F.col("since_previous") == WEEK_DAYS, "retained")
        .otherwise("returned")
    )
    lapsed_status = F.when(~F.col("until_next").eqNullSafe(WEEK_DAYS), "lapsed")
    transitions = gaps.select(
        F.stack(
            F.lit(2),
            "week",
            active_status,
            F.date_add("week", WEEK_DAYS),
            lapsed_status,
        ).alias("week_start", "move")
    )
    last_day = (end - end.resolution).date()
    statuses = ("new", "retained", "returned", "lapsed")
    return (
        transitions.filter(
            F.col("move").isNotNull() & (F.col("week_start") <= last_day)
        )
        .groupBy("week_start")
        .agg(
            *[
                F.count_if(F.col("move") == status).alias(f"{status}_users")
                for status in statuses
            ]
        )
    )


def heavy_visitors(
    events: DataFrame, quantile: Fraction = Fraction(99, 100)
) -> DataFrame:
    """Return visitors whose event count exceeds the exact ``quantile`` across all visitors, such as bots and kiosks."""
    activity = visitor_events(events).select(
        "ecid",
        "country_code",
        time_bucket("event_ts", DAY).alias("day"),
        time_bucket("event_ts", HOUR).alias("hour"),
    )
    dimension_counts = activity.groupingSets(
        [["ecid", "country_code"], ["ecid", "day"], ["ecid", "hour"]],
        "ecid",
        "country_code",
        "day",
        "hour",
    ).agg(F.count("*").alias("events"))
    hourly_events = F.when(F.col("hour").isNotNull(), F.col("events"))
    visitors = checkpoint_eagerly(
        dimension_counts.groupBy("ecid").agg(
            F.sum(hourly_events).alias("events"),
            F.count("day").alias("active_days"),
            F.count("country_code").alias("countries"),
            F.max(hourly_events).alias("peak_hour_events"),
        )
    )
    threshold = exact_quantiles(
        visitors, "events", {"threshold": quantile}, band=F.floor(F.sqrt("events"))
    )
    return visitors.filter(
        F.col("events") > threshold.select("threshold").scalar()
    ).select(
        "ecid",
        "events",
        (F.col("events") / visitors.select(F.sum("events")).scalar()).alias(
            "event_share"
        ),
        "active_days",
        "countries",
        "peak_hour_events",
    )


def _explode_date_range(first_day: date, last_day: date) -> Column:
    epoch_days = F.sequence(
        F.unix_date(F.lit(first_day)), F.unix_date(F.lit(last_day)), F.lit(1)
    )
    return F.explode(
        F.transform(epoch_days, lambda day: F.date_from_unix_date(day))
    ).alias("event_date")
