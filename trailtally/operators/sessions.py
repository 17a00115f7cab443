"""Sessionization, inactivity gaps and page transitions.

To avoid sorting events per visitor, they are pre-aggregated into time buckets no longer than the
gap threshold. A longer gap cannot occur within a bucket, so only buckets need sorting, and the
number of buckets per visitor is bounded by the time range.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailtally.functions.aggregates import timestamped_value
from trailtally.functions.clock import (
    Instant,
    instant,
    duration_micros,
    micros_between,
    time_bucket,
)
from trailtally.functions.marketing import PAGE_VIEW, is_registration
from trailtally.operators.events import visitor_events
from trailtally.operators.neighbours import with_next
from trailtally.operators.timeframe import trailing_window

SESSION_GAP = timedelta(minutes=30)


def build_activity_spans(
    flat_events: DataFrame, gap: timedelta, *agg_exprs: Column
) -> DataFrame:
    """Build partial sessions with a start, end and event count per visitor and time bucket of length ``gap``."""
    return (
        flat_events.groupBy("ecid", time_bucket("event_ts", gap).alias("_slot"))
        .agg(
            F.min("event_ts").alias("session_start"),
            F.max("event_ts").alias("session_end"),
            F.count("*").alias("events"),
            *agg_exprs,
        )
        .drop("_slot")
    )


def merge_spans(spans: DataFrame, gap: timedelta, *agg_exprs: Column) -> DataFrame:
    """Merge each visitor's spans that overlap or are at most ``gap`` apart. The result can be merged again."""
    visitor_window = Window.partitionBy("ecid").orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_opens",
            micros_between(max_previous_end, "session_start") > duration_micros(gap),
        )
        .withColumn("_session", F.count_if("_opens").over(visitor_window))
        .groupBy("ecid", "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
            *agg_exprs,
        )
        .drop("_session")
    )


def visitor_sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session, with its entry page, exit page and registration flag.

    A session ends after more than ``gap`` of inactivity and has no maximum duration.
    """
    spans = build_activity_spans(
        visitor_events(events),
        gap,
        F.min(timestamped_value("page")).alias("entry"),
        F.max(timestamped_value("page")).alias("exit"),
        F.count_if(is_registration()).alias("registrations"),
    )
    return merge_spans(
        spans,
        gap,
        F.min("entry")["value"].alias("entry_page"),
        F.max("exit")["value"].alias("exit_page"),
        (F.sum("registrations") > 0).alias("registered"),
    )


def landing_pages(sessions: DataFrame) -> DataFrame:
    """Aggregate ``visitor_sessions`` into traffic, bounce rate, mean duration and registration rate per entry page.

    A bounce is a session whose events all share one timestamp, so duplicate deliveries do not affect the rate.
    """
    duration_seconds = micros_between("session_start", "session_end") / 1_000_000
    return sessions.groupBy("entry_page").agg(
        F.count("*").alias("sessions"),
        F.count_distinct("ecid").alias("visitors"),
        (F.count_if(duration_seconds == 0) / F.count("*")).alias("bounce_rate"),
        F.avg(duration_seconds).alias("mean_seconds"),
        (F.count_if("registered") / F.count("*")).alias("registration_rate"),
    )


def find_inactivity_gaps(
    flat_events: DataFrame, gap_threshold: timedelta, label_col: str
) -> DataFrame:
    """Return ``left_at`` and ``returned_at`` for each gap between a visitor's events that exceeds ``gap_threshold``.

    The ``label_col`` column holds the minimum non-null value among the events at ``returned_at``.
    """
    first_event = F.min(
        F.struct("event_ts", F.col(label_col).isNull(), label_col)
    ).alias("opening")
    visitor_window = Window.partitionBy("ecid").orderBy("session_start")
    return (
        build_activity_spans(flat_events, gap_threshold, first_event)
        .select(
            "ecid",
            F.col("session_start").alias("returned_at"),
            F.lag("session_end").over(visitor_window).alias("left_at"),
            F.col("opening")[label_col].alias(label_col),
        )
        .filter(
            micros_between("left_at", "returned_at") > duration_micros(gap_threshold)
        )
    )


def page_transitions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Count transitions between consecutive page views at most ``gap`` apart. A null ``to_page`` is an exit."""
    views = _filter_page_views(events).select("ecid", "event_ts", "page").distinct()
    views_with_next = with_next(views, "ecid", ["event_ts", "page"], "next")
    is_within_gap = micros_between("event_ts", "next.event_ts") <= duration_micros(gap)
    return (
        views_with_next.groupBy(
            F.col("page").alias("from_page"),
            F.when(is_within_gap, F.col("next.page")).alias("to_page"),
        )
        .agg(F.count("*").alias("transitions"))
        .withColumn(
            "share",
            F.col("transitions")
            / F.sum("transitions").over(Window.partitionBy("from_page")),
        )
    )


def top_pages_by_country(
    events: DataFrame, as_of: Instant | None = None, days: int = 30, top: int = 10
) -> DataFrame:
    """Return each country's ``top`` pages, ranked by visitors and then views, over the ``days`` before ``as_of``.

    Spark applies the rank limit in every task before the final shuffle, so even a large country shuffles
    at most ``top`` pages per task.
    """
    as_of_ts = instant(as_of)
    rank_window = Window.partitionBy("country_code").orderBy(
        F.desc("visitors"), F.desc("views"), "page"
    )
    return (
        _filter_page_views(trailing_window(events, as_of_ts, days, until=as_of_ts))
        .groupBy("country_code", "page")
        .agg(F.count_distinct("ecid").alias("visitors"), F.count("*").alias("views"))
        .select(
            "country_code",
            "page",
            F.row_number().over(rank_window).alias("page_rank"),
            "visitors",
            "views",
        )
        .filter(F.col("page_rank") <= top)
    )


def _filter_page_views(events: DataFrame) -> DataFrame:
    return visitor_events(events).filter(
        (F.col("event_type") == PAGE_VIEW) & F.col("page").isNotNull()
    )
