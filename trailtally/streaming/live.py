"""The live view: distinct visitors in one-hour windows that slide every 15 minutes.

This is the only result with bounded lateness, so its aggregation state is kept in Spark's state store
and evicted by a watermark.
"""

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailtally.functions.clock import (
    duration_micros,
    micros_between,
    timestamp_literal,
)
from trailtally.functions.identity import VISITOR_NAMESPACE
from trailtally.operators.events import filter_identified, visitor_events
from trailtally.sources.store import KeyedTable, StoredTable
from trailtally.streaming.runner import start_incremental_query

WINDOW = timedelta(hours=1)
SLIDE = timedelta(minutes=15)
MAX_DELAY = timedelta(hours=2)

_LOG = logging.getLogger(__name__)


class LiveVisitors:
    """Visitor and event counts per window, rolled up from per-visitor running counts in 15-minute panes."""

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self.panes = KeyedTable(spark, f"{job_dir}/panes", ["pane_start", "ecid"])
        self.windows = KeyedTable(spark, f"{job_dir}/windows", ["window_start"])

    def apply(self, updated_counts: DataFrame, batch_name: str) -> None:
        """Upsert the changed pane counts, and recompute all windows from the earliest affected one onward."""
        if self.panes.has_batch(batch_name):
            # Spark only commits state when a batch is evaluated, so force evaluation of a replayed batch too.
            updated_counts.write.format("noop").mode("append").save()
        self.panes.upsert(updated_counts, batch_name)
        (min_pane_micros,) = (
            self.panes.read_batch(batch_name)
            .select(F.unix_micros(F.min("pane_start")))
            .first()
        )
        if min_pane_micros is None and self.windows.exists():
            return
        min_window_start = timestamp_literal(
            (min_pane_micros or 0) - duration_micros(WINDOW - SLIDE)
        )
        window_counts = (
            self.panes.read(F.col("pane_start") >= min_window_start)
            .groupBy(
                F.window(
                    "pane_start", _format_interval(WINDOW), _format_interval(SLIDE)
                )
            )
            .agg(
                F.count_distinct("ecid").alias("visitors"),
                F.sum("events").alias("events"),
            )
            .select(F.col("window.start").alias("window_start"), "visitors", "events")
            .filter(F.col("window_start") >= min_window_start)
        )
        self.windows.upsert(window_counts, batch_name)

    def read(self) -> DataFrame:
        """Return every window with an on-time event, including windows that are still open."""
        return self.windows.read()


class LateOrFutureEvents:
    """Nested events that were ingested too late for the live view, or before their event time."""

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self.events = StoredTable(spark, f"{job_dir}/untimely_events")

    def apply(self, events: DataFrame, batch_name: str) -> None:
        """Append the batch's late or future-dated events that have a visitor ID."""
        self.events.append(
            filter_identified(events, VISITOR_NAMESPACE).filter(~_is_on_time()),
            batch_name,
        )

    def read(self) -> DataFrame:
        """Return the stored late and future-dated events."""
        return self.events.read()


def count_visitor_events_per_pane(events: DataFrame) -> DataFrame:
    """Return a streaming count of on-time events per visitor and pane, a 15-minute interval shared by four windows.

    Unlike dropping duplicates, counting by visitor partially aggregates hot keys before the
    shuffle. As long as events arrive in ingestion order, no on-time event falls behind
    the watermark.
    """
    # Spark's initial watermark is the epoch, which would drop any pane that ends before it.
    closes_at = F.greatest("window.end", timestamp_literal(duration_micros(SLIDE)))
    return (
        visitor_events(events.filter(_is_on_time()))
        .select("ecid", F.window("event_ts", _format_interval(SLIDE)))
        .select(
            "ecid",
            F.col("window.start").alias("pane_start"),
            closes_at.alias("closes_at"),
        )
        .withWatermark("closes_at", _format_interval(SLIDE + MAX_DELAY))
        .groupBy("pane_start", "closes_at", "ecid")
        .agg(F.count("*").alias("events"))
        .drop("closes_at")
    )


def start_live_view(
    events: DataFrame, job_dir: str, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Start the two queries that populate ``LiveVisitors`` and ``LateOrFutureEvents`` under ``job_dir``."""
    spark = events.sparkSession
    return [
        start_incremental_query(
            LiveVisitors(spark, job_dir),
            count_visitor_events_per_pane(events),
            f"{job_dir}/checkpoint",
            trigger_interval,
            "update",
        ),
        start_incremental_query(
            LateOrFutureEvents(spark, job_dir),
            events,
            f"{job_dir}/untimely_checkpoint",
            trigger_interval,
        ),
    ]


def log_dropped_events(count_query: StreamingQuery) -> None:
    """Log an error if the watermark dropped on-time events in recent batches because files arrived out of order."""
    state_operators = (
        operator
        for progress in count_query.recentProgress
        for operator in progress["stateOperators"]
    )
    if num_dropped := sum(
        operator["numRowsDroppedByWatermark"] for operator in state_operators
    ):
        _LOG.error(
            "%d visitor counts arrived out of their stored order and are missing from the live view",
            num_dropped,
        )


def _is_on_time() -> Column:
    return micros_between("timestamp", "ingested_at").between(
        0, duration_micros(MAX_DELAY)
    )


def _format_interval(duration: timedelta) -> str:
    return f"{duration_micros(duration)} microseconds"
