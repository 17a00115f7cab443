"""Incremental sessionisation and churn alerts. Late events can extend or merge sessions and retract alerts."""

from datetime import timedelta
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailtally.functions.churn import INACTIVE_DAYS
from trailtally.functions.clock import (
    DAY,
    Instant,
    format_path_timestamp,
    instant,
    shift_timestamp,
    timestamp_literal,
    utc_date,
)
from trailtally.incremental.touched import AffectedDateRanges
from trailtally.operators.events import visitor_events
from trailtally.operators.sessions import SESSION_GAP, build_activity_spans, merge_spans
from trailtally.schemas import EVENT_SCHEMA
from trailtally.sources.store import KeyedTable
from trailtally.workspace import checkpoint_eagerly


class Sessions:
    """Groups each visitor's events into sessions, split wherever inactivity exceeds ``gap``.

    A stored session has all the state needed to merge it with new events, so old events are never reread.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, gap: timedelta = SESSION_GAP
    ) -> None:
        self.sessions = KeyedTable(
            spark, f"{base_path}/sessions", ["session_end", "session_start", "ecid"]
        )
        self.gap = gap

    def apply(self, events: DataFrame, batch_id: str) -> None:
        """Merge the events with each visitor's adjacent or overlapping sessions, replacing the superseded ones."""
        if self.sessions.has_batch(batch_id):
            return
        bucket_size = min(self.gap, DAY)
        spans = build_activity_spans(visitor_events(events), bucket_size)
        candidate_sessions = None
        if self.sessions.exists():
            spans = checkpoint_eagerly(spans)
            affected_dates = AffectedDateRanges(spans, utc_date("session_start"))
            overlaps_batch = affected_dates.overlap(
                "session_start", "session_end", margin=self.gap + bucket_size
            )
            candidate_sessions = checkpoint_eagerly(
                self.sessions.read(overlaps_batch, among=spans.select("ecid"))
            )
            spans = spans.unionByName(candidate_sessions)
        self.sessions.upsert(
            merge_spans(spans, self.gap), batch_id, replacing=candidate_sessions
        )

    def read(self) -> DataFrame:
        """Return all sessions, including open ones."""
        return self.sessions.read()


class ChurnAlerts:
    """Raises an alert for every period of inactivity longer than ``inactive_days``.

    Events are sessionised with that threshold as the gap, so an alert is due once a session ended more than
    ``inactive_days`` ago. ``as_of`` fixes the reference time; without it every batch uses the current time.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        as_of: Instant | None = None,
        inactive_days: int = INACTIVE_DAYS,
    ) -> None:
        self._activity = Sessions(spark, base_path, gap=inactive_days * DAY)
        self._as_of = as_of
        self._writing = Lock()
        self.spells = self._activity.sessions
        self.alerts = KeyedTable(
            spark, f"{base_path}/alerts", ["last_event_ts", "ecid"]
        )

    def apply(self, events: DataFrame, batch_id: str) -> None:
        """Raise alerts triggered by new events or elapsed time, and retract those invalidated by late events."""
        with self._writing:
            self._apply(events, batch_id)

    def advance(self) -> None:
        """Raise alerts that have become due without new events. Safe to call while a stream is running."""
        self.apply(
            self.alerts.spark.createDataFrame([], EVENT_SCHEMA).limit(0),
            f"clock-{format_path_timestamp(self._as_of)}",
        )

    def read(self) -> DataFrame:
        """Return the current alerts. An alert is retained even if the visitor returns after ``alert_ts``."""
        return self.alerts.read()

    def _apply(self, events: DataFrame, batch_id: str) -> None:
        if self.alerts.has_batch(batch_id):
            return
        self._activity.apply(events, batch_id)
        is_due = F.col("session_end") < instant(self._as_of) - self._activity.gap
        high_watermark = self._newest_alerted_event()
        if high_watermark is None:
            self.alerts.upsert(self._alerts_after(self.spells.read(is_due)), batch_id)
            return
        was_due = F.col("session_end") <= timestamp_literal(high_watermark)
        due_sessions = self.spells.read(is_due & ~was_due).unionByName(
            self.spells.read_batch(batch_id).filter(was_due)
        )
        removed_sessions = self.spells.read_batch(batch_id, removed=True).filter(
            was_due
        )
        self.alerts.upsert(
            self._alerts_after(due_sessions),
            batch_id,
            replacing=self._alerts_after(removed_sessions),
        )

    def _newest_alerted_event(self) -> int | None:
        if not self.alerts.exists():
            return None
        return self.read().select(F.unix_micros(F.max("last_event_ts"))).first()[0]

    def _alerts_after(self, sessions: DataFrame) -> DataFrame:
        alert_ts = shift_timestamp("session_end", self._activity.gap)
        return sessions.select(
            "ecid",
            F.col("session_end").alias("last_event_ts"),
            alert_ts.alias("alert_ts"),
        )
