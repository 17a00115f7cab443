"""Activity counts and last-seen tables, updated incrementally as events arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailtally.functions.aggregates import last_observation
from trailtally.incremental.touched import AffectedDateRanges
from trailtally.operators.customers import aggregate_customer_days, merge_customer_days
from trailtally.operators.engagement import DAILY_KEYS, visitor_days
from trailtally.operators.events import visitor_events
from trailtally.operators.keyed import mark_unseen
from trailtally.sources.store import KeyedTable, StoredTable
from trailtally.workspace import checkpoint_eagerly


class DailyActiveUsers:
    """Exact distinct visitor counts and event counts per date, device and channel.

    Distinct counts are not additive, so a second table tracks the visitors already counted in each group.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.visitor_days = StoredTable(
            spark, f"{folder}/visitor_days", sort_by=["event_date", "ecid"]
        )
        self.totals = KeyedTable(spark, f"{folder}/totals", DAILY_KEYS)

    def apply(self, events: DataFrame, batch: str) -> None:
        """Update the totals for the dates in the batch, leaving other dates unchanged."""
        if self.totals.has_batch(batch):
            return
        if not self.visitor_days.has_batch(batch):
            self.visitor_days.append(self._marked(visitor_days(events)), batch)
        totals = self.increments(batch)
        if self.totals.exists():
            totals = checkpoint_eagerly(totals)
            date_filter = AffectedDateRanges(totals, "event_date").include("event_date")
            totals = (
                totals.unionByName(
                    self.totals.read(date_filter, among=totals.select("event_date"))
                )
                .groupBy(*DAILY_KEYS)
                .agg(
                    F.sum("unique_users").alias("unique_users"),
                    F.sum("total_events").alias("total_events"),
                )
            )
        self.totals.upsert(totals, batch)

    def read(self) -> DataFrame:
        """Return the daily totals."""
        return self.totals.read()

    def increments(self, batch: str) -> DataFrame:
        """Return the visitor and event counts that a batch added to each row of the daily totals."""
        return (
            self.visitor_days.read_batch(batch)
            .groupBy(*DAILY_KEYS)
            .agg(
                F.count_if("is_unseen").alias("unique_users"),
                F.sum("events").alias("total_events"),
            )
        )

    def restated_by(self, batch: str) -> DataFrame:
        """Return the affected dates' totals as of a batch, with prior counts in ``users_before`` and ``events_before``."""
        increments = self.increments(batch).toDF(
            *DAILY_KEYS, "added_users", "added_events"
        )
        measures = ("unique_users", "total_events", "added_users", "added_events")
        return (
            self.totals.read_batch(batch)
            .unionByName(increments, allowMissingColumns=True)
            .fillna(0, measures)
            .groupBy(*DAILY_KEYS)
            .agg(
                F.sum("unique_users").alias("unique_users"),
                F.sum("total_events").alias("total_events"),
                F.sum(F.col("unique_users") - F.col("added_users")).alias(
                    "users_before"
                ),
                F.sum(F.col("total_events") - F.col("added_events")).alias(
                    "events_before"
                ),
            )
        )

    def _marked(self, batch_days: DataFrame) -> DataFrame:
        if not self.visitor_days.exists():
            return batch_days.withColumn("is_unseen", F.lit(True))
        batch_days = checkpoint_eagerly(batch_days)
        existing_days = self.visitor_days.read().filter(
            AffectedDateRanges(batch_days, "event_date").include("event_date")
        )
        return mark_unseen(batch_days, existing_days, [*DAILY_KEYS, "ecid"])


class LastActivity:
    """One row per visitor with their first and last event, so churn checks do not need to rescan history.

    Each last known value is stored with its event timestamp and id, which prevents a late-arriving
    event from overwriting a newer value.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.visitors = KeyedTable(spark, f"{folder}/visitors", ["ecid"])

    def apply(self, events: DataFrame, batch: str) -> None:
        """Aggregate the events by visitor and merge them into the stored rows."""
        if self.visitors.has_batch(batch):
            return
        activity = (
            visitor_events(events)
            .groupBy("ecid")
            .agg(
                F.min("event_ts").alias("first_event_ts"),
                F.max("event_ts").alias("last_event_ts"),
                last_observation("page").alias("last_page"),
                last_observation("channel").alias("last_channel"),
                F.count("*").alias("total_events"),
            )
        )
        if self.visitors.exists():
            activity = checkpoint_eagerly(activity)
            activity = (
                activity.unionByName(self.visitors.read(among=activity.select("ecid")))
                .groupBy("ecid")
                .agg(
                    F.min("first_event_ts").alias("first_event_ts"),
                    *[
                        F.max(column).alias(column)
                        for column in ("last_event_ts", "last_page", "last_channel")
                    ],
                    F.sum("total_events").alias("total_events"),
                )
            )
        self.visitors.upsert(activity, batch)

    def read(self) -> DataFrame:
        """Return one row per visitor, with ``last_page`` and ``last_channel`` extracted from their structs."""
        return self.visitors.read().withColumns(
            {name: F.col(name)["value"] for name in ("last_page", "last_channel")}
        )


class CustomerActivity:
    """Events per customer and date, resolved through distinct ``(ecid, crmid)`` links."""

    def __init__(self, spark: SparkSession, folder: str, links: DataFrame) -> None:
        self.days = KeyedTable(
            spark, f"{folder}/customer_days", ["event_date", "crmid"]
        )
        self._links = links

    def apply(self, events: DataFrame, batch: str) -> None:
        """Merge the events into the daily aggregates of the customers linked to their browser ids."""
        if self.days.has_batch(batch):
            return
        daily_activity = aggregate_customer_days(events, self._links)
        if self.days.exists():
            daily_activity = checkpoint_eagerly(daily_activity)
            date_filter = AffectedDateRanges(daily_activity, "event_date").include(
                "event_date"
            )
            daily_activity = merge_customer_days(
                daily_activity.unionByName(
                    self.days.read(
                        date_filter, among=daily_activity.select(*self.days.keys)
                    )
                )
            )
        self.days.upsert(daily_activity, batch)

    def read(self) -> DataFrame:
        """Return the daily activity for each customer."""
        return self.days.read()
