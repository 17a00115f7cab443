"""Load raw feed messages into a year-partitioned event table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailtally.functions.identity import VISITOR_NAMESPACE, identity_id
from trailtally.incremental.touched import filter_new_rows
from trailtally.schemas import event_schema
from trailtally.sources.feed import (
    select_valid_events,
    parse_feed,
    select_rejected_lines,
)
from trailtally.sources.store import StoredTable, event_table
from trailtally.workspace import checkpoint_eagerly


@dataclass(frozen=True)
class DeduplicationRule:
    """The ``keys`` that identify duplicate messages, and an optional ``timestamp`` column that duplicates share."""

    keys: tuple[str, ...]
    timestamp: str | None


DEDUP_BY_LINE = DeduplicationRule(("line_id",), "ingested_at")
DEDUP_BY_ID = DeduplicationRule(("_id",), None)
DEDUP_BY_EVENT = DeduplicationRule(("_id", "timestamp", "ecid"), "timestamp")


class FeedLoader:
    """Loads valid messages as nested events and quarantines the rest with their payload and rejection reason.

    Messages are deduplicated by ``dedup_rule``, keeping the first to arrive. Both tables are checked
    for existing rows, so reruns and overlapping feeds do not create duplicates.
    """

    def __init__(
        self, spark: SparkSession, folder: str, dedup_rule: DeduplicationRule
    ) -> None:
        self.events = event_table(
            spark, f"{folder}/events", event_schema().add("line_id", "long")
        )
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", sort_by=["received_at", "line_id"]
        )
        self._repeats = dedup_rule

    def start_from(self, events: DataFrame) -> None:
        """Seed the table with an as-is copy of existing events, unless it has already been seeded."""
        self.events.append(
            events.withColumn("line_id", F.lit(None).cast("long")), "existing-events"
        )

    def apply(self, feed: DataFrame, batch: str | None = None) -> None:
        """Parse the messages once and append the new ones to the event and quarantine tables."""
        parsed_lines = checkpoint_eagerly(parse_feed(feed))
        self.quarantine.append(
            self._new_rejects(select_rejected_lines(parsed_lines)), batch
        )
        self.events.append(self._new_events(select_valid_events(parsed_lines)), batch)

    def read(self) -> DataFrame:
        """Return the nested events, with ``line_id`` set for those loaded from the feed."""
        return self.events.read()

    def _new_rejects(self, rejects: DataFrame) -> DataFrame:
        if not self.quarantine.exists():
            return rejects
        return filter_new_rows(
            rejects, self.quarantine.read(), ["line_id"], timestamp="received_at"
        )

    def _new_events(self, events: DataFrame) -> DataFrame:
        visitor_columns = {"ecid": identity_id(VISITOR_NAMESPACE)}
        events = events.withColumns(visitor_columns)
        if self._repeats != DEDUP_BY_LINE:
            earliest_record = F.min_by(
                F.struct("*"), F.struct("ingested_at", "line_id")
            )
            events = (
                events.groupBy(*self._repeats.keys)
                .agg(earliest_record.alias("first"))
                .select("first.*")
            )
        if self.events.exists():
            existing_events = self.read().withColumns(visitor_columns)
            events = filter_new_rows(
                events, existing_events, self._repeats.keys, self._repeats.timestamp
            )
        return events.drop("ecid")
