"""Data quality checks for events: duplicates, missing keys, wrong partitions and late-arriving rows."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailtally.functions.clock import (
    DAY,
    duration_micros,
    micros_between,
    utc_date,
    utc_year,
)
from trailtally.operators.events import flatten_events, visitor_events
from trailtally.operators.screening import hash_keys, split_by_bloom_filter


def deduplicate_by_event_id(events: DataFrame) -> DataFrame:
    """Keep the first ingested row for each event id, adding the id's row count as ``copies``.

    Ties are broken by earliest timestamp, then lowest page name, nulls last. Rows without an id are dropped.
    Id hashes are counted first so that full rows are shuffled only for possible duplicates.
    """
    timestamp = F.col("timestamp")
    page = F.col("web.webPageDetails.name")
    arrival_order = F.struct(
        "ingested_at", timestamp.isNull(), timestamp, page.isNull(), page
    )
    events_with_id = events.filter(F.col("_id").isNotNull())
    duplicate_hashes = (
        hash_keys(events_with_id, ["_id"])
        .groupBy("key_hash")
        .count()
        .filter(F.col("count") > 1)
    )
    possible_duplicates, unique_events = split_by_bloom_filter(
        events_with_id, ["_id"], duplicate_hashes
    )
    return (
        possible_duplicates.groupBy("_id")
        .agg(
            F.min_by(F.struct("*"), arrival_order).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("first.*", "copies")
        .union(unique_events.select("*", F.lit(1).cast("long")))
    )


def event_quality_report(events: DataFrame, late_after: timedelta = DAY) -> DataFrame:
    """Count the rows failing each quality check per ingestion date. A row can fail several checks.

    Redeliveries are computed as the rows with an id minus the ids first ingested that day, which avoids
    collecting or ranking the rows of each id.
    """
    flat_events = flatten_events(events, "ingested_at").withColumn(
        "ingest_date", utc_date("ingested_at")
    )
    delay_micros = micros_between("event_ts", "ingested_at")
    checks = {
        "no_id": F.col("event_id").isNull(),
        "no_timestamp": F.col("event_ts").isNull(),
        "no_ecid": F.col("ecid").isNull(),
        "misfiled": _is_in_wrong_partition(),
        "ahead": delay_micros < 0,
        "late": delay_micros > duration_micros(late_after),
    }
    new_id_counts = (
        flat_events.filter(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.min("ingest_date").alias("ingest_date"))
        .groupBy("ingest_date")
        .agg(F.count("*").alias("new_ids"))
    )
    return (
        flat_events.groupBy("ingest_date")
        .agg(
            F.count("*").alias("events"),
            *[F.count_if(condition).alias(name) for name, condition in checks.items()],
        )
        .join(new_id_counts, "ingest_date", "left")
        .withColumn(
            "redelivered",
            F.col("events") - F.col("no_id") - F.coalesce("new_ids", F.lit(0)),
        )
        .drop("new_ids")
    )


def report_completeness(
    events: DataFrame, lag_days: Sequence[int] = (0, 1, 3, 7)
) -> DataFrame:
    """Return active visitors per event date and the fraction ingested within each of ``lag_days`` after it ends."""
    first_seen = (
        visitor_events(events, "ingested_at")
        .groupBy(utc_date("event_ts").alias("event_date"), "ecid")
        .agg(utc_date(F.min("ingested_at")).alias("known_on"))
    )
    delay_days = F.datediff("known_on", "event_date")
    ratios = [
        (F.count_if(delay_days <= days) / F.count("*")).alias(
            f"known_after_{days}_days"
        )
        for days in lag_days
    ]
    return first_seen.groupBy("event_date").agg(F.count("*").alias("visitors"), *ratios)


def partition_summary(events: DataFrame) -> DataFrame:
    """Return the total, identified and wrongly partitioned row counts and the time range of each year partition."""
    return (
        flatten_events(events)
        .groupBy("partition_year")
        .agg(
            F.count("*").alias("events"),
            F.count("ecid").alias("identified_events"),
            F.count_if(_is_in_wrong_partition()).alias("misfiled_events"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )


def _is_in_wrong_partition() -> Column:
    return F.col("event_ts").isNotNull() & ~utc_year("event_ts").eqNullSafe(
        F.col("partition_year")
    )
