"""Jobs that load, partition, clean and export the event table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailtally.functions.clock import Instant, utc_date
from trailtally.incremental.feed import DEDUP_BY_ID, DEDUP_BY_LINE, FeedLoader
from trailtally.operators import events, quality
from trailtally.plans.defaults import AS_OF
from trailtally.plans.locations import (
    resolve_job_folder,
    load_events,
    load_feed,
    table_path,
)
from trailtally.schemas import EVENT_SCHEMA, EVENT_TABLE, check_schema
from trailtally.sources.exports import publish, publish_events, register_view
from trailtally.sources.feed import LOADED
from trailtally.sources.readers import read_events, read_table


def event_preview(
    spark: SparkSession, data_dir: str, as_of: Instant | None = AS_OF, n: int = 10
) -> DataFrame:
    """Return up to ``n`` arbitrary events from the ``as_of`` year partition to check that the table is readable."""
    return events.event_preview(load_events(spark, data_dir), as_of, n)


def event_table_by_year(
    spark: SparkSession,
    data_dir: str,
    table_name: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the nested events as a year-partitioned table and return a summary of each partition.

    If ``table_name`` is set, also register the table in the catalog and read it back from there.
    """
    check_schema(
        read_table(spark, table_path(data_dir, EVENT_TABLE)).schema, EVENT_SCHEMA
    )
    folder = resolve_job_folder(spark, output_dir, "event_table_by_year")
    published_df = publish_events(load_events(spark, data_dir), folder)
    if table_name is not None:
        register_view(spark, table_name, folder)
        published_df = read_events(spark, table_name)
    return quality.partition_summary(published_df)


def flatten_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the events as a flat table for tools that cannot read maps and structs."""
    return publish(
        events.flatten_events(load_events(spark, data_dir)),
        resolve_job_folder(spark, output_dir, "flatten_events"),
    )


def event_feed_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid feed messages into year partitions, quarantine the rest, and return the status of each line."""
    loader = FeedLoader(
        spark, resolve_job_folder(spark, output_dir, "event_feed_load"), DEDUP_BY_LINE
    )
    loader.apply(load_feed(spark, data_dir))
    fields = (
        "event_id",
        "event_ts",
        "partition_year",
        "ecid",
        "event_type",
        "device_type",
        "page",
    )
    loaded_df = events.flatten_events(loader.read(), "line_id").select(
        "line_id", F.lit(LOADED).alias("status"), *fields
    )
    rejected_df = loader.quarantine.read().select(
        "line_id", F.col("reason").alias("status")
    )
    return loaded_df.unionByName(rejected_df, allowMissingColumns=True)


def event_feed_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert feed events with new IDs into a stored copy of the event table and count existing and new rows by date."""
    loader = FeedLoader(
        spark, resolve_job_folder(spark, output_dir, "event_feed_merge"), DEDUP_BY_ID
    )
    loader.start_from(load_events(spark, data_dir))
    loader.apply(load_feed(spark, data_dir))
    return (
        events.flatten_events(loader.read(), "line_id")
        .groupBy(utc_date("event_ts").alias("event_date"))
        .agg(
            F.count_if(F.col("line_id").isNull()).alias("stored_rows"),
            F.count("line_id").alias("added_rows"),
            F.count_distinct("ecid").alias("visitors"),
        )
    )


def event_redelivery_cleanup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the events deduplicated by ID, keeping the first delivery. Rows with a null ID are written separately."""
    folder = resolve_job_folder(spark, output_dir, "event_redelivery_cleanup")
    raw_df = load_events(spark, data_dir)
    publish(
        raw_df.filter(F.col("_id").isNull()).hint("rebalance"), f"{folder}/without_id"
    )
    deduplicated_df = publish_events(
        quality.deduplicate_by_event_id(raw_df), f"{folder}/events"
    )
    flat_df = events.flatten_events(deduplicated_df, "ingested_at", "copies")
    return flat_df.select("event_id", "ingested_at", "event_ts", "page", "copies")


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that reports silently drop, misplace or double count, by ingestion date."""
    return quality.event_quality_report(load_events(spark, data_dir))


def report_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily active visitor completeness after 0, 1, 3 and 7 days, to help choose a cutoff for late data."""
    return quality.report_completeness(load_events(spark, data_dir))


def visitor_sample(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.1,
    seed: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a deterministic sample of visitors with their full event histories, for testing queries cheaply."""
    sample_df = events.sample_visitors(load_events(spark, data_dir), fraction, seed)
    published_df = publish_events(
        sample_df, resolve_job_folder(spark, output_dir, "visitor_sample")
    )
    return (
        events.flatten_events(published_df)
        .groupBy("ecid")
        .agg(F.count("*").alias("events"))
    )
