"""Streaming jobs that read an input table and incrementally update a stored result.

By default a job processes all available files and returns the result. Rerunning it with the same
``output_dir`` resumes from the checkpoint. Set a trigger interval in ``pace`` to keep it running instead.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trailtally.functions.clock import Instant
from trailtally.incremental import IncrementalResult
from trailtally.incremental.activity import CustomerActivity, DailyActiveUsers
from trailtally.incremental.feed import DEDUP_BY_EVENT, FeedLoader
from trailtally.incremental.profiles import CurrentProfiles
from trailtally.incremental.registrations import AbandonedRegistrations, Registrations
from trailtally.incremental.sessions import ChurnAlerts, Sessions
from trailtally.operators.events import flatten_events
from trailtally.operators.identity import customer_links
from trailtally.operators.profiles import flatten_profiles
from trailtally.plans.defaults import AS_OF
from trailtally.plans.locations import resolve_job_folder, load_profiles, table_path
from trailtally.schemas import (
    EVENT_TABLE,
    FEED_TABLE,
    INCOMING_PROFILE_TABLE,
    TABLE_SCHEMAS,
)
from trailtally.streaming.live import LiveVisitors, log_dropped_events, start_live_view
from trailtally.streaming.runner import (
    await_all,
    await_with_periodic_callback,
    start_incremental_query,
    read_stream,
)
from trailtally.workspace import checkpoint_eagerly


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: ``files_per_batch`` caps each micro-batch and ``every`` is the optional trigger interval."""

    files_per_batch: int | None = None
    every: str | None = None


CATCH_UP_TRIGGER = TriggerConfig()


def stream_feed_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Parse the raw feed into a year-partitioned event table, dropping duplicates and quarantining invalid messages."""
    job_dir = resolve_job_folder(spark, output_dir, "stream_feed_load")
    events = _run_stream(
        FeedLoader(spark, job_dir, DEDUP_BY_EVENT),
        _read_table_stream(spark, data_dir, FEED_TABLE, pace),
        job_dir,
        pace,
    )
    return flatten_events(events).select(
        "event_id", "event_ts", "ecid", "partition_year"
    )


def stream_daily_active_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain exact daily active user counts per device and channel, with no limit on event lateness."""
    job_dir = resolve_job_folder(spark, output_dir, "stream_daily_active_users")
    return _run_stream(
        DailyActiveUsers(spark, job_dir),
        _read_table_stream(spark, data_dir, EVENT_TABLE, pace),
        job_dir,
        pace,
    )


def stream_live_visitors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Count visitors in one-hour windows that slide every 15 minutes, routing late events to a separate table."""
    job_dir = resolve_job_folder(spark, output_dir, "stream_live_visitors")
    count_query, late_events_query = start_live_view(
        _read_table_stream(spark, data_dir, EVENT_TABLE, pace), job_dir, pace.every
    )
    await_all(count_query, late_events_query)
    log_dropped_events(count_query)
    return LiveVisitors(spark, job_dir).read()


def stream_registrations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Publish each registration once as it arrives, labelled with its acquisition channel."""
    job_dir = resolve_job_folder(spark, output_dir, "stream_registrations")
    return _run_stream(
        Registrations(spark, job_dir),
        _read_table_stream(spark, data_dir, EVENT_TABLE, pace),
        job_dir,
        pace,
    )


def stream_abandoned_registrations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Match sign-up starts to completions, and flag those not completed within 30 minutes as abandoned."""
    job_dir = resolve_job_folder(spark, output_dir, "stream_abandoned_registrations")
    return _run_stream(
        AbandonedRegistrations(spark, job_dir),
        _read_table_stream(spark, data_dir, EVENT_TABLE, pace),
        job_dir,
        pace,
    )


def stream_churn_alerts(
    spark: SparkSession,
    data_dir: str,
    as_of: Instant | None = AS_OF,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Emit an alert whenever a visitor has been inactive for 60 days, and retract it if late events fill the gap."""
    job_dir = resolve_job_folder(spark, output_dir, "stream_churn_alerts")
    alerts = ChurnAlerts(spark, job_dir, as_of)
    query = start_incremental_query(
        alerts,
        _read_table_stream(spark, data_dir, EVENT_TABLE, pace),
        f"{job_dir}/checkpoint",
        pace.every,
    )
    await_with_periodic_callback(spark, query, pace.every, alerts.advance)
    return alerts.read()


def stream_identity_resolution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain daily activity per customer, using a snapshot of the export's identity links taken at startup."""
    job_dir = resolve_job_folder(spark, output_dir, "stream_identity_resolution")
    activity = CustomerActivity(
        spark,
        job_dir,
        checkpoint_eagerly(customer_links(load_profiles(spark, data_dir))),
    )
    return _run_stream(
        activity, _read_table_stream(spark, data_dir, EVENT_TABLE, pace), job_dir, pace
    )


def stream_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Sessionize visitor events incrementally, merging sessions when a late event closes the gap between them."""
    job_dir = resolve_job_folder(spark, output_dir, "stream_sessions")
    return _run_stream(
        Sessions(spark, job_dir),
        _read_table_stream(spark, data_dir, EVENT_TABLE, pace),
        job_dir,
        pace,
    )


def stream_profile_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Upsert incoming profiles into a stored copy of the export, keeping the latest version of each."""
    job_dir = resolve_job_folder(spark, output_dir, "stream_profile_upsert")
    profiles = CurrentProfiles(spark, job_dir)
    profiles.apply(load_profiles(spark, data_dir), "export")
    return flatten_profiles(
        _run_stream(
            profiles,
            _read_table_stream(spark, data_dir, INCOMING_PROFILE_TABLE, pace),
            job_dir,
            pace,
        )
    )


def _read_table_stream(
    spark: SparkSession, data_dir: str, table: str, pace: TriggerConfig
) -> DataFrame:
    return read_stream(
        spark, table_path(data_dir, table), TABLE_SCHEMAS[table], pace.files_per_batch
    )


def _run_stream(
    result: IncrementalResult, stream_df: DataFrame, job_dir: str, pace: TriggerConfig
) -> DataFrame:
    await_all(
        start_incremental_query(result, stream_df, f"{job_dir}/checkpoint", pace.every)
    )
    return result.read()
