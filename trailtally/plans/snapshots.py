"""Jobs that compare and merge the incoming profile extract with the stored export."""

from pyspark.sql import DataFrame, SparkSession

from trailtally.incremental.profiles import ProfileHistory, generate_batch_name
from trailtally.operators import keyed, profiles
from trailtally.operators.profiles import PROFILE_KEY, PROFILE_ORDER, flatten_profiles
from trailtally.plans.locations import (
    resolve_job_folder,
    load_incoming_profiles,
    load_profiles,
)
from trailtally.sources import sync


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each profile ID as present in both snapshots, new in the extract, or missing from it."""
    return keyed.snapshot_diff(
        load_incoming_profiles(spark, data_dir),
        load_profiles(spark, data_dir),
        PROFILE_KEY,
    )


def snapshot_content_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare profiles with matching keys to find which rows and columns an upsert would change."""
    source = load_incoming_profiles(spark, data_dir)
    target = load_profiles(spark, data_dir)
    return keyed.content_diff(source, target, PROFILE_KEY, PROFILE_ORDER)


def keyed_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the extract into a stored copy of the export and record the action per row. No rows are deleted."""
    source = load_incoming_profiles(spark, data_dir)
    target = load_profiles(spark, data_dir)
    merged_df = sync.push(
        source,
        target,
        PROFILE_KEY,
        resolve_job_folder(spark, output_dir, "keyed_upsert"),
        PROFILE_ORDER,
    )
    return flatten_profiles(merged_df, "action")


def keyed_pull(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the export into a stored copy of the extract, preserving rows that exist only in the extract."""
    source = load_profiles(spark, data_dir)
    target = load_incoming_profiles(spark, data_dir)
    merged_df = sync.pull(
        source,
        target,
        PROFILE_KEY,
        resolve_job_folder(spark, output_dir, "keyed_pull"),
        PROFILE_ORDER,
    )
    return flatten_profiles(merged_df)


def identity_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the identity links the extract would add, keep or remove, which a key-only diff cannot detect."""
    return profiles.identity_link_changes(
        load_incoming_profiles(spark, data_dir), load_profiles(spark, data_dir)
    )


def profile_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the extract into a history table that tracks each profile's visitor ID, customer ID and email over time."""
    history = ProfileHistory(
        spark, resolve_job_folder(spark, output_dir, "profile_history")
    )
    history.apply(load_profiles(spark, data_dir), "export")
    history.apply(load_incoming_profiles(spark, data_dir), generate_batch_name())
    return history.read()
