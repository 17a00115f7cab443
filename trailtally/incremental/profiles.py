"""Current profiles, profile history and identity resolution, updated incrementally from extracts."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailtally.operators.persons import (
    identity_graph_components,
    compute_person_changes,
)
from trailtally.operators.profiles import (
    PROFILE_KEY,
    get_latest_profiles,
    flatten_profiles,
    build_validity_periods,
)
from trailtally.sources.store import KeyedTable
from trailtally.workspace import checkpoint_eagerly


def generate_batch_name() -> str:
    """Generate a unique batch name. Profile merges are idempotent, so a rerun need not reuse the previous name."""
    return f"extract-{uuid.uuid4().hex}"


class CurrentProfiles:
    """The latest version of each profile, with its full identity map. Profiles are never deleted."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.profiles = KeyedTable(spark, f"{folder}/profiles", PROFILE_KEY)

    def apply(self, profiles: DataFrame, batch: str) -> None:
        """Upsert profiles that are new or at least as recent as the stored version."""
        if self.profiles.has_batch(batch):
            return
        latest_profiles = get_latest_profiles(profiles)
        if self.profiles.exists():
            latest_profiles = checkpoint_eagerly(latest_profiles)
            existing_profiles = self.profiles.read(
                among=latest_profiles.select("profile_id")
            )
            existing_profiles = existing_profiles.select(
                "profile_id", F.col("updated_at").alias("stored_at")
            )
            is_current = F.col("stored_at").isNull() | (
                F.col("updated_at") >= F.col("stored_at")
            )
            latest_profiles = (
                latest_profiles.join(existing_profiles, "profile_id", "left")
                .filter(is_current)
                .drop("stored_at")
            )
        self.profiles.upsert(latest_profiles, batch)

    def read(self) -> DataFrame:
        """Return one row per profile."""
        return self.profiles.read()


class ProfileHistory:
    """SCD Type 2 history of each profile's browser id, customer id and email address.

    Unchanged versions are also stored: a late-arriving version that falls between two
    identical ones turns the later one into a change.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.versions = KeyedTable(
            spark, f"{folder}/versions", ["profile_id", "updated_at"]
        )
        self.periods = KeyedTable(
            spark, f"{folder}/periods", ["profile_id", "valid_from"]
        )

    def apply(self, profiles: DataFrame, batch: str) -> None:
        """Upsert versions of any age by profile and timestamp, and rebuild the affected profiles' validity periods."""
        if self.periods.has_batch(batch):
            return
        self.versions.upsert(flatten_profiles(profiles).distinct(), batch)
        versions = self.versions.read()
        superseded_periods = None
        if self.periods.exists():
            affected_ids = self.versions.read_batch(batch).select("profile_id")
            versions = checkpoint_eagerly(self.versions.read(among=affected_ids))
            superseded_periods = self.periods.read(among=affected_ids)
        self.periods.upsert(
            build_validity_periods(versions), batch, replacing=superseded_periods
        )

    def read(self) -> DataFrame:
        """Return all validity periods."""
        return self.periods.read()


class Persons:
    """Mapping from identity to resolved person. Profiles add edges to the identity graph but never remove them."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.identities = KeyedTable(spark, f"{folder}/identities", ["identity"])

    def apply(self, profiles: DataFrame, batch: str) -> None:
        """Upsert new identities and those whose person is merged into one with a lower ``person_id``."""
        if self.identities.has_batch(batch):
            return
        if self.identities.exists():
            changes = compute_person_changes(self.read(), profiles)
        else:
            changes = identity_graph_components(profiles).withColumn(
                "old_person_id", F.lit(None).cast("string")
            )
        self.identities.upsert(
            changes.select("identity", "old_person_id", "person_id"), batch
        )

    def read(self) -> DataFrame:
        """Return every ``identity`` with its ``person_id``."""
        return self.identities.read().drop("old_person_id")

    def changed_by(self, batch: str) -> DataFrame:
        """Return the identities that a batch inserted (``old_person_id`` is null) or reassigned to another person."""
        return self.identities.read_batch(batch)
