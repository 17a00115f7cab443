"""Latest profile versions, validity periods, and link changes from an incoming extract."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailtally.functions.identity import (
    CUSTOMER_NAMESPACE,
    VISITOR_NAMESPACE,
    identity_link_columns,
)
from trailtally.operators.events import filter_identified
from trailtally.operators.keyed import keyed_upsert, get_latest_per_key, snapshot_diff
from trailtally.operators.neighbours import with_next, with_previous
from trailtally.workspace import checkpoint_eagerly

PROFILE_KEY = ("profile_id",)
PROFILE_ORDER = ("updated_at",)
LINK = ("ecid", "crmid", "email_hash")


def get_latest_profiles(profiles: DataFrame) -> DataFrame:
    """Return the most recently updated row for each profile."""
    return get_latest_per_key(profiles, PROFILE_KEY, PROFILE_ORDER)


def flatten_profiles(profiles: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten each profile row's identity map to its first browser, customer and email ids."""
    return profiles.select(
        "profile_id", "updated_at", *identity_link_columns(), *extra_columns
    )


def identity_link_changes(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the links that upserting ``incoming`` would keep (MATCH), add (NEW) or remove (MISSING)."""

    def extract_links(profiles: DataFrame) -> DataFrame:
        return filter_identified(
            profiles, VISITOR_NAMESPACE, CUSTOMER_NAMESPACE
        ).select(*identity_link_columns())

    upserted = keyed_upsert(incoming, stored, PROFILE_KEY, PROFILE_ORDER)
    return snapshot_diff(
        extract_links(upserted), extract_links(get_latest_profiles(stored)), LINK
    )


def build_validity_periods(versions: DataFrame) -> DataFrame:
    """Collapse flattened versions, unique by profile and time, into contiguous SCD Type 2 periods of unchanged links.

    ``valid_to`` is exclusive, and null for the current period.
    """
    lagged = with_previous(versions, "profile_id", ["updated_at", *LINK], "previous")
    is_unchanged = F.struct(*LINK) == F.struct(
        *[f"previous.{column}" for column in LINK]
    )
    changes = checkpoint_eagerly(
        lagged.filter(F.col("previous").isNull() | ~is_unchanged).drop("previous")
    )
    return with_next(changes, "profile_id", ["updated_at"], "next").select(
        "profile_id",
        F.col("updated_at").alias("valid_from"),
        F.col("next.updated_at").alias("valid_to"),
        *LINK,
    )
