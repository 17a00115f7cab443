"""Build identity links between browsers and customers, and join events to them.

A link uses the first id in each namespace of a profile. ``email_hash`` is the id as stored; nothing is
hashed here. A browser that is linked to several customers counts in full for each of them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailtally.functions.clock import Instant
from trailtally.functions.identity import (
    CUSTOMER_NAMESPACE,
    VISITOR_NAMESPACE,
    all_identities,
    identity_id,
    identity_is_primary,
    identity_link_columns,
)
from trailtally.operators.events import (
    flatten_events,
    filter_identified,
    visitor_events,
)
from trailtally.operators.skew import fits_broadcast, salted_join
from trailtally.operators.timeframe import pruned_window, trailing_window
from trailtally.workspace import checkpoint_eagerly


def identity_links(profiles: DataFrame) -> DataFrame:
    """Return distinct ``(ecid, crmid, email_hash, is_primary_ecid)`` for profiles with a browser and a customer."""
    return _extract_link_rows(profiles).distinct()


def customer_links(profiles: DataFrame) -> DataFrame:
    """Return the distinct ``(ecid, crmid)`` pairs."""
    return _extract_link_rows(profiles).select("ecid", "crmid").distinct()


def join_identities(events: DataFrame, links: DataFrame) -> DataFrame:
    """Join events to links on ``ecid``, returning one row per event and link. Unmatched events are dropped."""
    flat_events = flatten_events(filter_identified(events, VISITOR_NAMESPACE)).select(
        "event_id", "event_ts", "event_type", "ecid"
    )
    links = checkpoint_eagerly(links)
    if fits_broadcast(links):
        joined = flat_events.join(F.broadcast(links), "ecid")
    else:
        # Salting counts the rows before joining, and four checkpointed columns are cheaper to rescan than raw events.
        joined = salted_join(checkpoint_eagerly(flat_events), links, "ecid")
    return joined.select(*flat_events.columns, *links.drop("ecid").columns)


def identity_resolution(
    profiles: DataFrame,
    events: DataFrame,
    as_of: Instant | None = None,
    days: int = 7,
    dedupe_links: bool = False,
    until: Instant | None = None,
    prune_years: bool = False,
) -> DataFrame:
    """Count events in a trailing window per customer, browser and email, sorted by descending count.

    Links that differ only in their primary flag multiply the count unless ``dedupe_links`` is set.
    ``prune_years`` skips the year partitions before the window, including any events wrongly stored in them.
    Events are pre-aggregated per browser, so the join processes no individual event rows.
    """
    window_filter = pruned_window if prune_years else trailing_window
    counts = (
        visitor_events(window_filter(events, as_of, days, until))
        .groupBy("ecid")
        .agg(F.count("*").alias("events"))
    )
    is_primary = F.col("is_primary_ecid")
    variant_count = sum(
        F.bool_or(is_primary.eqNullSafe(value)).cast("int")
        for value in (True, False, None)
    )
    return (
        salted_join(_extract_link_rows(profiles), counts, "ecid")
        .groupBy("crmid", "ecid", "email_hash")
        .agg(
            (F.max("events") * (1 if dedupe_links else variant_count)).alias(
                "total_events"
            )
        )
        .orderBy(F.desc("total_events"), "crmid", "ecid")
    )


def identity_conflicts(profiles: DataFrame) -> DataFrame:
    """Find browser, email and phone ids shared by multiple customers, at any position in the identity map."""
    return (
        filter_identified(profiles, CUSTOMER_NAMESPACE)
        .select(
            "profile_id",
            identity_id(CUSTOMER_NAMESPACE).alias("crmid"),
            F.inline(all_identities()),
        )
        .filter(F.col("namespace") != CUSTOMER_NAMESPACE)
        .groupBy("namespace", "id")
        .agg(
            F.count_distinct("crmid").alias("customers"),
            F.min("crmid").alias("least_crmid"),
            F.count_distinct("profile_id").alias("profiles"),
        )
        .filter(F.col("customers") > 1)
    )


def _extract_link_rows(profiles: DataFrame) -> DataFrame:
    linked = filter_identified(profiles, VISITOR_NAMESPACE, CUSTOMER_NAMESPACE)
    return linked.select(
        *identity_link_columns(),
        identity_is_primary(VISITOR_NAMESPACE).alias("is_primary_ecid")
    )
