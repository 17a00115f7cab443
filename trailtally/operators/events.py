"""Filter events and flatten their nested fields."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailtally.functions.clock import Instant
from trailtally.functions.identity import (
    CUSTOMER_NAMESPACE,
    EMAIL_NAMESPACE,
    VISITOR_NAMESPACE,
    identity_id,
)
from trailtally.operators.timeframe import filter_current_year_partition
from trailtally.schemas import EXTENSION, YEAR_COLUMN

# Flat column name for each leaf field of an event. ``get`` returns null for an empty array, where ``[0]`` would fail.
FLAT_FIELDS = {
    "event_id": "_id",
    "event_ts": "timestamp",
    "event_type": "eventType",
    "partition_year": YEAR_COLUMN,
    "ecid": f"get(identityMap['{VISITOR_NAMESPACE}'], 0).id",
    "is_primary_ecid": f"get(identityMap['{VISITOR_NAMESPACE}'], 0).`primary`",
    "crmid": f"get(identityMap['{CUSTOMER_NAMESPACE}'], 0).id",
    "email_hash": f"get(identityMap['{EMAIL_NAMESPACE}'], 0).id",
    "device_type": "device.type",
    "channel": "channel.typeAtSource",
    "page": "web.webPageDetails.name",
    "referrer_url": "web.webReferrer.URL",
    "country_code": "placeContext.geo.countryCode",
    "user_agent": "environment.browserDetails.userAgent",
    "event_name": f"{EXTENSION}.eventName",
    "utm_source": f"{EXTENSION}.marketing.utmSource",
    "utm_medium": f"{EXTENSION}.marketing.utmMedium",
    "utm_campaign": f"{EXTENSION}.marketing.utmCampaign",
    "utm_content": f"{EXTENSION}.marketing.utmContent",
}


def flatten_fields(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Select nested fields as top-level columns, given a mapping of column name to field path."""
    return df.selectExpr(*[f"{path} AS `{name}`" for name, path in fields.items()])


def flatten_events(events: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Flatten events to one column per leaf field, followed by ``passthrough_cols`` unchanged.

    Spark prunes nested fields that the rest of the plan does not use, so flattening first adds no read cost.
    """
    return flatten_fields(
        events, FLAT_FIELDS | {name: name for name in passthrough_cols}
    )


def filter_identified(df: DataFrame, *namespaces: str) -> DataFrame:
    """Keep the events or profiles that have an id in every given namespace."""
    for namespace in namespaces:
        df = df.filter(identity_id(namespace).isNotNull())
    return df


def visitor_events(events: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return flattened events that have a visitor id and a timestamp, the base input for most reports."""
    return flatten_events(
        filter_identified(events, VISITOR_NAMESPACE).filter(
            F.col("timestamp").isNotNull()
        ),
        *passthrough_cols,
    )


def filter_events_by_type_and_name(
    events: DataFrame, event_type: str, event_name: str
) -> DataFrame:
    """Keep the nested events that match both ``event_type`` and ``event_name``."""
    return events.filter(
        (F.col("eventType") == event_type)
        & (F.col(f"{EXTENSION}.eventName") == event_name)
    )


def event_preview(
    events: DataFrame, as_of: Instant | None = None, n: int = 10, earliest: bool = False
) -> DataFrame:
    """Return ``n`` arbitrary events from the year partition of ``as_of``, including anonymous ones.

    By default the scan stops after ``n`` rows. ``earliest`` makes the result deterministic, at the
    cost of scanning the three selected columns across the whole partition.
    """
    preview = filter_current_year_partition(events, as_of).select(
        "timestamp", "eventType", "_id"
    )
    if earliest:
        preview = preview.orderBy(
            *map(F.asc_nulls_last, ("timestamp", "_id", "eventType"))
        )
    return preview.limit(n)


def sample_visitors(
    events: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all nested events for a random ``fraction`` of visitors.

    Sampling hashes the visitor id, so it needs no shuffle and stays stable as events are added.
    For the same seed, a larger sample is a superset of every smaller one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie from 0 to 1, not {fraction}")
    normalised_hash = (
        F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), identity_id(VISITOR_NAMESPACE)), 11
        )
        / 2**53
    )
    return filter_identified(events, VISITOR_NAMESPACE).filter(
        normalised_hash < fraction
    )
