"""Predict registration propensity from each visitor's first event."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailtally.functions.aggregates import first_event_timestamp
from trailtally.functions.clock import Instant, instant, duration_micros, micros_between
from trailtally.functions.marketing import (
    acquisition_channel,
    is_registration,
    page_section,
    referrer_host,
)
from trailtally.models.classifier import fit_classifier, with_probability
from trailtally.operators.events import visitor_events
from trailtally.operators.timeframe import filter_before
from trailtally.workspace import checkpoint_eagerly

HORIZON = timedelta(days=7)

_PASSTHROUGH_FEATURES = (
    "utm_campaign",
    "utm_medium",
    "utm_source",
    "device_type",
    "channel",
    "country_code",
    "event_type",
)
_FEATURES = (*_PASSTHROUGH_FEATURES, "acquisition_channel", "referrer_host", "section")


def build_first_event_features(
    events: DataFrame, horizon: timedelta = HORIZON
) -> DataFrame:
    """Build features from each visitor's first event, labelled ``registered`` if they did so within ``horizon``."""
    visitors = (
        visitor_events(events)
        .groupBy("ecid")
        .agg(
            F.min(
                F.struct("event_ts", *_PASSTHROUGH_FEATURES, "referrer_url", "page")
            ).alias("first"),
            first_event_timestamp(is_registration()).alias("registration_ts"),
        )
        .select("ecid", "registration_ts", "first.*")
    )
    within_horizon = micros_between("event_ts", "registration_ts") <= duration_micros(
        horizon
    )
    return visitors.select(
        "ecid",
        F.col("event_ts").alias("first_event_ts"),
        F.coalesce(within_horizon, F.lit(False)).alias("registered"),
        *_PASSTHROUGH_FEATURES,
        acquisition_channel(F.col("utm_medium"), F.col("referrer_url")).alias(
            "acquisition_channel"
        ),
        referrer_host(F.col("referrer_url")).alias("referrer_host"),
        page_section(F.col("page")).alias("section"),
    )


def registration_propensity(
    events: DataFrame, start: Instant, end: Instant, horizon: timedelta = HORIZON
) -> DataFrame:
    """Predict the registration ``probability`` of visitors first seen in ``[start, end)``.

    The model is trained on visitors whose label window closed before ``start``.
    """
    features = checkpoint_eagerly(
        build_first_event_features(
            filter_before(events, instant(end) + horizon), horizon
        )
    )
    first_seen = F.col("first_event_ts")
    training = features.filter(first_seen < instant(start) - horizon)
    model = fit_classifier(
        training, {name: name for name in _FEATURES}, "registered", prior_weight=2_000
    )
    new_visitors = features.filter(
        (first_seen >= instant(start)) & (first_seen < instant(end))
    )
    scored = with_probability(model, new_visitors, "probability")
    return scored.select("ecid", "first_event_ts", "registered", "probability")
