"""Attribute registrations to the campaigns that preceded them."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailtally.functions.clock import duration_micros, micros_between
from trailtally.functions.marketing import PAGE_VIEW, is_registration
from trailtally.operators import markov
from trailtally.operators.events import visitor_events
from trailtally.operators.neighbours import with_next
from trailtally.operators.skew import salted_join
from trailtally.workspace import checkpoint_eagerly

LOOKBACK = timedelta(days=30)
HALF_LIFE = timedelta(days=7)


def first_last_touch_attribution(
    events: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return each registrant's touch count and first and last touch in the ``lookback`` before first registration."""
    touch = F.when(
        F.col("is_touch"), F.struct("event_ts", "utm_medium", "utm_campaign")
    )
    first_touch = F.min(touch)
    last_touch = F.max(touch)
    return (
        _build_registrant_journeys(events, lookback)
        .groupBy("ecid", "registration_ts")
        .agg(
            F.count_if("is_touch").alias("touches"),
            first_touch["utm_medium"].alias("first_medium"),
            first_touch["utm_campaign"].alias("first_campaign"),
            last_touch["utm_medium"].alias("last_medium"),
            last_touch["utm_campaign"].alias("last_campaign"),
        )
    )


def multi_touch_attribution(
    events: DataFrame, lookback: timedelta = LOOKBACK, half_life: timedelta = HALF_LIFE
) -> DataFrame:
    """Split one credit per registrant across their touches, using linear and exponential time-decay attribution.

    Registrants without touches are credited to the row with null medium and campaign. Weights are summed
    per campaign before normalisation, so the window function never processes individual touches.
    """
    decay = F.pow(
        0.5, micros_between("event_ts", "registration_ts") / duration_micros(half_life)
    )
    weights = (
        _build_registrant_journeys(events, lookback)
        .groupBy("ecid", "utm_medium", "utm_campaign")
        .agg(
            F.count_if("is_touch").alias("linear"),
            F.sum(F.when(F.col("is_touch"), decay)).alias("decay"),
        )
    )
    visitor_window = Window.partitionBy("ecid")
    shares = weights.withColumns(
        {
            model: F.coalesce(
                F.try_divide(model, F.sum(model).over(visitor_window)), F.lit(1.0)
            )
            for model in ("linear", "decay")
        }
    )
    return (
        shares.filter(F.col("linear") > 0)
        .groupBy("utm_medium", "utm_campaign")
        .agg(
            F.sum("linear").alias("linear_credit"), F.sum("decay").alias("decay_credit")
        )
    )


def campaign_transitions(events: DataFrame) -> DataFrame:
    """Count campaign-to-campaign transitions (``steps``) across all visitor journeys, up to first registration.

    A null ``source`` marks the start of a journey. A null ``target`` marks its end, where ``converts``
    indicates whether the visitor registered or dropped off.
    """
    is_in_journey = F.col("registration_ts").isNull() | (
        F.col("event_ts") <= F.col("registration_ts")
    )
    touches = checkpoint_eagerly(
        _build_journeys(events, "utm_campaign")
        .filter(F.col("is_touch") & is_in_journey)
        .select(
            "ecid",
            "event_ts",
            "utm_campaign",
            F.col("registration_ts").isNotNull().alias("registered"),
        )
    )
    outgoing_transitions = with_next(
        touches, "ecid", ["event_ts", "utm_campaign"], "next"
    ).select(
        F.col("utm_campaign").alias("source"),
        F.col("next.utm_campaign").alias("target"),
        (F.col("next").isNull() & F.col("registered")).alias("converts"),
    )
    first_touches = touches.groupBy("ecid").agg(
        F.min(F.struct("event_ts", "utm_campaign")).alias("first")
    )
    start_transitions = first_touches.select(
        F.col("first.utm_campaign").alias("target"), F.lit(False).alias("converts")
    )
    return (
        outgoing_transitions.unionByName(start_transitions, allowMissingColumns=True)
        .groupBy("source", "target", "converts")
        .agg(F.count("*").alias("steps"))
    )


def markov_attribution(events: DataFrame) -> DataFrame:
    """Compute the probability that a journey converts, with all campaigns and with each one removed in turn."""
    return markov.compute_removal_effects(
        campaign_transitions(events)
    ).withColumnRenamed("state", "utm_campaign")


def _build_journeys(
    events: DataFrame, required_tag: str, *other_tags: str
) -> DataFrame:
    """Return each visitor's distinct tagged page views, joined to their first ``registration_ts``.

    Registrations are included with null tags and ``is_touch`` false, so every registrant has at least one row.
    """
    is_touch = (F.col("event_type") == PAGE_VIEW) & F.col(required_tag).isNotNull()
    tags = [
        F.when(is_touch, F.col(tag)).alias(tag) for tag in (required_tag, *other_tags)
    ]
    journey_events = checkpoint_eagerly(
        visitor_events(events)
        .filter(is_touch | is_registration())
        .select("ecid", "event_ts", is_touch.alias("is_touch"), *tags)
        .distinct()
    )
    registrants = (
        journey_events.filter(~F.col("is_touch"))
        .groupBy("ecid")
        .agg(F.min("event_ts").alias("registration_ts"))
    )
    return salted_join(journey_events, registrants, "ecid", "left")


def _build_registrant_journeys(events: DataFrame, lookback: timedelta) -> DataFrame:
    journeys = _build_journeys(events, "utm_medium", "utm_campaign")
    return journeys.filter(
        micros_between("event_ts", "registration_ts").between(
            0, duration_micros(lookback)
        )
    )
