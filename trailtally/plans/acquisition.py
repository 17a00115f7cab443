"""Jobs for registration, campaign attribution and referrer analysis."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from trailtally.functions.clock import Instant, instant
from trailtally.operators import acquisition, attribution, sketches
from trailtally.plans.defaults import AS_OF
from trailtally.plans.locations import load_events, load_profiles


def new_user_registrations(
    spark: SparkSession, data_dir: str, as_of: Instant | None = AS_OF, days: int = 7
) -> DataFrame:
    """Return recent registration events from the current year's partition, with campaign tags and channel."""
    return acquisition.new_user_registrations(load_events(spark, data_dir), as_of, days)


def registrations_across_years(
    spark: SparkSession, data_dir: str, as_of: Instant | None = AS_OF, days: int = 7
) -> DataFrame:
    """Return recent registrations before ``as_of``, including the prior year's if the window spans a year boundary."""
    as_of_ts = instant(as_of)
    events = load_events(spark, data_dir)
    return acquisition.new_user_registrations(
        events, as_of_ts, days, current_year_only=False, until=as_of_ts
    )


def acquisition_channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations by month, acquisition channel, source and campaign, with each group's monthly share."""
    return acquisition.acquisition_channel_summary(load_events(spark, data_dir))


def registration_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors by starting month at each ordered funnel step: sign-up page, form start and completion."""
    return acquisition.registration_funnel(load_events(spark, data_dir))


def campaign_conversion(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Compute each campaign's conversion rate from unregistered visitor to registrant within ``days``."""
    return acquisition.campaign_conversion(
        load_events(spark, data_dir), timedelta(days=days)
    )


def time_to_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and 90th percentile time from first visit to registration per acquisition channel."""
    return acquisition.time_to_register(load_events(spark, data_dir))


def referrer_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic and registrations by referrer host, showing which hosts match the organic-search rule."""
    return acquisition.referrer_hosts(load_events(spark, data_dir))


def net_new_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish net-new registrations from repeat registrations by the same browser or customer."""
    return acquisition.net_new_registrations(
        load_events(spark, data_dir), load_profiles(spark, data_dir)
    )


def first_last_touch_attribution(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Find each visitor's first-touch and last-touch campaigns in the ``days`` before registration."""
    return attribution.first_last_touch_attribution(
        load_events(spark, data_dir), timedelta(days=days)
    )


def multi_touch_attribution(
    spark: SparkSession, data_dir: str, days: int = 30, half_life_days: int = 7
) -> DataFrame:
    """Attribute new registrants to preceding campaigns using linear and time-decay models."""
    events = load_events(spark, data_dir)
    return attribution.multi_touch_attribution(
        events, timedelta(days=days), timedelta(days=half_life_days)
    )


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's removal effect on registration probability using a Markov model of visitor journeys."""
    return attribution.markov_attribution(load_events(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate visitor overlap between pairs of campaign sources to identify spend on the same audience."""
    return sketches.approx_audience_overlap(load_events(spark, data_dir))


def approx_top_referrers(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the referrer URLs that account for at least ``min_share`` of all events with a referrer."""
    return sketches.approx_top_referrers(load_events(spark, data_dir), min_share)
