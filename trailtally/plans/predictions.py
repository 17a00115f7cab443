"""Jobs that train models on event data and generate predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trailtally.functions.churn import INACTIVE_DAYS
from trailtally.functions.clock import Instant
from trailtally.models import churn, forecast, matching, propensity, segments
from trailtally.models.classifier import load_model, save_model
from trailtally.operators.identity import customer_links
from trailtally.plans.defaults import AS_OF
from trailtally.plans.locations import (
    resolve_job_folder,
    load_events,
    load_profiles,
    load_sightings,
)


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    learn_at: date = date(2023, 9, 1),
    score_at: date = date(2023, 11, 1),
    train: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a model of 60-day inactivity at the ``learn_at`` cutoff, then score visitors at ``score_at``.

    If ``train`` is False, score with the model last saved under ``output_dir``.
    """
    if (score_at - learn_at).days < INACTIVE_DAYS:
        raise ValueError(f"The labels of {learn_at} are not known by {score_at}")
    events = load_events(spark, data_dir)
    folder = resolve_job_folder(spark, output_dir, "churn_prediction")
    if train:
        model = churn.train_churn_model(events, learn_at)
        save_model(model, folder)
    else:
        model = load_model(spark, folder)
    return churn.score_churn(model, events, score_at)


def registration_propensity(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2023, 10, 1),
    end: date = date(2023, 12, 27),
) -> DataFrame:
    """Predict whether each new visitor will register within seven days, based on their first event."""
    return propensity.registration_propensity(load_events(spark, data_dir), start, end)


def visitor_segments(
    spark: SparkSession, data_dir: str, as_of: Instant | None = AS_OF, count: int = 5
) -> DataFrame:
    """Cluster visitors into behavioural segments by activity and recency, to complement the fixed churn bands."""
    return segments.visitor_segments(
        load_events(spark, data_dir), as_of, segments=count
    )


def active_users_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 12, 4),
    days: int = 14,
) -> DataFrame:
    """Forecast daily active visitors per channel for ``days`` days and compare the forecast with actuals."""
    return forecast.forecast_active_users(load_events(spark, data_dir), first_day, days)


def probabilistic_identity_match(
    spark: SparkSession,
    data_dir: str,
    known_share: float = matching.MATCH_PRIOR,
    min_probability: float = matching.MIN_PROBABILITY,
) -> DataFrame:
    """Match unlinked visitors to known customers using the locations, active hours and interests of linked visitors."""
    events = load_events(spark, data_dir)
    links = customer_links(load_profiles(spark, data_dir))
    sightings = load_sightings(spark, data_dir)
    return matching.probabilistic_identity_match(
        events, links, sightings, known_share, min_probability
    )
