"""Churn prediction for recently active visitors."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from trailtally.models.classifier import fit_classifier, with_probability
from trailtally.operators.retention import churn_model_dataset

FEATURES = {
    "silence": "days_inactive",
    "log_silence": "ln(days_inactive)",
    "log_events": "ln(events)",
    "log_active_days": "ln(active_days)",
    "silence_of_regulars": "days_inactive * ln(active_days)",
    "single_day": "int(active_days = 1)",
    "registered": "int(registered)",
    "last_channel": "last_channel",
}


def train_churn_model(events: DataFrame, cutoff: date) -> PipelineModel:
    """Train a classifier on visitor features as of ``cutoff`` to predict inactivity over the next 60 days."""
    return fit_classifier(
        churn_model_dataset(events, [cutoff]), FEATURES, "churned", prior_weight=10
    )


def score_churn(model: PipelineModel, events: DataFrame, cutoff: date) -> DataFrame:
    """Return ``churn_probability`` and the ``churned`` label observed so far for each visitor known at ``cutoff``."""
    scored = with_probability(
        model, churn_model_dataset(events, [cutoff]), "churn_probability"
    )
    return scored.select("ecid", "churned", "churn_probability")
