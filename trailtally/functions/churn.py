"""Churn segmentation by days of inactivity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inactivity threshold and inclusive upper bounds of the first two segments, in days.
INACTIVE_DAYS = 60
AT_RISK_MAX_DAYS = 90
CHURNED_MAX_DAYS = 180

SEGMENTS = ("at_risk", "churned", "deeply_churned")


def churn_segment(days: Column, inactive_days: int = INACTIVE_DAYS) -> Column:
    """Return an inactive visitor's churn segment. Any value outside the first two ranges is deeply churned."""
    at_risk, churned, deeply_churned = SEGMENTS
    return (
        F.when(days.between(inactive_days, AT_RISK_MAX_DAYS), at_risk)
        .when(days.between(AT_RISK_MAX_DAYS + 1, CHURNED_MAX_DAYS), churned)
        .otherwise(deeply_churned)
    )


def fill_unknown(channel: Column | str) -> Column:
    """Replace a null channel with ``unknown``."""
    return F.coalesce(channel, F.lit("unknown"))
