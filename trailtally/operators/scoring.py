"""Visitor recency and frequency metrics and quantile-based scores."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailtally.functions.clock import HOUR, Instant, instant, time_bucket, utc_date
from trailtally.operators.events import visitor_events
from trailtally.operators.quantiles import exact_quantiles
from trailtally.operators.timeframe import trailing_window
from trailtally.workspace import checkpoint_eagerly


def visitor_activity(
    events: DataFrame, as_of: Instant | None = None, days: int = 365
) -> DataFrame:
    """Return each visitor's latest timestamp, ``events`` and ``active_days`` over the ``days`` before ``as_of``."""
    as_of_ts = instant(as_of)
    return (
        visitor_events(trailing_window(events, as_of_ts, days, until=as_of_ts))
        .groupBy("ecid")
        .agg(
            F.max("event_ts").alias("last_event_ts"),
            F.count("*").alias("events"),
            F.count_distinct(utc_date("event_ts")).alias("active_days"),
        )
    )


def recency_frequency_scores(
    events: DataFrame, as_of: Instant | None = None, days: int = 365, levels: int = 5
) -> DataFrame:
    """Score each visitor's recency and frequency from 1 to ``levels`` by the share of visitors with a lower value.

    Ties get the same score. Only the exact quantile boundaries are computed, which avoids ranking all
    visitors in a single window partition.
    """
    visitors = checkpoint_eagerly(visitor_activity(events, as_of, days).drop("events"))
    quantiles = {f"cut_{level}": Fraction(level, levels) for level in range(1, levels)}

    def compute_score(column: str, bucket: Column) -> Column:
        cut_points = (
            exact_quantiles(visitors, column, quantiles, bucket)
            .select(F.struct(*quantiles))
            .scalar()
        )
        return 1 + sum(
            (F.col(column) > cut_points[name]).cast("int") for name in quantiles
        )

    return visitors.withColumns(
        {
            "recency_score": compute_score(
                "last_event_ts", bucket=time_bucket("last_event_ts", HOUR)
            ),
            "frequency_score": compute_score(
                "active_days", bucket=F.col("active_days")
            ),
        }
    )
