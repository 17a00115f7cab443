"""Forecast daily active visitors per channel from level, trend and weekly seasonality."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailtally.functions.clock import DAY
from trailtally.operators.engagement import WEEK_DAYS, channel_calendar

HISTORY_WEEKS = 12
LEVEL_HALF_LIFE_WEEKS = 1
# Number of visitor-days at which a channel's own seasonality and the pooled seasonality have equal weight.
SEASONALITY_PRIOR = 10_000


def forecast_active_users(
    events: DataFrame, start_date: date, horizon_days: int = 14
) -> DataFrame:
    """Return daily ``forecast_users`` and ``actual_users`` from ``start_date`` for each channel seen before that date.

    The level is an exponentially weighted mean of recent weeks, extrapolated along their linear trend and
    scaled by the weekday's share. For small channels, that share shrinks towards the share pooled over all
    channels. Data on or after ``start_date`` does not affect the forecast.
    """
    day_offset = F.datediff("event_date", F.lit(start_date))
    series = (
        channel_calendar(
            events,
            start_date - HISTORY_WEEKS * WEEK_DAYS * DAY,
            start_date + (horizon_days - 1) * DAY,
        )
        .filter(F.col("first_seen") < start_date)
        .withColumns(
            {
                "week": F.floor(day_offset / WEEK_DAYS),
                "weekday": F.pmod(day_offset, WEEK_DAYS),
            }
        )
    )
    week = F.col("week")
    history = F.when(week < 0, F.col("unique_users"))
    weight = F.when(week < 0, F.pow(2, week / LEVEL_HALF_LIFE_WEEKS))
    channel_window = Window.partitionBy("channel")

    level = F.sum(weight * history).over(channel_window) / F.sum(weight).over(
        channel_window
    )
    weighted_mean_week = F.sum(weight * week).over(channel_window) / F.sum(weight).over(
        channel_window
    )
    trend = F.regr_slope(history, week).over(channel_window)

    pooled_total = F.col("pooled_weekday")
    pooled_share = pooled_total / F.sum(F.when(week == -1, pooled_total)).over(
        channel_window
    )
    weekday_total = F.sum(history).over(Window.partitionBy("channel", "weekday"))
    weekday_share = (weekday_total + SEASONALITY_PRIOR * pooled_share) / (
        F.sum(history).over(channel_window) + SEASONALITY_PRIOR
    )

    forecast = (
        F.greatest(level + trend * (week - weighted_mean_week), F.lit(0.0))
        * WEEK_DAYS
        * weekday_share
    )
    return (
        series.withColumn(
            "pooled_weekday", 1 + F.sum(history).over(Window.partitionBy("weekday"))
        )
        .select(
            "channel",
            "event_date",
            F.col("unique_users").alias("actual_users"),
            forecast.alias("forecast_users"),
        )
        .filter(F.col("event_date") >= start_date)
    )
