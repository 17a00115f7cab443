"""Visitor churn, retention and reactivation analysis."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailtally.functions.aggregates import (
    first_registration,
    last_non_null_value,
    last_observation,
    last_event_timestamp,
    timestamped_value,
)
from trailtally.functions.churn import (
    INACTIVE_DAYS,
    SEGMENTS,
    churn_segment,
    fill_unknown,
)
from trailtally.functions.clock import (
    DAY,
    Instant,
    days_before,
    days_inactive,
    instant,
    month_starts,
    next_month_start,
    utc_date,
    utc_month,
)
from trailtally.functions.marketing import is_registration
from trailtally.operators.events import visitor_events
from trailtally.operators.sessions import find_inactivity_gaps
from trailtally.operators.timeframe import (
    filter_before,
    between,
    pruned_window,
    filter_since,
    trailing_window,
)


def get_last_seen(events: DataFrame) -> DataFrame:
    """Return the latest event timestamp for each visitor."""
    return (
        visitor_events(events)
        .groupBy("ecid")
        .agg(F.max("event_ts").alias("last_event_ts"))
    )


def last_activity(events: DataFrame) -> DataFrame:
    """Return each visitor's latest timestamp and last non-null page and channel, each computed independently."""
    return (
        visitor_events(events)
        .groupBy("ecid")
        .agg(
            F.max("event_ts").alias("last_event_ts"),
            last_non_null_value("page").alias("last_page"),
            last_non_null_value("channel").alias("last_channel"),
        )
    )


def inactive_since(
    activity: DataFrame, as_of: Instant | None, days: int = INACTIVE_DAYS
) -> DataFrame:
    """Return the rows whose ``last_event_ts`` is strictly more than ``days`` before ``as_of``."""
    return activity.filter(F.col("last_event_ts") < days_before(as_of, days))


def churn_segment_at(
    as_of: Instant, last_event_ts: Column, unseen_label: str
) -> Column:
    """Classify a visitor as ``active``, a churn segment, or ``unseen_label`` if ``last_event_ts`` is null."""
    return (
        F.when(last_event_ts.isNull(), unseen_label)
        .when(last_event_ts >= days_before(as_of, INACTIVE_DAYS), "active")
        .otherwise(churn_segment(days_inactive(as_of, last_event_ts)))
    )


def churn_analysis(
    events: DataFrame,
    as_of: Instant | None = None,
    lookback_days: int = 90,
    inactive_days: int = INACTIVE_DAYS,
    until: Instant | None = None,
) -> DataFrame:
    """Return visitors seen in the lookback window but not in the last ``inactive_days``, longest inactive first.

    Visitors inactive for longer than the lookback are excluded, so a 90-day lookback yields only the
    ``at_risk`` segment. A one-year lookback covers all three segments.
    """
    return sort_by_inactivity(
        find_inactive_visitors(events, as_of, lookback_days, inactive_days, until)
    )


def find_inactive_visitors(
    events: DataFrame,
    as_of: Instant | None,
    lookback_days: int,
    inactive_days: int,
    until: Instant | None,
) -> DataFrame:
    """Return the rows of ``churn_analysis`` without the global sort.

    The recent part of the window is only used to exclude active visitors, so only their IDs are read from it.
    """
    as_of_ts = instant(as_of)
    lookback_events = pruned_window(events, as_of_ts, lookback_days, until)
    cutoff = days_before(as_of_ts, inactive_days)
    active_visitors = (
        visitor_events(filter_since(lookback_events, cutoff)).select("ecid").distinct()
    )
    inactive_visitors = last_activity(filter_before(lookback_events, cutoff)).join(
        active_visitors, "ecid", "left_anti"
    )
    days = days_inactive(as_of_ts, "last_event_ts")
    return inactive_visitors.withColumns(
        {
            "last_channel": fill_unknown("last_channel"),
            "days_inactive": days,
            "churn_segment": churn_segment(days, inactive_days),
        }
    )


def sort_by_inactivity(visitors: DataFrame) -> DataFrame:
    """Sort visitors for the churn report: by ``days_inactive`` descending, then by ``ecid``."""
    return visitors.orderBy(F.desc("days_inactive"), "ecid")


def churn_by_channel(
    events: DataFrame, as_of: Instant | None = None, lookback_days: int = 365
) -> DataFrame:
    """Compute total visitors, churn segment sizes and the inactive rate per last known channel over the lookback."""
    as_of_ts = instant(as_of)
    return (
        last_activity(trailing_window(events, as_of_ts, lookback_days, until=as_of_ts))
        .withColumn(
            "segment", churn_segment_at(as_of_ts, F.col("last_event_ts"), "unseen")
        )
        .groupBy(fill_unknown("last_channel").alias("last_channel"))
        .agg(
            F.count("*").alias("visitors"),
            *[
                F.count_if(F.col("segment") == segment).alias(segment)
                for segment in SEGMENTS
            ],
        )
        .withColumn("inactive_rate", sum(map(F.col, SEGMENTS)) / F.col("visitors"))
    )


def churn_model_dataset(
    events: DataFrame,
    cutoffs: Sequence[date],
    history_days: int = 90,
    inactive_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Build point-in-time features and a churn label for each cutoff date and recently seen visitor.

    Features use only events that both occurred and were ingested before the start of the cutoff date, which
    prevents leakage from late-arriving data. The label uses events regardless of ingestion time, and is true
    if the visitor has none in the ``inactive_days`` starting at the cutoff.
    """
    events_in_range = between(
        events, min(cutoffs) - history_days * DAY, max(cutoffs) + inactive_days * DAY
    )
    daily_activity = (
        visitor_events(events_in_range, "ingested_at")
        .groupBy(
            "ecid",
            utc_date("event_ts").alias("event_date"),
            utc_date("ingested_at").alias("ingest_date"),
        )
        .agg(
            F.count("*").alias("events"),
            last_observation("channel").alias("channel"),
            F.count_if(is_registration()).alias("registrations"),
        )
    )

    def is_in_cutoff_window(cutoff: Column) -> Column:
        return F.datediff("event_date", cutoff).between(
            -history_days, inactive_days - 1
        )

    def value_before_cutoff(column: str) -> Column:
        return F.when(
            F.greatest("event_date", "ingest_date") < F.col("cutoff_date"),
            F.col(column),
        )

    return (
        daily_activity.withColumn(
            "cutoff_date",
            F.explode(F.filter(F.lit(sorted(set(cutoffs))), is_in_cutoff_window)),
        )
        .groupBy("cutoff_date", "ecid")
        .agg(
            F.sum(value_before_cutoff("events")).alias("events"),
            F.size(F.collect_set(value_before_cutoff("event_date")))
            .cast("long")
            .alias("active_days"),
            F.datediff("cutoff_date", F.max(value_before_cutoff("event_date"))).alias(
                "days_inactive"
            ),
            fill_unknown(F.max(value_before_cutoff("channel"))["value"]).alias(
                "last_channel"
            ),
            (F.sum(value_before_cutoff("registrations")) > 0).alias("registered"),
            (F.max("event_date") < F.col("cutoff_date")).alias("churned"),
        )
        .filter(F.col("events").isNotNull())
    )


def churn_segment_transitions(
    events: DataFrame, start: Instant, end: Instant
) -> DataFrame:
    """Count visitors by their segments at the start and end of each month in the period."""
    months = month_starts(start, end)
    month_boundaries = [*months, next_month_start(months[-1])]
    segments = (
        visitor_events(filter_before(events, month_boundaries[-1]))
        .groupBy("ecid")
        .agg(
            *[
                churn_segment_at(
                    boundary,
                    last_event_timestamp(F.col("event_ts") < instant(boundary)),
                    "unseen",
                ).alias(f"at_{boundary:%Y%m}")
                for boundary in month_boundaries
            ]
        )
    )
    transitions = [
        F.struct(
            F.lit(month_start).alias("month"),
            F.col(f"at_{month_start:%Y%m}").alias("from_segment"),
            F.col(f"at_{month_end:%Y%m}").alias("to_segment"),
        )
        for month_start, month_end in pairwise(month_boundaries)
    ]
    return (
        segments.select(F.inline(F.array(*transitions)))
        .filter(F.col("to_segment") != "unseen")
        .groupBy("month", "from_segment", "to_segment")
        .agg(F.count("*").alias("visitors"))
    )


def registration_cohort_retention(
    events: DataFrame, as_of: Instant | None = None
) -> DataFrame:
    """Compute monthly retention for cohorts defined by registration month and acquisition channel."""
    registrants = (
        visitor_events(filter_before(events, as_of))
        .groupBy("ecid")
        .agg(
            first_registration().alias("registration"),
            F.collect_set(utc_month("event_ts")).alias("months"),
        )
        .filter(F.col("registration").isNotNull())
    )
    active_months = registrants.select(
        utc_month("registration.event_ts").alias("cohort_month"),
        "registration.acquisition_channel",
        F.explode("months").alias("month"),
    )
    cohort_keys = ["cohort_month", "acquisition_channel"]
    return (
        active_months.filter(F.col("month") >= F.col("cohort_month"))
        .groupBy(
            *cohort_keys,
            F.months_between("month", "cohort_month").cast("int").alias("month_offset"),
        )
        .agg(F.count("*").alias("active_users"))
        # Registration counts as activity, so every member is active in month 0 and the maximum is the cohort size.
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy(*cohort_keys))
        )
        .select(*cohort_keys, "month_offset", "cohort_size", "active_users")
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def early_retention(
    events: DataFrame,
    as_of: Instant | None = None,
    horizons: Sequence[int] = (1, 7, 30),
) -> DataFrame:
    """Compute the share of new visitors who returned on a later date within each horizon, by week of first visit.

    Each rate includes only visitors whose horizon had fully elapsed by ``as_of``, and is null if there are none.
    """
    as_of_ts = instant(as_of)
    active_dates = F.sort_array(F.collect_set(utc_date("event_ts")))
    visitors = (
        visitor_events(filter_before(events, as_of_ts))
        .groupBy("ecid")
        .agg(
            F.get(active_dates, 0).alias("first_date"),
            F.get(active_dates, 1).alias("second_date"),
        )
    )

    def compute_return_rate(days: int) -> Column:
        horizon_elapsed = F.date_add("first_date", days) < as_of_ts.date()
        has_returned = F.datediff("second_date", "first_date") <= days
        return F.try_divide(
            F.count_if(horizon_elapsed & has_returned), F.count_if(horizon_elapsed)
        )

    return visitors.groupBy(F.trunc("first_date", "week").alias("first_week")).agg(
        F.count("*").alias("new_visitors"),
        *[compute_return_rate(days).alias(f"back_by_day_{days}") for days in horizons],
    )


def reactivations(
    events: DataFrame, as_of: Instant | None = None, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Find return visits after more than ``inactive_days`` of inactivity, with the campaign of each return."""
    return find_inactivity_gaps(
        visitor_events(filter_before(events, as_of)),
        inactive_days * DAY,
        "utm_campaign",
    ).select(
        "ecid",
        "returned_at",
        "left_at",
        F.datediff(utc_date("returned_at"), utc_date("left_at")).alias("days_away"),
        F.col("utm_campaign").alias("return_campaign"),
    )


def churn_survival(
    events: DataFrame, as_of: Instant | None = None, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Compute the Kaplan-Meier curve of visitor lifetimes per first channel. Visitors still active are censored."""
    as_of_ts = instant(as_of)
    visitors = (
        visitor_events(filter_before(events, as_of_ts))
        .groupBy("ecid")
        .agg(
            fill_unknown(F.min(timestamped_value("channel"))["value"]).alias(
                "first_channel"
            ),
            F.datediff(utc_date(F.max("event_ts")), utc_date(F.min("event_ts"))).alias(
                "lifetime_days"
            ),
            (F.max("event_ts") < days_before(as_of_ts, inactive_days)).alias(
                "has_left"
            ),
        )
    )
    lifetimes = visitors.groupBy("first_channel", "lifetime_days").agg(
        F.count_if("has_left").alias("churned"),
        F.count_if(~F.col("has_left")).alias("censored"),
    )
    channel_window = Window.partitionBy("first_channel")
    num_at_risk = F.sum(F.col("churned") + F.col("censored")).over(
        channel_window.orderBy(F.desc("lifetime_days"))
    )
    survival = F.product(1 - F.col("churned") / F.col("remaining")).over(
        channel_window.orderBy("lifetime_days")
    )
    return lifetimes.select(
        "first_channel",
        "lifetime_days",
        num_at_risk.alias("remaining"),
        "churned",
        "censored",
    ).withColumn("survival", survival)
