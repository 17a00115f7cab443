"""Jobs that analyse visitor churn, retention and reactivation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trailtally.functions.churn import INACTIVE_DAYS
from trailtally.functions.clock import DAY, Instant, month_starts
from trailtally.incremental.activity import LastActivity
from trailtally.incremental.arrivals import ArrivalLog
from trailtally.operators import retention, scoring, sketches
from trailtally.plans.defaults import AS_OF, YEAR_END, YEAR_START
from trailtally.plans.locations import resolve_job_folder, load_events
from trailtally.sources.exports import publish


def churn_analysis(
    spark: SparkSession,
    data_dir: str,
    as_of: Instant | None = AS_OF,
    lookback_days: int = 90,
    inactive_days: int = INACTIVE_DAYS,
    until: Instant | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write recently inactive visitors with their last known page, channel and segment as input for churn models."""
    inactive_df = retention.find_inactive_visitors(
        load_events(spark, data_dir), as_of, lookback_days, inactive_days, until
    )
    return retention.sort_by_inactivity(
        publish(inactive_df, resolve_job_folder(spark, output_dir, "churn_analysis"))
    )


def churn_analysis_full_year(
    spark: SparkSession, data_dir: str, as_of: Instant | None = AS_OF
) -> DataFrame:
    """Return inactive visitors over a 365-day lookback, long enough to include the churned and deeply churned."""
    return retention.churn_analysis(
        load_events(spark, data_dir), as_of, lookback_days=365
    )


def churn_by_channel(
    spark: SparkSession, data_dir: str, as_of: Instant | None = AS_OF
) -> DataFrame:
    """Compute the churn rate and churn segment sizes by last known channel over a one-year lookback."""
    return retention.churn_by_channel(load_events(spark, data_dir), as_of)


def churn_model_dataset(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2023, 4, 1),
    last_month: date = date(2023, 11, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Write each visitor's features as of each month start, labelled by whether 60 days of inactivity followed."""
    dataset = retention.churn_model_dataset(
        load_events(spark, data_dir), month_starts(first_month, last_month + DAY)
    )
    return publish(
        dataset, resolve_job_folder(spark, output_dir, "churn_model_dataset")
    )


def churn_segment_transitions(
    spark: SparkSession, data_dir: str, start: date = YEAR_START, end: date = YEAR_END
) -> DataFrame:
    """Compute month-over-month visitor transitions between the active state and the churn segments."""
    return retention.churn_segment_transitions(load_events(spark, data_dir), start, end)


def churn_survival(
    spark: SparkSession, data_dir: str, as_of: Instant | None = AS_OF
) -> DataFrame:
    """Estimate visitor survival by first channel, treating still-active visitors as right-censored."""
    return retention.churn_survival(load_events(spark, data_dir), as_of)


def registration_cohort_retention(
    spark: SparkSession, data_dir: str, as_of: Instant | None = AS_OF
) -> DataFrame:
    """Compute monthly retention rates by registration month cohort and acquisition channel."""
    return retention.registration_cohort_retention(load_events(spark, data_dir), as_of)


def early_retention(
    spark: SparkSession, data_dir: str, as_of: Instant | None = AS_OF
) -> DataFrame:
    """Measure how many new visitors in each weekly cohort return within 1, 7 and 30 days, as an early churn signal."""
    return retention.early_retention(load_events(spark, data_dir), as_of)


def reactivations(
    spark: SparkSession,
    data_dir: str,
    as_of: Instant | None = AS_OF,
    silent_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """List each visitor reactivation after a long period of inactivity, with the campaign it is attributed to."""
    return retention.reactivations(load_events(spark, data_dir), as_of, silent_days)


def recency_frequency_scores(
    spark: SparkSession, data_dir: str, as_of: Instant | None = AS_OF
) -> DataFrame:
    """Score the past year's visitors from 1 to 5 on recency and frequency, to target retention campaigns."""
    return scoring.recency_frequency_scores(load_events(spark, data_dir), as_of)


def approx_return_gaps(
    spark: SparkSession, data_dir: str, as_of: Instant | None = AS_OF
) -> DataFrame:
    """Estimate percentiles of the time between visits per channel, to validate the 60-day churn threshold."""
    return sketches.approx_return_gaps(load_events(spark, data_dir), as_of)


def last_activity_refresh(
    spark: SparkSession,
    data_dir: str,
    built_until: Instant = YEAR_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge newly ingested events into the last-activity table, which has one row per visitor.

    The first run bootstraps the table from the rows ingested before ``built_until``.
    """
    folder = resolve_job_folder(spark, output_dir, "last_activity_refresh")
    events = load_events(spark, data_dir)
    activity_table = LastActivity(spark, folder)
    arrival_log = ArrivalLog(spark, folder)
    arrival_log.catch_up(activity_table, events, until=built_until)
    arrival_log.catch_up(activity_table, events)
    return activity_table.read()
