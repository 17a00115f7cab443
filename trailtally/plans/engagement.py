"""Jobs for active user, session and page engagement metrics."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from trailtally.functions.clock import Instant
from trailtally.incremental.activity import DailyActiveUsers
from trailtally.incremental.arrivals import ArrivalLog
from trailtally.incremental.backfill import backfill_daily_active_users
from trailtally.operators import engagement, sessions, sketches
from trailtally.plans.defaults import AS_OF, LAST_FULL_DAY, YEAR_END, YEAR_START
from trailtally.plans.locations import resolve_job_folder, load_events
from trailtally.sources.exports import publish


def daily_active_users(
    spark: SparkSession,
    data_dir: str,
    as_of: Instant | None = AS_OF,
    days: int = 30,
    until: Instant | None = None,
) -> DataFrame:
    """Count distinct visitors and total events per day, device and channel over a trailing window."""
    return engagement.daily_active_users(
        load_events(spark, data_dir), as_of, days, until
    )


def daily_active_users_backfill(
    spark: SparkSession,
    data_dir: str,
    start: date = YEAR_START,
    end: date = YEAR_END,
    redo: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the daily active users table for a closed period, one month at a time."""
    job_dir = resolve_job_folder(spark, output_dir, "daily_active_users_backfill")
    return backfill_daily_active_users(
        load_events(spark, data_dir), job_dir, start, end, redo
    )


def daily_active_users_refresh(
    spark: SparkSession,
    data_dir: str,
    built_until: Instant = YEAR_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh the daily active users table and return old and new values for each restated day.

    The first run initializes the table from rows ingested before ``built_until``.
    """
    job_dir = resolve_job_folder(spark, output_dir, "daily_active_users_refresh")
    events = load_events(spark, data_dir)
    dau_table = DailyActiveUsers(spark, job_dir)
    arrival_log = ArrivalLog(spark, job_dir)
    arrival_log.catch_up(dau_table, events, until=built_until)
    return dau_table.restated_by(arrival_log.catch_up(dau_table, events))


def active_users_subtotals(
    spark: SparkSession, data_dir: str, as_of: Instant | None = AS_OF, days: int = 30
) -> DataFrame:
    """Compute exact subtotals for the daily report, since its distinct visitor counts are not additive."""
    return engagement.active_users_subtotals(load_events(spark, data_dir), as_of, days)


def rolling_active_users(
    spark: SparkSession,
    data_dir: str,
    first_day: date = YEAR_START,
    last_day: date = LAST_FULL_DAY,
) -> DataFrame:
    """Compute exact daily, weekly and monthly active visitors and stickiness for each day."""
    return engagement.rolling_active_users(
        load_events(spark, data_dir), first_day, last_day
    )


def active_users_trend(
    spark: SparkSession,
    data_dir: str,
    first_day: date = YEAR_START,
    last_day: date = LAST_FULL_DAY,
) -> DataFrame:
    """Compare daily visitors per channel with the prior week and a four-week baseline to detect spikes and outages."""
    return engagement.active_users_trend(
        load_events(spark, data_dir), first_day, last_day
    )


def growth_accounting(
    spark: SparkSession, data_dir: str, until: Instant = YEAR_END
) -> DataFrame:
    """Break down the weekly change in active visitors into new, retained, returned and lapsed visitors."""
    return engagement.growth_accounting(load_events(spark, data_dir), until)


def heavy_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visitor IDs above the 99th percentile of event volume, which skew the other reports."""
    return engagement.heavy_visitors(load_events(spark, data_dir))


def visitor_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Return one row per session, with its entry page, exit page and registration flag."""
    return sessions.visitor_sessions(
        load_events(spark, data_dir), timedelta(minutes=gap_minutes)
    )


def landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic, bounce rate, mean session duration and registration rate per entry page."""
    return sessions.landing_pages(
        sessions.visitor_sessions(load_events(spark, data_dir))
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions and exits from each page."""
    return sessions.page_transitions(load_events(spark, data_dir))


def top_pages_by_country(
    spark: SparkSession,
    data_dir: str,
    as_of: Instant | None = AS_OF,
    days: int = 30,
    top: int = 10,
) -> DataFrame:
    """Return the pages with the most visitors in each country."""
    return sessions.top_pages_by_country(load_events(spark, data_dir), as_of, days, top)


def approx_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write visitor sketches per day and channel, and use them to estimate daily, weekly and monthly active users."""
    daily_sketches = sketches.daily_visitor_sketches(load_events(spark, data_dir))
    return sketches.approx_active_users(
        publish(
            daily_sketches, resolve_job_folder(spark, output_dir, "approx_active_users")
        )
    )
