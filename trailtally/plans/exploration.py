"""Exploratory jobs that each run one step of the standard analyses on a full table.

Use them to debug a report metric: which rows pass a filter, which ID was extracted, or which churn
band an inactivity period falls into.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailtally.functions.aggregates import last_non_null_value
from trailtally.functions.churn import (
    AT_RISK_MAX_DAYS,
    CHURNED_MAX_DAYS,
    INACTIVE_DAYS,
    churn_segment,
    fill_unknown,
)
from trailtally.functions.clock import (
    DAY,
    Instant,
    days_inactive,
    instant,
    as_of_literals,
    shift_timestamp,
    utc_date,
    utc_year,
)
from trailtally.functions.identity import (
    CUSTOMER_NAMESPACE,
    EMAIL_NAMESPACE,
    VISITOR_NAMESPACE,
    identity_id,
    identity_is_primary,
    identity_link_columns,
)
from trailtally.functions.marketing import (
    FORM_COMPLETED,
    REGISTRATION_FORM,
    SEARCH_MARKER,
    acquisition_channel,
)
from trailtally.operators.events import (
    event_preview,
    flatten_events,
    flatten_fields,
    filter_identified,
    filter_events_by_type_and_name,
    visitor_events,
)
from trailtally.operators.profiles import flatten_profiles
from trailtally.operators.retention import inactive_since, last_activity, get_last_seen
from trailtally.operators.skew import sort_newest_first
from trailtally.operators.timeframe import (
    filter_current_year_partition,
    filter_recent_partitions,
    pruned_window,
    trailing_window,
)
from trailtally.plans.defaults import AS_OF
from trailtally.plans.locations import load_events, load_profiles
from trailtally.schemas import EXTENSION


def event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all events with the declared schema and flatten them to one column per leaf field."""
    return flatten_events(load_events(spark, data_dir), "ingested_at")


def profile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the profile export with the declared schema and extract the first ID in each namespace."""
    return flatten_profiles(load_profiles(spark, data_dir))


def event_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's page, country, user agent and campaign from the nested structs."""
    fields = {
        "event_id": "_id",
        "page": "web.webPageDetails.name",
        "country_code": "placeContext.geo.countryCode",
        "user_agent": "environment.browserDetails.userAgent",
        "utm_campaign": f"{EXTENSION}.marketing.utmCampaign",
    }
    return flatten_fields(load_events(spark, data_dir), fields)


def event_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visitor ID, customer ID and email from each event's identity map."""
    return load_events(spark, data_dir).select(
        F.col("_id").alias("event_id"), *identity_link_columns()
    )


def primary_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary flag of the first ID in each namespace for every profile row."""
    flags = {
        "is_primary_ecid": VISITOR_NAMESPACE,
        "is_primary_crmid": CUSTOMER_NAMESPACE,
        "is_primary_email": EMAIL_NAMESPACE,
    }
    columns = [
        identity_is_primary(namespace).alias(name) for name, namespace in flags.items()
    ]
    return load_profiles(spark, data_dir).select(
        "profile_id", identity_id(VISITOR_NAMESPACE).alias("ecid"), *columns
    )


def recent_events(
    spark: SparkSession, data_dir: str, as_of: Instant | None = AS_OF, days: int = 30
) -> DataFrame:
    """Return the events in a trailing window, including those with future timestamps."""
    return _listed(trailing_window(load_events(spark, data_dir), as_of, days))


def recent_partitions(
    spark: SparkSession, data_dir: str, as_of: Instant | None = AS_OF, days: int = 30
) -> DataFrame:
    """Return all events in the year partitions scanned for a trailing window."""
    return _listed(filter_recent_partitions(load_events(spark, data_dir), as_of, days))


def current_year_events(
    spark: SparkSession, data_dir: str, as_of: Instant | None = AS_OF
) -> DataFrame:
    """Return the events in the ``as_of`` year partition."""
    return _listed(filter_current_year_partition(load_events(spark, data_dir), as_of))


def signed_in_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that have both a visitor ID and a customer ID."""
    return _listed(
        filter_identified(
            load_events(spark, data_dir), VISITOR_NAMESPACE, CUSTOMER_NAMESPACE
        ),
        "crmid",
    )


def matching_events(
    spark: SparkSession,
    data_dir: str,
    event_type: str = FORM_COMPLETED,
    event_name: str = REGISTRATION_FORM,
) -> DataFrame:
    """Return the events with the given type and name, including anonymous events."""
    return _listed(
        filter_events_by_type_and_name(
            load_events(spark, data_dir), event_type, event_name
        )
    )


def inactive_visitors(
    spark: SparkSession,
    data_dir: str,
    as_of: Instant | None = AS_OF,
    days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Return the visitors last seen more than ``days`` days before ``as_of``, with no lookback limit."""
    return inactive_since(get_last_seen(load_events(spark, data_dir)), as_of, days)


def churn_candidates(
    spark: SparkSession, data_dir: str, as_of: Instant | None = AS_OF, days: int = 90
) -> DataFrame:
    """Return the input to churn segmentation: the last activity of inactive visitors in the lookback window."""
    as_of_ts = instant(as_of)
    events = load_events(spark, data_dir)
    return (
        events.transform(pruned_window, as_of_ts, days)
        .transform(last_activity)
        .transform(inactive_since, as_of_ts)
    )


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by date, device and channel, including null grouping keys and anonymous events."""
    flat_df = flatten_events(load_events(spark, data_dir))
    grouped = flat_df.groupBy(
        utc_date("event_ts").alias("event_date"), "device_type", "channel"
    )
    return grouped.agg(F.count("*").alias("total_events"))


def visitor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact all-time distinct visitor counts by device and channel."""
    flat_df = flatten_events(load_events(spark, data_dir))
    return flat_df.groupBy("device_type", "channel").agg(
        F.count_distinct("ecid").alias("unique_users")
    )


def field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null values by event type for each field that reports depend on."""
    non_null_counts = [
        F.count(field).alias(f"with_{field}")
        for field in ("event_ts", "ecid", "page", "channel")
    ]
    return (
        flatten_events(load_events(spark, data_dir))
        .groupBy("event_type")
        .agg(F.count("*").alias("events"), *non_null_counts)
    )


def visitors_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's latest event timestamp."""
    return get_last_seen(load_events(spark, data_dir))


def last_known_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's last non-null page, channel and country, which may come from different events."""
    latest_values = [
        last_non_null_value(field).alias(f"last_{field}")
        for field in ("page", "channel", "country_code")
    ]
    return (
        visitor_events(load_events(spark, data_dir)).groupBy("ecid").agg(*latest_values)
    )


def events_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all events by descending timestamp, which surfaces future timestamps caused by client clock skew."""
    return sort_newest_first(_listed(load_events(spark, data_dir)), "event_ts")


def busiest_groups_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event counts sorted by date and then by count, both descending."""
    return event_counts(spark, data_dir).orderBy(
        F.desc("event_date"), F.desc("total_events")
    )


def earliest_events_of_year(
    spark: SparkSession, data_dir: str, as_of: Instant | None = AS_OF, n: int = 10
) -> DataFrame:
    """Return the ``n`` earliest events in the ``as_of`` year partition as a deterministic preview."""
    return event_preview(load_events(spark, data_dir), as_of, n, earliest=True)


def event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its UTC reporting date."""
    return _listed(load_events(spark, data_dir)).withColumn(
        "event_date", utc_date("event_ts")
    )


def event_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's UTC year alongside its partition year."""
    return _listed(load_events(spark, data_dir)).withColumn(
        "event_year", utc_year("event_ts")
    )


def events_around_clock(
    spark: SparkSession, data_dir: str, as_of: Instant | None = AS_OF
) -> DataFrame:
    """Count the events before ``as_of``, at or after it, and on the same UTC date, per year partition."""
    now, today = as_of_literals(as_of)
    return (
        flatten_events(load_events(spark, data_dir))
        .groupBy("partition_year")
        .agg(
            F.count_if(F.col("event_ts") < now).alias("past_events"),
            F.count_if(F.col("event_ts") >= now).alias("future_events"),
            F.count_if(utc_date("event_ts") == today).alias("events_today"),
        )
        .withColumns({"clock_ts": now, "clock_date": today})
    )


def lookback_starts(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Return the start of each event's lookback window as a timestamp and as a date."""
    return _listed(load_events(spark, data_dir)).withColumns(
        {
            "lookback_ts": shift_timestamp("event_ts", -days * DAY),
            "lookback_date": F.date_sub(utc_date("event_ts"), days),
        }
    )


def visitor_silence(
    spark: SparkSession, data_dir: str, as_of: Instant | None = AS_OF
) -> DataFrame:
    """Compute the calendar days since each visitor was last seen; negative if that date is in the future."""
    return get_last_seen(load_events(spark, data_dir)).withColumn(
        "days_inactive", days_inactive(as_of, "last_event_ts")
    )


def reported_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's last activity as shown in churn reports: null channels are filled, null pages are not."""
    return last_activity(load_events(spark, data_dir)).withColumn(
        "last_channel", fill_unknown("last_channel")
    )


def referrer_matches(
    spark: SparkSession, data_dir: str, pattern: str = f"%{SEARCH_MARKER}%"
) -> DataFrame:
    """Flag events whose referrer matches a case-sensitive LIKE pattern. A null referrer yields null."""
    events = _listed(load_events(spark, data_dir), "referrer_url")
    return events.withColumn("matches", F.col("referrer_url").like(pattern))


def missing_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag events with a null referrer, which can count as direct traffic. Empty strings are not flagged."""
    events = _listed(load_events(spark, data_dir), "referrer_url")
    return events.withColumn("is_missing", F.col("referrer_url").isNull())


def silence_bands(
    spark: SparkSession, data_dir: str, as_of: Instant | None = AS_OF
) -> DataFrame:
    """Flag whether each visitor's days of inactivity fall in the at-risk or churned band (inclusive bounds)."""
    days = F.col("days_inactive")
    return visitor_silence(spark, data_dir, as_of).withColumns(
        {
            "in_at_risk_band": days.between(INACTIVE_DAYS, AT_RISK_MAX_DAYS),
            "in_churned_band": days.between(AT_RISK_MAX_DAYS + 1, CHURNED_MAX_DAYS),
        }
    )


def event_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's acquisition channel with the UTM medium and referrer it is derived from."""
    events = _listed(load_events(spark, data_dir), "utm_medium", "referrer_url")
    return events.withColumn(
        "acquisition_channel",
        acquisition_channel(F.col("utm_medium"), F.col("referrer_url")),
    )


def inactive_visitor_segments(
    spark: SparkSession, data_dir: str, as_of: Instant | None = AS_OF
) -> DataFrame:
    """Assign a churn segment to every inactive visitor, with no lookback limit."""
    as_of_ts = instant(as_of)
    inactive_df = inactive_since(visitor_silence(spark, data_dir, as_of_ts), as_of_ts)
    return inactive_df.withColumn(
        "churn_segment", churn_segment(F.col("days_inactive"))
    )


def _listed(events: DataFrame, *extra_columns: str) -> DataFrame:
    return flatten_events(events).select(
        "event_id", "event_ts", "partition_year", "ecid", *extra_columns
    )
