"""Registration, acquisition channel and sign-up funnel reports."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailtally.functions.aggregates import (
    first_registration,
    first_event_timestamp,
    last_event_timestamp,
)
from trailtally.functions.clock import (
    Instant,
    instant,
    duration_micros,
    micros_between,
    utc_date,
    utc_month,
)
from trailtally.functions.identity import VISITOR_NAMESPACE
from trailtally.functions.marketing import (
    FORM_COMPLETED,
    REGISTRATION_FORM,
    SIGNUP_PAGE,
    acquisition_channel,
    is_registration,
    is_registration_start,
    is_search_referrer,
    referrer_host,
)
from trailtally.operators.events import (
    flatten_events,
    filter_identified,
    filter_events_by_type_and_name,
    visitor_events,
)
from trailtally.operators.identity import customer_links
from trailtally.operators.neighbours import with_time_slice
from trailtally.operators.quantiles import exact_quantiles
from trailtally.operators.skew import sort_newest_first, salted_join
from trailtally.operators.timeframe import (
    filter_current_year_partition,
    filter_recent_partitions,
    trailing_window,
)
from trailtally.workspace import checkpoint_eagerly

FORM_TIMEOUT = timedelta(minutes=30)


def registrations(events: DataFrame) -> DataFrame:
    """Return the registration events of identified visitors, with UTM tags and acquisition channel."""
    return visitor_events(
        filter_events_by_type_and_name(events, FORM_COMPLETED, REGISTRATION_FORM)
    ).select(
        "event_id",
        "ecid",
        F.col("event_ts").alias("registration_ts"),
        utc_date("event_ts").alias("registration_date"),
        "referrer_url",
        "country_code",
        "device_type",
        "user_agent",
        "utm_source",
        "utm_medium",
        "utm_campaign",
        "utm_content",
        acquisition_channel(F.col("utm_medium"), F.col("referrer_url")).alias(
            "acquisition_channel"
        ),
    )


def new_user_registrations(
    events: DataFrame,
    as_of: Instant | None = None,
    days: int = 7,
    current_year_only: bool = True,
    until: Instant | None = None,
) -> DataFrame:
    """Return the registration events in a trailing window, newest first, without deduplicating.

    With ``current_year_only``, only the year partition of ``as_of`` is read, so in early January the
    result omits December registrations stored in the previous year's partition.
    """
    as_of_ts = instant(as_of)
    pruned = (
        filter_current_year_partition(events, as_of_ts)
        if current_year_only
        else filter_recent_partitions(events, as_of_ts, days)
    )
    recent = registrations(trailing_window(pruned, as_of_ts, days, until)).drop(
        "event_id"
    )
    # A global sort reads its input twice. Rebalance so it rereads the few matching rows, not the event table.
    return sort_newest_first(recent.hint("rebalance"), "registration_ts")


def acquisition_channel_summary(events: DataFrame) -> DataFrame:
    """Count registrations and registrants per month, channel, source and campaign, with their monthly share."""
    month_total = F.sum("registrations").over(Window.partitionBy("month"))
    return (
        registrations(events)
        .groupBy(
            utc_month("registration_ts").alias("month"),
            "acquisition_channel",
            "utm_source",
            "utm_campaign",
        )
        .agg(
            F.count("*").alias("registrations"),
            F.count_distinct("ecid").alias("registrants"),
        )
        .withColumn("month_share", F.col("registrations") / month_total)
    )


def registration_funnel(events: DataFrame) -> DataFrame:
    """Count visitors who viewed the sign-up page, then started, then completed the form, by month of first visit.

    Steps with equal timestamps count as in order. A visitor completes the funnel if any start falls between
    their first view and last completion, which avoids sorting their events.
    """
    flat_events = visitor_events(events)
    visitors = checkpoint_eagerly(
        flat_events.groupBy("ecid").agg(
            utc_month(F.min("event_ts")).alias("first_month"),
            first_event_timestamp(F.col("page") == SIGNUP_PAGE).alias("first_view"),
            last_event_timestamp(is_registration_start()).alias("last_start"),
            last_event_timestamp(is_registration()).alias("last_completion"),
        )
    )
    starts = (
        flat_events.filter(is_registration_start())
        .select("ecid", "event_ts")
        .distinct()
    )
    completion_counts = (
        salted_join(
            checkpoint_eagerly(starts),
            visitors.filter(F.col("last_completion") >= F.col("first_view")),
            "ecid",
        )
        .filter(
            F.col("event_ts").between(F.col("first_view"), F.col("last_completion"))
        )
        .groupBy("first_month")
        .agg(F.count_distinct("ecid").alias("completed"))
    )
    return (
        visitors.groupBy("first_month")
        .agg(
            F.count("*").alias("visitors"),
            F.count("first_view").alias("viewed"),
            F.count_if(F.col("last_start") >= F.col("first_view")).alias("started"),
        )
        .join(completion_counts, "first_month", "left")
        .fillna({"completed": 0})
    )


def campaign_conversion(
    events: DataFrame, conversion_window: timedelta = timedelta(days=7)
) -> DataFrame:
    """Count visitors each campaign reached before registration, and those who converted within ``conversion_window``.

    Time to convert is measured from a visitor's first event with the campaign; a visitor can count towards several.
    Pre-aggregation limits the window function to one row per visitor and campaign, regardless of event volume.
    """
    campaign_keys = ["utm_source", "utm_medium", "utm_campaign"]
    is_tagged = F.col("utm_campaign").isNotNull()
    first_touches = (
        visitor_events(events)
        .filter(is_tagged | is_registration())
        .groupBy("ecid", *campaign_keys)
        .agg(
            F.min("event_ts").alias("contact_ts"),
            first_event_timestamp(is_registration()).alias("registration_ts"),
        )
        .withColumn(
            "wait",
            micros_between(
                "contact_ts", F.min("registration_ts").over(Window.partitionBy("ecid"))
            ),
        )
    )
    return (
        first_touches.filter(
            is_tagged & (F.col("wait").isNull() | (F.col("wait") >= 0))
        )
        .groupBy(*campaign_keys)
        .agg(
            F.count("*").alias("reached"),
            F.count_if(F.col("wait") <= duration_micros(conversion_window)).alias(
                "converted"
            ),
        )
        .withColumn("conversion_rate", F.col("converted") / F.col("reached"))
    )


def time_to_register(events: DataFrame) -> DataFrame:
    """Compute the exact median and p90 time from first event to first registration per channel, in whole seconds."""
    durations = checkpoint_eagerly(
        visitor_events(events)
        .groupBy("ecid")
        .agg(
            F.min("event_ts").alias("first_event_ts"),
            first_registration().alias("registration"),
        )
        .filter(F.col("registration").isNotNull())
        .select(
            "registration.acquisition_channel",
            F.floor(
                micros_between("first_event_ts", "registration.event_ts") / 1_000_000
            ).alias("seconds"),
        )
    )
    return exact_quantiles(
        durations,
        "seconds",
        {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)},
        band=F.floor(F.sqrt("seconds")),
        groups=["acquisition_channel"],
    ).withColumnRenamed("size", "registrants")


def referrer_hosts(events: DataFrame) -> DataFrame:
    """Count events, visitors, registrations and organic search URL matches per referrer host."""
    url = F.col("referrer_url")
    return (
        flatten_events(filter_identified(events, VISITOR_NAMESPACE))
        .filter(url.isNotNull())
        .groupBy(referrer_host(url).alias("host"))
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("ecid").alias("visitors"),
            F.count_if(is_registration()).alias("registrations"),
            F.count_if(is_search_referrer(url)).alias("search_matches"),
        )
    )


def net_new_registrations(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Classify each distinct registration as new or a repeat.

    ``kind`` is ``same_browser`` if the same visitor registered strictly earlier, ``same_customer`` if
    another browser of a linked customer did, and ``new`` otherwise. Browsers are compared against
    each customer's earliest registration, which avoids pairwise comparisons.
    """
    distinct_registrations = checkpoint_eagerly(
        registrations(events).select("ecid", "registration_ts").distinct()
    )
    browsers = distinct_registrations.groupBy("ecid").agg(
        F.min("registration_ts").alias("browser_first")
    )
    linked = checkpoint_eagerly(salted_join(customer_links(profiles), browsers, "ecid"))
    customers = linked.groupBy("crmid").agg(
        F.min("browser_first").alias("customer_first")
    )
    customer_first_by_browser = (
        salted_join(linked, customers, "crmid")
        .groupBy("ecid")
        .agg(F.min("customer_first").alias("customer_first"))
    )
    kind = (
        F.when(F.col("browser_first") < F.col("registration_ts"), "same_browser")
        .when(F.col("customer_first") < F.col("registration_ts"), "same_customer")
        .otherwise("new")
    )
    first_registrations = browsers.join(customer_first_by_browser, "ecid", "left")
    return salted_join(distinct_registrations, first_registrations, "ecid").select(
        "ecid", "registration_ts", kind.alias("kind")
    )


def form_steps(events: DataFrame) -> DataFrame:
    """Return distinct sign-up form starts and completions as ``(ecid, event_ts, is_completion)``."""
    return (
        visitor_events(events)
        .filter(is_registration_start() | is_registration())
        .select("ecid", "event_ts", is_registration().alias("is_completion"))
        .distinct()
    )


def form_outcomes(steps: DataFrame, timeout: timedelta = FORM_TIMEOUT) -> DataFrame:
    """Match each start in ``form_steps`` to the earliest completion within ``timeout``, or flag it ``abandoned``.

    The window is partitioned by visitor and time slice. To match across slices, each partition gets
    a boundary row holding the earliest completion from any later slice.
    """
    sliced = with_time_slice(steps, "ecid", "event_ts")
    later_slices = (
        Window.partitionBy("ecid")
        .orderBy(F.desc("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_rows = (
        sliced.groupBy("ecid", "_slice")
        .agg(first_event_timestamp(F.col("is_completion")).alias("event_ts"))
        .withColumns(
            {
                "event_ts": F.min("event_ts").over(later_slices),
                "is_completion": F.lit(True),
            }
        )
        .dropna(subset="event_ts")
    )
    lookahead_window = Window.partitionBy("ecid", "_slice").orderBy(F.desc("event_ts"))
    completed_at = F.when(
        micros_between("event_ts", "next_completion") <= duration_micros(timeout),
        F.col("next_completion"),
    )
    return (
        sliced.unionByName(boundary_rows)
        .withColumn(
            "next_completion",
            first_event_timestamp(F.col("is_completion")).over(lookahead_window),
        )
        .filter(~F.col("is_completion"))
        .select(
            "ecid",
            F.col("event_ts").alias("started_at"),
            completed_at.alias("completed_at"),
            completed_at.isNull().alias("abandoned"),
        )
    )
