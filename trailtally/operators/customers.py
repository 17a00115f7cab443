"""Customer-level activity across all browsers linked through profiles.

Events are aggregated per browser before joining to the identity links. The customer id on the event is ignored.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailtally.functions.aggregates import first_event_timestamp, last_observation
from trailtally.functions.churn import INACTIVE_DAYS, fill_unknown
from trailtally.functions.clock import (
    Instant,
    days_before,
    days_inactive,
    instant,
    utc_date,
)
from trailtally.functions.identity import VISITOR_NAMESPACE
from trailtally.functions.marketing import is_registration
from trailtally.operators.engagement import visitor_days
from trailtally.operators.events import (
    flatten_events,
    filter_identified,
    visitor_events,
)
from trailtally.operators.identity import customer_links
from trailtally.operators.retention import get_last_seen, churn_segment_at
from trailtally.operators.skew import lookup_join, salted_join
from trailtally.operators.timeframe import filter_before, pruned_window
from trailtally.workspace import checkpoint_eagerly


def daily_active_customers(
    events: DataFrame,
    profiles: DataFrame,
    as_of: Instant | None = None,
    days: int = 30,
    until: Instant | None = None,
) -> DataFrame:
    """Count active visitors, linked visitors and their customers per date in a trailing window."""
    active_days = checkpoint_eagerly(
        visitor_days(pruned_window(events, as_of, days, until), dimensions=()).drop(
            "events"
        )
    )
    linked_counts = (
        salted_join(customer_links(profiles), active_days, "ecid")
        .groupBy("event_date")
        .agg(
            F.count_distinct("ecid").alias("linked_visitors"),
            F.count_distinct("crmid").alias("customers"),
        )
    )
    return (
        active_days.groupBy("event_date")
        .agg(F.count("*").alias("visitors"))
        .join(linked_counts, "event_date", "left")
        .fillna({"linked_visitors": 0, "customers": 0})
        .withColumn("match_rate", F.col("linked_visitors") / F.col("visitors"))
    )


def aggregate_customer_days(events: DataFrame, links: DataFrame) -> DataFrame:
    """Return the event count and latest timestamp per customer and date, given distinct ``(ecid, crmid)`` links."""
    browser_days = checkpoint_eagerly(
        visitor_events(events)
        .groupBy("ecid", utc_date("event_ts").alias("event_date"))
        .agg(
            F.count("*").alias("total_events"), F.max("event_ts").alias("last_event_ts")
        )
    )
    return merge_customer_days(lookup_join(links, browser_days, "ecid"))


def merge_customer_days(customer_days: DataFrame) -> DataFrame:
    """Merge partial ``aggregate_customer_days`` results computed from disjoint sets of events."""
    return customer_days.groupBy("crmid", "event_date").agg(
        F.sum("total_events").alias("total_events"),
        F.max("last_event_ts").alias("last_event_ts"),
    )


def customer_churn(
    events: DataFrame, profiles: DataFrame, as_of: Instant | None = None
) -> DataFrame:
    """Assign each linked customer a churn segment by their latest event on any browser, or ``never_seen`` if none."""
    as_of_ts = instant(as_of)
    last_event_ts = F.col("last_event_ts")
    return (
        salted_join(
            customer_links(profiles),
            get_last_seen(filter_before(events, as_of_ts)),
            "ecid",
            "left",
        )
        .groupBy("crmid")
        .agg(
            F.count("*").alias("browsers"),
            F.count_if(last_event_ts >= days_before(as_of_ts, INACTIVE_DAYS)).alias(
                "active_browsers"
            ),
            F.max(last_event_ts).alias("last_event_ts"),
        )
        .withColumns(
            {
                "days_inactive": days_inactive(as_of_ts, last_event_ts),
                "churn_segment": churn_segment_at(
                    as_of_ts, last_event_ts, "never_seen"
                ),
            }
        )
    )


def customer_summary(
    events: DataFrame, profiles: DataFrame, as_of: Instant | None = None
) -> DataFrame:
    """Return one row per linked customer with their activity, first registration and last known channel."""
    browsers = (
        visitor_events(filter_before(events, as_of))
        .groupBy("ecid")
        .agg(
            F.count("*").alias("events"),
            F.collect_set(utc_date("event_ts")).alias("dates"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
            first_event_timestamp(is_registration()).alias("registration_ts"),
            last_observation("channel").alias("channel"),
        )
    )
    link_days = salted_join(customer_links(profiles), browsers, "ecid", "left").select(
        "*", F.posexplode_outer("dates").alias("position", "event_date")
    )
    is_first_link_row = F.coalesce("position", F.lit(0)) == 0
    return link_days.groupBy("crmid").agg(
        F.count_if(is_first_link_row).alias("browsers"),
        F.coalesce(F.sum(F.when(is_first_link_row, F.col("events"))), F.lit(0)).alias(
            "total_events"
        ),
        F.size(F.collect_set("event_date")).cast("long").alias("active_days"),
        F.min("first_event_ts").alias("first_event_ts"),
        F.max("last_event_ts").alias("last_event_ts"),
        F.min("registration_ts").alias("registration_ts"),
        fill_unknown(F.max("channel")["value"]).alias("last_channel"),
    )


def cross_device_overlap(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """For every pair of device types that share a customer, count the customers on each type and on both.

    Customers are first counted per distinct set of device types. Only those few sets are exploded
    into pairs, so the fan-out does not grow with the number of customers or browsers.
    """
    browser_devices = (
        flatten_events(filter_identified(events, VISITOR_NAMESPACE))
        .select("ecid", "device_type")
        .dropna()
        .distinct()
    )
    device_sets = (
        salted_join(customer_links(profiles), browser_devices, "ecid")
        .groupBy("crmid")
        .agg(F.sort_array(F.collect_set("device_type")).alias("devices"))
        .groupBy("devices")
        .agg(F.count("*").alias("customers"))
    )
    pair_counts = (
        device_sets.withColumn("device_a", F.explode("devices"))
        .withColumn("device_b", F.explode("devices"))
        .groupBy("device_a", "device_b")
        .agg(F.sum("customers").alias("customers_both"))
    )
    device_total = F.max(
        F.when(F.col("device_a") == F.col("device_b"), F.col("customers_both"))
    )
    return pair_counts.select(
        "device_a",
        "device_b",
        device_total.over(Window.partitionBy("device_a")).alias("customers_a"),
        device_total.over(Window.partitionBy("device_b")).alias("customers_b"),
        "customers_both",
    ).filter(F.col("device_a") < F.col("device_b"))
