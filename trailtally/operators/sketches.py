"""Approximate aggregations using fixed-size sketches that can be merged without rescanning events."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailtally.functions.clock import Instant, micros_between, utc_date
from trailtally.functions.identity import VISITOR_NAMESPACE
from trailtally.operators.events import (
    flatten_events,
    filter_identified,
    visitor_events,
)
from trailtally.operators.sessions import SESSION_GAP, find_inactivity_gaps
from trailtally.operators.timeframe import filter_before

# A sketch has 2 ** SKETCH_PRECISION entries, for a standard error of about 0.8%.
SKETCH_PRECISION = 14

_SOURCE_TILES = 8


def daily_visitor_sketches(
    events: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of visitors and an exact event count per date and channel."""
    # Hash the visitor ID first: sketches ignore the empty string, which is a valid ID.
    return (
        visitor_events(events)
        .groupBy(utc_date("event_ts").alias("event_date"), "channel")
        .agg(
            F.hll_sketch_agg(F.xxhash64("ecid"), precision).alias("sketch"),
            F.count("*").alias("total_events"),
        )
    )


def approx_active_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly distinct visitors per channel by merging the daily sketches."""
    day = F.col("event_date")
    period_starts = {
        "day": day,
        "week": F.trunc(day, "week"),
        "month": F.trunc(day, "month"),
    }
    return (
        daily_sketches.withColumns(period_starts)
        .unpivot(
            ["channel", "sketch", "total_events"],
            list(period_starts),
            "grain",
            "period_start",
        )
        .groupBy("grain", "period_start", "channel")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_users"),
            F.sum("total_events").alias("total_events"),
        )
    )


def approx_audience_overlap(
    events: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of campaign sources.

    Each source is aggregated into one theta sketch, which avoids a visitor-level self-join. The matrix of
    source pairs is partitioned into square tiles to distribute the work across tasks without a broadcast.
    """
    audiences = (
        flatten_events(filter_identified(events, VISITOR_NAMESPACE))
        .filter(F.col("utm_source").isNotNull())
        .groupBy("utm_source")
        .agg(F.theta_sketch_agg(F.xxhash64("ecid"), precision).alias("sketch"))
        .select(
            "*",
            F.pmod(F.hash("utm_source"), _SOURCE_TILES),
            F.explode(F.lit(list(range(_SOURCE_TILES)))),
        )
    )
    left = audiences.toDF("source_a", "sketch_a", "tile_row", "tile_column")
    right = audiences.toDF("source_b", "sketch_b", "tile_column", "tile_row")
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", precision)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    return (
        left.join(right, ["tile_row", "tile_column"])
        .filter(F.col("source_a") < F.col("source_b"))
        .select(
            "source_a",
            "source_b",
            union_size.alias("approx_either"),
            F.least(intersection_size, union_size).alias("approx_both"),
        )
    )


def approx_return_gaps(
    events: DataFrame,
    as_of: Instant | None = None,
    gap: timedelta = SESSION_GAP,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of time between sessions per return channel, with a rank error of ``1 / accuracy``."""
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    gap_seconds = micros_between("left_at", "returned_at") / 1_000_000
    estimates = F.percentile_approx(gap_seconds, list(quantiles.values()), accuracy)
    return (
        find_inactivity_gaps(
            visitor_events(filter_before(events, as_of)), gap, "channel"
        )
        .groupBy("channel")
        .agg(
            F.count("*").alias("gaps"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def approx_top_referrers(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the referrer URLs that account for at least ``min_share`` of all events with a referrer.

    A frequent-items pass finds at most ``2 / min_share`` candidates, with no false negatives. A second
    pass counts only those candidates, so the long tail of rare URLs is never shuffled.
    """
    urls = flatten_events(events).select("referrer_url").dropna()
    frequent_items = urls.stat.freqItems(["referrer_url"], min_share / 2).toDF("urls")
    candidates = frequent_items.select(F.explode("urls").alias("candidate"))
    counts = (
        urls.join(
            F.broadcast(candidates), F.col("referrer_url") == F.col("candidate"), "left"
        )
        .groupBy("candidate")
        .agg(F.count("*").alias("events"))
    )
    entry = F.struct(
        F.col("candidate").alias("referrer_url"), F.col("events").alias("approx_events")
    )
    return (
        counts.agg(
            F.collect_list(entry).alias("entries"), F.sum("events").alias("total")
        )
        .select(F.inline("entries"), "total")
        .filter(
            F.col("referrer_url").isNotNull()
            & (F.col("approx_events") / F.col("total") >= min_share)
        )
        .drop("total")
    )
