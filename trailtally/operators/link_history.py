"""Point-in-time lookup of the customers linked to a browser."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailtally.functions.clock import DAY, duration_micros, time_bucket
from trailtally.operators.events import flatten_events
from trailtally.operators.keyed import get_latest_per_key
from trailtally.operators.neighbours import with_next
from trailtally.operators.profiles import flatten_profiles
from trailtally.operators.skew import ROWS_PER_SALT_BUCKET, HotKeys, salted_join
from trailtally.workspace import checkpoint_eagerly

_OPEN_END_MICROS = 2**63 - 1


def build_link_periods(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Build ``(ecid, crmid, start, end)`` periods in microseconds, each valid until the profile's next version.

    If a version is in both tables, the incoming row takes precedence. Periods for the same link may overlap.
    """
    combined = flatten_profiles(stored).withColumn("is_incoming", F.lit(False))
    combined = combined.unionByName(
        flatten_profiles(incoming).withColumn("is_incoming", F.lit(True))
    )
    versions = checkpoint_eagerly(
        get_latest_per_key(combined, ["profile_id", "updated_at"], ["is_incoming"])
    )
    return (
        with_next(versions, "profile_id", ["updated_at"], "next")
        .dropna(subset=["ecid", "crmid"])
        .groupBy(
            "ecid",
            "crmid",
            F.coalesce(F.unix_micros("next.updated_at"), F.lit(_OPEN_END_MICROS)).alias(
                "end"
            ),
        )
        .agg(F.unix_micros(F.min("updated_at")).alias("start"))
    )


def customers_at_event_time(events: DataFrame, periods: DataFrame) -> DataFrame:
    """Return one row per event and customer linked to its browser at event time, with a null ``crmid`` if none.

    Periods are first clipped to the days on which their browser has events, so each event is compared only with
    that day's links. To limit skew, a browser's events are partitioned by day, and high-volume days are salted.
    """
    day = (time_bucket("event_ts", DAY) * duration_micros(DAY)).alias("day")
    flat_events = checkpoint_eagerly(
        flatten_events(events).select("event_id", "event_ts", "ecid", day)
    )
    join_keys = ["ecid", "day"]
    daily_counts = checkpoint_eagerly(
        flat_events.groupBy(*join_keys).agg(F.count("*").alias("events"))
    )
    day_end = F.col("day") + duration_micros(DAY)
    link_window = Window.partitionBy(*join_keys, "crmid").orderBy("start", "end")
    max_previous_end = F.max("end").over(
        link_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    disjoint_periods = (
        salted_join(checkpoint_eagerly(periods), daily_counts, "ecid")
        .withColumns(
            {"start": F.greatest("start", "day"), "end": F.least("end", day_end)}
        )
        .filter(F.col("start") < F.col("end"))
        .groupBy(*join_keys, "crmid", "end")
        .agg(F.min("start").alias("start"))
        .withColumn("start", F.greatest("start", max_previous_end))
    )
    hot_keys = HotKeys(daily_counts, join_keys, F.sum("events") / ROWS_PER_SALT_BUCKET)
    salted_events = hot_keys.spread(flat_events).alias("event")
    links = hot_keys.repeat(disjoint_periods).alias("link")
    key_conditions = [
        F.col(f"event.{key}") == F.col(f"link.{key}") for key in (*join_keys, "_salt")
    ]
    event_micros = F.unix_micros("event_ts")
    joined = salted_events.join(
        links,
        [*key_conditions, event_micros >= F.col("start"), event_micros < F.col("end")],
        "left",
    )
    return joined.select("event_id", "event_ts", "event.ecid", "crmid")
