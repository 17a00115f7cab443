"""Identity stitching: attribute anonymous events to the customer last signed in on the same browser."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailtally.operators.events import visitor_events
from trailtally.operators.neighbours import with_time_slice
from trailtally.operators.skew import ROWS_PER_SALT_BUCKET, HotKeys
from trailtally.workspace import checkpoint_eagerly

# Salt buckets are sized so that replicating a period's sign-ins to each bucket adds at most 10% more rows.
EVENTS_PER_REPEATED_SIGN_IN = 10


def event_identity_stitching(events: DataFrame) -> DataFrame:
    """Resolve each event's customer ID from the sign-ins on its browser.

    ``basis`` records the source of ``crmid``, in order of precedence: the event's ``own`` ID, the ``previous``
    sign-in at or before it, the ``next`` sign-in, or ``none``. Timestamp ties resolve to the smallest ``crmid``.

    The as-of join is partitioned by browser and period: one hour, or part of an hour during a burst. Each window
    partition starts with a seed row carrying state from the other periods. Periods that remain skewed because
    their events share a few timestamps are salted, and each timestamp's selected sign-in is replicated to
    every salt bucket.
    """
    flat_events = checkpoint_eagerly(
        visitor_events(events).select("event_id", "event_ts", "ecid", "crmid")
    )
    period_events = with_time_slice(
        flat_events, "ecid", "event_ts", ROWS_PER_SALT_BUCKET
    ).withColumnRenamed("_slice", "period")
    partition_keys = ["ecid", "period"]
    sign_in_ts = F.when(F.col("crmid").isNotNull(), F.col("event_ts")).alias("event_ts")
    sign_in_summary = checkpoint_eagerly(
        period_events.groupBy(*partition_keys, sign_in_ts).agg(
            F.min("crmid").alias("crmid"), F.count("*").alias("events")
        )
    )
    events_per_bucket = ROWS_PER_SALT_BUCKET + EVENTS_PER_REPEATED_SIGN_IN * F.count(
        "crmid"
    )
    hot_keys = HotKeys(
        sign_in_summary, partition_keys, F.sum("events") / events_per_bucket
    )
    sign_ins = hot_keys.repeat(
        sign_in_summary.dropna(subset="crmid").drop("events"), hot_only=True
    )
    timeline = (
        hot_keys.spread(period_events)
        .withColumn("is_event", F.lit(True))
        .unionByName(
            hot_keys.repeat(_get_period_start_customers(sign_in_summary)),
            allowMissingColumns=True,
        )
        .unionByName(sign_ins, allowMissingColumns=True)
    )
    # At equal timestamps, sign-ins sort before anonymous events, with the smallest crmid last among the sign-ins.
    period_window = Window.partitionBy(*partition_keys, "_salt").orderBy(
        "event_ts", F.desc_nulls_last("crmid")
    )
    running_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    candidates = {
        "own": F.col("crmid"),
        "previous": F.last("crmid", ignorenulls=True).over(running_window),
        "next": F.first("first_crmid").over(running_window),
    }
    basis_labels = [F.when(F.col(basis).isNotNull(), basis) for basis in candidates]
    return (
        timeline.withColumns(candidates)
        .filter("is_event")
        .select(
            "event_id",
            "event_ts",
            "ecid",
            F.coalesce(*candidates).alias("crmid"),
            F.coalesce(*basis_labels, F.lit("none")).alias("basis"),
        )
    )


def _get_period_start_customers(sign_in_summary: DataFrame) -> DataFrame:
    """Return each period's starting ``crmid`` and the browser's first ``crmid``, for browsers with any sign-in."""
    browser_window = Window.partitionBy("ecid").orderBy("period")
    earlier_periods = browser_window.rowsBetween(Window.unboundedPreceding, -1)
    all_periods = browser_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def min_crmid_by(sort_key: Column) -> Column:
        return F.min(F.when(F.col("crmid").isNotNull(), F.struct(sort_key, "crmid")))[
            "crmid"
        ]

    event_micros = F.unix_micros("event_ts")
    return (
        sign_in_summary.groupBy("ecid", "period")
        .agg(
            min_crmid_by(-event_micros).alias("latest"),
            min_crmid_by(event_micros).alias("earliest"),
        )
        .select(
            "ecid",
            "period",
            F.last("latest", ignorenulls=True).over(earlier_periods).alias("crmid"),
            F.first("earliest", ignorenulls=True)
            .over(all_periods)
            .alias("first_crmid"),
        )
        .filter(F.col("first_crmid").isNotNull())
    )
