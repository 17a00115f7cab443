"""Backfill past months of the daily report into a history table."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailtally.concurrency import in_parallel
from trailtally.functions.clock import (
    month_starts,
    next_month_start,
    utc_date,
    utc_month,
)
from trailtally.operators.engagement import aggregate_daily_totals, visitor_days
from trailtally.operators.timeframe import between, filter_recent_partitions
from trailtally.schemas import YEAR_COLUMN
from trailtally.sources.store import StoredTable
from trailtally.workspace import checkpoint_eagerly


def backfill_daily_active_users(
    events: DataFrame,
    folder: str,
    start: date,
    end: date,
    overwrite: bool = False,
    parallel_months: int = 4,
) -> DataFrame:
    """Backfill the daily report for ``[start, end)`` and return the stored rows for that period.

    All pending months are computed in one scan, then committed separately as ``month=<first day>``. A restarted
    run computes only the missing months; ``overwrite`` also replaces completed ones. Stored rows outside the
    period are preserved.
    """
    spark = events.sparkSession
    in_period = (F.col("event_date") >= start) & (F.col("event_date") < end)
    partitions = {
        month: StoredTable(spark, f"{folder}/month={month}")
        for month in month_starts(start, end)
    }
    target_versions = {
        month: f"{max(month, start)}_{min(next_month_start(month), end)}"
        for month in partitions
    }
    if pending_months := [
        month
        for month, table in partitions.items()
        if overwrite or table.version() != target_versions[month]
    ]:
        scan_start = max(pending_months[0], start)
        scan_end = min(next_month_start(pending_months[-1]), end)
        # Exclude rows whose partition year precedes their event year, so a month's totals do not depend on the scan range.
        pruned_events = filter_recent_partitions(events, scan_start).filter(
            F.col(YEAR_COLUMN) >= F.year(utc_date("timestamp"))
        )
        pending_events = between(pruned_events, scan_start, scan_end).filter(
            utc_month("timestamp").isin(pending_months)
        )
        totals = checkpoint_eagerly(
            aggregate_daily_totals(visitor_days(pending_events))
        )

        def commit_month(month: date) -> None:
            month_totals = totals.filter(F.trunc("event_date", "month") == month)
            table = partitions[month]
            table.replace(
                (
                    month_totals.unionByName(table.read().filter(~in_period))
                    if table.exists()
                    else month_totals
                ),
                target_versions[month],
            )

        in_parallel(spark, commit_month, pending_months, parallel_months)
    return reduce(
        DataFrame.unionByName, map(StoredTable.read, partitions.values())
    ).filter(in_period)
