"""Prune a large stored table to the date ranges that a batch can affect."""

import operator
from collections.abc import Iterable, Sequence
from datetime import timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailtally.functions.clock import DAY, duration_micros, timestamp_literal, utc_date
from trailtally.operators.keyed import mark_unseen
from trailtally.workspace import checkpoint_eagerly

MAX_RANGES = 16


class AffectedDateRanges:
    """Up to ``MAX_RANGES`` date ranges covering a batch, used as literal predicates to skip files and row groups.

    With a single min/max range, one outlier timestamp from 1970 would force a full table scan.
    """

    def __init__(self, rows: DataFrame, date: Column | str) -> None:
        days = sorted(
            day
            for (day,) in rows.select(F.unix_date(date)).dropna().distinct().collect()
        )
        gaps = [(left, right) for left, right in pairwise(days) if right - left > 1]
        largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
        bounds = sorted(
            [*days[:1], *(day for gap in largest_gaps for day in gap), *days[-1:]]
        )
        self.ranges = list(zip(bounds[::2], bounds[1::2], strict=True))

    def include(self, date: str) -> Column:
        """Return a predicate that is true when the ``date`` column falls in any range."""
        return _any_of(
            F.col(date).between(
                F.date_from_unix_date(F.lit(first_day)),
                F.date_from_unix_date(F.lit(last_day)),
            )
            for first_day, last_day in self.ranges
        )

    def overlap(
        self,
        start_col: str,
        end_col: str | None = None,
        margin: timedelta = timedelta(),
    ) -> Column:
        """Return a predicate that is true when the timestamp or interval is within ``margin`` of any range."""
        return _any_of(
            (
                F.col(end_col or start_col)
                >= timestamp_literal(duration_micros(first_day * DAY - margin))
            )
            & (
                F.col(start_col)
                < timestamp_literal(duration_micros((last_day + 1) * DAY + margin))
            )
            for first_day, last_day in self.ranges
        )


def filter_new_rows(
    rows: DataFrame, existing_df: DataFrame, keys: Sequence[str], timestamp: str | None
) -> DataFrame:
    """Return the ``rows``, assumed unique by ``keys``, that are not already in ``existing_df``.

    If given, ``timestamp`` names a column that is constant per key; only its dates in ``rows`` are then searched.
    """
    rows = checkpoint_eagerly(rows)
    if timestamp is not None:
        existing_df = existing_df.filter(
            AffectedDateRanges(rows, utc_date(timestamp)).overlap(timestamp)
        )
    return mark_unseen(rows, existing_df, keys).filter("is_unseen").drop("is_unseen")


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))
