"""Compute lag and lead per key without putting all of a key's rows in one window partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailtally.functions.clock import HOUR, duration_micros, time_bucket
from trailtally.operators.skew import MAX_SALT_BUCKETS, HotKeys

ROWS_PER_WINDOW = 50_000


def with_time_slice(
    rows: DataFrame,
    key: str,
    timestamp_col: str,
    rows_per_window: int = ROWS_PER_WINDOW,
) -> DataFrame:
    """Add a time-ordered ``_slice`` number: one per hour, subdivided for hours in which the key is hot."""
    hourly = rows.withColumn("_hour", time_bucket(timestamp_col, HOUR))
    hot_keys = HotKeys(hourly, [key, "_hour"], F.count("*") / rows_per_window)
    sliced = hot_keys.cut(
        hourly,
        F.pmod(F.unix_micros(timestamp_col), duration_micros(HOUR))
        / duration_micros(HOUR),
    )
    return sliced.select(
        *rows.columns,
        (F.col("_hour") * MAX_SALT_BUCKETS + F.col("_salt")).alias("_slice"),
    )


def with_previous(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    name: str,
    rows_per_window: int = ROWS_PER_WINDOW,
) -> DataFrame:
    """Add the ``order_by`` columns of the key's previous row as a struct, null on its first row.

    The first ``order_by`` column must be a non-null timestamp, and together the columns must be unique within a key.
    """
    return _with_neighbour(
        with_time_slice(rows, key, order_by[0], rows_per_window),
        key,
        order_by,
        name,
        offset=1,
    )


def with_next(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    name: str,
    rows_per_window: int = ROWS_PER_WINDOW,
) -> DataFrame:
    """Like ``with_previous``, but add the ``order_by`` columns of the key's next row, null on its last row."""
    return _with_neighbour(
        with_time_slice(rows, key, order_by[0], rows_per_window),
        key,
        order_by,
        name,
        offset=-1,
    )


def _with_neighbour(
    sliced: DataFrame, key: str, order_by: Sequence[str], name: str, offset: int
) -> DataFrame:
    """Find adjacent rows within each time slice, then across slices using only each slice's first and last rows."""
    columns = sliced.drop("_slice").columns
    slice_window = Window.partitionBy(key, "_slice").orderBy(*order_by)
    key_window = Window.partitionBy(key).orderBy(*order_by)
    neighbour = F.lag(F.struct(*order_by), offset)
    annotated = sliced.withColumns(
        {
            "_inside": neighbour.over(slice_window),
            "_is_far_end": F.lag(order_by[0], -offset).over(slice_window).isNull(),
        }
    )
    has_neighbour_in_slice = F.col("_inside").isNotNull()
    interior_rows = annotated.filter(has_neighbour_in_slice).select(
        *columns, F.col("_inside").alias(name)
    )
    boundary_rows = (
        annotated.filter(~has_neighbour_in_slice | F.col("_is_far_end"))
        .withColumn(name, neighbour.over(key_window))
        .filter(~has_neighbour_in_slice)
        .select(*columns, name)
    )
    return interior_rows.unionByName(boundary_rows)
