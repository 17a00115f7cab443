"""Compute exact quantiles without sorting or buffering a whole group in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, Fraction],
    band: Column,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Return each group's ``size`` N and, for each named quantile, the value at rank ``ceil(quantile * N)``.

    ``band`` is an order-preserving bucketing of the value, such as a timestamp truncated to the hour. Cumulative
    counts are computed within each band and across the band totals, so a window partition holds either the
    distinct values of one band or one row per band. Values and group keys must not be null.
    """
    histogram = (
        df.groupBy(*groups, value_col)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_band", band)
    )
    group_window = Window.partitionBy(*groups)
    band_offsets = (
        histogram.groupBy(*groups, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .select(
            *groups,
            "_band",
            (F.sum("_rows").over(group_window.orderBy("_band")) - F.col("_rows")).alias(
                "_below_band"
            ),
            F.sum("_rows").over(group_window).alias("size"),
        )
    )
    band_window = Window.partitionBy(*groups, "_band").orderBy(value_col)
    ranked = histogram.join(band_offsets, [*groups, "_band"]).withColumn(
        "_position", F.col("_below_band") + F.sum("_rows").over(band_window)
    )

    def get_quantile_value(quantile: Fraction) -> Column:
        reaches_quantile = (
            F.col("_position") * quantile.denominator
            >= F.col("size") * quantile.numerator
        )
        return F.min(F.when(reaches_quantile, F.col(value_col)))

    return ranked.groupBy(*groups).agg(
        F.max("size").alias("size"),
        *[
            get_quantile_value(quantile).alias(name)
            for name, quantile in quantiles.items()
        ],
    )
