"""Joins and sorts that preserve parallelism when keys are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

ROWS_PER_SALT_BUCKET = 10_000
MAX_SALT_BUCKETS = 50_000
MAX_SALTED_KEYS = 10_000
BROADCAST_SETTING = "spark.trailtally.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 32 * 2**20

_ROW_OVERHEAD_BYTES = 64


class HotKeys:
    """Detect hot keys and split them into buckets using a ``_salt`` column.

    ``num_buckets`` is an aggregate expression over each key's ``rows``, and defaults to one bucket per
    ``ROWS_PER_SALT_BUCKET`` rows. The hot-key table is broadcast and holds at most ``MAX_SALTED_KEYS``
    (key hash, bucket count) pairs. The largest keys take priority; any beyond the limit are left unsalted.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], num_buckets: Column | None = None
    ) -> None:
        num_buckets = (
            F.count("*") / ROWS_PER_SALT_BUCKET if num_buckets is None else num_buckets
        )
        self._key_hash = F.xxhash64(*keys)
        self._listed = (
            rows.groupBy(self._key_hash.alias("_key_hash"))
            .agg(F.least(F.ceil(num_buckets), F.lit(MAX_SALT_BUCKETS)).alias("_slices"))
            .filter(F.col("_slices") > 1)
            .orderBy(F.desc("_slices"), "_key_hash")
            .limit(MAX_SALTED_KEYS)
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets."""
        scalar_cols = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, AtomicType)
        ]
        # The partition ID spreads exact duplicates across buckets. Unlike a random salt, it is stable on task retry.
        row_hash = F.xxhash64(*scalar_cols, F.spark_partition_id())
        return self._with_slices(rows, "left").select(
            *rows.columns, F.pmod(row_hash, F.col("_slices")).alias("_salt")
        )

    def cut(self, rows: DataFrame, position: Column) -> DataFrame:
        """Like ``spread``, but assign salt buckets in order of ``position``, which must be in the range [0, 1)."""
        bucket_index = F.floor(position * F.col("_slices"))
        return self._with_slices(rows, "left").select(
            *rows.columns, bucket_index.alias("_salt")
        )

    def repeat(self, rows: DataFrame, hot_only: bool = False) -> DataFrame:
        """Replicate each row across all of its key's salt buckets. If ``hot_only`` is set, drop unsalted keys."""
        exploded_salt = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias(
            "_salt"
        )
        return self._with_slices(rows, "inner" if hot_only else "left").select(
            *rows.columns, exploded_salt
        )

    def _with_slices(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(
            F.broadcast(self._listed), self._key_hash == F.col("_key_hash"), how
        ).fillna({"_slices": 1})


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Join on ``key``, salting the hot keys in ``rows`` to spread them across tasks without changing the result.

    Only ``lookup`` rows with hot keys are replicated. Spark's built-in skew join optimization is not enough:
    it skips joins whose other side is an aggregate on the join key, as most lookup tables here are.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A salted join cannot keep unmatched lookup rows, as a {how} join would"
        )
    if dict(rows.dtypes)[key] != dict(lookup.dtypes)[key]:
        raise ValueError(
            f"Hot keys are recognised by their hash, so {key} needs the same type on both sides"
        )
    hot_keys = HotKeys(rows, [key], F.count("*") / rows_per_slice)
    return (
        hot_keys.spread(rows)
        .join(hot_keys.repeat(lookup), [key, "_salt"], how)
        .drop("_salt")
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the estimated uncompressed size is within the session's ``BROADCAST_SETTING``. Scans ``rows``."""
    max_bytes = int(
        rows.sparkSession.conf.get(BROADCAST_SETTING, str(MAX_BROADCAST_BYTES))
    )
    (size_bytes,) = rows.select(
        F.sum(F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES)
    ).first()
    return (size_bytes or 0) <= max_bytes


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a stored or checkpointed ``lookup`` with a broadcast join if it is small, or a salted join otherwise."""
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, how)


def sort_newest_first(rows: DataFrame, timestamp_col: str) -> DataFrame:
    """Sort globally by timestamp descending, breaking ties by partition ID so equal timestamps can span tasks."""
    return rows.orderBy(F.desc(timestamp_col), F.spark_partition_id())
