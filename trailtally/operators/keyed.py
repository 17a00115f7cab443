"""Compare and merge tables by key. All key comparisons are null-safe.

Diffs and merges union both sides and aggregate instead of joining. This needs only one shuffle, and
partial aggregation collapses the duplicates of a hot key before that shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailtally.operators.screening import hash_keys, split_by_bloom_filter
from trailtally.operators.skew import HotKeys, fits_broadcast

_IN_SOURCE = "_in_source"


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the full row with the greatest ``order_by`` for each key."""
    latest = F.max_by(F.struct("*"), F.struct(*order_by))
    return df.groupBy(*keys).agg(latest.alias("_row")).select("_row.*")


def build_key_filter(
    batch: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a large table to the keys of a stored or checkpointed batch.

    If the keys are small enough to broadcast, the table is scanned without a shuffle. Otherwise, the rows that pass
    a Bloom filter on the keys are shuffled in a salted semi join.
    """
    batch_keys = batch.select(*keys)
    if fits_broadcast(batch_keys):
        return lambda df: _null_safe_join(
            df, F.broadcast(batch_keys), keys, "left_semi"
        )

    def salted_semi_join(df: DataFrame) -> DataFrame:
        if df.select(*keys).dtypes == batch_keys.dtypes:
            df, _ = split_by_bloom_filter(df, keys, hash_keys(batch_keys, keys))
        hot_keys = HotKeys(df, keys)
        replicated_keys = hot_keys.repeat(batch_keys.distinct())
        return _null_safe_join(
            hot_keys.spread(df), replicated_keys, [*keys, "_salt"], "left_semi"
        ).drop("_salt")

    return salted_semi_join


def anti_join_on_keys(
    df: DataFrame, excluded: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not occur in ``excluded``."""
    return _null_safe_join(df, excluded, keys, "left_anti")


def mark_unseen(batch: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``is_unseen`` to a checkpointed batch with unique keys, flagging keys missing from a much larger table."""
    seen_keys = stored.select(*keys).transform(build_key_filter(batch, keys)).distinct()
    return _null_safe_join(batch, seen_keys, keys, "left").select(
        *batch.columns, F.col("_matched").isNull().alias("is_unseen")
    )


def snapshot_diff(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key, with ``status`` MATCH (in both), NEW (source only) or MISSING (target only)."""
    combined = _union_with_source_flag(source.select(*keys), target.select(*keys))
    return combined.groupBy(*keys).agg(
        _when_present_in("MATCH", "NEW", "MISSING").alias("status")
    )


def content_diff(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Like ``snapshot_diff``, but mark matched keys whose rows differ as CHANGED and list their ``changed_columns``.

    Each side is deduplicated to the row with the greatest ``order_by`` per key. Map key order is ignored.
    """
    value_columns = [name for name in target.columns if name not in keys]
    # Maps are not comparable, so convert to a variant, which stores their keys in sorted order.
    digests = F.struct(
        *[
            F.md5(F.to_json(F.to_variant_object(F.struct(name)))).alias(name)
            for name in value_columns
        ]
    )

    def get_latest_digests(side_filter: Column) -> Column:
        return F.max_by(
            "_digests", F.when(side_filter, F.struct(*(order_by or ()), "_digests"))
        )

    source_digests = get_latest_digests(F.col(_IN_SOURCE))
    target_digests = get_latest_digests(~F.col(_IN_SOURCE))
    changed = F.concat_ws(
        ",",
        *[
            F.when(source_digests[name] != target_digests[name], name)
            for name in value_columns
        ],
    )
    status = _when_present_in(
        F.when(changed == "", "MATCH").otherwise("CHANGED"), "NEW", "MISSING"
    )
    combined = _union_with_source_flag(source, target).withColumn("_digests", digests)
    return combined.groupBy(*keys).agg(
        status.alias("status"), changed.alias("changed_columns")
    )


def keyed_upsert(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert the source rows into the target and return the result. Nothing is deleted.

    ``action`` is ``updated`` or ``created`` for keys in the source and null otherwise. Each side is
    deduplicated to the row with the greatest ``order_by`` per key; without it, keys should be unique.
    """
    if "action" in source.columns:
        raise ValueError("The tables already have a column named action")
    return _merge_by_key(source, target, keys, order_by).select(
        "_row.*", F.col("_action").alias("action")
    )


def keyed_pull(
    stored: DataFrame,
    working_copy: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert the stored rows into the working copy and return the result."""
    return _merge_by_key(stored, working_copy, keys, order_by).select("_row.*")


def _merge_by_key(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] | None,
) -> DataFrame:
    selected_row = F.max_by(
        F.struct("*"), F.struct(_IN_SOURCE, *(order_by or ()))
    ).dropFields(_IN_SOURCE)
    action = _when_present_in("updated", "created", None)
    return (
        _union_with_source_flag(source, target)
        .groupBy(*keys)
        .agg(selected_row.alias("_row"), action.alias("_action"))
    )


def _union_with_source_flag(source: DataFrame, target: DataFrame) -> DataFrame:
    return target.withColumn(_IN_SOURCE, F.lit(False)).unionByName(
        source.withColumn(_IN_SOURCE, F.lit(True))
    )


def _when_present_in(
    both: Column | str, source_only: str, target_only: str | None
) -> Column:
    return (
        F.when(F.bool_and(_IN_SOURCE), source_only)
        .when(F.bool_or(_IN_SOURCE), both)
        .otherwise(target_only)
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_key{index}" for index, key in enumerate(keys)}
    right_keys = right.select(*keys, F.lit(True)).toDF(
        *key_aliases.values(), "_matched"
    )
    return left.join(
        right_keys,
        [F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()],
        how,
    )
