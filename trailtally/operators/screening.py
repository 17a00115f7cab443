"""Map-side Bloom filtering of large tables, so that only candidate rows need to be shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_WORDS = 2**19


def hash_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash the key columns of each row into a single ``key_hash`` column."""
    return df.select(F.xxhash64(*keys).alias("key_hash"))


def split_by_bloom_filter(
    df: DataFrame, keys: Sequence[str], key_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``key_hashes`` and rows whose key definitely is not.

    ``key_hashes`` must come from ``hash_keys`` on keys of the same types. The hashes are broadcast as a Bloom
    filter of at most ``FILTER_WORDS`` words, regardless of their number. A more saturated filter only adds
    false positives to the first DataFrame.
    """
    build_hash = F.col("key_hash")
    probe_hash = F.xxhash64(*keys)
    bloom_filter = key_hashes.groupBy(_bloom_word_index(build_hash).alias("_word")).agg(
        F.bit_or(_bloom_bit_mask(build_hash)).alias("_bits")
    )
    probed = df.join(
        F.broadcast(bloom_filter),
        _bloom_word_index(probe_hash) == F.col("_word"),
        "left",
    )
    might_match = (
        F.col("_bits")
        .bitwiseAND(_bloom_bit_mask(probe_hash))
        .eqNullSafe(_bloom_bit_mask(probe_hash))
    )
    return probed.filter(might_match).drop("_word", "_bits"), probed.filter(
        ~might_match
    ).drop("_word", "_bits")


def _bloom_word_index(key_hash: Column) -> Column:
    return F.pmod(key_hash, FILTER_WORDS)


def _bloom_bit_mask(key_hash: Column) -> Column:
    def single_bit_mask(shift: int) -> Column:
        position = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    return (
        single_bit_mask(46)
        .bitwiseOR(single_bit_mask(52))
        .bitwiseOR(single_bit_mask(58))
    )
