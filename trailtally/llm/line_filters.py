"""Candidate filters for the line similarity join, implemented with Spark built-in functions only.

With each line's tokens sorted by ascending frequency, two similar lines must share a token in their short prefixes.
These candidates then go through length, positional and bitmap filters, none of which produce false negatives.
"""

import json
from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_KEY_COLUMNS = ["doc_id", "line_no"]
SUMMARY_COLUMNS = ["size", "low_bits", "high_bits"]
RARITY_BUCKETS = 2**20
LEVELS_PER_DOUBLING = 3

_BUCKETS_PER_ROW = 2**10
_BIT_MASKS = [2**bit for bit in range(63)] + [-(2**63)]


def summarise(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute the token set size, fingerprint, bitmap and prefix for each line of the normalised texts.

    Each token toggles one of the bitmap's 128 bits. Spark evaluates lambda functions and their inputs without codegen,
    so the lambdas are simple table lookups, and sets are built and sorted in separate projections that do use codegen.
    """
    rarity_levels = _array_literal(_compute_rarity_levels(texts))

    def with_rarity(token_hash: Column) -> Column:
        # Make the elements non-nullable so that Spark sorts the array without boxing.
        return F.coalesce(
            F.shiftleft(
                rarity_levels[token_hash.bitwiseAND(_long_literal(RARITY_BUCKETS - 1))],
                56,
            ).bitwiseOR(token_hash),
            _long_literal(0),
        )

    def build_bitmap(masks: list[int]) -> Column:
        mask_lookup = _array_literal(masks)
        return F.aggregate(
            "ranked",
            _long_literal(0),
            lambda acc, token_hash: acc.bitwiseXOR(
                mask_lookup[token_hash.bitwiseAND(_long_literal(127))]
            ),
        )

    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    token_hashes = F.array_except(
        F.transform(F.split("line", " "), _hash_token), F.array(_hash_token(F.lit("")))
    )
    token_sets = lines.filter(F.ltrim("line") != "").select(
        *LINE_KEY_COLUMNS, token_hashes.alias("codes")
    )
    ranked = token_sets.select(
        *LINE_KEY_COLUMNS,
        F.size("codes").cast("long").alias("size"),
        F.sort_array(F.transform("codes", with_rarity)).alias("ranked"),
    )
    prefix_size = F.expr(
        f"int(size * {threshold.denominator - threshold.numerator} div {threshold.denominator}) + 1"
    )
    return ranked.select(
        *LINE_KEY_COLUMNS,
        "size",
        build_bitmap(_BIT_MASKS + [0] * 64).alias("low_bits"),
        build_bitmap([0] * 64 + _BIT_MASKS).alias("high_bits"),
        F.xxhash64("ranked").alias("fingerprint"),
        F.transform(
            F.slice("ranked", 1, prefix_size), lambda token_hash: F.hash(token_hash)
        ).alias("prefix"),
    )


def postings_with_partners(summaries: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per prefix token that has a candidate match in another line. The semi join avoids emitting pairs.

    A line differs from any match in at most ``max_distance`` tokens. This cheap check short-circuits most comparisons.
    """
    postings = summaries.select(
        *LINE_KEY_COLUMNS,
        *SUMMARY_COLUMNS,
        F.posexplode("prefix").alias("position", "token"),
    )
    max_distance = F.col("a.size") * float((1 - threshold) / threshold) + 0.5
    is_close = (
        F.bit_count(F.col("a.low_bits").bitwiseXOR(F.col("b.low_bits"))) <= max_distance
    )
    is_different_line = (F.col("a.doc_id") != F.col("b.doc_id")) | (
        F.col("a.line_no") != F.col("b.line_no")
    )
    return postings.alias("a").join(
        postings.alias("b"),
        is_close & is_different_line & is_candidate_pair(threshold),
        "left_semi",
    )


def is_candidate_pair(threshold: Fraction) -> Column:
    """Build the join condition for postings ``a`` and ``b``. Similar lines satisfy it at their first shared token."""
    size_a, size_b = F.col("a.size"), F.col("b.size")

    def meets_min_overlap(twice_overlap: Column) -> Column:
        return twice_overlap * (threshold.numerator + threshold.denominator) >= (
            size_a + size_b
        ) * (2 * threshold.numerator)

    def hamming_distance(column_name: str) -> Column:
        return F.bit_count(
            F.col(f"a.{column_name}").bitwiseXOR(F.col(f"b.{column_name}"))
        )

    length_filter = (
        F.least(size_a, size_b) * threshold.denominator
        >= F.greatest(size_a, size_b) * threshold.numerator
    )
    position_filter = meets_min_overlap(
        2 * F.least(size_a - F.col("a.position"), size_b - F.col("b.position"))
    )
    # Each differing bit implies a token that occurs in only one of the lines (Sandes, Teodoro and Melo, 2020).
    bitmap_filter = meets_min_overlap(
        size_a + size_b - hamming_distance("low_bits") - hamming_distance("high_bits")
    )
    return (
        (F.col("a.token") == F.col("b.token"))
        & bitmap_filter
        & length_filter
        & position_filter
    )


def _long_literal(value: int) -> Column:
    return F.lit(value).cast("long")


def _array_literal(values: Iterable[int]) -> Column:
    """Build an array literal from a single JSON string, which the optimizer constant-folds before any task runs."""
    return F.from_json(
        F.lit(json.dumps(list(values), separators=(",", ":"))), "array<long>"
    )


def _hash_token(token: Column) -> Column:
    """Hash a token to 56 bits, reserving the top byte for its rarity level."""
    return F.shiftrightunsigned(F.xxhash64(token), 8)


def _compute_rarity_levels(texts: DataFrame) -> bytes:
    """Compute the log-scaled token count across all documents for each of the ``RARITY_BUCKETS`` hash buckets.

    Any global token order keeps the join exact; ordering by rarity makes it cheap. Counting per bucket gives the
    lookup table a fixed size, so each line's tokens are sorted map-side and never shuffled.
    """
    tokens = texts.select(
        F.explode(F.split(F.replace("text", F.lit("\n"), F.lit(" ")), " ")).alias(
            "token"
        )
    )
    bucket_counts = tokens.groupBy(
        _hash_token(F.col("token")).bitwiseAND(RARITY_BUCKETS - 1).alias("cell")
    ).count()
    level = F.least(F.floor(F.log2("count") * LEVELS_PER_DOUBLING), F.lit(127))
    packed_levels = bucket_counts.groupBy(
        F.floor(F.col("cell") / _BUCKETS_PER_ROW)
    ).agg(F.collect_list(F.col("cell") * 128 + level))
    levels = bytearray(RARITY_BUCKETS)
    for _, entries in packed_levels.collect():
        for entry in entries:
            levels[entry // 128] = entry % 128
    return bytes(levels)
