"""Cluster near-duplicate documents using fast similarity sketches, LSH banding and exact verification.

Documents with identical shingle sets share one representative. Representatives that share an LSH bucket are
candidate pairs, and a pair is only skipped if its documents are already known to be connected:

1. Each document is compared with its pivot, the most central document in its buckets. This resolves most of
   a large near-duplicate cluster in linear time.
2. The remaining pairs are compared in tiles of two size-bounded blocks. Each tile returns only a spanning forest.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailtally.llm.rows import limit_arrow_batch_size
from trailtally.llm.similarity_sketch import check_jaccard_similarity, sketch_block
from trailtally.llm.texts import iter_text_blocks
from trailtally.operators.graph import connected_components
from trailtally.operators.graph_blocks import local_roots
from trailtally.operators.skew import lookup_join
from trailtally.workspace import staged

BAND_ROWS = 6
BLOCK_BYTES = 2 * 2**20

# Fixed overhead added to each document's size, to keep the comparison matrices small for blocks of short texts.
_DOCUMENT_BYTES = 2**11


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_probability: float = 1e-6,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    A text's shingles are its distinct n-grams of ``shingle_words`` words, or the whole sequence if it is shorter. Texts
    match if the Jaccard similarity of their full shingle sets is at least ``threshold``. The band count is chosen so
    that the false negative rate at the threshold is at most ``miss_probability``. ``component_id`` is the smallest id
    in the connected component, and that document is kept. Null and blank texts never match. Duplicate rows get the
    same result, and a row with a null id has no component and is not kept. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or not 0 < miss_probability < 1 or shingle_words < 1:
        raise ValueError(
            "The threshold and the miss probability lie between 0 and 1, and shingles have words"
        )
    n_bands = (
        1
        if threshold == 1
        else math.ceil(math.log(miss_probability) / math.log1p(-(threshold**BAND_ROWS)))
    )

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            sketch_block(block, shingle_words, n_bands, BAND_ROWS)
            for block in iter_text_blocks(batches)
        )

    texts = limit_arrow_batch_size(docs.select(F.col("doc_id").cast("long"), "text"))
    schema = (
        "doc_id long, n_bytes long, n_shingles long, digest binary, buckets array<long>"
    )
    sketches = _with_representatives(staged(texts.mapInArrow(compute_sketches, schema)))
    members = _get_bucket_members(
        sketches.filter((F.col("doc_id") == F.col("node")) & (F.col("n_shingles") > 0))
    )
    comparison = _Comparison(
        shingle_words, Fraction(threshold).limit_denominator(10_000)
    )
    components = connected_components(
        _find_verified_edges(members, texts, comparison, block_bytes)
    )

    component_id = F.coalesce("component", "node")
    nodes = sketches.select("doc_id", "n_shingles", "node")
    return lookup_join(
        nodes, staged(components.select("node", "component")), "node", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.coalesce(F.col("doc_id") == component_id, F.lit(False)).alias("kept"),
    )


def _with_representatives(sketches: DataFrame) -> DataFrame:
    """Add a ``node`` column: the smallest id with the same shingle set, or the row's own id if its set is empty."""
    duplicate_groups = (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter(F.col("first") < F.col("last"))
    )
    representative_id = F.when(
        F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id")
    )
    return lookup_join(
        sketches, staged(duplicate_groups.drop("last")), "digest", "left"
    ).withColumn("node", representative_id)


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets with their ``centrality``, the total size of a document's buckets."""
    entries = sketches.select("doc_id", "n_bytes", F.explode("buckets").alias("bucket"))
    shared_buckets = staged(
        entries.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    centrality = F.sum("count").over(Window.partitionBy("doc_id"))
    members = lookup_join(entries, shared_buckets, "bucket").distinct()
    return staged(
        members.select("bucket", "doc_id", "n_bytes", centrality.alias("centrality"))
    )


def _assign_pivots(members: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each document a ``pivot`` and a ``slice``, a salt that limits pivot groups to about ``block_bytes``."""
    bucket_centres = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "doc_id")).alias("centre")
    )
    pivots = staged(
        lookup_join(members, staged(bucket_centres), "bucket")
        .groupBy("doc_id")
        .agg(
            F.max("centre")["doc_id"].alias("pivot"),
            (F.max("n_bytes") + _DOCUMENT_BYTES).alias("weight"),
        )
    )
    skewed_pivots = (
        pivots.groupBy("pivot")
        .agg(F.ceil(F.sum("weight") / block_bytes).alias("slices"))
        .filter("slices > 1")
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.coalesce("slices", F.lit(1)))
    return lookup_join(pivots, staged(skewed_pivots), "pivot", "left").select(
        "doc_id", "pivot", salt.alias("slice")
    )


def _find_verified_edges(
    members: DataFrame, texts: DataFrame, comparison: "_Comparison", block_bytes: int
) -> DataFrame:
    """Return edges ``(a, b)`` that give the same connected components as verifying every candidate pair."""
    assignments = _assign_pivots(members, block_bytes)
    texts = staged(
        lookup_join(texts, assignments.select("doc_id"), "doc_id", "left_semi")
    )

    non_pivots = assignments.filter(F.col("doc_id") != F.col("pivot")).withColumn(
        "tile", F.xxhash64("pivot", "slice")
    )
    pivots = non_pivots.select(
        "tile", F.col("pivot").alias("doc_id"), F.lit("left").alias("side")
    ).distinct()
    pivot_edges = staged(
        comparison.links(
            pivots.union(non_pivots.select("tile", "doc_id", F.lit("right"))), texts
        )
    )

    matched_docs = pivot_edges.select(
        F.col("a").alias("doc_id"), F.lit(True).alias("linked")
    )
    is_attached = F.coalesce("linked", F.col("doc_id") == F.col("pivot")).alias(
        "attached"
    )
    blocks = assignments.join(matched_docs, "doc_id", "left").select(
        "doc_id", F.struct("pivot", is_attached, "slice").alias("block")
    )
    member_blocks = staged(members.select("bucket", "doc_id").join(blocks, "doc_id"))
    return pivot_edges.union(
        comparison.links(_assign_comparison_tiles(member_blocks), texts)
    )


def _assign_comparison_tiles(member_blocks: DataFrame) -> DataFrame:
    """Assign each document to a tile for every block it shares a bucket with and is not yet connected to.

    Documents are grouped by ``(pivot, attached)``. Each group's slices are stored as a range, so a document is paired
    with a group once regardless of how many buckets they share, and an already connected group is never self-joined.
    """
    slice_bounds = F.min("slice").alias("first"), F.max("slice").alias("last")
    pivot_groups = staged(
        member_blocks.select("bucket", "block.*")
        .groupBy("bucket", "pivot", "attached")
        .agg(*slice_bounds)
    )
    is_connected = (
        F.col("block.attached")
        & F.col("attached")
        & (F.col("block.pivot") == F.col("pivot"))
    )
    own_block = F.col("block")
    other_block = F.struct("pivot", "attached", "slice")
    return (
        lookup_join(member_blocks, pivot_groups, "bucket")
        .filter(~is_connected)
        .groupBy("doc_id", "block", "pivot", "attached")
        .agg(F.sequence(F.min("first"), F.max("last")).alias("slices"))
        .withColumn("slice", F.explode("slices"))
        .select(
            F.xxhash64(
                F.least(own_block, other_block), F.greatest(own_block, other_block)
            ).alias("tile"),
            "doc_id",
            F.when(own_block < other_block, "left")
            .when(own_block > other_block, "right")
            .otherwise("both")
            .alias("side"),
        )
    )


class _Comparison:
    """Checks exact Jaccard similarity between the texts on the left and right sides of each tile."""

    def __init__(self, shingle_words: int, threshold: Fraction) -> None:
        self._shingle_words = shingle_words
        self._ratio = threshold

    def links(self, tile_assignments: DataFrame, texts: DataFrame) -> DataFrame:
        """Given ``(tile, doc_id, side)`` rows, link each matched document ``a`` to a root ``b`` on its tile's left side."""
        tiles = tile_assignments.join(texts, "doc_id").groupBy("tile")
        return tiles.applyInArrow(
            lambda tile: self._spanning_forest(tile), "a long, b long"
        )

    def _spanning_forest(self, tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        sides = tile["side"].to_numpy()
        left = np.flatnonzero(sides != "right")
        right = np.flatnonzero(sides != "left")
        is_similar = check_jaccard_similarity(
            tile["text"].combine_chunks(), left, right, self._shingle_words, self._ratio
        )
        rows, columns = np.nonzero(is_similar & (ids[left, None] != ids[right]))
        a = left[rows]
        b = right[columns]
        rank = (sides == "right").astype(np.int64)
        roots = local_roots(
            pa.table({"a": ids[a], "b": ids[b], "rank_a": rank[a], "rank_b": rank[b]})
        )
        return roots.filter(
            roots["node"].to_numpy() != roots["root"].to_numpy()
        ).rename_columns(["a", "b"])
