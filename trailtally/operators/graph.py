"""Connected components and nearest sources in graphs with long chains, hubs and giant components.

The graph is partitioned into blocks of about ``block_rows`` rows, by default the session's ``BLOCK_SETTING``. Each
task solves its block locally, like a map-side combiner, and joins propagate the results between blocks.
No node's edges or component need fit in a single task, and every iteration is staged to shared storage.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailtally.operators.graph_blocks import local_improvements, local_roots
from trailtally.operators.skew import (
    ROWS_PER_SALT_BUCKET,
    HotKeys,
    lookup_join,
    salted_join,
)
from trailtally.workspace import delete_staging_dirs, staged

BLOCK_SETTING = "spark.trailtally.graphBlockRows"
BLOCK_ROWS = 250_000

_MAX_LAYERS = 8


def connected_components(edges: DataFrame, block_rows: int | None = None) -> DataFrame:
    """Label each ``node`` in the undirected edges ``(a, b)`` with its ``component`` and the component's ``size``.

    A component is identified by its minimum node id. Use a self-loop to include an isolated node.
    """
    node_roots = _find_component_roots(
        staged(edges.select("a", "b").distinct()),
        _resolve_block_rows(edges, block_rows),
        level=0,
    )
    components = node_roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return salted_join(node_roots, components, "root").select(
        "node", "component", "size"
    )


def find_nearest_sources(
    members: DataFrame, seeds: DataFrame, block_rows: int | None = None
) -> DataFrame:
    """Return the minimum ``(hops, source)`` for each ``node`` reachable from a seed, with no hop limit.

    ``members`` holds distinct ``(group, node)`` pairs; nodes in a group are one hop apart. ``seeds`` holds the
    initial labels. A component that fits in one block converges in the first iteration.
    Larger ones continue breadth-first, and each iteration writes only the labels it improves.
    """
    active_members = _assign_blocks(members, _resolve_block_rows(members, block_rows))
    split_members = active_members.filter("divided")
    layers = [staged(_select_nearest_labels([seeds]))]
    while True:
        labels = _select_nearest_labels(layers).join(
            active_members.select("node").distinct(), "node", "left_semi"
        )
        blocks = salted_join(active_members, labels, "node", "left").groupBy("block")
        layers.append(
            staged(
                blocks.applyInArrow(
                    local_improvements, "node string, hops int, source string"
                )
            )
        )
        frontier = lookup_join(
            split_members, layers[-1].select("node"), "node", "left_semi"
        ).select("group")
        active_members = staged(split_members.join(frontier, "group", "left_semi"))
        if active_members.isEmpty():
            return _select_nearest_labels(layers)
        if len(layers) > _MAX_LAYERS:
            compacted = staged(_select_nearest_labels(layers[2:]))
            delete_staging_dirs(*layers[2:])
            layers[2:] = [compacted]


def _find_component_roots(edges: DataFrame, block_rows: int, level: int) -> DataFrame:
    """Map each node to its component's ``root`` using randomised contraction.

    Each node merges into the lowest-ranked node it is connected to within any block. Ranks are rehashed
    at each level, so at least a quarter of the nodes are expected to be eliminated, regardless of topology
    (Boegeholz, Brand and Todor, In-database connected component analysis, 2020).
    """

    def rank(node_col: str) -> Column:
        return F.xxhash64(F.lit(level), node_col)

    num_blocks = _count_blocks(edges, block_rows)
    # Edges from one node share a block unless that node is a hub, so most small components stay together.
    hubs = HotKeys(edges, ["a"], F.count("*") / min(block_rows, ROWS_PER_SALT_BUCKET))
    node_type = dict(edges.dtypes)["a"]
    block_roots = staged(
        hubs.spread(edges)
        .withColumns({"rank_a": rank("a"), "rank_b": rank("b")})
        .withColumn("block", F.pmod(F.xxhash64("a", "_salt"), num_blocks))
        .groupBy("block")
        .applyInArrow(local_roots, f"node {node_type}, root {node_type}")
    )
    delete_staging_dirs(edges)
    if num_blocks == 1:
        return block_roots

    # A node has at most one root per block, which bounds the size of the collected sets.
    lowest_root = F.min_by("root", F.struct(rank("root"), "root"))
    merges = staged(
        block_roots.groupBy("node").agg(
            lowest_root.alias("merged"), F.collect_set("root").alias("roots")
        )
    )
    merge_targets = merges.select("node", "merged")
    root_edges = merges.select("merged", F.explode("roots").alias("root")).distinct()
    contracted_edges = staged(
        salted_join(root_edges, merge_targets.toDF("root", "merged_root"), "root")
        .select(
            F.least("merged", "merged_root").alias("a"),
            F.greatest("merged", "merged_root").alias("b"),
        )
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )
    roots = _find_component_roots(contracted_edges, block_rows, level + 1)
    resolved = lookup_join(
        merge_targets, roots.toDF("merged", "root"), "merged", "left"
    )
    result = staged(resolved.select("node", F.coalesce("root", "merged").alias("root")))
    delete_staging_dirs(block_roots, merges, roots)
    return result


def _assign_blocks(members: DataFrame, block_rows: int) -> DataFrame:
    """Assign each group to one ``block``, splitting only components over ``block_rows`` rows (flagged ``divided``)."""
    anchored = staged(
        members.withColumn("anchor", F.min("node").over(Window.partitionBy("group")))
    )
    num_blocks = _count_blocks(anchored, block_rows)
    components = connected_components(
        anchored.select(F.col("anchor").alias("a"), F.col("node").alias("b")),
        block_rows,
    )
    labelled = staged(
        salted_join(
            anchored,
            components.select(F.col("node").alias("anchor"), "component"),
            "anchor",
        )
    )
    split_counts = labelled.groupBy("component").agg(
        F.ceil(F.count("*") / block_rows).alias("parts")
    )
    split_index = F.pmod(F.xxhash64("group"), F.col("parts"))
    return staged(
        salted_join(labelled, split_counts, "component").select(
            "group",
            "node",
            F.pmod(F.hash("component") + split_index, num_blocks).alias("block"),
            (F.col("parts") > 1).alias("divided"),
        )
    )


def _select_nearest_labels(layers: list[DataFrame]) -> DataFrame:
    labels = reduce(DataFrame.unionByName, layers)
    return (
        labels.groupBy("node")
        .agg(F.min(F.struct("hops", "source")).alias("best"))
        .select("node", "best.*")
    )


def _resolve_block_rows(df: DataFrame, block_rows: int | None) -> int:
    return block_rows or int(df.sparkSession.conf.get(BLOCK_SETTING, str(BLOCK_ROWS)))


def _count_blocks(df: DataFrame, block_rows: int) -> int:
    return max(1, math.ceil(df.count() / block_rows))
