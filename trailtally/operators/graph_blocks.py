"""Graph algorithms that each task runs locally on its own bounded block of a graph.

The functions are pickled by value, so executors need NumPy and PyArrow but not this package.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def local_roots(edges: pa.Table) -> pa.Table:
    """Map each node in the edges ``(a, b, rank_a, rank_b)`` to the lowest-ranked node in its connected component."""
    endpoints = (
        pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), dtype=np.int64)
    ranks[codes] = np.concatenate(
        [edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()]
    )
    rank_order = ranks.argsort()
    nodes = endpoints.dictionary.take(rank_order)
    pairs = rank_order.argsort()[codes].reshape(2, -1)

    root = np.arange(len(nodes))
    while pairs.size:
        np.minimum.at(root, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        pairs = root[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    return pa.table({"node": nodes, "root": nodes.take(root)})


def local_improvements(members: pa.Table) -> pa.Table:
    """Propagate the labels in ``(group, node, hops, source)`` through the groups and return those that improved."""
    nodes, groups = (
        members[name].combine_chunks().dictionary_encode() for name in ("node", "group")
    )
    node_codes = nodes.indices.to_numpy()
    group_codes = groups.indices.to_numpy()
    # Encode each label as one integer that sorts by hops, then source. Each hop adds the number of sources.
    sources = members["source"].drop_null().unique().sort()
    hop_cost, unreached = max(1, len(sources)), 2**62
    labels = pc.add(
        pc.multiply(members["hops"].cast(pa.int64()), hop_cost),
        pc.index_in(members["source"], sources),
    )
    initial_labels = np.empty(len(nodes.dictionary), np.int64)
    initial_labels[node_codes] = labels.fill_null(unreached).to_numpy()

    node_labels = initial_labels.copy()
    group_labels = np.full(len(groups.dictionary), unreached)
    node_to_groups = _Adjacency(node_codes, group_codes)
    group_to_nodes = _Adjacency(group_codes, node_codes)
    frontier = np.flatnonzero(initial_labels < unreached)
    while len(frontier):
        updated_groups = node_to_groups.relax(
            frontier, node_labels[frontier], group_labels
        )
        frontier = group_to_nodes.relax(
            updated_groups, group_labels[updated_groups] + hop_cost, node_labels
        )
    improved = np.flatnonzero(node_labels < initial_labels)
    hops, source_codes = np.divmod(node_labels[improved], hop_cost)
    columns = [
        nodes.dictionary.take(improved),
        hops.astype(np.int32),
        sources.take(source_codes),
    ]
    return pa.table(columns, ["node", "hops", "source"])


class _Adjacency:
    """A compressed adjacency list that stores edge heads sorted by tail."""

    def __init__(self, tails: np.ndarray, heads: np.ndarray) -> None:
        self._heads = heads[tails.argsort()]
        self._degrees = np.bincount(tails)
        self._ends = self._degrees.cumsum()

    def relax(
        self, tails: np.ndarray, candidates: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Relax the outgoing edges of ``tails``, updating ``labels`` in place, and return the heads that changed."""
        degrees = self._degrees[tails]
        edge_indices = np.arange(degrees.sum()) + np.repeat(
            self._ends[tails] - degrees.cumsum(), degrees
        )
        heads = self._heads[edge_indices]
        candidates = np.repeat(candidates, degrees)
        changed = np.unique(heads[candidates < labels[heads]])
        np.minimum.at(labels, heads, candidates)
        return changed
