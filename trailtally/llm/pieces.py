"""An array-backed SentencePiece vocabulary and a lattice of all subword segmentations."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from trailtally.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, ranges

SPACE_MARK = "\u2581"

_UNKNOWN_SURFACE = " \u2047 "
_PROBABILITY_BITS = 32


@dataclass(frozen=True)
class PieceVocabulary:
    """Holds each piece's surface bytes and log-probability, the 256 byte fallback ids, and a trie of normal pieces."""

    surfaces: pa.Array
    log_probabilities: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    trie_moves: np.ndarray
    trie_pieces: np.ndarray

    @classmethod
    def load(cls, model_path: str) -> "PieceVocabulary":
        """Load a model that can encode any text: it needs byte fallback and normalisation that only escapes spaces.

        A BPE model stores merge ranks instead of probabilities; its pieces are weighted by Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        surfaces = {
            piece_id: model.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode()
            for piece_id in normal_ids
        }
        preserves_text = model.normalize("\ufb01  A\n") == " \ufb01  A\n".replace(
            " ", SPACE_MARK
        )
        spans_words = any(b" " in surface.lstrip(b" ") for surface in surfaces.values())
        if model.unk_id() in byte_ids or not preserves_text or spans_words:
            raise ValueError(
                "The model needs byte fallback, identity normalisation and pieces within single words"
            )

        scores = np.array([model.get_score(piece_id) for piece_id in ids], np.float64)
        if np.all(scores == np.round(scores)):
            weights = 1 / np.arange(1, len(normal_ids) + 1)
            scores[normal_ids] = np.log(weights / weights.sum())
        scores[byte_ids] = scores[normal_ids].min()
        trie = _build_trie(surfaces)
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        surfaces[model.unk_id()] = _UNKNOWN_SURFACE.encode()
        surface_array = pa.array([surfaces.get(piece_id, b"") for piece_id in ids])
        return cls(
            surface_array, scores, np.array(byte_ids, np.int32), model.unk_id(), *trie
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. Control ids are skipped; null and invalid ids map to the unknown piece."""
        flat_ids = ids.values.fill_null(-1).to_numpy()
        surfaces = self.surfaces.take(
            np.where(
                (flat_ids >= 0) & (flat_ids < len(self.surfaces)),
                flat_ids,
                self.unknown_id,
            )
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(
                ids.offsets.to_numpy(), surfaces, mask=ids.is_null()
            ),
            b"",
        )
        return pc.if_else(
            pc.starts_with(joined, " "),
            pc.binary_replace_slice(joined, 0, 1, b""),
            joined,
        )

    def matches(
        self, data: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """For each length from 1, yield the ``starts`` indices and piece ids of the matches within ``max_lengths``."""
        active, state, length = (
            np.arange(len(starts)),
            np.ones(len(starts), np.int64),
            0,
        )
        while len(active):
            state = self._transitions.take(
                state << 8 | data.take(starts + length)
            ).astype(np.int64)
            length += 1
            piece_ids = self.trie_pieces.take(state)
            matched = np.flatnonzero(piece_ids >= 0)
            yield active.take(matched), piece_ids.take(matched)
            unfinished = np.flatnonzero((state > 0) & (max_lengths > length))
            active, state, starts, max_lengths = (
                values.take(unfinished)
                for values in (active, state, starts, max_lengths)
            )

    @cached_property
    def _transitions(self) -> np.ndarray:
        """Transition table indexed by ``state * 256 + byte``. It is large and sparse, so each task builds it locally."""
        table = np.zeros(
            256 * len(self.trie_pieces), np.min_scalar_type(len(self.trie_pieces))
        )
        table[self.trie_moves] = np.arange(2, len(self.trie_pieces))
        return table


class Lattice:
    """All segmentations of a set of distinct words. A node is a position in a word; an edge is a piece starting there.

    Nodes are ordered by remaining bytes, so ids below ``len(words)`` are end-of-word nodes. The edges of node ``n``
    run from ``first_edge[n]`` up to ``first_edge[n + 1]``, longest first. ``log_chance`` is the exact log-probability
    of taking an edge, marginalised over all continuations, and ``log_others`` is that of taking any other edge.
    """

    def __init__(
        self, words: pa.BinaryArray, vocabulary: PieceVocabulary, alpha: float
    ) -> None:
        lengths = pc.binary_length(words).to_numpy().astype(np.int64)
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        longest_first = np.argsort(-lengths, kind="stable")
        level_sizes = np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1]
        level_offsets = lengths_to_offsets(level_sizes)
        remaining_bytes = np.repeat(np.arange(len(level_sizes)), level_sizes)
        rank = ranges(np.zeros_like(level_sizes), level_sizes)
        byte_offsets = np.cumsum(lengths)[longest_first][rank] - remaining_bytes
        self.words = len(words)
        self.entry = level_offsets[lengths] + np.argsort(longest_first)

        matches = vocabulary.matches(
            data, byte_offsets[self.words :], remaining_bytes[self.words :]
        )
        edge_groups = [
            (length, nodes + self.words, piece_ids)
            for length, (nodes, piece_ids) in enumerate(matches, 1)
        ]
        out_degree = np.zeros(len(byte_offsets), np.int64)
        for _, nodes, _ in edge_groups:
            out_degree[nodes] += 1
        fallback_nodes = np.flatnonzero(out_degree == 0)[self.words :]
        edge_groups.append(
            (1, fallback_nodes, vocabulary.byte_ids[data[byte_offsets[fallback_nodes]]])
        )
        out_degree[fallback_nodes] = 1

        self.first_edge = lengths_to_offsets(out_degree)
        self.piece, self.target = np.empty((2, self.first_edge[-1]), np.int32)
        write_offsets = self.first_edge[1:].copy()
        for length, nodes, piece_ids in edge_groups:
            write_offsets[nodes] = edges = write_offsets.take(nodes) - 1
            self.piece[edges] = piece_ids
            self.target[edges] = level_offsets.take(
                remaining_bytes.take(nodes) - length
            ) + rank.take(nodes)
        self._weigh(
            (alpha * vocabulary.log_probabilities)[self.piece],
            level_offsets,
            out_degree,
        )

    def edges(self, node: int) -> range:
        return range(self.first_edge[node], self.first_edge[node + 1])

    def log_others(self, edges: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore"):
            return np.log(-np.expm1(self.log_chance.take(edges)))

    def sample(
        self, nodes: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path from each node to its word's end, using only its own seed. Return flat edges and offsets."""
        active = np.arange(len(nodes))
        steps = []
        lengths = np.zeros(len(nodes), np.int64)
        while len(active):
            seeds = seeds + GOLDEN_GAMMA
            edges = self.first_edge.take(nodes)
            random_values = (mix64(seeds) >> np.uint64(64 - _PROBABILITY_BITS)).astype(
                np.uint32
            )
            to_advance = np.flatnonzero(random_values > self._cumulative.take(edges))
            while len(to_advance):
                edges[to_advance] += 1
                to_advance = to_advance[
                    random_values.take(to_advance)
                    > self._cumulative.take(edges.take(to_advance))
                ]
            steps.append((active, edges))
            lengths[active] = len(steps)
            nodes = self.target.take(edges)
            unfinished = np.flatnonzero(nodes >= self.words)
            active = active.take(unfinished)
            nodes = nodes.take(unfinished)
            seeds = seeds.take(unfinished)
        offsets = lengths_to_offsets(lengths)
        flat_edges = np.empty(offsets[-1], np.int64)
        for step, (active, edges) in enumerate(steps):
            flat_edges[offsets.take(active) + step] = edges
        return flat_edges, offsets

    def _weigh(
        self, scores: np.ndarray, level_offsets: np.ndarray, out_degree: np.ndarray
    ) -> None:
        """Sum over all continuations with the backward algorithm, then normalise edge scores into probabilities."""
        backward_scores = np.zeros(len(out_degree))
        for start, stop in zip(
            level_offsets[1:-1].tolist(), level_offsets[2:].tolist()
        ):
            edges = slice(self.first_edge[start], self.first_edge[stop])
            scores[edges] += backward_scores.take(self.target[edges])
            backward_scores[start:stop] = np.logaddexp.reduceat(
                scores[edges], self.first_edge[start:stop] - edges.start
            )
        scores -= np.repeat(backward_scores, out_degree)
        self.log_chance = scores
        # Fixed-point sums do not depend on the other words in the lattice, and integer overflow wraps harmlessly.
        quantised_probs = (np.exp(scores) * (2**_PROBABILITY_BITS - 1)).astype(
            np.uint32
        )
        prefix_sums = np.cumsum(quantised_probs, dtype=np.uint32)
        start = self.first_edge[self.words : -1]
        self._cumulative = prefix_sums - np.repeat(
            prefix_sums[start] - quantised_probs[start], out_degree[self.words :]
        )
        self._cumulative[self.first_edge[self.words + 1 :] - 1] = (
            2**_PROBABILITY_BITS - 1
        )


def _build_trie(surfaces: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the incoming transition of each state from 2 onwards, and each state's piece id (-1 if none).

    State 0 is the dead state and state 1 is the root.
    """
    transitions, piece_by_state = {}, {}
    for piece_id, surface in surfaces.items():
        state = 1
        for byte in surface:
            state = transitions.setdefault(state << 8 | byte, len(transitions) + 2)
        piece_by_state[state] = piece_id
    return np.array(list(transitions)), np.array(
        [piece_by_state.get(state, -1) for state in range(len(transitions) + 2)],
        np.int32,
    )
