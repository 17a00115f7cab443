"""Locality-sensitive hashing for edit distance, using sampled steps of the CGK embedding.

The embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence. Each step emits the
current word and advances if a random bit, determined by the step and that word, is set. After an edit, two walks
diverge until they resynchronise, so few edits mean few differing steps. A probe is one such walk with a few
sampled steps, whose words are hashed into a window's key. Words are 64-bit hashes, which supply the random bits.
"""

from collections.abc import Hashable, Sequence
from dataclasses import dataclass

import numpy as np

from trailtally.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, ranges

SAMPLED_STEPS = 4

_CELLS_PER_KEY = 16
_CALIBRATION_TRIALS = 1000


class KeyFilter:
    """A single-hash Bloom filter for 64-bit keys, with no false negatives and few false positives."""

    def __init__(self, keys: np.ndarray) -> None:
        index_bits = (_CELLS_PER_KEY * len(keys) + 1).bit_length()
        self._shift = np.uint64(64 - index_bits)
        self._cells = np.zeros(2**index_bits, bool)
        self._cells[keys >> self._shift] = True

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        return self._cells.take((keys >> self._shift).view(np.int64))


class PackedSequences:
    """Concatenated word sequences and their unpacked hash bits, padded by ``margin`` words to keep walks in bounds."""

    def __init__(self, words: np.ndarray, offsets: np.ndarray, margin: int) -> None:
        self.offsets = offsets
        self.words = np.concatenate([words, np.zeros(margin, np.uint64)])
        byte_planes = np.ascontiguousarray(self.words.view(np.uint8).reshape(-1, 8).T)
        self.coins = [
            (byte_plane & 1 << bit) != 0
            for byte_plane in byte_planes
            for bit in range(8)
        ]

    def sequence_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def walk(self, positions: np.ndarray, bit_indices: Sequence[int]) -> np.ndarray:
        """Return the end positions of walks from ``positions``, taking one step per entry in ``bit_indices``."""
        positions = positions.copy()
        for bit_index in bit_indices:
            positions += self.coins[bit_index].take(positions)
        return positions

    def walk_all(self, bit_indices: Sequence[int]) -> np.ndarray:
        """Like ``walk``, starting from every word. Merged walks never diverge, so a mask of positions is enough."""
        occupied = np.arange(len(self.words), dtype=np.int32) < int(self.offsets[-1])
        for bit_index in bit_indices:
            advancing = occupied & self.coins[bit_index]
            occupied ^= advancing
            occupied[1:] |= advancing[:-1]
        return np.flatnonzero(occupied)


@dataclass(frozen=True)
class Probe:
    """A walk over windows of ``width`` words. Each entry in ``legs`` lists bit indices up to the next sampled step."""

    width: int
    legs: tuple[list[int], ...]

    @classmethod
    def drawn(cls, width: int, num_steps: int, rng: np.random.Generator) -> "Probe":
        sampled_steps = np.sort(
            rng.choice(num_steps, min(SAMPLED_STEPS, num_steps), replace=False)
        )
        bit_indices = np.resize(rng.permutation(64), sampled_steps[-1])
        return cls(
            width,
            tuple(
                segment.tolist()
                for segment in np.split(bit_indices, sampled_steps[:-1])
            ),
        )


class ProbeIndex:
    """An index of one probe's hash keys for every window of the given items."""

    def __init__(
        self, probe: Probe, sequences: PackedSequences, items: np.ndarray
    ) -> None:
        window_counts = np.diff(sequences.offsets)[items] - probe.width + 1
        window_items = np.repeat(items, window_counts)
        positions = ranges(sequences.offsets[items], window_counts)
        prefix_hashes = [np.uint64(0)]
        for segment in probe.legs:
            positions = sequences.walk(positions, segment)
            prefix_hashes.append(
                _extend_hashes(prefix_hashes[-1], sequences.words[positions])
            )
        in_bounds = positions < sequences.offsets[window_items + 1]
        entries = np.unique(
            np.rec.fromarrays([prefix_hashes[-1], positions], names="key,position")[
                in_bounds
            ]
        )
        self._legs = probe.legs
        self._prefixes = KeyFilter(np.unique(np.concatenate(prefix_hashes[1:])))
        self._keys = np.ascontiguousarray(entries.key)
        self._items = sequences.sequence_at(entries.position)
        self._depths = entries.position - sequences.offsets[self._items]

    def collisions(
        self, sequences: PackedSequences
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item, the walk's end position and its offset within the item for each key collision.

        Keys are computed lazily. A walk is pruned once its prefix matches no indexed key, which does not affect recall.
        """
        positions = sequences.walk_all(self._legs[0])
        keys = _extend_hashes(np.uint64(0), sequences.words.take(positions))
        for segment in self._legs[1:]:
            candidates = np.flatnonzero(self._prefixes.may_hold(keys))
            positions = sequences.walk(positions.take(candidates), segment)
            keys = _extend_hashes(
                keys.take(candidates), sequences.words.take(positions)
            )
        candidates = self._prefixes.may_hold(keys) & (positions < sequences.offsets[-1])
        start, stop = (
            np.searchsorted(self._keys, keys[candidates], side)
            for side in ("left", "right")
        )
        entries = ranges(start, stop - start)
        return (
            self._items[entries],
            np.repeat(positions[candidates], stop - start),
            self._depths[entries],
        )


def calibrate_probes(
    width: int, length: int, num_edits: int, target_recall: float, seed: int
) -> list[Probe]:
    """Sample probes until they reach ``target_recall`` on simulated items of ``length`` words with ``num_edits`` edits.

    The first probe takes too few steps to leave a window, so an exact copy is always found.
    """
    rng = np.random.default_rng([seed, width])
    originals = rng.integers(2**64, size=(_CALIBRATION_TRIALS, length), dtype=np.uint64)
    copies = [_apply_random_edits(words, num_edits, rng) for words in originals]
    items = PackedSequences(
        originals.ravel(), np.arange(_CALIBRATION_TRIALS + 1) * length, 2 * width
    )
    texts = PackedSequences(
        np.concatenate(copies),
        lengths_to_offsets([len(words) for words in copies]),
        2 * width,
    )
    probes = []
    found = np.zeros(_CALIBRATION_TRIALS, bool)
    while found.mean() < target_recall:
        # A walk advances on half of its steps on average, so it needs twice as many steps as the window has words.
        probes.append(Probe.drawn(width, 2 * width - 1 if probes else width, rng))
        item, position, _ = ProbeIndex(
            probes[-1], items, np.flatnonzero(~found)
        ).collisions(texts)
        found[item[item == texts.sequence_at(position)]] = True
    return probes


def substring_distance(pattern: Sequence[Hashable], text: Sequence[Hashable]) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text`` (Myers' bit-vector algorithm)."""
    masks: dict[Hashable, int] = {}
    for index, word in enumerate(pattern):
        masks[word] = masks.get(word, 0) | 1 << index
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) >> 1
    vp, vn = full_mask, 0
    min_distance = distance = len(pattern)
    for word in text:
        xv = masks.get(word, 0) | vn
        d0 = ((xv & vp) + vp ^ vp) | xv
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        min_distance = min(min_distance, distance)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
    return min_distance


def _extend_hashes(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (keys + words) * GOLDEN_GAMMA


def _apply_random_edits(
    words: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy of ``words`` with random deletions, substitutions and insertions, plus a short random prefix."""
    repeats = np.ones(len(words), np.int64)
    edit_positions = rng.choice(len(words), num_edits, replace=False)
    repeats[edit_positions] = rng.integers(3, size=num_edits)
    edited = np.repeat(words, repeats)
    new_indices = lengths_to_offsets(repeats)[
        edit_positions[repeats[edit_positions] > 0]
    ]
    edited[new_indices] = rng.integers(2**64, size=len(new_indices), dtype=np.uint64)
    return np.concatenate([rng.integers(2**64, size=8, dtype=np.uint64), edited])
