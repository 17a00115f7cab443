"""Split a partition's texts into small blocks, and tokenise blocks into words or characters."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from trailtally.llm.arrays import mix64, lengths_to_offsets, ranges

BLOCK_BYTES = 2**20


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts totalling at most ``block_bytes``. An oversized text gets its own block."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column to keep intermediate arrays small."""
    for batch in batches:
        for block_slice in iter_block_slices(batch["text"], block_bytes):
            yield batch[block_slice]


@dataclass(frozen=True)
class Words:
    """A block of texts tokenised on ASCII whitespace, with ASCII letters lowercased. Null texts have no words."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        encoded = word_lists.values.dictionary_encode()
        ids = encoded.indices.to_numpy().astype(np.int64)
        offsets = word_lists.offsets.to_numpy().astype(np.int64)
        # Drop the empty tokens produced by leading or trailing whitespace.
        empty_indices = np.flatnonzero(ids == encoded.dictionary.index("").as_py())
        return cls(
            encoded.dictionary,
            np.delete(ids, empty_indices),
            offsets - np.searchsorted(empty_indices, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def shingle_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each ``width``-word shingle, stable across blocks, and per-text offsets."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        return self._shingles(
            hashes[self.ids], width, lambda prefix, word: mix64(prefix) + word
        )

    def shingle_ids(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Like ``shingle_hashes``, but return compact, collision-free ids that are only valid within this block."""
        base = len(self.vocabulary) + 1

        def encode_pair(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
            return (
                pa.array(prefix * base + word)
                .dictionary_encode()
                .indices.to_numpy()
                .astype(np.int64)
            )

        return self._shingles(self.ids + 1, width, encode_pair)

    def _shingles(
        self, codes: np.ndarray, width: int, combine: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build shingles. A text shorter than ``width`` words is zero-padded to one shingle; an empty text has none."""
        shingle_counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        starts = ranges(self.offsets[:-1], shingle_counts)
        ends = np.repeat(self.offsets[1:], shingle_counts)
        shingles = codes[starts]
        for step in range(1, width):
            shingles = combine(
                shingles,
                codes.take(starts + step, mode="clip") * (starts + step < ends),
            )
        return shingles, lengths_to_offsets(shingle_counts)


def to_lowercase_code_points(
    texts: pa.Array, predicate: Callable[[str], bool]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercase code points of a block and per-text offsets.

    Characters that fail ``predicate`` are mapped to zero, and each text is padded with a zero at both ends.
    """
    padded = [f"\0{text or ''}\0" for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.int64
    )
    alphabet = np.flatnonzero(np.bincount(code_points))
    lowercase_map = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    lowercase_map[alphabet] = [
        ord(char.lower()[0]) if predicate(char) else 0 for char in map(chr, alphabet)
    ]
    return lowercase_map[code_points], lengths_to_offsets(
        np.fromiter(map(len, padded), np.int64, len(padded))
    )
