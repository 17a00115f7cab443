"""Fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017), LSH band keys, and exact Jaccard verification."""

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trailtally.llm.arrays import GOLDEN_GAMMA, distinct, mix64, offsets_to_row_indices
from trailtally.llm.texts import Words

EMPTY_BIN = np.iinfo(np.uint64).max

_VALUE_BITS = 48
_MATRIX_CELLS = 2**21


def compute_similarity_sketches(
    elements: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Compute a sketch of ``num_bins`` values for each set of hashes.

    Two sketches match in a bin with probability equal to the Jaccard similarity of their sets. Each of the first
    ``num_bins`` rounds hashes every element to a bin; each later round assigns all elements to one fixed bin, so
    no bin stays empty. A bin keeps its minimum ``(round, hash)``, so a set can stop early once all its bins are
    filled, usually after one or two rounds.
    """
    sketches = np.full((len(offsets) - 1, num_bins), EMPTY_BIN)
    row_indices = offsets_to_row_indices(offsets)
    for round_idx, seed in enumerate(
        np.arange(1, 2 * num_bins + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ):
        if not len(elements):
            break
        hashes = mix64(elements + seed)
        bin_indices = (
            ((hashes >> 32) * num_bins >> 32).view(np.int64)
            if round_idx < num_bins
            else round_idx - num_bins
        )
        values = hashes & (2**_VALUE_BITS - 1) | round_idx << _VALUE_BITS
        np.minimum.at(
            sketches.reshape(-1), row_indices * num_bins + bin_indices, values
        )
        has_empty_bins = (sketches.max(axis=1) == EMPTY_BIN)[row_indices]
        elements = elements[has_empty_bins]
        row_indices = row_indices[has_empty_bins]
    return sketches


def sketch_block(
    block: pa.RecordBatch, shingle_words: int, num_bands: int, rows_per_band: int
) -> pa.RecordBatch:
    """Compute the byte length, shingle set size and digest, and LSH band keys for each ``(doc_id, text)`` row."""
    hashes, offsets = Words.of(block["text"]).shingle_hashes(shingle_words)
    shingle_sets = [distinct(shingles) for shingles in np.split(hashes, offsets[1:-1])]
    sketches = compute_similarity_sketches(
        hashes, offsets, num_bands * rows_per_band
    ).reshape(len(block), rows_per_band, num_bands)
    band_keys = np.arange(num_bands, dtype=np.uint64)
    for row in range(rows_per_band):
        band_keys = mix64(band_keys + sketches[:, row])
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_bytes": pc.binary_length(block["text"]).cast(pa.int64()),
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(
                [hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets]
            ),
            "buckets": pa.ListArray.from_arrays(
                np.arange(len(block) + 1) * num_bands, band_keys.view(np.int64).ravel()
            ),
        }
    )


def check_jaccard_similarity(
    texts: pa.Array,
    left: np.ndarray,
    right: np.ndarray,
    shingle_words: int,
    threshold: Fraction,
) -> np.ndarray:
    """Return whether the exact Jaccard similarity meets ``threshold`` for each pair of ``left`` and ``right`` indices.

    Shingles are dictionary-encoded rather than hashed. Intersection sizes are products of incidence matrices,
    computed in column chunks over the shingles that occur in more than one text.
    """
    ids, offsets = Words.of(texts).shingle_ids(shingle_words)
    shingle_ids, row_indices = np.divmod(
        distinct(ids * len(texts) + offsets_to_row_indices(offsets)), len(texts)
    )
    set_sizes = np.bincount(row_indices, minlength=len(texts))
    is_shared = np.bincount(shingle_ids) > 1
    col_indices = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    row_indices = row_indices[is_shared[shingle_ids]]

    intersection = np.zeros((len(left), len(right)), np.int64)
    num_cols = int(is_shared.sum())
    chunk_size = max(1, _MATRIX_CELLS // len(texts))
    for start in range(0, num_cols, chunk_size):
        chunk = slice(*np.searchsorted(col_indices, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(texts), min(chunk_size, num_cols - start)), np.float32
        )
        incidence[row_indices[chunk], col_indices[chunk] - start] = 1
        intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
    return (
        intersection * threshold.denominator
        >= (set_sizes[left, None] + set_sizes[right] - intersection)
        * threshold.numerator
    )
