"""Language-agnostic text quality features: character, word, line and repetition statistics for each text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trailtally.llm.arrays import offsets_to_row_indices, row_sums, run_starts
from trailtally.llm.texts import Words

# Bytes outside these classes are control characters or part of non-ASCII characters.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digit": string.digits,
    "space": string.whitespace,
    "full_stop": ".",
    "pause": ",;:",
    "exclamation": "!?",
    "quote_or_bracket": "\"'()[]-",
    "separator": "|/\\_",
    "symbol": "#$%&*+<=>@^`{}~",
}


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return statistics keyed by name, with one value per text. All are zero for an empty or null text."""
    texts = texts.fill_null("")
    return (
        _compute_byte_statistics(texts)
        | _compute_word_statistics(Words.of(texts))
        | _compute_line_statistics(texts)
    )


def _compute_byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    histograms = np.zeros((len(texts), 256))
    for histogram, text in zip(histograms, texts):
        histogram[:] = np.bincount(
            np.frombuffer(text.as_buffer(), np.uint8), minlength=256
        )
    sizes = histograms.sum(axis=1)
    shares = _safe_ratio(histograms, sizes[:, None])
    return {
        "bytes": sizes,
        "byte_entropy": -(shares * np.log2(np.where(shares > 0, shares, 1))).sum(
            axis=1
        ),
        "beyond_ascii_share": shares[:, 128:].sum(axis=1),
        **{
            f"{name}_share": shares[:, list(chars.encode())].sum(axis=1)
            for name, chars in BYTE_CLASSES.items()
        },
    }


def _compute_word_statistics(words: Words) -> dict[str, np.ndarray]:
    def mean_per_text(word_values: np.ndarray) -> np.ndarray:
        return _safe_ratio(
            row_sums(word_values[words.ids], words.offsets), words.counts
        )

    lengths = pc.utf8_length(words.vocabulary).to_numpy().astype(np.float64)
    mean_length = mean_per_text(lengths)
    repeated_word_share, top_word_share = _compute_repetition_ratios(
        words.ids, words.offsets
    )
    repeated_trigram_share, top_trigram_share = _compute_repetition_ratios(
        *words.shingle_ids(3)
    )
    return {
        "words": words.counts,
        "mean_word_length": mean_length,
        "word_length_variance": mean_per_text(lengths**2) - mean_length**2,
        "short_word_share": mean_per_text(lengths <= 3),
        "long_word_share": mean_per_text(lengths >= 15),
        "alphabetic_word_share": mean_per_text(
            pc.utf8_is_alpha(words.vocabulary).to_numpy(zero_copy_only=False)
        ),
        "repeated_word_share": repeated_word_share,
        "top_word_share": top_word_share,
        "repeated_trigram_share": repeated_trigram_share,
        "top_trigram_share": top_trigram_share,
    }


def _compute_line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(line_lists.values)
    non_empty_indices = np.flatnonzero(pc.binary_length(lines).to_numpy())
    lines = lines.take(non_empty_indices)
    offsets = np.searchsorted(non_empty_indices, line_lists.offsets.to_numpy())
    counts = np.diff(offsets)
    ends_with_full_stop = pc.ends_with(lines, ".").to_numpy(zero_copy_only=False)
    return {
        "lines": counts,
        "mean_line_length": _safe_ratio(
            row_sums(pc.binary_length(lines).to_numpy(), offsets), counts
        ),
        "sentence_line_share": _safe_ratio(
            row_sums(ends_with_full_stop, offsets), counts
        ),
        "repeated_line_share": _compute_repetition_ratios(
            lines.dictionary_encode().indices.to_numpy(), offsets
        )[0],
    }


def _compute_repetition_ratios(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the share of items that duplicate an earlier one and the share of the most frequent item."""
    totals = np.diff(offsets)
    keys = np.sort(offsets_to_row_indices(offsets) << 32 | ids)
    starts = run_starts(keys)
    row_indices = keys[starts] >> 32
    max_counts = np.zeros(len(totals), np.int64)
    np.maximum.at(max_counts, row_indices, np.diff(starts, append=len(keys)))
    return _safe_ratio(
        totals - np.bincount(row_indices, minlength=len(totals)), totals
    ), _safe_ratio(max_counts, totals)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
