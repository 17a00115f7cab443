"""Language identification with bit-sliced Bloom filters over character n-grams.

All languages' filters share one table of cells, with one bit per language in each cell. ANDing an n-gram's cells
gives a bitmask of the languages that contain it. A text's hits are counted per language and corrected for expected
false positives, and the language with the highest n-gram hit rate is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailtally.llm.arrays import GOLDEN_GAMMA, mix64, offsets_to_row_indices
from trailtally.llm.counting import aggregate_counts
from trailtally.llm.texts import (
    iter_block_slices,
    to_lowercase_code_points,
    iter_text_blocks,
)
from trailtally.workspace import staged

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
MAX_LANGUAGES = 256

_BLOCK_BYTES = 2**17
_HASH_SHIFTS = (0, 32)
# Row m holds the eight bits of the mask m.
_MASK_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    ``cells[p, c]`` has bit ``b`` set if an n-gram of language ``8 * p + b`` hashes to cell ``c``.
    """

    languages: tuple[str, ...]
    cells: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-language hit rates, corrected for false positives, and its n-gram count."""
        code_points, offsets = to_lowercase_code_points(texts, str.isalpha)
        histogram_offsets = offsets_to_row_indices(offsets) * 256
        histograms = np.zeros((len(self.cells), len(texts) * 256))
        for starts, hashes in _hash_ngrams(code_points):
            indices1, indices2 = (
                hashes.view(np.int64) >> shift & self.cells.shape[1] - 1
                for shift in _HASH_SHIFTS
            )
            for histogram, plane in zip(histograms, self.cells):
                masks = plane.take(indices1) & plane.take(indices2)
                histogram += np.bincount(
                    histogram_offsets[starts] + masks, minlength=len(histogram)
                )
        histograms = histograms.reshape(len(self.cells), len(texts), 256)
        hits = np.hstack(histograms @ _MASK_BITS)
        ngram_counts = histograms[0].sum(axis=1)
        raw_rates = hits / np.maximum(ngram_counts, 1)[:, None]
        corrected_rates = (raw_rates - self.false_positive_rates) / np.maximum(
            1 - self.false_positive_rates, 1e-9
        )
        return corrected_rates.clip(0, 1), ngram_counts

    def predict(self, texts: pa.Array) -> pa.StructArray:
        scores, ngram_counts = self.shares(texts)
        labels = pa.array([*self.languages, UNDETERMINED])
        label_ids = np.where(
            ngram_counts > 0, scores.argmax(axis=1), len(self.languages)
        )
        return pa.StructArray.from_arrays(
            [labels.take(label_ids), pa.array(scores.max(axis=1))], ["lang", "score"]
        )


def train_language_filters(
    docs: DataFrame, cell_bits: int = 21, min_rate: float = 1e-6, min_ratio: float = 0.3
) -> LanguageFilters:
    """Train Bloom filters of ``2 ** cell_bits`` cells on the full ``text`` of every row with a non-null ``lang``.

    An n-gram is added to a language's filter if its relative frequency is at least ``min_rate``, and at least
    ``min_ratio`` times its highest relative frequency in any language. This stops quotations and mislabelled rows
    from saturating the filters as the corpus grows. Duplicate rows are all counted. At most ``MAX_LANGUAGES``
    languages are supported.
    """
    labelled_df = docs.filter(F.col("lang").isNotNull()).select("lang", "text")
    counts_df = staged(
        aggregate_counts(labelled_df, _count_ngrams, "lang string, ngram long")
    )
    totals = (
        counts_df.groupBy("lang")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")

    languages = tuple(row.lang for row in totals)
    language_index = (
        F.array_position(F.lit(list(languages)).cast("array<string>"), F.col("lang"))
        - 1
    ).cast("int")
    rate = F.col("n") / F.get(
        F.lit([float(row.n) for row in totals]).cast("array<double>"), language_index
    )
    cell_indices = F.array(
        *(
            F.shiftright("ngram", shift).bitwiseAND(2**cell_bits - 1)
            for shift in _HASH_SHIFTS
        )
    )
    cell_masks = (
        counts_df.select("ngram", language_index.alias("language"), rate.alias("rate"))
        .filter(F.col("rate") >= min_rate)
        .withColumn("top_rate", F.max("rate").over(Window.partitionBy("ngram")))
        .filter(F.col("rate") >= min_ratio * F.col("top_rate"))
        .select("language", F.explode(cell_indices).alias("cell"))
        .groupBy(F.shiftright("language", 3).alias("plane"), "cell")
        .agg(F.bit_or(F.expr("shiftleft(1, language % 8)")).alias("mask"))
        .toArrow()
    )
    cells = np.zeros((max(1, -(-len(languages) // 8)), 2**cell_bits), np.uint8)
    cells[cell_masks["plane"].to_numpy(), cell_masks["cell"].to_numpy()] = cell_masks[
        "mask"
    ].to_numpy()
    fill_ratios = (
        np.concatenate(
            [np.bincount(plane, minlength=256) @ _MASK_BITS for plane in cells]
        )
        / 2**cell_bits
    )
    return LanguageFilters(languages, cells, fill_ratios ** len(_HASH_SHIFTS))


def identify_language(text: Column | str, filters: LanguageFilters) -> Column:
    """Return a struct column with the predicted ``lang`` of the full text and its n-gram hit rate as ``score``.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the filters contain no
    languages. Ties are broken in favour of the language with the most training text, then by name.
    """

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                filters.predict(texts[bounds])
                for bounds in iter_block_slices(texts, _BLOCK_BYTES)
            ]
        )

    return predict(text)


def _hash_ngrams(code_points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram start offsets and hashes for each length from 2 to ``MAX_NGRAM_LENGTH``.

    An n-gram may include a word's boundaries but never spans two words.
    """
    is_letter = code_points != 0
    rolling_hashes = code_points.astype(np.uint64)
    within_word = is_letter[:-1] | is_letter[1:]
    for length in range(2, MAX_NGRAM_LENGTH + 1):
        rolling_hashes = (
            rolling_hashes[:-1] + np.uint64(1)
        ) * GOLDEN_GAMMA + code_points[length - 1 :]
        starts = np.flatnonzero(within_word)
        yield starts, mix64(rolling_hashes[starts])
        within_word = within_word[:-1] & is_letter[length - 1 : -1]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for block in iter_text_blocks(
                [batch.filter(pc.equal(batch["lang"], lang))]
            ):
                for _, hashes in _hash_ngrams(
                    to_lowercase_code_points(block["text"], str.isalpha)[0]
                ):
                    ngrams, counts = np.unique(
                        hashes.view(np.int64), return_counts=True
                    )
                    yield pa.table(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "ngram": ngrams,
                            "n": counts,
                        }
                    )
