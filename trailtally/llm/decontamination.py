"""Find documents that contain an exact or approximate copy of a benchmark item.

Words are lowercased runs of letters and digits. A sliding window starts at every word of every document. Its width
is the item length, rounded down to a power of two and capped at ``MAX_WINDOW_WORDS``; every such window of an item
is indexed. Repeated CGK probes generate candidates, a word overlap filter discards spurious collisions, and the
exact edit distance to the whole item verifies each match. Documents are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailtally.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    ranges,
    offsets_to_row_indices,
    row_sums,
)
from trailtally.llm.cgk import (
    KeyFilter,
    ProbeIndex,
    PackedSequences,
    calibrate_probes,
    substring_distance,
)
from trailtally.llm.rows import limit_arrow_batch_size
from trailtally.llm.texts import to_lowercase_code_points, iter_text_blocks
from trailtally.operators.skew import lookup_join
from trailtally.workspace import staged

MAX_WINDOW_WORDS = 64
SHARD_BYTES = 2**20

_REGION_WORDS = 2**20


@dataclass(frozen=True)
class MatchConfig:
    """Fuzzy matching settings. The word edit distance can be up to ``max_edit_share`` of an item, rounded down.

    Probes are added until ``target_recall`` is reached for the shortest items at that many edits. Recall is higher
    for longer items and closer copies, and word-for-word copies are always found.
    """

    max_edit_share: float = 0.15
    target_recall: float = 0.95
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 <= self.max_edit_share <= 0.25 and 0 < self.target_recall <= 0.999):
            raise ValueError(
                "Edits can be up to a quarter of an item, and the target recall up to 0.999"
            )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``(doc_id, item_id, edit_distance)`` for each ``benchmark`` item found in a document's ``text``.

    The benchmark is measured and split into shards of about ``shard_bytes``. Each shard is indexed and sent to the
    tasks for one pass over the documents. Null texts and texts without words never match, on either side, and there
    is no length limit. Duplicate rows produce duplicate matches. Other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").filter(
        F.col("text").isNotNull()
    )
    texts = limit_arrow_batch_size(docs.select(F.col("doc_id").cast("long"), "text"))
    (total_bytes,) = items.agg(F.sum(F.octet_length("text") + 8)).first()
    num_shards = max(1, math.ceil((total_bytes or 0) / shard_bytes))
    matches = None
    for shard in range(num_shards):
        index = _ItemIndex(
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), num_shards) == shard
            ).toArrow(),
            config,
        )
        shard_matches = staged(
            texts.mapInArrow(
                index.search, "doc_id long, item_id long, edit_distance long"
            )
        )
        matches = shard_matches if matches is None else matches.union(shard_matches)
    return matches


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the ``contaminated`` flag, the match count ``n_items`` and the closest item for each row of ``docs``.

    Ties on edit distance are broken by the smallest ``item_id``. Rows with the same ``doc_id``, including null,
    get the same result. An empty benchmark flags no documents.
    """
    match_summary = (
        find_benchmark_matches(docs, benchmark, config)
        .groupBy(F.struct("doc_id").alias("key"))
        .agg(
            F.count_distinct("item_id").alias("n_items"),
            F.min(F.struct("edit_distance", "item_id")).alias("closest"),
        )
    )
    doc_keys = docs.select(
        F.struct(F.col("doc_id").cast("long").alias("doc_id")).alias("key")
    )
    return lookup_join(doc_keys, staged(match_summary), "key", "left").select(
        "key.doc_id",
        F.col("closest").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "closest.item_id",
        "closest.edit_distance",
    )


def expand_with_long_lines(benchmark: DataFrame, min_words: int = 10) -> DataFrame:
    """Return ``(item_id, text)`` for every item and for each line long enough to indicate contamination by itself."""
    lines = benchmark.select("item_id", F.explode(F.split("text", "\n")).alias("text"))
    long_lines = lines.filter(
        F.regexp_count("text", F.lit(r"[\p{L}\p{N}]+")) >= min_words
    )
    return benchmark.select("item_id", "text").union(long_lines).distinct()


class _TokenizedTexts:
    """A block of texts tokenised into words, available as hashes for search and as strings for verification."""

    def __init__(self, texts: pa.Array) -> None:
        self._points, text_offsets = to_lowercase_code_points(texts, str.isalnum)
        self._starts = (
            np.flatnonzero((self._points[1:] != 0) & (self._points[:-1] == 0)) + 1
        )
        self.offsets = np.searchsorted(self._starts, text_offsets)
        # Compute a polynomial hash over the whole block, then rescale each word's hash to be position-independent.
        powers = np.full(len(self._points), GOLDEN_GAMMA).cumprod()
        inverse = np.uint64(pow(int(GOLDEN_GAMMA), -len(powers), 2**64))
        self.hashes = mix64(
            np.add.reduceat(powers * self._points, self._starts)
            * powers[-self._starts]
            * inverse
        )

    def spelled(self, start: int, stop: int) -> list[str]:
        end_offset = self._starts[stop] if stop < len(self._starts) else None
        return (
            self._points[self._starts[start] : end_offset]
            .tobytes()
            .decode("utf-32-le")
            .replace("\0", " ")
            .split()
        )


class _ItemIndex:
    """An LSH index over one benchmark shard."""

    def __init__(self, items: pa.Table, config: MatchConfig) -> None:
        self._ids = items["item_id"].combine_chunks()
        self._items = _TokenizedTexts(items["text"])
        self._lengths = np.diff(self._items.offsets)
        self._edits = np.floor(self._lengths * config.max_edit_share + 1e-9).astype(
            np.int64
        )
        self._item_words = KeyFilter(
            _compute_word_keys(
                self._items.hashes, offsets_to_row_indices(self._items.offsets)
            )
        )

        sequences = PackedSequences(
            self._items.hashes, self._items.offsets, 2 * MAX_WINDOW_WORDS
        )
        self._probes = []
        widths = np.array(
            [
                min(1 << length.bit_length() >> 1, MAX_WINDOW_WORDS)
                for length in self._lengths.tolist()
            ]
        )
        for width in np.unique(widths[widths > 0]).tolist():
            item_indices = np.flatnonzero(widths == width)
            min_length = min(int(self._lengths[item_indices].min()), 2 * width)
            num_edits = min(
                math.ceil(min_length * config.max_edit_share),
                int(self._edits[item_indices].max()),
            )
            probes = calibrate_probes(
                width, min_length, num_edits, config.target_recall, config.seed
            )
            self._probes += [
                ProbeIndex(probe, sequences, item_indices) for probe in probes
            ]

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            distances = (
                self._distances(_TokenizedTexts(block["text"])) if self._probes else {}
            )
            if distances:
                rows, items = map(list, zip(*distances))
                columns = [
                    block["doc_id"].take(rows),
                    self._ids.take(items),
                    pa.array(distances.values(), pa.int64()),
                ]
                yield pa.record_batch(columns, ["doc_id", "item_id", "edit_distance"])

    def _distances(self, texts: _TokenizedTexts) -> dict[tuple[int, int], int]:
        distances = {}
        for row, item, start, stop in self._plausible_regions(texts):
            upper_bound = distances.get((row, item), self._edits[item] + 1)
            if upper_bound > 0:
                pattern = self._items.spelled(*self._items.offsets[item : item + 2])
                distance = substring_distance(pattern, texts.spelled(start, stop))
                if distance < upper_bound:
                    distances[row, item] = distance
        return distances

    def _plausible_regions(self, texts: _TokenizedTexts) -> Iterator[list[int]]:
        """Yield ``(row, item, start, stop)`` word ranges around the collisions that pass the word overlap filter."""
        sequences = PackedSequences(texts.hashes, texts.offsets, 2 * MAX_WINDOW_WORDS)
        item, position, item_offset = map(
            np.concatenate,
            zip(*(probe.collisions(sequences) for probe in self._probes)),
        )
        row = sequences.sequence_at(position)
        start = np.maximum(
            position - item_offset - self._edits[item], texts.offsets[row]
        )
        stop = np.minimum(
            position - item_offset + self._lengths[item] + self._edits[item],
            texts.offsets[row + 1],
        )
        regions = np.unique(np.column_stack([row, item, start, stop]), axis=0)
        for region_batch in np.array_split(
            regions, 1 + (regions[:, 3] - regions[:, 2]).sum() // _REGION_WORDS
        ):
            _, item, start, stop = region_batch.T
            keys = _compute_word_keys(
                texts.hashes[ranges(start, stop - start)], np.repeat(item, stop - start)
            )
            overlap_counts = row_sums(
                self._item_words.may_hold(keys),
                lengths_to_offsets(stop - start),
                np.int64,
            )
            yield from region_batch[
                overlap_counts >= self._lengths[item] - self._edits[item]
            ].tolist()


def _compute_word_keys(word_hashes: np.ndarray, item_indices: np.ndarray) -> np.ndarray:
    return word_hashes + item_indices.astype(np.uint64) * GOLDEN_GAMMA
