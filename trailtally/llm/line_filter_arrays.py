"""NumPy implementation of the two ``line_filters`` steps, using a fraction of the CPU per token."""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailtally.llm.arrays import (
    distinct,
    mix64,
    lengths_to_offsets,
    ranges,
    offsets_to_row_indices,
    run_starts,
)
from trailtally.llm.line_filters import (
    LEVELS_PER_DOUBLING,
    LINE_KEY_COLUMNS,
    RARITY_BUCKETS,
    SUMMARY_COLUMNS,
)
from trailtally.llm.rows import limit_arrow_batch_size
from trailtally.llm.texts import iter_text_blocks

SHARD_POSTINGS = 2**18

# Sort key layout, from high to low bits: line index within the block, token rarity level, token hash.
_CODE_BITS, _LEVEL_BITS, _LINE_BITS = 44, 7, 12
_COUNT_CHUNKS = 16
_POSTING_DTYPE = np.dtype(
    [
        *((name, np.int64) for name in (*LINE_KEY_COLUMNS, *SUMMARY_COLUMNS)),
        ("position", np.int32),
        ("token", np.int32),
    ]
)


def summarise(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute the token set size, fingerprint, bitmap and prefix for each line of the normalized texts."""
    levels = _compute_rarity_levels(limit_arrow_batch_size(texts))
    schema = "doc_id long, line_no long, size long, low_bits long, high_bits long, fingerprint long, prefix array<int>"
    return texts.mapInArrow(
        lambda batches: (
            _summarize_lines(lines, levels, threshold)
            for lines in _split_lines(batches)
        ),
        schema,
    )


def postings_with_partners(
    summaries: DataFrame, threshold: Fraction, shard_postings: int = SHARD_POSTINGS
) -> DataFrame:
    """Return the prefix token postings that may have a candidate match. Postings are shuffled as packed arrays."""
    (estimated_postings,) = summaries.agg(
        F.sum(F.col("size") * (1 - float(threshold)) + 1)
    ).first()
    num_shards = max(1, math.ceil((estimated_postings or 0) / shard_postings))

    def prune_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["shard"].to_pylist(), batch["postings"])
        )
        for _, shard_rows in groupby(rows, itemgetter(0)):
            chunks = (
                np.frombuffer(buffer.as_py(), _POSTING_DTYPE)
                for _, buffer in shard_rows
            )
            for candidates in _prune_postings(chunks, threshold, 2 * shard_postings):
                yield pa.record_batch(
                    {name: candidates[name] for name in _POSTING_DTYPE.names}
                )

    packed_df = summaries.mapInArrow(
        lambda batches: (_pack_postings(b, num_shards) for b in batches),
        "shard long, postings binary",
    )
    schema = "doc_id long, line_no long, size long, low_bits long, high_bits long, position int, token int"
    return (
        packed_df.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(prune_partition, schema)
    )


def _split_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        line_lists = pc.split_pattern(block["text"].fill_null(""), "\n")
        offsets = line_lists.offsets.to_numpy()
        row_indices = offsets_to_row_indices(offsets)
        columns = [
            block["doc_id"].take(row_indices),
            np.arange(len(row_indices)) - offsets[row_indices],
            line_lists.values,
        ]
        lines = pa.record_batch(columns, [*LINE_KEY_COLUMNS, "line"])
        yield from (
            lines.slice(start, 2**_LINE_BITS)
            for start in range(0, len(lines), 2**_LINE_BITS)
        )


def _hash_tokens(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each space-delimited token, eight bytes at a time. Return the hashes and each line's offset into them."""
    (joined,) = pc.binary_join(
        pa.ListArray.from_arrays([0, len(lines)], lines.cast(pa.binary())), b" "
    ).to_pylist()
    padded = b" " + joined + b" " * 8
    is_space = np.frombuffer(padded, np.uint8) == ord(" ")
    starts, ends = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)

    def read_chunk(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return uint64_windows[positions] << (
            np.maximum(8 - remaining_bytes, 0) * 8
        ).view(np.uint64)

    lengths = ends - starts
    hashes = mix64(mix64(read_chunk(starts, lengths)) + lengths.view(np.uint64))
    bytes_read = 8
    active = np.flatnonzero(lengths > 8)
    while len(active):
        hashes[active] = mix64(
            hashes[active]
            + read_chunk(starts[active] + bytes_read, lengths[active] - bytes_read)
        )
        bytes_read += 8
        active = active[lengths[active] > bytes_read]
    line_starts = lengths_to_offsets(pc.binary_length(lines).to_numpy() + 1)
    return (hashes >> 64 - _CODE_BITS).view(np.int64), np.searchsorted(
        starts, line_starts
    )


def _compute_rarity_levels(texts: DataFrame) -> np.ndarray:
    """Return the log-scaled token count of each hash bucket. Partial counts are shuffled as a few packed chunks."""
    schema = "chunk long, counts binary"

    def pack_counts(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for chunk_index, chunk in enumerate(counts.reshape(_COUNT_CHUNKS, -1)):
            if chunk.any():
                yield pa.record_batch(
                    {"chunk": [chunk_index], "counts": [chunk.tobytes()]}
                )

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(RARITY_BUCKETS, np.int64)
        for lines in _split_lines(batches):
            np.add.at(counts, _hash_tokens(lines["line"])[0] & RARITY_BUCKETS - 1, 1)
        return pack_counts(counts)

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros((_COUNT_CHUNKS, RARITY_BUCKETS // _COUNT_CHUNKS), np.int64)
        for batch in batches:
            for chunk_index, chunk in zip(*batch.columns):
                counts[chunk_index.as_py()] += np.frombuffer(
                    chunk.as_buffer(), np.int64
                )
        return counts.ravel()

    totals_df = (
        texts.mapInArrow(count_tokens, schema)
        .repartition("chunk")
        .mapInArrow(lambda batches: pack_counts(sum_counts(batches)), schema)
    )
    counts = sum_counts(totals_df.toArrow().to_batches())
    return np.minimum(
        np.log2(counts + 1) * LEVELS_PER_DOUBLING, 2**_LEVEL_BITS - 1
    ).astype(np.uint8)


def _summarize_lines(
    lines: pa.RecordBatch, levels: np.ndarray, threshold: Fraction
) -> pa.RecordBatch:
    hashes, offsets = _hash_tokens(lines["line"])
    keys = distinct(
        (
            offsets_to_row_indices(offsets) << _LEVEL_BITS
            | levels.take(hashes & RARITY_BUCKETS - 1)
        )
        << _CODE_BITS
        | hashes
    )
    line_indices = keys >> _CODE_BITS + _LEVEL_BITS
    hashes = keys & 2**_CODE_BITS - 1
    starts = run_starts(line_indices)
    sizes = np.diff(starts, append=len(keys))
    prefix_sizes = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )
    prefixes = hashes[ranges(starts, prefix_sizes)].astype(np.int32)
    is_low, bit_index = hashes >> 6 & 1, hashes & 63
    return pa.record_batch(
        {
            **{
                name: lines[name].take(line_indices[starts])
                for name in LINE_KEY_COLUMNS
            },
            "size": sizes,
            "low_bits": np.bitwise_xor.reduceat(is_low << bit_index, starts),
            "high_bits": np.bitwise_xor.reduceat((1 - is_low) << bit_index, starts),
            "fingerprint": np.add.reduceat(mix64(hashes.view(np.uint64)), starts).view(
                np.int64
            ),
            "prefix": pa.ListArray.from_arrays(
                lengths_to_offsets(prefix_sizes), prefixes
            ),
        }
    )


def _pack_postings(summaries: pa.RecordBatch, num_shards: int) -> pa.RecordBatch:
    tokens = summaries["prefix"].flatten().to_numpy()
    prefix_sizes = summaries["prefix"].value_lengths().to_numpy()
    shard_ids = tokens.astype(np.int64) % num_shards
    order = shard_ids.argsort()
    offsets = lengths_to_offsets(prefix_sizes)
    line_indices = offsets_to_row_indices(offsets)[order]
    postings = np.empty(len(order), _POSTING_DTYPE)
    postings["token"], postings["position"] = (
        tokens[order],
        order - offsets[line_indices],
    )
    for name in (*LINE_KEY_COLUMNS, *SUMMARY_COLUMNS):
        postings[name] = summaries[name].to_numpy()[line_indices]
    starts = run_starts(shard_ids[order])
    buffers = [chunk.tobytes() for chunk in np.split(postings, starts)[1:]]
    return pa.record_batch(
        {"shard": shard_ids[order[starts]], "postings": pa.array(buffers, pa.binary())}
    )


def _prune_postings(
    chunks: Iterator[np.ndarray], threshold: Fraction, max_buffered: int
) -> Iterator[np.ndarray]:
    """Yield a shard's postings that may have a candidate match.

    Keeping extra postings never affects correctness, so once the buffer exceeds ``max_buffered``, postings for
    the most frequent tokens are passed through unfiltered.
    """
    buffered_chunks = []
    num_buffered = 0
    hot_tokens = np.empty(0, np.int32)
    for chunk in chunks:
        buffered_chunks.append(chunk)
        num_buffered += len(chunk)
        if num_buffered > max_buffered:
            postings = np.concatenate(buffered_chunks)
            tokens, counts = np.unique(postings["token"], return_counts=True)
            rarest_first = counts.argsort()
            hot_tokens = np.union1d(
                hot_tokens,
                tokens[
                    rarest_first[counts[rarest_first].cumsum() > 3 * max_buffered // 4]
                ],
            )
            is_hot = np.isin(postings["token"], hot_tokens)
            yield postings[is_hot]
            buffered_chunks = [postings[~is_hot]]
            num_buffered = np.count_nonzero(~is_hot)
    postings = np.concatenate(buffered_chunks)
    yield postings[
        _has_candidate_match(postings, threshold)
        | np.isin(postings["token"], hot_tokens)
    ]


def _has_candidate_match(postings: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return a boolean mask of the postings that have at least one candidate match.

    Sorts by token and set size, then scans in both directions from each posting within the length filter bounds.
    """
    keys = postings["token"].astype(np.int64) << 32 | postings["size"]
    order = keys.argsort()
    keys, (size, low_bits, high_bits) = keys[order], (
        postings[name][order] for name in SUMMARY_COLUMNS
    )
    suffix_size = size - postings["position"][order]
    has_match = np.zeros(len(order), bool)
    max_size = np.minimum(
        size * threshold.denominator // threshold.numerator, 2**32 - 1
    )
    min_size = -(-size * threshold.numerator // threshold.denominator)
    lower_bound = np.searchsorted(keys, keys - size + min_size)
    upper_bound = np.searchsorted(keys, keys - size + max_size, "right") - 1
    for step, bound in ((1, upper_bound), (-1, lower_bound)):
        a = b = np.flatnonzero(~has_match & (bound != np.arange(len(order))))
        while len(a):
            b = b + step
            size_sum = size[a] + size[b]
            hamming_distance = sum(
                np.bitwise_count((bits[a] ^ bits[b]).view(np.uint64))
                for bits in (low_bits, high_bits)
            )
            twice_overlap = np.minimum(
                2 * np.minimum(suffix_size[a], suffix_size[b]),
                size_sum - hamming_distance,
            )
            is_candidate = twice_overlap * (
                threshold.numerator + threshold.denominator
            ) >= size_sum * (2 * threshold.numerator)
            has_match[a[is_candidate]] = True
            active = np.flatnonzero(~is_candidate & (b != bound[a]))
            a, b = a[active], b[active]
    input_order_mask = np.empty_like(has_match)
    input_order_mask[order] = has_match
    return input_order_mask
