"""SentencePiece encoding and decoding, with sampled segmentations for subword regularisation."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailtally.llm.arrays import mix64, lengths_to_offsets, ranges
from trailtally.llm.gumbel_search import PathSearch
from trailtally.llm.pieces import Lattice, PieceVocabulary
from trailtally.llm.rows import limit_arrow_batch_size
from trailtally.llm.texts import iter_text_blocks

# A lattice and its samples use about 150 times as much memory as the input text.
_BLOCK_BYTES = 2**18
_SAMPLE_SCHEMA = "sample_no int, ids array<int>, n_pieces long, log_probability double, log_inclusion double, round_trip boolean"


def sample_segmentations(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    samples: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Draw ``samples`` distinct segmentations of each full ``text``, with one row per ``doc_id`` and ``sample_no``.

    A segmentation's probability is proportional to the product of its piece probabilities raised to ``alpha``;
    ``log_probability`` is its log. ``log_inclusion`` is the log of its inclusion probability, used for unbiased
    estimation by inverse probability weighting. ``round_trip`` indicates whether ``ids`` decode to the input text.

    Sampling depends only on ``doc_id``, ``seed`` and the text, so reruns and duplicate rows give identical results.
    A null id is treated as a regular key. If a text has fewer segmentations than requested, all are returned, so an
    empty or null text produces one row with no ids. There is no length limit, and other columns are ignored.
    """
    if samples < 1 or alpha < 0:
        raise ValueError("At least one sample is drawn, and alpha cannot be negative")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _sample_block(block, vocabulary, samples, alpha)
            for block in iter_text_blocks(batches, _BLOCK_BYTES)
        )

    seeded_docs = limit_arrow_batch_size(
        docs.select("doc_id", "text", F.xxhash64(F.lit(seed), "doc_id").alias("seed"))
    )
    return seeded_docs.mapInArrow(
        encode,
        StructType([seeded_docs.schema["doc_id"], *StructType.fromDDL(_SAMPLE_SCHEMA)]),
    )


def decode_pieces(ids: Column | str, vocabulary: PieceVocabulary) -> Column:
    """Decode an array of piece ids to text, preserving nulls. Invalid UTF-8 bytes are replaced with U+FFFD."""

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        decoded = vocabulary.decode(id_lists).to_pylist()
        return pa.array(
            [
                None if text is None else text.decode(errors="replace")
                for text in decoded
            ],
            pa.string(),
        )

    return decode(ids)


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return words with their leading spaces, and per-text offsets. Non-empty texts are prefixed with a space."""
    prefixed = [b" " + text if text else b"" for text in texts.to_pylist()]
    data = b"".join(prefixed)
    text_offsets = lengths_to_offsets([len(text) for text in prefixed])
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return words.dictionary_encode(), np.searchsorted(boundaries, text_offsets)


def _sample_block(
    block: pa.RecordBatch, vocabulary: PieceVocabulary, samples: int, alpha: float
) -> pa.RecordBatch:
    texts = block["text"].fill_null("").cast(pa.binary())
    seeds = block["seed"].to_numpy().view(np.uint64)
    words, offsets = _split_words(texts)
    lattice = Lattice(words.dictionary, vocabulary, alpha)
    entry_nodes = lattice.entry[words.indices.to_numpy()]
    word_seeds = mix64(ranges(seeds.view(np.int64), np.diff(offsets)).view(np.uint64))
    draws = [
        lattice.sample(entry_nodes, mix64(word_seeds + np.uint64(sample_idx)))
        for sample_idx in range(samples)
    ]

    spans = map(range, offsets[:-1].tolist(), offsets[1:].tolist())
    samples_by_doc = [
        PathSearch(lattice, draws, span, seed).samples()
        for span, seed in zip(spans, seeds.tolist())
    ]
    counts = np.array([len(doc_samples) for doc_samples in samples_by_doc])
    row_indices = np.repeat(np.arange(len(block)), counts)
    paths, log_probabilities, log_inclusions = zip(
        *(sample for doc_samples in samples_by_doc for sample in doc_samples)
    )
    lengths = np.array([len(path) for path in paths])
    ids = pa.ListArray.from_arrays(
        lengths_to_offsets(lengths), lattice.piece.take(np.concatenate(paths))
    )
    return pa.record_batch(
        {
            "doc_id": block["doc_id"].take(row_indices),
            "sample_no": ranges(np.zeros_like(counts), counts).astype(np.int32),
            "ids": ids,
            "n_pieces": lengths,
            "log_probability": log_probabilities,
            "log_inclusion": log_inclusions,
            "round_trip": pc.equal(vocabulary.decode(ids), texts.take(row_indices)),
        }
    )
