"""Score texts with a log-bilinear language model, and with smoothed unigram counts as a baseline.

Each text is tokenized into its words followed by an end token. The network predicts symbols: each frequent token
has its own symbol, and the rest are grouped into classes by suffix. Within a class, a token's probability is based on
its exact corpus count, and one extra outcome covers out-of-vocabulary words, so all token probabilities sum to one.

The counts grow with the corpus, so they stay in a DataFrame. Tasks receive a bounded list of the most frequent
tokens. Only the remaining tokens are looked up with a join, which therefore has no hot keys among the training tokens.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailtally.llm.arrays import offsets_to_row_indices, row_sums
from trailtally.llm.counting import aggregate_counts
from trailtally.llm.log_bilinear import ContrastiveTrainer, LogBilinear
from trailtally.llm.texts import Words, iter_text_blocks
from trailtally.workspace import staged

SMOOTHING = 0.1
# Words are never empty, so this sentinel cannot collide with one.
END_TOKEN = ""

_SUFFIX_BYTES = 3
_MAX_BROADCAST_TOKEN_BYTES = 64
_SCORING_BLOCK_BYTES = 3 * 2**20


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters. At most ``listed_tokens`` tokens are sent to the tasks."""

    own_symbols: int = 768
    classes: int = 256
    context: int = 2
    dimensions: int = 16
    mixing_steps: int = 3
    learning_rate: float = 0.15
    listed_tokens: int = 2**18
    seed: int = 0


@dataclass(frozen=True)
class SymbolVocabulary:
    """Maps tokens to the symbol ids the network predicts: suffix classes first, then the ``frequent`` tokens."""

    frequent: pa.Array
    classes: int

    def __len__(self) -> int:
        return self.classes + len(self.frequent)

    def of(self, tokens: pa.Array) -> np.ndarray:
        suffixes = pc.binary_slice(
            tokens.cast(pa.large_binary()), -_SUFFIX_BYTES
        ).dictionary_encode()
        suffix_classes = np.array(
            [
                zlib.crc32(suffix) % self.classes
                for suffix in suffixes.dictionary.to_pylist()
            ]
        )
        frequent_indices = _lookup_token_indices(tokens, self.frequent)
        return np.where(
            frequent_indices >= 0,
            frequent_indices + self.classes,
            suffix_classes[suffixes.indices.to_numpy()],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: token ``counts`` and their totals, the most frequent tokens, symbol masses and the network."""

    counts: DataFrame
    total_tokens: int
    distinct_tokens: int
    listed: pa.Table
    symbols: SymbolVocabulary
    masses: np.ndarray
    network: LogBilinear


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count the tokens in ``text`` and train the network for one epoch. Null texts are treated as empty.

    Documents are sharded by ``doc_id`` across the mixing steps. In each step, all tasks start from the same weights
    and train on their own partition, and Spark averages the results. Empty input leaves the network untrained.
    """
    counts = staged(
        aggregate_counts(docs.select("text"), _count_tokens, "token string")
    )
    total_tokens, distinct_tokens, top_tokens = _get_top_tokens(
        counts, config.listed_tokens
    )
    symbols = SymbolVocabulary(
        top_tokens["token"][: config.own_symbols].combine_chunks(), config.classes
    )
    masses = _compute_symbol_masses(counts, symbols)

    network = LogBilinear.untrained(
        masses / masses.sum(), config.context, config.dimensions, config.seed
    )
    for step in range(config.mixing_steps):
        shard = docs.filter(
            F.pmod(F.xxhash64("doc_id"), config.mixing_steps) == step
        ).select("text")
        network = _train_and_average(
            shard,
            symbols,
            network,
            config.learning_rate / (step + 1) ** 0.5,
            [config.seed, step],
        )
    return LanguageModel(
        counts, total_tokens, distinct_tokens, top_tokens, symbols, masses, network
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the log10 probability of the full text for each row of ``docs``.

    ``score`` comes from the network. ``base_score`` assigns each token ``(count + 0.1) / (N + 0.1 * (V + 1))``, for
    ``N`` training tokens (``train_tokens``) and vocabulary size ``V``. ``n_known`` counts how many of the ``n_tokens``
    were seen in training. A null or empty text contains only the end token. ``doc_id`` is passed through and may be
    null or duplicated; other columns are ignored.
    """
    score_fn = partial(
        _score_batches,
        listed=model.listed,
        symbols=model.symbols,
        masses=model.masses,
        network=model.network,
    )
    schema = (
        "doc_id long, n_tokens long, n_listed long, log_counts double, log_scales double,"
        " unlisted array<struct<token: string, uses: long>>"
    )
    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: score_fn(batches), schema
    )
    scored = staged(scored.withColumn("row", F.monotonically_increasing_id()))
    corrections = (
        scored.select("row", F.inline("unlisted"))
        .join(model.counts, "token")
        .groupBy("row")
        .agg(
            F.sum("uses").alias("n_found"),
            F.sum(F.col("uses") * F.log10(F.col("n") / SMOOTHING + 1)).alias(
                "log_gain"
            ),
        )
    )
    log_counts = F.col("log_counts") + F.coalesce("log_gain", F.lit(0.0))
    log_total = float(
        np.log10(model.total_tokens + SMOOTHING * (model.distinct_tokens + 1))
    )
    return scored.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_listed") + F.coalesce("n_found", F.lit(0))).alias("n_known"),
        F.lit(model.total_tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("log_scales")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> Words:
    words = Words.of(texts)
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([END_TOKEN], words.vocabulary.type)]
    )
    ids = np.insert(words.ids, words.offsets[1:], len(words.vocabulary))
    return Words(vocabulary, ids, words.offsets + np.arange(len(words.offsets)))


def _lookup_token_indices(
    tokens: pa.Array, vocabulary: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    return (
        pc.index_in(tokens, value_set=vocabulary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for block in iter_text_blocks(batches):
        tokens = _tokenize(block["text"])
        counts = np.bincount(tokens.ids)
        yield pa.table({"token": tokens.vocabulary, "n": counts}).filter(counts > 0)


def _get_top_tokens(counts: DataFrame, limit: int) -> tuple[int, int, pa.Table]:
    """Return the total and distinct token counts, and up to ``limit`` short tokens by descending count.

    The frequency cutoff comes from a histogram, which avoids a global sort.
    """
    level = F.floor(F.log2("n") * 8).alias("level")
    histogram = (
        counts.groupBy(level)
        .agg(F.count("*").alias("tokens"), F.sum("n").alias("n"))
        .collect()
    )
    histogram.sort(reverse=True)
    cumulative_tokens = np.cumsum([row.tokens for row in histogram])
    cutoff = max(
        (
            row.level
            for row, n_tokens in zip(histogram, cumulative_tokens)
            if n_tokens > limit
        ),
        default=-1,
    )
    top_tokens = counts.filter(
        (level > cutoff) & (F.octet_length("token") <= _MAX_BROADCAST_TOKEN_BYTES)
    ).toArrow()
    sorted_tokens = top_tokens.sort_by(
        [("n", "descending"), ("token", "ascending")]
    ).combine_chunks()
    return (
        sum(row.n for row in histogram),
        sum(row.tokens for row in histogram),
        sorted_tokens,
    )


def _compute_symbol_masses(counts: DataFrame, symbols: SymbolVocabulary) -> np.ndarray:
    """Sum the smoothed counts of the tokens mapped to each symbol."""

    @F.arrow_udf("long")
    def to_symbol_ids(tokens: pa.Array) -> pa.Array:
        return pa.array(symbols.of(tokens))

    masses = np.where(np.arange(len(symbols)) < symbols.classes, SMOOTHING, 0)
    for symbol_id, total_tokens, distinct_tokens in (
        counts.groupBy(to_symbol_ids("token")).agg(F.sum("n"), F.count("*")).collect()
    ):
        masses[symbol_id] += total_tokens + SMOOTHING * distinct_tokens
    return masses


def _train_and_average(
    texts: DataFrame,
    symbols: SymbolVocabulary,
    network: LogBilinear,
    learning_rate: float,
    seed: list[int],
) -> LogBilinear:
    """Train a copy of the network on each partition and average the parameters, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = ContrastiveTrainer(
            network, learning_rate, [*seed, TaskContext.get().partitionId()]
        )
        for block in iter_text_blocks(batches):
            tokens = _tokenize(block["text"])
            symbol_ids = symbols.of(tokens.vocabulary)[tokens.ids]
            trainer.learn(network.contexts(symbol_ids, tokens.offsets), symbol_ids)
        if trainer.examples:
            row_indices = np.arange(len(network.weights))
            example_counts = np.full_like(row_indices, trainer.examples)
            yield pa.record_batch(
                {
                    "row": row_indices,
                    "examples": example_counts,
                    "weights": list(trainer.model.weights),
                }
            )

    dimensions = range(network.weights.shape[1])
    weighted_means = (
        F.sum(F.col("weights")[i].cast("double") * F.col("examples"))
        / F.sum("examples")
        for i in dimensions
    )
    partition_weights = texts.mapInArrow(
        train_partition, "row long, examples long, weights array<float>"
    )
    rows = sorted(
        partition_weights.groupBy("row").agg(F.array(*weighted_means)).collect()
    )
    return (
        replace(network, weights=np.array([weights for _, weights in rows], np.float32))
        if rows
        else network
    )


def _score_batches(
    batches: Iterator[pa.RecordBatch],
    listed: pa.Table,
    symbols: SymbolVocabulary,
    masses: np.ndarray,
    network: LogBilinear,
) -> Iterator[pa.RecordBatch]:
    """Factor each token's probability into its smoothed count and a scale, and sum their logs per document.

    Tokens missing from ``listed`` are treated as unknown at this stage.
    """
    log_counts = np.log10(np.append(listed["n"].to_numpy(), 0) + SMOOTHING)
    for block in iter_text_blocks(batches, _SCORING_BLOCK_BYTES):
        tokens = _tokenize(block["text"])
        symbol_ids = symbols.of(tokens.vocabulary)[tokens.ids]
        symbol_log_probs = network.log_probabilities(
            network.contexts(symbol_ids, tokens.offsets), symbol_ids
        )
        listed_indices = _lookup_token_indices(tokens.vocabulary, listed["token"])[
            tokens.ids
        ]
        row_token_keys, occurrences = np.unique(
            (offsets_to_row_indices(tokens.offsets) << 32 | tokens.ids)[
                listed_indices < 0
            ],
            return_counts=True,
        )
        unlisted = pa.StructArray.from_arrays(
            [tokens.vocabulary.take(row_token_keys % 2**32), occurrences],
            ["token", "uses"],
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_tokens": tokens.counts,
                "n_listed": row_sums(listed_indices >= 0, tokens.offsets, np.int64),
                "log_counts": row_sums(log_counts[listed_indices], tokens.offsets),
                "log_scales": row_sums(
                    symbol_log_probs - np.log(masses)[symbol_ids], tokens.offsets
                )
                / np.log(10),
                "unlisted": pa.ListArray.from_arrays(
                    np.searchsorted(row_token_keys >> 32, np.arange(len(block) + 1)),
                    unlisted,
                ),
            }
        )
