import math
import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import create_documents_df, run_duckdb_query, sorted_rows
from trailtally.llm.lm_scoring import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from trailtally.llm.log_bilinear import LogBilinear
from trailtally.llm.queries import document_likelihoods
from trailtally.llm.sql import load_statement


@pytest.fixture
def network():
    untrained = LogBilinear.untrained(
        np.array([0.4, 0.3, 0.2, 0.05, 0.05]), context=2, dimensions=3, seed=0
    )
    return replace(
        untrained, weights=np.random.default_rng(1).normal(size=untrained.weights.shape)
    )


def test_unigram_scores_match_reference_sql_and_network_outperforms_them(
    spark, corpus_dir, corpus
):
    rows = sorted_rows(document_likelihoods(spark, corpus_dir))
    folds = pa.table(
        {
            "doc_id": list(corpus),
            "held_out": [zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in corpus],
        }
    )
    expected = run_duckdb_query(
        corpus_dir, load_statement("unigram_scores"), folds=folds
    )
    assert [row[:5] for row in rows] == [row[:5] for row in expected]
    assert [row[5] for row in rows] == pytest.approx(
        [row[5] for row in expected], rel=1e-10
    )
    _, _, n_tokens, _, _, base_score, score = np.sum(
        [row for row in rows if row[1]], axis=0
    )
    assert (score - base_score) / n_tokens > 0.15


def test_probabilities_sum_to_one_for_each_context(network):
    contexts = np.repeat([[5, 5], [0, 5], [3, 1]], 5, axis=0)
    probabilities = np.exp(
        network.log_probabilities(contexts, np.tile(np.arange(5), 3))
    )
    assert probabilities.reshape(3, 5).sum(axis=1) == pytest.approx(1, abs=1e-5)


def test_contrastive_gradient_matches_finite_differences(network):
    contexts = np.array([[5, 5], [0, 5], [0, 0], [3, 1]])
    targets = np.array([0, 0, 2, 4])
    noise = [[0, 1], [2, 2]]

    def loss(weights):
        input_embeddings = weights[:6]
        projection = weights[6:12]
        output_embeddings = weights[12:17]
        bias = weights[17:].ravel()[:5]
        logits = (
            input_embeddings[contexts].reshape(4, 6) @ projection @ output_embeddings.T
            + bias
            - math.log(2)
        )
        noise_logits = np.take_along_axis(logits, np.repeat(noise, 2, axis=0), axis=1)
        return (
            np.logaddexp(0, -logits[range(4), targets]).sum()
            + np.logaddexp(0, noise_logits).sum()
        )

    perturbations = 1e-6 * np.eye(network.weights.size).reshape(
        -1, *network.weights.shape
    )
    expected = [
        (loss(network.weights + delta) - loss(network.weights - delta)) / 2e-6
        for delta in perturbations
    ]
    assert network.contrastive_gradient(
        contexts, targets, np.array(noise)
    ).ravel() == pytest.approx(expected, abs=1e-5)


def test_model_learns_word_order(spark):
    words = "one two three four five six seven eight".split() * 20
    model = train_language_model(
        create_documents_df(spark, [(doc_id, " ".join(words)) for doc_id in range(600)])
    )
    shuffled_words = random.Random(0).sample(words, len(words))
    test_df = create_documents_df(
        spark, enumerate(map(" ".join, [words, shuffled_words]))
    )
    ordered, shuffled = sorted(score_documents(test_df, model).collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > ordered.base_score / 3 and shuffled.score < shuffled.base_score
    )


@pytest.mark.parametrize("listed_tokens", [0, 2, 100])
def test_edge_case_counts_are_exact_regardless_of_listed_tokens(spark, listed_tokens):
    long_word = "x" * 500
    train_df = create_documents_df(
        spark, [(1, "A a b"), (1, "A a b"), (None, f"É {long_word}"), (3, None)]
    )
    model = train_language_model(train_df, TrainingConfig(listed_tokens=listed_tokens))
    texts = [
        (1, None),
        (2, " \t"),
        (3, "a É é"),
        (3, "a É é"),
        (4, "b " * 200_000),
        (None, long_word),
    ]
    counts = [[4], [4], [4, 1, 0, 4], [4, 1, 0, 4], [2] * 200_000 + [4], [1, 4]]
    rows = sorted_rows(score_documents(create_documents_df(spark, texts), model))
    assert [row[:4] for row in rows] == [
        (doc_id, len(c), np.count_nonzero(c), 12)
        for (doc_id, _), c in zip(texts, counts)
    ]
    assert [row[4] for row in rows] == pytest.approx(
        [np.log10((np.array(c) + 0.1) / 12.6).sum() for c in counts]
    )
    assert all(-math.inf < row[5] < 0 for row in rows)


def test_training_and_scoring_handle_empty_input(spark):
    model = train_language_model(create_documents_df(spark, []))
    (row,) = score_documents(create_documents_df(spark, [(1, "a b")]), model).collect()
    assert row[:5] == (1, 3, 0, 0, pytest.approx(0)) and -math.inf < row.score < 0
    assert score_documents(create_documents_df(spark, []), model).collect() == []
