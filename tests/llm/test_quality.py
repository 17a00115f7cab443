import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import create_documents_df, generate_random_words
from trailtally.llm.boosting import BoostingConfig
from trailtally.llm.quality import quality_score, train_quality_classifier
from trailtally.llm.queries import document_quality
from trailtally.llm.text_statistics import compute_text_statistics

LABEL_SCHEMA = "doc_id long, quality int"


def score_texts(spark, model, texts):
    return [
        row[0]
        for row in create_documents_df(spark, enumerate(texts))
        .select(quality_score("text", model))
        .collect()
    ]


def test_predicts_held_out_labels(spark, corpus_dir, corpus):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    }
    rows = document_quality(spark, corpus_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in corpus
    }
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_boosted_trees_learn_feature_interaction_and_match_reference_traversal():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((features[:, 0] > 0.3) != (features[:, 2] > -0.5)).astype(float)
    model = BoostingConfig().fit(features[:2000], labels[:2000])
    assert np.mean((model.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.97

    margin = model.prior
    for split_features, thresholds, leaves in zip(
        model.feature, model.threshold, model.leaves
    ):
        node = 0
        while node < len(split_features):
            node = 2 * node + (
                2 if features[0, split_features[node]] > thresholds[node] else 1
            )
        margin += leaves[node - len(split_features)]
    assert model.probabilities(features[:1]) == pytest.approx(1 / (1 + np.exp(-margin)))


def test_text_statistics_match_hand_computed_values():
    statistics = compute_text_statistics(
        pa.array(["Go go go.\n\nGo go go.\n42", "", None])
    )
    expected = {
        "bytes": 23,
        "upper_case_share": 2 / 23,
        "words": 7,
        "top_word_share": 4 / 7,
        "repeated_trigram_share": 1 / 5,
        "lines": 3,
        "sentence_line_share": 2 / 3,
        "repeated_line_share": 1 / 3,
    }
    assert {name: statistics[name][0] for name in expected} == pytest.approx(expected)
    assert not any(values[1:].any() for values in statistics.values())


def test_handles_edge_case_rows_and_long_text_with_trailing_junk(spark):
    prose = [" ".join(generate_random_words(20 + seed, seed)) for seed in range(40)]
    # The low-quality examples are synthetic.
    texts = [*prose, *(text.upper().replace(" ", "!! ") for text in prose), None, ""]
    docs_df = create_documents_df(
        spark, [*enumerate(texts), (0, texts[0]), (None, "no id")]
    )
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(82)] + [
        (0, 1),
        (40, 1),
        (5, None),
        (None, 0),
        (999, 1),
    ]
    model = train_quality_classifier(
        docs_df, create_documents_df(spark, labels, LABEL_SCHEMA)
    )
    test_texts = [texts[3], texts[43], texts[3] + texts[43] * 9000, None, ""]
    prose_score, junk_score, long_junk_score, null_score, empty_score = score_texts(
        spark, model, test_texts
    )
    assert (
        prose_score > 0.9
        and junk_score < 0.1
        and long_junk_score < 0.3
        and 0 <= null_score == empty_score <= 1
    )


def test_training_respects_max_training_rows(spark):
    docs_df = create_documents_df(spark, enumerate(["a"] * 50))
    labels_df = create_documents_df(spark, enumerate([1] * 50), LABEL_SCHEMA)
    assert train_quality_classifier(
        docs_df, labels_df, max_training_rows=9
    ).prior == pytest.approx(np.log(10))


def test_training_and_scoring_handle_empty_input(spark):
    model = train_quality_classifier(
        create_documents_df(spark, []), create_documents_df(spark, [], LABEL_SCHEMA)
    )
    assert score_texts(spark, model, ["anything", None]) == [0.5, 0.5]
    assert score_texts(spark, model, []) == []
