import math
import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

from tests.llm.samples import create_documents_df, sorted_rows
from trailtally.llm.queries import PIECE_MODEL, load_piece_vocabulary, sampled_pieces
from trailtally.llm.segmentation import decode_pieces, sample_segmentations


@pytest.fixture(scope="module")
def vocabulary():
    return load_piece_vocabulary()


@pytest.fixture(scope="module")
def processor():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def enumerate_segmentations(text, vocabulary, alpha):
    """Map every segmentation of an ASCII text to its probability, excluding byte-fallback pieces."""
    piece_to_id = {
        surface: index for index, surface in enumerate(vocabulary.surfaces.to_pylist())
    }

    def segment(suffix):
        piece_ends = [
            end for end in range(1, len(suffix) + 1) if suffix[:end] in piece_to_id
        ]
        return (
            [
                (piece_to_id[suffix[:end]], *tail)
                for end in piece_ends
                for tail in segment(suffix[end:])
            ]
            if suffix
            else [()]
        )

    scores = {
        ids: vocabulary.log_probabilities[list(ids)].sum()
        for ids in segment(f" {text}".encode())
    }
    total = sum(math.exp(alpha * score) for score in scores.values())
    return {ids: math.exp(alpha * score) / total for ids, score in scores.items()}


def test_samples_are_distinct_and_round_trip_through_sentencepiece(
    spark, corpus_dir, corpus, processor
):
    rows = sampled_pieces(spark, corpus_dir).toArrow().to_pylist()
    assert (
        len({(row["doc_id"], tuple(row["ids"])) for row in rows})
        == len(rows)
        == 2 * len(corpus)
    )
    for row in rows:
        assert (
            processor.decode(row["ids"]) == corpus[row["doc_id"]]["text"]
            and row["round_trip"]
        )
        assert row["n_pieces"] == len(row["ids"]) and row["log_inclusion"] <= 0


def test_requesting_too_many_samples_returns_each_segmentation_once(spark, vocabulary):
    expected = enumerate_segmentations("the  cat", vocabulary, alpha=0.3)
    rows = sample_segmentations(
        create_documents_df(spark, [(1, "the  cat")]),
        vocabulary,
        len(expected) + 3,
        0.3,
    ).collect()
    assert len(rows) == len(expected) and {row.log_inclusion for row in rows} == {0}
    assert {
        tuple(row.ids): math.exp(row.log_probability) for row in rows
    } == pytest.approx(expected)


def test_samples_without_replacement_with_unbiased_inclusion_weights(spark, vocabulary):
    n_docs = 20_000
    probabilities = enumerate_segmentations("to be", vocabulary, alpha=0.05)
    docs_df = spark.range(n_docs, numPartitions=4).select(
        F.col("id").alias("doc_id"), F.lit("to be").alias("text")
    )
    rows = sample_segmentations(docs_df, vocabulary, samples=4, alpha=0.05).collect()
    sample_counts = Counter((row.sample_no, tuple(row.ids)) for row in rows)
    estimated_probs = Counter()
    for row in rows:
        estimated_probs[tuple(row.ids)] += (
            math.exp(row.log_probability - row.log_inclusion) / n_docs
        )
    for ids, prob in probabilities.items():
        second_draw_prob = sum(
            first_prob * prob / (1 - first_prob)
            for first_ids, first_prob in probabilities.items()
            if first_ids != ids
        )
        assert sample_counts[0, ids] / n_docs == pytest.approx(prob, abs=0.012)
        assert sample_counts[1, ids] / n_docs == pytest.approx(
            second_draw_prob, abs=0.012
        )
        assert estimated_probs[ids] == pytest.approx(prob, abs=0.008)


def test_sampling_depends_on_doc_id_and_seed_but_not_partitioning(
    spark, vocabulary, corpus
):
    docs_df = create_documents_df(
        spark, [(doc_id, corpus[doc_id % 20]["text"]) for doc_id in range(40)]
    )
    baseline_rows = sorted_rows(sample_segmentations(docs_df.coalesce(1), vocabulary))
    assert baseline_rows == sorted_rows(
        sample_segmentations(docs_df.repartition(7), vocabulary)
    )
    assert baseline_rows[0][2] != baseline_rows[40][2]
    assert (
        baseline_rows[0][2]
        != sorted_rows(sample_segmentations(docs_df, vocabulary, seed=1))[0][2]
    )


def test_edge_case_texts_round_trip(spark, vocabulary):
    texts = [
        "",
        None,
        " ",
        "  a \n\t b  ",
        "▁x<s></s><0x41>",
        "\0😀梦ﬁ\U0010ffff",
        "a" * 5000,
        "word " * 300_000,
    ]
    docs_df = create_documents_df(
        spark, [*enumerate(texts), (3, texts[3]), (None, "no id")]
    )
    samples_df = sample_segmentations(docs_df, vocabulary).withColumn(
        "text", decode_pieces("ids", vocabulary)
    )
    rows = samples_df.select("doc_id", "text", "round_trip").collect()
    assert Counter(row.doc_id for row in rows) == {
        0: 1,
        1: 1,
        2: 2,
        3: 4,
        4: 2,
        5: 1,
        6: 2,
        7: 2,
        None: 2,
    }
    for row in rows:
        assert row.round_trip and row.text == (
            "no id" if row.doc_id is None else texts[row.doc_id] or ""
        )


def test_decodes_special_null_and_invalid_ids(spark, vocabulary, processor):
    id_lists = [
        processor.encode("Déjà vu\n", add_bos=True, add_eos=True),
        None,
        [],
        [processor.piece_to_id("<0xFF>")],
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, [None, 10**6]]], "ids array<int>"
    ).coalesce(1)
    decoded = [
        row[0] for row in ids_df.select(decode_pieces("ids", vocabulary)).collect()
    ]
    assert decoded == ["Déjà vu\n", None, "", "�", "⁇  ⁇ "]


def test_handles_empty_input_and_null_text(spark, vocabulary):
    assert (
        sample_segmentations(create_documents_df(spark, []), vocabulary).collect() == []
    )
    assert sorted_rows(
        sample_segmentations(create_documents_df(spark, [(1, None)]), vocabulary)
    ) == [(1, 0, [], 0, 0, 0, True)]
