import random
import zlib

import pyarrow as pa

from tests.llm.samples import create_documents_df, generate_random_words
from trailtally.llm.language_id import identify_language, train_language_filters
from trailtally.llm.queries import document_languages

LABELLED_TEXT_SCHEMA = "text string, lang string"


def predict_languages(spark, filters, texts):
    predictions_df = create_documents_df(spark, enumerate(texts)).select(
        identify_language("text", filters).alias("found")
    )
    return [tuple(row.found) for row in predictions_df.collect()]


def test_predicts_language_of_held_out_documents(spark, corpus_dir, corpus):
    rows = document_languages(spark, corpus_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in corpus
    }
    is_correct = [
        row.lang_pred == corpus[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert all(0 <= row.score <= 1 for row in rows)


def test_handles_edge_cases_and_ties_and_scores_long_text_in_full(spark):
    training_rows = [
        ("abab abab", "x"),
        ("abab abab", "x"),
        ("CDCD", "y"),
        (None, "z"),
        ("efef", None),
        ("", "y"),
    ]
    filters = train_language_filters(
        create_documents_df(spark, training_rows, LABELLED_TEXT_SCHEMA)
    )
    texts = [
        None,
        "",
        "12 !?",
        "cdcd",
        "efef",
        "abab cdcd",
        "abab " * 100_000 + "cdcd " * 300_000,
    ]
    predictions = predict_languages(spark, filters, texts)
    assert [lang for lang, _ in predictions] == [
        "und",
        "und",
        "und",
        "y",
        "x",
        "x",
        "y",
    ]
    assert [round(score, 3) for _, score in predictions] == [0, 0, 0, 1, 0, 0.5, 0.75]


def test_handles_empty_tables(spark):
    filters = train_language_filters(
        create_documents_df(spark, [], LABELLED_TEXT_SCHEMA)
    )
    assert predict_languages(spark, filters, ["word"]) == [("und", 0)]
    assert predict_languages(spark, filters, []) == []


def test_supports_more_languages_than_bits_per_cell(spark):
    rng = random.Random(0)
    alphabets = {
        f"lang{n}": [chr(0x4E00 + 5 * n + offset) for offset in range(5)] + [" "]
        for n in range(20)
    }
    training_rows = [
        ("".join(rng.choices(letters, k=3000)), lang)
        for lang, letters in alphabets.items()
    ]
    filters = train_language_filters(
        create_documents_df(spark, training_rows, LABELLED_TEXT_SCHEMA)
    )
    texts = ["".join(rng.choices(letters, k=40)) for letters in alphabets.values()]
    assert [lang for lang, _ in predict_languages(spark, filters, texts)] == list(
        alphabets
    )


def test_corrects_for_false_positives_in_saturated_filter(spark):
    training_rows = [
        (" ".join(generate_random_words(600, 1)), "crowded"),
        ("αβγδ εζηθ", "sparse"),
    ]
    filters = train_language_filters(
        create_documents_df(spark, training_rows, LABELLED_TEXT_SCHEMA), cell_bits=13
    )
    rng = random.Random(2)
    unseen_language_text = " ".join(
        "".join(rng.choices("жзиклмнпрст", k=4)) for _ in range(3000)
    )
    shares, _ = filters.shares(pa.array(["αβγδ εζηθ " + unseen_language_text]))
    assert filters.false_positive_rates[0] > 0.5 and shares[0, 0] < 0.15
