import random

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import (
    create_documents_df,
    generate_random_words,
    sorted_rows,
    apply_random_edits,
)
from trailtally.llm.cgk import substring_distance
from trailtally.llm.decontamination import (
    MatchConfig,
    find_benchmark_matches,
    build_contamination_report,
    expand_with_long_lines,
)
from trailtally.llm.queries import contaminated_documents

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_substring_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (word != pattern_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


@given(st.text("abc", max_size=12), st.text("abc", max_size=30))
def test_bit_vector_distance_matches_reference(pattern, text):
    assert substring_distance(pattern, text) == reference_substring_distance(
        pattern, text
    )


def test_flags_only_documents_containing_benchmark_items(spark, corpus_dir, corpus):
    items = pq.read_table(f"{corpus_dir}/benchmark.parquet")["text"].to_pylist()
    flags = {
        row.doc_id: row.contaminated
        for row in contaminated_documents(spark, corpus_dir).collect()
    }
    assert flags == {
        doc_id: any(item in row["text"] for item in items)
        for doc_id, row in corpus.items()
    }


def test_fuzzy_matching_meets_target_recall_without_false_positives(spark):
    rng = random.Random(0)
    items = [generate_random_words(length, length) for length in range(7, 70)]
    texts, expected = [], {}
    for item_id, words in list(enumerate(items)) * 12:
        max_edits = int(0.15 * len(words))
        edited_words = apply_random_edits(
            words, rng.choice([max_edits, max_edits, max_edits + 3]), rng
        )
        texts.append(
            generate_random_words(rng.choice([0, 30]), rng.random())
            + edited_words
            + generate_random_words(5, rng.random())
        )
        if (distance := reference_substring_distance(words, texts[-1])) <= max_edits:
            expected[len(texts) - 1, item_id] = distance
    docs = create_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark_rows = enumerate(map(" ".join, items))
    actual = {
        row[:2]: row[2]
        for row in find_benchmark_matches(
            docs, create_documents_df(spark, benchmark_rows, BENCHMARK_SCHEMA)
        ).collect()
    }
    assert actual.items() <= expected.items()
    assert len(actual) >= 0.95 * len(expected)


@pytest.mark.parametrize("shard_bytes", [100, 2**20])
def test_handles_edge_case_documents_and_benchmark_items(spark, shard_bytes):
    # Synthetic benchmark question.
    question = "Which of the seven moons of Zorbia rises first?"
    items = [
        (5, question),
        (4, question),
        (4, question),
        (6, None),
        (7, " ?! "),
        (8, "Solitary"),
        (None, "no id here"),
    ]
    texts = [
        (1, None),
        (2, ""),
        (3, "WHICH of the\nseven moons, of zorbia -- rises first"),
        (4, "Which of the seven moons"),
        (5, "of Zorbia rises first?"),
        (6, "filler words " * 200_000 + question.replace("seven", "nine")),
        (7, "solitary"),
        (7, "solitary"),
        (None, "There is no id here."),
    ]
    docs = create_documents_df(spark, texts)
    benchmark_df = create_documents_df(spark, items, BENCHMARK_SCHEMA)
    assert set(
        sorted_rows(
            find_benchmark_matches(
                docs, benchmark_df, MatchConfig(target_recall=0.999), shard_bytes
            )
        )
    ) == {*[(3, 4, 0), (3, 5, 0), (6, 4, 1), (6, 5, 1), (7, 8, 0), (None, None, 0)]}


def test_matches_very_long_benchmark_item(spark):
    words = generate_random_words(6000, 0)
    edited_words = [
        "changed" if index % 10 == 5 else word for index, word in enumerate(words)
    ]
    docs = create_documents_df(
        spark, [(1, " ".join(edited_words)), (2, " ".join(words[:5000]))]
    )
    assert sorted_rows(
        find_benchmark_matches(
            docs, create_documents_df(spark, [(7, " ".join(words))], BENCHMARK_SCHEMA)
        )
    ) == [(1, 7, 600)]


def test_report_includes_every_row_and_closest_match(spark):
    docs = create_documents_df(
        spark, [(1, "a b c d"), (1, "a b c d"), (2, None), (None, "x c d")]
    )
    benchmark_df = create_documents_df(
        spark, [(9, "a b"), (8, "c d"), (8, "c d")], BENCHMARK_SCHEMA
    )
    expected = [
        (1, True, 2, 8, 0),
        (1, True, 2, 8, 0),
        (2, False, 0, None, None),
        (None, True, 1, 8, 0),
    ]
    assert sorted_rows(build_contamination_report(docs, benchmark_df)) == expected


def test_expands_long_lines_into_separate_items(spark):
    benchmark_df = create_documents_df(
        spark, [(1, "a b c\nd, e"), (2, "f g h"), (3, None)], BENCHMARK_SCHEMA
    )
    expected = [(1, "a b c"), (1, "a b c\nd, e"), (2, "f g h"), (3, None)]
    assert sorted_rows(expand_with_long_lines(benchmark_df, min_words=3)) == expected


def test_handles_empty_tables_and_texts_without_words(spark):
    docs = create_documents_df(spark, [(1, "?")])
    benchmark_df = create_documents_df(spark, [(1, "a b")], BENCHMARK_SCHEMA)
    expected = [(1, False, 0, None, None)]
    assert sorted_rows(build_contamination_report(docs, benchmark_df)) == expected
    assert (
        sorted_rows(
            build_contamination_report(
                docs, create_documents_df(spark, [], BENCHMARK_SCHEMA)
            )
        )
        == expected
    )
    assert (
        build_contamination_report(
            create_documents_df(spark, []), benchmark_df
        ).collect()
        == []
    )
