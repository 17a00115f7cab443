import random
from fractions import Fraction
from itertools import product

import pytest

from tests.llm.samples import (
    create_documents_df,
    generate_random_words,
    sorted_rows,
    split_words,
    apply_random_edits,
)
from trailtally.llm import line_dedup, line_filter_arrays
from trailtally.llm.line_dedup import remove_duplicate_lines, find_duplicate_lines
from trailtally.llm.queries import documents_without_repeated_lines, read_corpus_table
from trailtally.workspace import staged


@pytest.fixture(params=[False, True], ids=["built-in", "vectorised"])
def vectorised(request):
    return request.param


def brute_force_duplicate_lines(texts, threshold_pct):
    seen, duplicates = set(), []
    for doc_id, text in sorted(texts):
        for line_no, line in enumerate(text.split("\n")):
            tokens = frozenset(split_words(line.lower()))
            if tokens and any(
                100 * len(tokens & other) >= threshold_pct * len(tokens | other)
                for other in seen
            ):
                duplicates.append((doc_id, line_no))
            seen.add(tokens)
    return duplicates


def test_job_matches_brute_force_deduplication(
    spark, data_root, monkeypatch, capsys, vectorised
):
    monkeypatch.setattr(line_dedup, "staged", lambda df: df.explain() or staged(df))
    texts = sorted_rows(
        read_corpus_table(spark, f"{data_root}/sf0.001", "documents").select(
            "doc_id", "text"
        )
    )
    duplicates = set(brute_force_duplicate_lines(texts, 80))
    expected = []
    for doc_id, text in texts:
        retained_lines = [
            line
            for line_no, line in enumerate(text.split("\n"))
            if (doc_id, line_no) not in duplicates
        ]
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                text.count("\n") + 1 - len(retained_lines),
            )
        )
    deduplicated_df = documents_without_repeated_lines(
        spark, f"{data_root}/sf0.001", vectorised
    )
    assert duplicates and sorted_rows(deduplicated_df) == expected
    deduplicated_df.explain()
    plans = capsys.readouterr().out
    assert any(node in plans for node in ("Python", "Arrow", "Pandas")) == vectorised
    assert "Cartesian" not in plans and "NestedLoop" not in plans


def test_default_job_avoids_python_udfs_and_splits_on_ascii_whitespace(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(line_dedup, "staged", lambda df: df.explain() or staged(df))
    texts = [
        (doc_id, f"a{separator}B") for doc_id, separator in enumerate(" \t\x0b\x0c\r")
    ]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    deduplicated_df = documents_without_repeated_lines(spark, str(tmp_path))
    assert sorted_rows(deduplicated_df) == [
        (0, "a B", 0),
        *((doc_id, "", 1) for doc_id in range(1, 5)),
    ]
    deduplicated_df.explain()
    plans = capsys.readouterr().out
    assert not any(node in plans for node in ("Python", "Arrow", "Pandas"))


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_matches_brute_force_with_small_vocabulary_and_many_similar_lines(
    spark, percent, vectorised
):
    rng = random.Random(percent)
    vocabulary = generate_random_words(25, 0)
    base_words = generate_random_words(30, 1)
    lines = [rng.choices(vocabulary, k=rng.randint(0, 20)) for _ in range(500)]
    lines += [
        apply_random_edits(base_words, rng.randint(1, 7), rng) for _ in range(700)
    ]
    rng.shuffle(lines)
    texts = [(50 - i, "\n".join(map(" ".join, lines[i::100]))) for i in range(100)]
    duplicates_df = find_duplicate_lines(
        create_documents_df(spark, texts), percent / 100, vectorised
    )
    assert sorted_rows(duplicates_df) == brute_force_duplicate_lines(texts, percent)


def test_lines_match_at_threshold_but_not_just_below(spark, vectorised):
    texts, expected = [], []
    for doc_id, (scale, extra_tokens, order) in enumerate(
        product(range(1, 41), (0, 1), (1, -1))
    ):
        words = [f"w{doc_id}x{i}" for i in range(5 * scale + extra_tokens)]
        texts.append(
            (
                doc_id,
                "\n".join([" ".join(words[: 4 * scale]), " ".join(words)][::order]),
            )
        )
        if not extra_tokens:
            expected.append((doc_id, 1))
    assert (
        sorted_rows(
            find_duplicate_lines(
                create_documents_df(spark, texts), vectorised=vectorised
            )
        )
        == expected
    )


def test_shard_overflow_preserves_all_candidate_postings(spark):
    rng = random.Random(0)
    base_words = generate_random_words(30, 1)
    threshold = Fraction(4, 5)
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, " ".join(apply_random_edits(base_words, rng.randint(1, 7), rng)))
            for doc_id in range(600)
        ],
    )
    summaries_df = staged(line_filter_arrays.summarise(docs_df, threshold))
    baseline_postings, overflow_postings = (
        sorted_rows(
            line_filter_arrays.postings_with_partners(summaries_df, threshold, limit)
        )
        for limit in (10**6, 40)
    )
    assert baseline_postings and set(baseline_postings) < set(overflow_postings)


def test_handles_edge_case_rows(spark, vectorised):
    long_line = " ".join(generate_random_words(30_000, 0))
    cases = [
        (1, "a b c d e\n\n \nA\tb c  d\nb c d\n", "a b c d e\n\n \nb c d\n", 1),
        (2, None, None, 0),
        (3, "", "", 0),
        (4, "e d c b a\r", "", 1),
        (5, "p q\na b c d e f", "p q", 1),
        (5, "p q\na b c d e f", "p q", 1),
        (6, "a b c d e f g", "", 1),
        (7, long_line, long_line, 0),
        (8, f"head\n{long_line} more", "head", 1),
        (None, "a b c d e", "a b c d e", 0),
    ]
    docs_df = create_documents_df(spark, [case[:2] for case in cases])
    deduplicated_df = remove_duplicate_lines(docs_df, vectorised=vectorised)
    assert deduplicated_df.columns == [*docs_df.columns, "n_removed"]
    rows = sorted_rows(deduplicated_df.select("doc_id", "text", "n_removed", "removed"))
    assert rows == [
        (doc_id, expected_text, n_removed, "extra")
        for doc_id, _, expected_text, n_removed in cases
    ]


@pytest.mark.parametrize("texts", [[], [(1, " \n")]])
def test_input_without_tokens_has_no_duplicates(spark, vectorised, texts):
    assert (
        find_duplicate_lines(
            create_documents_df(spark, texts), vectorised=vectorised
        ).collect()
        == []
    )
