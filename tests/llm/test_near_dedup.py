import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.samples import (
    create_documents_df,
    generate_random_words,
    run_duckdb_query,
    sorted_rows,
    split_words,
    apply_random_edits,
)
from trailtally.llm.near_dedup import find_near_duplicates
from trailtally.llm.queries import near_copies
from trailtally.llm.similarity_sketch import EMPTY_BIN, compute_similarity_sketches
from trailtally.llm.sql import load_statement


def brute_force_components(texts, shingle_size, threshold_pct):
    word_lists = [split_words(text) for text in texts]
    shingles = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(1, len(w) - shingle_size + 1))
        }
        for w in word_lists
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    elements = np.random.default_rng(size).integers(2**64, size=size, dtype=np.uint64)
    left = elements[: 3 * size // 4]
    right = elements[size // 4 :]
    sketches = compute_similarity_sketches(
        np.concatenate([left, right]), np.array([0, len(left), 2 * len(left)]), 1024
    )
    assert (sketches != EMPTY_BIN).all()
    assert np.mean(sketches[0] == sketches[1]) == pytest.approx(0.5, abs=0.05)


def test_job_matches_reference_sql(spark, corpus_dir):
    assert sorted_rows(near_copies(spark, corpus_dir)) == run_duckdb_query(
        corpus_dir, load_statement("near_copies")
    )


@pytest.mark.parametrize("block_bytes", [20_000, 2**21])
def test_clusters_and_chains_match_brute_force_components(spark, block_bytes):
    rng = random.Random(1)
    base_words = generate_random_words(120, 0)
    chain = [generate_random_words(100, 1)]
    cluster = [
        apply_random_edits(base_words, rng.randint(1, 5), rng) for _ in range(120)
    ]
    variants = [
        apply_random_edits(words, rng.randint(0, 3), rng) for words in cluster[:80]
    ]
    for _ in range(50):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    texts = [" ".join(words) for words in rng.sample(cluster + variants + chain, 251)]
    expected = brute_force_components(texts, 5, 80)
    assert (
        sorted_rows(
            find_near_duplicates(
                create_documents_df(spark, enumerate(texts)), block_bytes=block_bytes
            )
        )
        == expected
    )
    assert 20 < sum(is_canonical for *_, is_canonical in expected) < 150


def test_handles_edge_case_rows(spark):
    prefix, suffix, other_suffix = (
        " ".join(generate_random_words(30_000, seed)) for seed in range(3)
    )
    texts = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (5, "Two words"),
        (4, "two\tWORDS "),
        (5, "Two words"),
        (6, "two"),
    ]
    texts += [
        (7, "É"),
        (8, "é"),
        (9, f"{prefix} {suffix}"),
        (10, f"{prefix} {other_suffix}"),
        (11, f"new {prefix} {suffix}"),
    ]
    assert sorted_rows(
        find_near_duplicates(create_documents_df(spark, [*texts, (None, "two")]))
    ) == [
        *[
            (1, 0, 1, True),
            (2, 0, 2, True),
            (3, 0, 3, True),
            (4, 1, 4, True),
            (5, 1, 4, False),
            (5, 1, 4, False),
        ],
        *[(6, 1, 6, True), (7, 1, 7, True), (8, 1, 8, True)],
        *[
            (9, 59_996, 9, True),
            (10, 59_996, 10, True),
            (11, 59_997, 9, False),
            (None, 1, None, False),
        ],
    ]


def test_similarity_threshold_is_inclusive(spark):
    words = generate_random_words(40, 0)
    texts = map(" ".join, [words[:20], words[:17], words[20:], words[20:36]])
    rows = sorted_rows(
        find_near_duplicates(
            create_documents_df(spark, enumerate(texts)),
            shingle_words=1,
            threshold=0.85,
        )
    )
    assert [component for _, _, component, _ in rows] == [0, 0, 2, 3]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []
