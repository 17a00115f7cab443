import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import create_documents_df, run_duckdb_query, sorted_rows
from trailtally.llm import exact_dedup
from trailtally.llm.exact_dedup import find_exact_duplicates
from trailtally.llm.patricia import PatriciaTrie
from trailtally.llm.queries import exact_copies
from trailtally.llm.sql import load_statement
from trailtally.workspace import staged


@given(st.lists(st.tuples(st.text("ab\0", max_size=6).map(str.encode), st.integers())))
def test_trie_terminals_store_min_id_and_row_count(entries):
    trie, ids_by_key = PatriciaTrie(), {}
    for key, doc_id in entries:
        trie.insert(key, doc_id)
        ids_by_key.setdefault(key, []).append(doc_id)
    actual = sorted(
        (key, terminal.owner, terminal.rows) for key, terminal in trie.items()
    )
    assert actual == sorted(
        (key, min(ids), len(ids)) for key, ids in ids_by_key.items()
    )


def test_job_matches_reference_sql(spark, corpus_dir):
    assert sorted_rows(exact_copies(spark, corpus_dir)) == run_duckdb_query(
        corpus_dir, load_statement("exact_copies")
    )


def test_handles_edge_case_rows(spark):
    long_text = "word " * 400_000
    texts = [
        (3, "a b"),
        (2, "a\t\r\n b"),
        (2, "a\t\r\n b"),
        (None, "a\nb"),
        (4, " a b"),
        (5, "a\xa0b"),
        (6, "A b"),
    ]
    texts += [
        (8, None),
        (7, ""),
        (9, long_text + "x"),
        (10, long_text + "y"),
        (None, "alone"),
    ]
    rows = sorted_rows(find_exact_duplicates(create_documents_df(spark, texts)))
    assert [row[:4] for row in rows] == [
        *[
            (2, 2, 4, True),
            (2, 2, 4, True),
            (3, 2, 4, False),
            (4, 4, 1, True),
            (5, 5, 1, True),
            (6, 6, 1, True),
        ],
        *[(7, 7, 2, True), (8, 7, 2, False), (9, 9, 1, True), (10, 10, 1, True)],
        *[(None, 2, 4, False), (None, None, 1, False)],
    ]
    assert rows[0][4] == hashlib.sha256(b"a b").hexdigest()


@pytest.mark.parametrize(("trie_bytes", "spills"), [(8000, True), (2**20, False)])
def test_spilling_subtrees_does_not_change_results(
    spark, monkeypatch, trie_bytes, spills
):
    staged_dfs = []
    monkeypatch.setattr(
        exact_dedup, "staged", lambda df: staged_dfs.append(df) or staged(df)
    )
    texts = [
        "hot" * 4000 if doc_id % 3 == 0 else f"text {doc_id % 200}"
        for doc_id in range(300)
    ]
    rows = sorted_rows(
        find_exact_duplicates(create_documents_df(spark, enumerate(texts)), trie_bytes)
    )
    assert [row[:3] for row in rows] == [
        (doc_id, texts.index(text), texts.count(text))
        for doc_id, text in enumerate(texts)
    ]
    assert (len(staged_dfs) > 1) == spills


def test_handles_empty_table(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).collect() == []
