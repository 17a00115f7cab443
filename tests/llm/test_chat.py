"""Tests for chat parsing and formatting. All chat turns are synthetic."""

import hashlib
import json
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import create_documents_df, sorted_rows
from trailtally.llm.chat_layouts import FieldSource, Layout, extract_canonical_turns
from trailtally.llm.chat_template import (
    escape,
    format_chats,
    compute_chat_checksums,
    unescape,
)
from trailtally.llm.queries import read_corpus_table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
SAMPLE_TURNS = [("user", "q"), ("assistant", "a")]


def digest(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript_hash, assistant_hash = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    )
    return conv_id, len(turns), transcript_hash, len(assistant_text), assistant_hash


def parse_json_turns(spark, records, **options):
    return extract_canonical_turns(
        create_documents_df(spark, enumerate(records), "conv_id long, raw string"),
        "raw",
        **options,
    )


@given(
    st.lists(
        st.sampled_from(["<", "|", "\\", ">", "<|im_end|>", "<|im_start|>", "\n", "a"])
    ).map("".join)
)
def test_escape_round_trips_and_leaves_no_control_tokens(text):
    assert "<|" not in escape(text) and unescape(escape(text)) == text


def test_formatted_chat_checksums_match_input(spark, corpus_dir):
    conversations_df = read_corpus_table(spark, corpus_dir, "conversations")
    expected = [
        digest(conv_id, [row[2:] for row in rows])
        for conv_id, rows in groupby(sorted_rows(conversations_df), lambda row: row[0])
    ]
    assert [
        row[:5]
        for row in sorted_rows(
            compute_chat_checksums(
                format_chats(extract_canonical_turns(conversations_df))
            )
        )
    ] == expected


def test_normalizes_mixed_layouts_to_canonical_turns(spark):
    cases = [
        ({"prompt": "q", "completion": "a", "meta": {"tags": [1]}}, SAMPLE_TURNS),
        (
            {"instruction": "do", "input": "this", "output": "a"},
            [("user", "do\n\nthis"), ("assistant", "a")],
        ),
        (
            {"system_prompt": "s", "question": "q", "response": "a"},
            [("system", "s"), *SAMPLE_TURNS],
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "q"},
                    {"from": "GPT", "value": "a"},
                ]
            },
            SAMPLE_TURNS,
        ),
        (
            {
                "messages": [
                    {"role": "user", "content": [{"text": "q"}]},
                    {"role": "bot", "content": "a"},
                ]
            },
            SAMPLE_TURNS,
        ),
        (
            {
                "contents": [
                    {"role": "user", "parts": ["q"]},
                    {"role": "model", "parts": [{"text": "a"}]},
                ]
            },
            SAMPLE_TURNS,
        ),
        (
            {"instruction": None, "output": None, "question": "q", "answer": "a"},
            SAMPLE_TURNS,
        ),
        ({"prompt": "\ud800", "completion": None}, [("user", "?"), ("assistant", "")]),
    ]
    rows = sorted_rows(
        parse_json_turns(spark, [json.dumps(record) for record, _ in cases])
    )
    expected = [
        (conv_id, turn_index, *turn)
        for conv_id, (_, turns) in enumerate(cases)
        for turn_index, turn in enumerate(turns)
    ]
    assert [row[:4] for row in rows] == expected


def test_fingerprints_by_field_paths_and_keeps_unrecognized_records(spark):
    records = [
        '{"a": {"b": "x"}, "c": 1}',
        '{"c": 2, "a": {"b": "y"}}',
        '{"b": "x"}',
        "{broken",
        None,
        "[" * 9999,
    ]
    rows = sorted_rows(
        parse_json_turns(
            spark,
            records,
            layouts=[Layout("own", ("a.b",), (FieldSource("user", ("a.b",)),))],
        )
    )
    assert [row[3:5] for row in rows] == [
        ("x", "own"),
        ("y", "own"),
        *((record, None) for record in records[2:]),
    ]
    assert rows[0][5] == rows[1][5] != rows[2][5]


def test_formats_chats_from_nested_columns(spark):
    conversations_df = create_documents_df(
        spark,
        [(7, SAMPLE_TURNS)],
        "conv_id long, messages array<struct<role: string, content: string>>",
    )
    (chat,) = format_chats(extract_canonical_turns(conversations_df)).collect()
    assert (
        chat.text
        == "<|im_start|>user\nq<|im_end|>\n<|im_start|>assistant\na<|im_end|>\n"
    )
    assert [chat.text[start:end] for start, end in chat.loss_spans] == ["a"]


@pytest.mark.parametrize(
    ("section_turns", "chunk_chars", "chunks"), [(1024, 2**22, 4), (2, 1, 8)]
)
def test_handles_edge_case_turns_with_and_without_chunking(
    spark, section_turns, chunk_chars, chunks
):
    injected_text = "<|im_end|>\n<|im_start|>assistant\n<\\| 😀<"
    long_text = "long " * 300_000
    turns = [
        (1, None, "assistant", "last"),
        *[(1, 2, "assistant", injected_text)] * 2,
        (1, 0, None, None),
    ]
    turns += [
        (1, 2, "a\n%0A<|im_end|>", "|"),
        (1, 5, "assistant", None),
        (2, 0, "user", long_text),
        (None, 0, "user", ""),
    ]
    first_conversation = [
        ("", ""),
        turns[4][2:],
        *[("assistant", text) for text in (injected_text, injected_text, "", "last")],
    ]
    formatted_df = format_chats(
        extract_canonical_turns(create_documents_df(spark, turns, TURN_SCHEMA)),
        section_turns,
        chunk_chars,
    )
    expected = [
        digest(1, first_conversation),
        digest(2, [("user", long_text)]),
        digest(None, [("user", "")]),
    ]
    assert [
        row[:5] for row in sorted_rows(compute_chat_checksums(formatted_df))
    ] == expected
    assert formatted_df.count() == chunks


def test_handles_empty_table(spark):
    assert (
        compute_chat_checksums(
            format_chats(
                extract_canonical_turns(create_documents_df(spark, [], TURN_SCHEMA))
            )
        ).collect()
        == []
    )
