"""Render canonical turns as training text with a loss mask, and parse that text back into turns.

A turn is ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Roles and texts are escaped by
adding a backslash between every ``<`` and a following ``|``, which rules out control tokens and is reversible.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailtally.llm.rows import map_rows

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"
SECTION_TURNS = 1024
CHUNK_CHARS = 2**22

_CONTROL_TOKEN_START = re.compile(r"<(?=\\*\|)")
_ESCAPED_TOKEN_START = re.compile(r"<\\(?=\\*\|)")


def escape(text: str) -> str:
    """Escape ``text`` so that it contains no ``<|`` control token prefix."""
    return _CONTROL_TOKEN_START.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Reverse the escaping applied by ``escape``."""
    return _ESCAPED_TOKEN_START.sub("<", text)


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Yield the original ``(role, text)`` of each turn in a formatted text."""
    for turn in formatted_text.split(TURN_END)[:-1]:
        role, _, text = turn.removeprefix(TURN_START).partition("\n")
        yield unquote(unescape(role)), unescape(text)


def format_chats(
    turns: DataFrame, section_turns: int = SECTION_TURNS, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Format rows of ``(conv_id, turn, role, text)`` as ``(conv_id, section, chunk, text, loss_spans)``.

    ``loss_spans`` holds the ``start`` and ``end`` of each assistant text, in code points. A typical conversation is
    one row. A very long one is partitioned into sections of ``section_turns`` turn numbers, and split at turn
    boundaries into chunks of about ``chunk_chars``. Concatenating by section (nulls last) and chunk restores it.

    Turns are sorted by number with nulls last, then by role and text. Duplicate rows are preserved. Null roles and
    texts are treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    sorted_turns = (
        turns.select(
            "conv_id",
            F.floor(F.col("turn") / section_turns).alias("section"),
            "turn",
            role,
            text,
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
    )

    def format_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for section_key, section_rows in groupby(rows, itemgetter(0, 1)):
            for chunk_index, chunk in enumerate(
                _format_chunks((row[3:] for row in section_rows), chunk_chars)
            ):
                yield *section_key, chunk_index, *chunk

    schema = "conv_id long, section long, chunk int, text string, loss_spans array<struct<start: long, end: long>>"
    return map_rows(sorted_turns, format_partition, schema)


def compute_chat_checksums(formatted_df: DataFrame) -> DataFrame:
    """Compute per-conversation checksums of the ``format_chats`` output, to validate it against the input.

    ``turns_sha256`` covers the role, newline, text and newline of each of the ``n_turns``. ``loss_sha256`` and
    ``loss_chars`` cover the unescaped text in the loss spans. Hashing is sequential, so each conversation streams
    through a single task, one chunk at a time.
    """
    chunks = formatted_df.select(
        "conv_id", "section", "chunk", "text", "loss_spans"
    ).repartition("conv_id")
    sorted_chunks = chunks.sortWithinPartitions(
        "conv_id", F.asc_nulls_last("section"), "chunk"
    )
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return map_rows(sorted_chunks, _compute_digests, schema)


def _format_chunks(
    turns: Iterable[tuple[str, str]], chunk_chars: int
) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    parts, spans, size = [], [], 0
    for role, text in turns:
        if size >= chunk_chars:
            yield "".join(parts), spans
            parts, spans, size = [], [], 0
        encoded_role = role.replace("%", "%25").replace("\n", "%0A")
        header = f"{TURN_START}{escape(encoded_role)}\n"
        body = escape(text)
        if role == TRAINED_ROLE:
            spans.append((size + len(header), size + len(header) + len(body)))
        parts += header, body, TURN_END
        size += len(header) + len(body) + len(TURN_END)
    yield "".join(parts), spans


def _compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, chunks in groupby(rows, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for *_, formatted_text, spans in chunks:
            formatted_chars += len(formatted_text)
            for role, text in parse_turns(formatted_text):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in spans:
                loss_text = unescape(formatted_text[span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars
