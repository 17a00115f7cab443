"""Normalise chat records with different layouts into canonical turns.

A record's schema fingerprint is a hash of its nested field paths. Each fingerprint is resolved to a declarative
``Layout``, which maps the record's fields to roles and texts, and the result is cached.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_hexdigest

from trailtally.llm.rows import map_rows

_FINGERPRINT_CACHE_SIZE = 10_000


@dataclass(frozen=True)
class FieldSource:
    """Extracts one turn with a fixed ``role``, joining the texts at ``paths`` with blank lines."""

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    def turns(self, record: dict) -> Iterator[tuple[str, str]]:
        text = _get_text_at_paths(record, self.paths)
        if text or not self.optional:
            yield self.role, text


@dataclass(frozen=True)
class MessageSource:
    """Extracts one turn per message at ``path``, each with its own role. An empty path selects the record itself."""

    path: str
    role_path: str
    text_paths: tuple[str, ...]
    roles: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: dict) -> Iterator[tuple[str, str]]:
        for message in _get_values_at_path(record, self.path):
            role = _get_text_at_paths(message, [self.role_path])
            yield self.roles.get(role.lower(), role), _get_text_at_paths(
                message, self.text_paths
            )


@dataclass(frozen=True)
class Layout:
    """Maps records with all ``required`` paths to turns from ``sources``, numbered from 0 or by ``turn_path``."""

    name: str
    required: tuple[str, ...]
    sources: tuple[FieldSource | MessageSource, ...]
    turn_path: str | None = None


# Maps the role names used in public chat datasets to the three canonical roles.
ROLE_ALIASES = {
    **dict.fromkeys(["system", "developer"], "system"),
    **dict.fromkeys(["user", "human", "prompter"], "user"),
    **dict.fromkeys(["assistant", "bot", "gpt", "model"], "assistant"),
}
_SYSTEM_PROMPT_SOURCE = FieldSource(
    "system", ("system", "system_prompt"), optional=True
)


def _make_request_reply_layout(request: str, reply: str) -> Layout:
    sources = (
        _SYSTEM_PROMPT_SOURCE,
        FieldSource("user", (request, "input", "context")),
        FieldSource("assistant", (reply,)),
    )
    return Layout(f"{request}_{reply}", (request, reply), sources)


def _make_message_list_layout(name: str, role_key: str, text_key: str) -> Layout:
    messages = MessageSource(
        f"{name}[]",
        role_key,
        (text_key, f"{text_key}[]", f"{text_key}[].text"),
        ROLE_ALIASES,
    )
    return Layout(
        name,
        (f"{name}[].{role_key}", f"{name}[].{text_key}"),
        (_SYSTEM_PROMPT_SOURCE, messages),
    )


LAYOUTS = (
    Layout(
        "turn_rows",
        ("turn", "role", "text"),
        (MessageSource("", "role", ("text",)),),
        turn_path="turn",
    ),
    _make_message_list_layout("messages", "role", "content"),
    _make_message_list_layout("conversations", "from", "value"),
    _make_message_list_layout("contents", "role", "parts"),
    _make_request_reply_layout("instruction", "output"),
    _make_request_reply_layout("instruction", "response"),
    _make_request_reply_layout("prompt", "completion"),
    _make_request_reply_layout("prompt", "response"),
    _make_request_reply_layout("question", "answer"),
    _make_request_reply_layout("question", "response"),
)


def extract_canonical_turns(
    records: DataFrame,
    json_column: str | None = None,
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Return ``(conv_id, turn, role, text, layout, fingerprint)`` for every turn of every record.

    A record is a row with a ``conv_id``, or the JSON object in its ``json_column``; layouts may be mixed freely.
    The matching layout with the most non-null required values is used, with ties broken by order in ``layouts``.
    Extra fields are ignored. Null roles and texts become empty strings, and a null turn number stays null. An
    unmatched record or invalid JSON is preserved as one row with a null ``layout`` and the raw record as ``text``.
    """

    def extract_turns(rows: Iterator[tuple]) -> Iterator[tuple]:
        layout_cache: dict[str, Layout | None] = {}
        for conv_id, raw_json in rows:
            record, paths = _parse_record(raw_json)
            fingerprint = xxh3_64_hexdigest(ascii(sorted(paths.items())))
            if fingerprint not in layout_cache:
                if len(layout_cache) == _FINGERPRINT_CACHE_SIZE:
                    layout_cache.clear()
                layout_cache[fingerprint] = _select_best_layout(paths, layouts)
            if layout := layout_cache[fingerprint]:
                yield from (
                    (conv_id, *turn, layout.name, fingerprint)
                    for turn in _enumerate_turns(record, layout)
                )
            else:
                yield conv_id, None, None, raw_json, None, fingerprint

    raw_json = (
        F.col(json_column)
        if json_column
        else F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    )
    schema = "conv_id long, turn long, role string, text string, layout string, fingerprint string"
    return map_rows(
        records.select("conv_id", raw_json.alias("source")), extract_turns, schema
    )


def _parse_record(raw_json: str | None) -> tuple[Any, dict[str, bool]]:
    """Return the parsed record and a mapping from each field path to whether it has any non-null value."""
    paths: dict[str, bool] = {}
    try:
        record = json.loads(raw_json or "null")
        _collect_paths(record, "", paths)
    except (ValueError, RecursionError):
        return None, {}
    return record, paths


def _collect_paths(value: Any, path: str, paths: dict[str, bool]) -> None:
    paths[path] = paths.get(path, False) or value is not None
    if isinstance(value, dict):
        for name, child in value.items():
            _collect_paths(child, f"{path}.{name}" if path else name, paths)
    elif isinstance(value, list):
        for child in value:
            _collect_paths(child, f"{path}[]", paths)


def _select_best_layout(
    paths: dict[str, bool], layouts: Sequence[Layout]
) -> Layout | None:
    candidates = (
        layout for layout in layouts if all(path in paths for path in layout.required)
    )
    return max(
        candidates,
        key=lambda layout: sum(paths[path] for path in layout.required),
        default=None,
    )


def _enumerate_turns(
    record: dict, layout: Layout
) -> Iterator[tuple[int | None, str, str]]:
    first_turn = (
        next(iter(_get_values_at_path(record, layout.turn_path)), None)
        if layout.turn_path
        else 0
    )
    has_turn_number = type(first_turn) is int and first_turn.bit_length() < 64
    for index, (role, text) in enumerate(
        turn for source in layout.sources for turn in source.turns(record)
    ):
        yield first_turn + index if has_turn_number else None, role, text


def _get_values_at_path(record: Any, path: str) -> list:
    """Return the non-null values at a dotted path, where ``[]`` selects every element of a list."""
    values = [record]
    for segment in filter(None, path.split(".")):
        values = [
            value.get(segment.removesuffix("[]"))
            for value in values
            if isinstance(value, dict)
        ]
        if segment.endswith("[]"):
            values = [
                element
                for value in values
                if isinstance(value, list)
                for element in value
            ]
    return [value for value in values if value is not None]


def _get_text_at_paths(record: Any, paths: Sequence[str]) -> str:
    values = (value for path in paths for value in _get_values_at_path(record, path))
    text = "\n\n".join(
        str(value)
        for value in values
        if value != "" and not isinstance(value, (dict, list))
    )
    # Replace unpaired surrogates, which JSON allows but UTF-8 cannot encode.
    return text.encode(errors="replace").decode()
