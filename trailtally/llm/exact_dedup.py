"""Exact deduplication with Patricia tries. Texts are partitioned by hash but compared byte for byte.

Each input task first pre-aggregates its texts in a small trie, so even a heavily duplicated text is shuffled
once per trie rather than once per row. These partial groups are partitioned by length and SHA-256, then merged.
A trie that exceeds its memory limit spills whole subtrees to shared storage, and a further pass merges them
over more partitions.
"""

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailtally.llm.patricia import PatriciaTrie, TerminalNode
from trailtally.llm.rows import map_rows
from trailtally.workspace import staged

TRIE_BYTES = 64 * 2**20

_ENTRY_BYTES = 400
# Matches any run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_RECORD_SCHEMA = (
    "kind string, doc_id long, digest binary, owner long, rows long, text binary"
)


class _DedupRecord(NamedTuple):
    """An intermediate deduplication record, tagged by ``kind``.

    - ``claim``: a partial group of ``rows`` rows with the same ``text``.
    - ``member``: maps an input row to the canonical id (``owner``) of its partial group.
    - ``verdict``: maps a partial group to the corpus-wide canonical id (``owner``) and row count (``rows``).
    """

    kind: str
    doc_id: int | None
    digest: bytes
    owner: int | None = None
    rows: int | None = None
    text: bytes | None = None


def find_exact_duplicates(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as empty.
    The smallest ``doc_id`` in each group is kept. Duplicate input rows are all counted and get the same result.
    A row with a null id counts towards its group but is never kept. Each task's trie holds at most ``trie_bytes``,
    or a single text if that text is larger. Other columns are ignored.
    """
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), _IRREGULAR_WHITESPACE, " "
    ).cast("binary")
    texts = docs.select("doc_id", normalized_text.alias("text"))
    pending_df = map_rows(
        texts, partial(_deduplicate_partition, trie_bytes=trie_bytes), _RECORD_SCHEMA
    )
    # Member records pass through unchanged, so also partition them by id to avoid skew from frequent texts.
    partition_keys = [
        F.length("text"),
        F.col("digest"),
        F.when(F.col("kind") == "member", F.col("doc_id")),
    ]
    pending_df = pending_df.repartition(*partition_keys)
    pass_dfs = []
    while True:
        merge_groups = partial(
            _merge_partial_groups, level=len(pass_dfs), trie_bytes=trie_bytes
        )
        pass_dfs.append(staged(map_rows(pending_df, merge_groups, _RECORD_SCHEMA)))
        spill_df = pass_dfs[-1].filter(F.col("kind") == "claim")
        (spill_bytes,) = spill_df.agg(F.sum(F.length("text") + _ENTRY_BYTES)).first()
        if not spill_bytes:
            return _join_members_to_groups(reduce(DataFrame.unionByName, pass_dfs))
        pending_df = spill_df.repartition(
            math.ceil(2 * spill_bytes / trie_bytes),
            F.lit(len(pass_dfs)),
            *partition_keys
        )


def _join_members_to_groups(records: DataFrame) -> DataFrame:
    members_df = records.filter(F.col("kind") == "member").select(
        "doc_id", F.struct("digest", "owner").alias("claim")
    )
    groups_df = records.filter(F.col("kind") == "verdict").select(
        F.struct("digest", F.col("doc_id").alias("owner")).alias("claim"),
        "owner",
        "rows",
    )
    return members_df.join(groups_df.dropDuplicates(["claim"]), "claim").select(
        "doc_id",
        F.col("owner").alias("keep_id"),
        F.col("rows").alias("group_size"),
        F.coalesce(F.col("doc_id") == F.col("owner"), F.lit(False)).alias("kept"),
        F.lower(F.hex("claim.digest")).alias("text_sha256"),
    )


def _deduplicate_partition(
    rows: Iterator[tuple], trie_bytes: int
) -> Iterator[_DedupRecord]:
    """Pre-aggregate ``(doc_id, text)`` rows into one partial group per text, flushing the trie whenever it is full."""
    subtree = _Subtree()
    for doc_id, text in rows:
        subtree.insert(
            _DedupRecord(
                "claim", doc_id, hashlib.sha256(text).digest(), rows=1, text=text
            )
        )
        if subtree.size > trie_bytes:
            yield from subtree.folded()
            subtree = _Subtree()
    yield from subtree.folded()


def _merge_partial_groups(
    records: Iterator[tuple], level: int, trie_bytes: int
) -> Iterator[_DedupRecord]:
    """Merge a partition's partial groups, bucketing on one digest byte to keep subtree sizes balanced."""
    subtrees = defaultdict(_Subtree)
    spilled_buckets = set()
    total_bytes = 0
    for record in map(_DedupRecord._make, records):
        bucket = record.digest[level % len(record.digest)]
        if record.kind == "member" or bucket in spilled_buckets:
            yield record
            continue
        total_bytes += subtrees[bucket].insert(record)
        while (
            total_bytes > trie_bytes
            and sum(subtree.texts for subtree in subtrees.values()) > 1
        ):
            largest_bucket = max(subtrees, key=lambda b: subtrees[b].size)
            spilled_buckets.add(largest_bucket)
            total_bytes -= subtrees[largest_bucket].size
            yield from subtrees.pop(largest_bucket).spilled()
    for subtree in subtrees.values():
        yield from subtree.verdicts()


@dataclass
class _Subtree:
    """A trie, the partial groups inserted into it, and their estimated combined size in bytes."""

    trie: PatriciaTrie = field(default_factory=PatriciaTrie)
    claims: dict[int, list[_DedupRecord]] = field(default_factory=dict)
    size: int = 0

    @property
    def texts(self) -> int:
        return len(self.claims)

    def insert(self, group: _DedupRecord) -> int:
        """Insert a partial group and return an upper bound on the bytes added."""
        terminal = self.trie.insert(group.text, group.doc_id, group.rows)
        added_bytes = _ENTRY_BYTES + (
            0 if id(terminal) in self.claims else len(group.text)
        )
        self.claims.setdefault(id(terminal), []).append(group._replace(text=None))
        self.size += added_bytes
        return added_bytes

    def folded(self) -> Iterator[_DedupRecord]:
        for text, terminal, groups in self._entries():
            yield _DedupRecord(
                "claim", terminal.owner, groups[0].digest, rows=terminal.rows, text=text
            )
            yield from (
                _DedupRecord("member", group.doc_id, group.digest, terminal.owner)
                for group in groups
            )

    def spilled(self) -> Iterator[_DedupRecord]:
        for text, _, groups in self._entries():
            yield from (group._replace(text=text) for group in groups)

    def verdicts(self) -> Iterator[_DedupRecord]:
        for _, terminal, groups in self._entries():
            for group in groups:
                yield _DedupRecord(
                    "verdict", group.doc_id, group.digest, terminal.owner, terminal.rows
                )

    def _entries(self) -> Iterator[tuple[bytes, TerminalNode, list[_DedupRecord]]]:
        return (
            (text, terminal, self.claims[id(terminal)])
            for text, terminal in self.trie.items()
        )
