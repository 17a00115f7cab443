"""A compressed radix trie over byte strings that tracks the smallest identifier and row count for each key."""

from collections.abc import Iterator
from dataclasses import dataclass, field


@dataclass(slots=True)
class TerminalNode:
    """Aggregates for one key: its smallest non-null identifier (``owner``) and its row count."""

    owner: int | None = None
    rows: int = 0

    def add(self, identifier: int | None, row_count: int) -> None:
        self.rows += row_count
        if identifier is not None and (self.owner is None or identifier < self.owner):
            self.owner = identifier


@dataclass(slots=True)
class PatriciaTrie:
    """A trie node, labelled with the bytes of its incoming edge. A new node is an empty trie."""

    label: bytes = b""
    children: dict[int, "PatriciaTrie"] = field(default_factory=dict)
    terminal: TerminalNode | None = None

    def insert(
        self, key: bytes, identifier: int | None, row_count: int = 1
    ) -> TerminalNode:
        """Insert ``key`` if it is missing, add ``row_count`` to its count, and return its terminal node."""
        node, depth = self, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = PatriciaTrie(key[depth:])
            elif not key.startswith(child.label, depth):
                child._split(
                    _common_prefix_length(
                        child.label, key[depth : depth + len(child.label)]
                    )
                )
            node, depth = child, depth + len(child.label)
        node.terminal = node.terminal or TerminalNode()
        node.terminal.add(identifier, row_count)
        return node.terminal

    def items(self) -> Iterator[tuple[bytes, TerminalNode]]:
        """Yield each key with its terminal node."""
        stack = [(b"", self)]
        while stack:
            prefix, node = stack.pop()
            key = prefix + node.label
            if node.terminal:
                yield key, node.terminal
            stack.extend((key, child) for child in node.children.values())

    def _split(self, index: int) -> None:
        child = PatriciaTrie(self.label[index:], self.children, self.terminal)
        self.label, self.children, self.terminal = (
            self.label[:index],
            {child.label[0]: child},
            None,
        )


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    difference = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return size - (difference.bit_length() + 7) // 8
