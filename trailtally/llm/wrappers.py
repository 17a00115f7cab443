"""Extract the main content of pages from the same host using wrapper induction.

Each page is aligned with an incrementally built template by simple tree matching (Yang, 1991), and unmatched
nodes are added to the template. A slot's text is constant (boilerplate) if it appears on most pages with that
slot. The article is the template subtree where the variable text is concentrated.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from trailtally.llm.dom import HEADINGS, TEXT, Node

BOILERPLATE_THRESHOLD = 0.8
LINK_DENSITY_THRESHOLD = 0.8
# Articles can share a line by chance, so prose must repeat on more pages to count as boilerplate.
MIN_PAGES, MIN_PAGES_FOR_PROSE = 2, 4
# Elements that make up prose and can appear in any number and order.
PROSE_TAGS = HEADINGS | {
    TEXT,
    "blockquote",
    "dd",
    "dl",
    "dt",
    "figure",
    "li",
    "ol",
    "p",
    "pre",
    "ul",
}

_MAX_DISTINCT_SIBLINGS = 8


@dataclass(slots=True, eq=False)
class _Slot:
    """A template node. ``weight`` is its subtree's variable non-link text length, averaged over pages that have it."""

    label: tuple
    children: list["_Slot"] = field(default_factory=list)
    pages: int = 0
    blocks: int = 0
    texts: Counter = field(default_factory=Counter)
    weight: float = 0.0

    def is_constant(self, text: str, min_pages: int) -> bool:
        return self.texts[text] >= max(min_pages, BOILERPLATE_THRESHOLD * self.pages)


@dataclass(slots=True, eq=False)
class _Shape:
    """A page's DOM tree with repeated elements collapsed, so that one shape represents all of its ``nodes``."""

    label: tuple
    nodes: list[Node]
    children: list["_Shape"]
    slot: _Slot | None = None

    @property
    def tag(self) -> str:
        return self.nodes[0].tag

    def parts(self) -> list["_Shape"]:
        return [child for child in self.children if not child.nodes[0].furniture]

    def subtree(self) -> Iterator["_Shape"]:
        yield self
        for child in self.parts():
            yield from child.subtree()


def extract_main_texts(pages: Sequence[Node]) -> list[str]:
    """Return each page's content blocks in document order, separated by blank lines. Duplicate pages count once."""
    signatures = [_content_signature(page) for page in pages]
    unique_shapes = {
        signature: _build_shape_tree([page])
        for signature, page in zip(signatures, pages)
    }
    template = _Slot(("body",))
    for shape in unique_shapes.values():
        _merge_into_template(template, shape, _align_trees(template, shape)[1])
    for shape in unique_shapes.values():
        _weigh(shape)
    return [
        "\n\n".join(
            node.text for node in _extract_content_nodes(unique_shapes[signature])
        )
        for signature in signatures
    ]


def _content_signature(node: Node) -> tuple:
    return (
        node.tag,
        node.text,
        *(_content_signature(child) for child in node.children if not child.furniture),
    )


def _node_label(node: Node) -> tuple:
    return node.tag, node.words, node.furniture


def _build_shape_tree(nodes: list[Node]) -> _Shape:
    children = [
        (_node_label(child), child) for node in nodes for child in node.children
    ]
    counts = Counter(label for label, _ in children)
    groups = defaultdict(list)
    for label, child in children:
        is_repeated = (
            len(nodes) > 1
            or child.tag in PROSE_TAGS
            or counts[label] > _MAX_DISTINCT_SIBLINGS
        )
        groups[label if is_repeated else child].append(child)
    return _Shape(
        _node_label(nodes[0]),
        nodes,
        [_build_shape_tree(group) for group in groups.values()],
    )


def _align_trees(slot: _Slot, shape: _Shape) -> tuple[int, tuple | None]:
    """Return the size of the maximum order-preserving matching of two trees, and the matched child pairs.

    The pairs form a linked list in reverse order: ``(slot index, shape index, child pairs, previous pairs)``.
    """
    labels = {child.label for child in shape.children}
    best = [(0, None)] * (len(shape.children) + 1)
    for slot_idx, slot_child in enumerate(slot.children):
        if slot_child.label not in labels:
            continue
        previous, best = best, [best[0]]
        for shape_idx, child in enumerate(shape.children):
            choice = (
                best[shape_idx]
                if best[shape_idx][0] >= previous[shape_idx + 1][0]
                else previous[shape_idx + 1]
            )
            if child.label == slot_child.label:
                size, child_pairs = _align_trees(slot_child, child)
                if previous[shape_idx][0] + size > choice[0]:
                    choice = previous[shape_idx][0] + size, (
                        slot_idx,
                        shape_idx,
                        child_pairs,
                        previous[shape_idx][1],
                    )
            best.append(choice)
    same_text = shape.tag == TEXT and shape.nodes[0].text in slot.texts
    return best[-1][0] + 1 + same_text, best[-1][1]


def _merge_into_template(slot: _Slot, shape: _Shape, pairs: tuple | None) -> None:
    """Add the page's counts to its matched slots, and insert new slots in order for its unmatched shapes."""
    shape.slot = slot
    slot.pages += 1
    if shape.tag == TEXT:
        slot.blocks += len(shape.nodes)
        slot.texts.update({node.text for node in shape.nodes})
    matches = {}
    while pairs:
        slot_idx, shape_idx, child_pairs, pairs = pairs
        matches[shape_idx] = slot_idx, child_pairs
    merged, next_slot_idx = [], 0
    for shape_idx, child in enumerate(shape.children):
        slot_idx, child_pairs = matches.get(shape_idx, (None, None))
        if slot_idx is None:
            merged.append(_Slot(child.label))
        else:
            merged.extend(slot.children[next_slot_idx : slot_idx + 1])
            next_slot_idx = slot_idx + 1
        _merge_into_template(merged[-1], child, child_pairs)
    slot.children = merged + slot.children[next_slot_idx:]


def _weigh(shape: _Shape) -> int:
    variable_nodes = (
        node
        for node in shape.nodes
        if node.text and not shape.slot.is_constant(node.text, MIN_PAGES)
    )
    weight = sum(len(node.text) - node.linked_chars for node in variable_nodes) + sum(
        map(_weigh, shape.parts())
    )
    shape.slot.weight += weight / shape.slot.pages
    return weight


def _find_headlines(shape: _Shape) -> list[_Shape]:
    return [part for part in shape.subtree() if part.tag == "h1" and part.slot.weight]


def _find_article(page: _Shape) -> _Shape:
    """Find the best ``<article>`` element, falling back to the innermost element containing the variable text."""

    def weight(shape: _Shape) -> float:
        return shape.slot.weight

    def is_candidate(shape: _Shape) -> bool:
        return 3 * weight(shape) >= weight(page) or any(
            part.tag == "h1" for part in shape.subtree()
        )

    def find_best_by_tag(tag: str) -> _Shape | None:
        return max(
            (part for part in page.subtree() if part.tag == tag and is_candidate(part)),
            key=weight,
            default=None,
        )

    if article := find_best_by_tag("article"):
        return article
    current = find_best_by_tag("main") or page
    while True:
        containers = [
            part
            for part in current.parts()
            if part.tag not in PROSE_TAGS and weight(part)
        ]
        with_headlines = [
            part
            for part in containers
            if _find_headlines(part) and 4 * weight(part) >= weight(current)
        ]
        candidates = [
            part
            for part in with_headlines
            if weight(part) > 2 * sum(map(weight, _find_headlines(part)))
        ]
        if not candidates and not any(
            part.tag == "p" and weight(part) for part in current.parts()
        ):
            candidates = [
                part for part in containers if 3 * weight(part) >= 2 * weight(current)
            ]
        if not candidates:
            return current
        current = max(candidates, key=weight)


def _iter_text_blocks(
    shape: _Shape, is_prose: bool = True
) -> Iterator[tuple[Node, _Slot, bool]]:
    """Yield ``(node, slot, is_prose)`` for each text node under a shape, skipping containers with high link density."""
    for part in shape.parts():
        if part.tag == TEXT:
            yield from (
                (node, part.slot, is_prose or part.slot.blocks > 2 * part.slot.pages)
                for node in part.nodes
            )
            continue
        blocks = list(
            _iter_text_blocks(
                part, part.tag == "h1" or is_prose and part.tag in PROSE_TAGS
            )
        )
        linked_chars = sum(node.linked_chars for node, _, _ in blocks)
        total_chars = sum(len(node.text) for node, _, _ in blocks)
        if (
            part.tag in HEADINGS
            or part.tag == "p"
            or linked_chars < LINK_DENSITY_THRESHOLD * total_chars
        ):
            yield from blocks


def _extract_content_nodes(page: _Shape) -> list[Node]:
    article = _find_article(page)
    headlines = (
        []
        if any(part.tag == "h1" for part in article.subtree())
        else _find_headlines(page)
    )
    variable_nodes, shared_prose = [], []
    for node, slot, is_prose in (
        block for part in [*headlines, article] for block in _iter_text_blocks(part)
    ):
        if not slot.is_constant(
            node.text, MIN_PAGES_FOR_PROSE if is_prose else MIN_PAGES
        ):
            variable_nodes.append(node)
        elif is_prose:
            shared_prose.append(node)
    # Pages that share most of their prose are near-duplicates of one article, so that prose is not boilerplate.
    is_near_duplicate = sum(len(node.text) for node in shared_prose) > 2 * sum(
        len(node.text) for node in variable_nodes
    )
    return sorted(
        variable_nodes + shared_prose if is_near_duplicate else variable_nodes,
        key=lambda node: node.order,
    )
