"""Parse possibly malformed HTML into a tree of block elements with text blocks as leaves."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

TEXT = "#text"
# Elements nested deeper still end a text block, but the text is attached to their ancestor at this depth.
MAX_DEPTH = 100

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start a new block of text.
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements without content or end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is excluded from the extracted text.
IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Tags and class, id or role keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Keywords that identify a header as part of the article.
ARTICLE_WORDS = frozenset("article entry post story".split())
# Maps a start tag to the open elements it implicitly closes. Any block element also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS | {"p"}, HEADINGS),
}

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# A class such as has-sidebar describes what an element contains, not what it is.
_STATE_CLASS = re.compile(r"\b(?:has|no|with)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Node:
    """An element with the ``words`` from its class, id and role, or a ``text`` block with its position in the page."""

    tag: str
    words: frozenset[str] = frozenset()
    children: list["Node"] = field(default_factory=list)
    furniture: bool = False
    text: str = ""
    linked_chars: int = 0
    order: int = 0


def parse_page(html: str | None) -> Node:
    """Parse HTML into a tree, decoding character references and collapsing whitespace within each block."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    _mark_boilerplate(builder.root, builder.chars, in_article=False)
    return builder.root


class _OpenElement(NamedTuple):
    tag: str
    node: Node
    depth: int = 0
    unread: bool = False
    linked: bool = False


class _TreeBuilder(HTMLParser):
    """HTML parser that tracks open block elements, links, and inline elements whose text is excluded."""

    def __init__(self) -> None:
        super().__init__()
        self.root, self.chars = Node("body"), 0
        self._stack = [_OpenElement("body", self.root)]
        self._open = Counter()
        self._pending, self._linked_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while (
                current_tag := self._stack[-1].node.tag
            ) == "p" or current_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close(current_tag)
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            self._pending.append(" " if tag == "br" else "")
            return
        words, is_hidden = (
            _parse_attributes(dict(attrs)) if attrs else (frozenset(), False)
        )
        _, node, depth, in_ignored, in_link = self._stack[-1]
        is_ignored = (
            is_hidden
            or tag in IGNORED_TAGS
            or tag not in BLOCK_TAGS
            and self._is_inline_furniture(words)
        )
        if tag in BLOCK_TAGS and depth < MAX_DEPTH:
            node.children.append(Node(tag, words))
            node, depth = node.children[-1], depth + 1
        if tag in BLOCK_TAGS or tag == "a" or is_ignored or self._open[tag]:
            self._stack.append(
                _OpenElement(
                    tag, node, depth, in_ignored or is_ignored, in_link or tag == "a"
                )
            )
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unread:
            self._pending.append(data)
            self._linked_chars += len(data.strip()) if self._stack[-1].linked else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![ ... >`` as browsers do. The standard parser raises an error for unknown section types."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _is_inline_furniture(self, words: frozenset[str]) -> bool:
        """Check for boilerplate keywords, except in ``pre``, where names like ``comment`` are syntax highlighting."""
        return not words.isdisjoint(BOILERPLATE_WORDS) and not self._open["pre"]

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            if self._stack[-1].tag in BLOCK_TAGS:
                self._end_block()
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            block = Node(
                TEXT,
                text=text,
                linked_chars=min(self._linked_chars, len(text)),
                order=self.chars,
            )
            self._stack[-1].node.children.append(block)
            self.chars += len(text)
        self._pending, self._linked_chars = [], 0


def _parse_attributes(attributes: dict[str, str | None]) -> tuple[frozenset[str], bool]:
    """Return the lowercase words in an element's class, id and role, and whether the element is hidden."""
    names = _STATE_CLASS.sub(
        "", " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    )
    is_hidden = (
        "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style") or "") is not None
    )
    return frozenset(word.lower() for word in _NAME_WORD.findall(names)), is_hidden


def _mark_boilerplate(
    node: Node, page_chars: int, in_article: bool
) -> tuple[int, set[str]]:
    """Flag nodes with boilerplate tags or keywords, except article wrappers and article headers.

    Returns the subtree's character count and set of tags.
    """
    num_chars, tags = len(node.text), {node.tag}
    for child in node.children:
        child_chars, child_tags = _mark_boilerplate(
            child, page_chars, in_article or node.tag in ("article", "main")
        )
        num_chars += child_chars
        tags |= child_tags
    if boilerplate_markers := (node.words & BOILERPLATE_WORDS) | (
        {node.tag} & BOILERPLATE_TAGS
    ):
        wraps_article = (
            "main" in tags
            or "h1" in tags
            and ("article" in tags or 2 * num_chars > page_chars)
        )
        belongs_to_article = in_article or not node.words.isdisjoint(ARTICLE_WORDS)
        is_article_header = (
            boilerplate_markers == {"header"}
            and belongs_to_article
            and not tags.isdisjoint(HEADINGS)
        )
        node.furniture = not (wraps_article or is_article_header)
    return num_chars, tags
