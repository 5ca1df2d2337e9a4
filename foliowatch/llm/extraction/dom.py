"""Parse HTML into trees of block elements, dropping anything the markup identifies as non-content."""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Body text elements, which can repeat any number of times.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption caption address summary".split()
)
# Page layout elements.
CONTAINER_TAGS = frozenset(
    "div section article main header footer nav aside form fieldset details dialog menu center hgroup "
    "table thead tbody tfoot tr td th".split()
)
# Elements without an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose text is not rendered as page content.
IGNORED_TAGS = frozenset(
    "script style title noscript template svg iframe object canvas audio video button select textarea".split()
)
# Tags, ARIA roles, and class or id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("nav header footer aside form dialog menu".split())
BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form dialog alertdialog alert".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Classes with these prefixes describe a state or a topic, e.g. "has-sidebar" and "tag-cookies".
MODIFIER_PREFIXES = ("has-", "no-", "with-", "is-", "tag-", "category-")
# A start tag in one of these sets implicitly closes an open element from the same set.
SIBLING_SETS = ({"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"})
NESTING_LISTS = frozenset("ul ol dl table".split())
# Python's int() rejects strings with thousands of digits. Eight are enough to keep a code point out of range.
LONG_CHARACTER_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Text nested deeper than this is attached to the deepest open element, which bounds recursion depth.
MAX_DEPTH = 100
# Above this many siblings, those with the same structure are matched together as a list of records.
MAX_LAYOUT_CHILDREN = 16
# The equivalent limit for elements sharing a label path, which tree matching would otherwise compare pairwise.
MAX_LAYOUT_COUSINS = 64


class Block(NamedTuple):
    """A text block with its position in document order and its count of link characters."""

    order: int
    text: str
    linked: int


class Node(NamedTuple):
    """An element, or a group of similar siblings merged into one. ``label`` is the tag and first class, without digits.

    If siblings were merged only because they exceeded a count limit, ``starts`` holds the ``order`` of each
    sibling's first block.
    """

    label: str
    blocks: list[Block]
    children: list[Node]
    starts: Sequence[int] = ()

    @property
    def tag(self) -> str:
        """The element's tag name."""
        return self.label.partition(" ")[0]

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()


def parse(html: str) -> Node:
    """Parse HTML into a tree. Malformed markup is repaired on a best-effort basis and never raises."""
    builder = _TreeBuilder()
    # HTMLParser rejects unknown marked sections, whereas browsers treat them as comments.
    builder.feed(LONG_CHARACTER_NUMBER.sub(r"&#\1", html).replace("<![", "<! ["))
    builder.close()
    return builder.finish()


def restore(node: list) -> Node:
    """Deserialize a tree from its JSON representation as nested lists."""
    label, blocks, children, starts = node
    return Node(
        label,
        list(itertools.starmap(Block, blocks)),
        list(map(restore, children)),
        tuple(starts),
    )


@dataclass
class _OpenElement:
    """An entry in the stack of open elements. Inline elements share the node of their enclosing block."""

    tag: str
    node: Node
    unseen: bool = False
    in_link: bool = False
    surrounds: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        HTMLParser.__init__(self, convert_charrefs=True)
        self._open = [_OpenElement("", Node("body", [], []))]
        self._pending: list[str] = []
        self._linked = 0
        self._after_break = False
        self._orders = itertools.count()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in PROSE_TAGS or tag in CONTAINER_TAGS
        if is_block or tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        if tag == "br":
            self._pending.append(" ")
            self._after_break = True
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        if is_block:
            self._close_implied(tag)
        parent = self._open[-1]
        attributes = {name: (value or "").strip() for name, value in attrs}
        if len(self._open) > MAX_DEPTH and (parent.unseen or tag not in IGNORED_TAGS):
            return
        is_boilerplate = _surrounds(tag, attributes)
        is_ignored = (
            parent.unseen
            or tag in IGNORED_TAGS
            or _is_hidden(attributes)
            or (is_boilerplate and not is_block)
        )
        node = Node(_build_label(tag, attributes), [], []) if is_block else parent.node
        self._open.append(
            _OpenElement(
                tag,
                node,
                is_ignored,
                parent.in_link or "href" in attributes,
                is_boilerplate,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in PROSE_TAGS or tag in CONTAINER_TAGS:
            self._end_block()
        self._close_nearest(
            {tag},
            unless_within=(
                frozenset()
                if tag in PROSE_TAGS | CONTAINER_TAGS | IGNORED_TAGS
                else CONTAINER_TAGS
            ),
        )

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pending.append(data)
            self._linked += len(data.strip()) * self._open[-1].in_link
            self._after_break &= data.isspace()

    def finish(self) -> Node:
        self._close_from(1)
        self._end_block()
        root = self._open[0].node
        return _collapse_repeated_siblings(
            root, "", Counter(_iter_descendant_paths(root, ""))
        )

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            self._open[-1].node.blocks.append(
                Block(next(self._orders), text, min(self._linked, len(text)))
            )
        self._pending, self._linked = [], 0

    def _close_implied(self, tag: str) -> None:
        self._close_nearest({"p"}, unless_within=IGNORED_TAGS)
        for sibling_tags in SIBLING_SETS:
            if tag in sibling_tags:
                self._close_nearest(sibling_tags, unless_within=NESTING_LISTS)

    def _close_nearest(self, tags: set[str], unless_within: frozenset[str]) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                self._close_from(depth)
                return
            if self._open[depth].tag in unless_within:
                return

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open[-1]
            parent = self._open[-2].node
            if element.node is not parent:
                self._end_block()
                parent.children.extend(self._content_of(element))
            self._open.pop()

    def _content_of(self, element: _OpenElement) -> list[Node]:
        """Return the nodes to keep when an element closes: its whole subtree, only its headings, or none."""
        if not element.surrounds:
            return (
                [element.node] if element.node.blocks or element.node.children else []
            )
        subtree_tags = {node.tag for node in element.node.walk()}
        wraps_page = (
            "main" in subtree_tags
            or {"h1", "article"} <= subtree_tags
            or (element.tag == "form" and "h1" in subtree_tags)
        )
        if wraps_page:
            return [element.node]
        heading_tags = self._article_headings() if element.tag == "header" else ()
        return [node for node in element.node.walk() if node.tag in heading_tags]

    def _article_headings(self) -> tuple[str, ...]:
        """Return the candidate article heading tags for the header being closed. A top-level header belongs to the site."""
        ancestor_tags = {ancestor.tag for ancestor in self._open[1:-1]}
        return (
            ("h1", "h2", "h3")
            if ancestor_tags & {"article", "main"}
            else ("h1",) if ancestor_tags else ()
        )


def _build_label(tag: str, attributes: dict[str, str]) -> str:
    return " ".join([tag, *re.sub(r"\d+", "", attributes.get("class", "")).split()[:1]])


def _surrounds(tag: str, attributes: dict[str, str]) -> bool:
    if tag in BOILERPLATE_TAGS or attributes.get("role") in BOILERPLATE_ROLES:
        return True
    # Only check ids on containers, since heading and paragraph ids are generated from their text.
    names = f"{attributes.get('class', '')} {attributes.get('id', '') if tag in CONTAINER_TAGS else ''}".split()
    words = (
        re.findall("[A-Z]?[a-z]+|[A-Z]+", name)
        for name in names
        if not name.startswith(MODIFIER_PREFIXES)
    )
    return any(
        word.lower() in BOILERPLATE_WORDS
        for word in itertools.chain.from_iterable(words)
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "")
    return (
        "hidden" in attributes
        or "display:none" in style
        or attributes.get("aria-hidden") == "true"
    )


def _iter_descendant_paths(node: Node, path: str) -> Iterator[str]:
    for child in node.children:
        yield f"{path}/{child.label}"
        yield from _iter_descendant_paths(child, f"{path}/{child.label}")


def _collapse_repeated_siblings(
    node: Node, path: str, path_counts: Counter[str]
) -> Node:
    """Merge similar siblings whose count varies between pages, so they map to a single template slot."""
    label_counts = Counter(child.label for child in node.children)
    groups: dict[Hashable, list[Node]] = {}
    for index, child in enumerate(node.children):
        is_record = child.label != child.tag and label_counts[child.label] > 2
        exceeds_limit = (
            len(node.children) > MAX_LAYOUT_CHILDREN
            or path_counts[f"{path}/{child.label}"] > MAX_LAYOUT_COUSINS
        )
        key = (
            child.label
            if child.tag in PROSE_TAGS or is_record
            else _get_structure_signature(child) if exceeds_limit else index
        )
        groups.setdefault(key, []).append(child)
    merged = (
        _merge_nodes(
            siblings, keep_starts=len(siblings) > 1 and key != siblings[0].label
        )
        for key, siblings in groups.items()
    )
    children = [
        _collapse_repeated_siblings(child, f"{path}/{child.label}", path_counts)
        for child in merged
    ]
    return Node(node.label, node.blocks, children, node.starts)


def _get_structure_signature(node: Node) -> Hashable:
    """Return a node's label and descendant tags. Descendant classes are excluded because they can vary per record."""
    return node.label, frozenset(
        descendant.tag for child in node.children for descendant in child.walk()
    )


def _merge_nodes(siblings: list[Node], keep_starts: bool) -> Node:
    starts = (
        min(block.order for node in sibling.walk() for block in node.blocks)
        for sibling in siblings
        if keep_starts
    )
    blocks = [block for sibling in siblings for block in sibling.blocks]
    children = [child for sibling in siblings for child in sibling.children]
    return Node(siblings[0].label, blocks, children, tuple(starts))
