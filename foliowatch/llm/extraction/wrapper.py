"""Wrapper induction: infer a site's template from its pages and extract the article from each page.

Pages are merged incrementally into a tree of *slots* using simple tree matching (Yang, "Identifying
Syntactic Differences Between Two Programs"). Text that is constant in its slot across pages is
boilerplate. The article is the subtree that contains most of the varying text.
"""

from __future__ import annotations

import bisect
import sys
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from operator import attrgetter
from typing import NamedTuple

from foliowatch.llm.extraction.dom import PROSE_TAGS, Block, Node

# Minimum number and fraction of deduplicated pages that must repeat a headline or body paragraph to make it boilerplate.
FIRM_WITNESSES, FIRM_SHARE = 6, 0.9
# Link density above which a slot is treated as a menu.
MENU_LINK_SHARE = 0.7
# Weight multiplier for a container that holds a headline or an <article> element.
MARKED_BONUS = 4
# Two texts are near-duplicates if each shares more than this fraction of its character shingles of this length.
COPY_SHARE, RUN_CHARACTERS = 0.5, 16
# A range that covers every block position (``Block.order``).
WHOLE_PAGE = range(sys.maxsize)


class Match(NamedTuple):
    """A tree matching: its size, and a map from node child index to (slot child index, child match)."""

    size: int
    children: dict[int, tuple[int, Match]]


class _MatchChain(NamedTuple):
    """A linked list of matched children: the total size, the last child/slot pair, and the preceding chain."""

    size: int = 0
    child: int = -1
    place: int = -1
    inner: Match | None = None
    before: _MatchChain | None = None

    def merit(self) -> tuple[int, int]:
        """Return a sort key that prefers larger chains, breaking ties by the earlier final slot."""
        return self.size, -self.place


@dataclass(eq=False)
class Slot:
    """A template node that stores, per page, its text blocks and the start positions of its collapsed elements."""

    label: str
    children: list[Slot] = field(default_factory=list)
    blocks: dict[int, list[Block]] = field(default_factory=dict)
    starts: dict[int, Sequence[int]] = field(default_factory=dict)

    @property
    def tag(self) -> str:
        """The HTML tag name."""
        return self.label.partition(" ")[0]

    def match(self, node: Node) -> Match:
        """Return the maximum matching of two trees with equal roots, preserving parents and sibling order."""
        chain = self._best_chain(node.children)
        size, children = chain.size, {}
        while chain.before:
            children[chain.child] = chain.place, chain.inner
            chain = chain.before
        # Use matching text to disambiguate siblings with identical markup.
        same_text = _get_first_text(
            next(iter(self.blocks.values()), [])
        ) == _get_first_text(node.blocks)
        return Match(size + 1 + same_text, children)

    def _best_chain(self, nodes: list[Node]) -> _MatchChain:
        """Find the best child alignment, comparing only equal labels so that many dissimilar siblings stay cheap.

        ``chains`` is one row of the dynamic programming table, omitting entries equal to their left neighbour.
        """
        indices_by_label = defaultdict(list)
        chains = [_MatchChain()]
        for node_idx, node in enumerate(nodes):
            indices_by_label[node.label].append(node_idx)
        for slot_idx, slot in enumerate(self.children):
            for node_idx in reversed(indices_by_label.get(slot.label, ())):
                match = slot.match(nodes[node_idx])
                pos = bisect.bisect_left(chains, node_idx, key=attrgetter("child"))
                extended = _MatchChain(
                    chains[pos - 1].size + match.size,
                    node_idx,
                    slot_idx,
                    match,
                    chains[pos - 1],
                )
                chains[
                    pos : bisect.bisect_right(
                        chains, extended.merit(), lo=pos, key=_MatchChain.merit
                    )
                ] = [extended]
        return chains[-1]

    def absorb(self, page: int, node: Node, match: Match) -> None:
        """Merge a page's blocks into the matched slots and create slots for unmatched nodes."""
        self.blocks[page], self.starts[page] = node.blocks, node.starts
        merged, next_slot_idx = [], 0
        for node_idx, child in enumerate(node.children):
            slot_idx, child_match = match.children.get(node_idx, (None, Match(0, {})))
            if slot_idx is None:
                merged.append(Slot(child.label))
            else:
                merged += self.children[next_slot_idx : slot_idx + 1]
                next_slot_idx = slot_idx + 1
            merged[-1].absorb(page, child, child_match)
        self.children = merged + self.children[next_slot_idx:]

    def below(self, page: int) -> list[Slot]:
        """Return the child slots present on the given page."""
        return [child for child in self.children if page in child.blocks]

    def walk(self, page: int | None = None) -> Iterator[Slot]:
        """Yield this slot and its descendants, optionally only those present on the given page."""
        yield self
        for child in self.children if page is None else self.below(page):
            yield from child.walk(page)


class _Region(NamedTuple):
    """A page element: its slot, and the block range that distinguishes it from elements collapsed into that slot."""

    slot: Slot
    span: range = WHOLE_PAGE


class Wrapper:
    """A template induced from a set of pages from one site."""

    def __init__(self, pages: Sequence[Node]) -> None:
        self._root = Slot(pages[0].label)
        for page, tree in enumerate(pages):
            self._root.absorb(page, tree, self._root.match(tree))
        # Duplicates would make an article look like boilerplate, so compute statistics from one page per article.
        self._witnesses = _witnesses(pages)
        self._evidence = {
            slot: _SlotEvidence(slot, self._witnesses) for slot in self._root.walk()
        }

    def article(self, page: int) -> str:
        """Extract the page's main text, starting at its headline, with blocks separated by blank lines."""
        slots = list(self._root.walk(page))
        weights = {slot: self._evidence[slot].varying_weight for slot in slots}
        if not any(weights.values()):
            weights = {slot: _count_non_link_chars(slot.blocks[page]) for slot in slots}
        root, span = self._region(page, weights)
        region_slots = list(root.walk(page))
        body_slot = max(region_slots, key=weights.__getitem__)
        content = [
            block
            for slot in region_slots
            for block in self._content(slot, page, is_body=slot is body_slot)
        ]
        content = [block for block in content if block.order in span]
        return "\n\n".join(
            block.text
            for block in sorted(
                self._opening(page, slots, region_slots, content) + content
            )
        )

    def _region(self, page: int, weights: dict[Slot, float]) -> _Region:
        """Find the article region by descending while one child container outweighs the rest of its parent."""

        def score_elements(root: Slot, span: range) -> Iterator[tuple[_Region, float]]:
            slots = list(root.walk(page))
            has_marker = len(slots) > 1 and any(
                slot.tag == "article" or self._headline(slot, page) for slot in slots
            )
            weight = sum(map(weights.__getitem__, slots)) * (
                MARKED_BONUS if has_marker else 1
            )
            return (
                (element, weight * share)
                for element, share in self._elements(root, page, span).items()
            )

        region = _Region(self._root)
        while region.slot.tag != "article":
            scores = dict(
                child
                for slot in region.slot.below(page)
                for child in score_elements(slot, region.span)
            )
            if not scores:
                break
            best = max(scores, key=scores.__getitem__)
            best_slot, own_weight = best.slot, weights[region.slot] * self._own_share(
                region, page
            )
            if best_slot.tag in PROSE_TAGS or 2 * scores[best] <= own_weight + sum(
                scores.values()
            ):
                break
            is_section = best_slot.tag == "section" or best_slot.label != best_slot.tag
            has_peers = any(
                child != best and child.slot.label == best_slot.label and scores[child]
                for child in scores
            )
            if (
                is_section
                and has_peers
                and not any(self._headline(slot, page) for slot in best_slot.walk(page))
            ):
                break
            region = best
        return region

    def _elements(self, root: Slot, page: int, span: range) -> dict[_Region, float]:
        """Map each of the page's elements within a slot and span to its share of the slot's varying text."""
        starts = root.starts[page]
        if not starts and span == WHOLE_PAGE:
            return {_Region(root): 1}
        sizes = self._sizes(list(root.walk(page)), page)
        shares = defaultdict(float)
        bounds = [span.start, *(start for start in starts if start in span), span.stop]
        total = sum(sizes.values())
        for order, size in sizes.items():
            if order in span:
                idx = bisect.bisect_right(bounds, order)
                shares[
                    _Region(root, range(bounds[idx - 1], bounds[idx]))
                ] += size / max(total, 1)
        return shares

    def _own_share(self, region: _Region, page: int) -> float:
        """Return the region's share of the varying text in its slot, excluding descendants."""
        if region.span == WHOLE_PAGE:
            return 1
        sizes = self._sizes([region.slot], page)
        return sum(size for order, size in sizes.items() if order in region.span) / max(
            sum(sizes.values()), 1
        )

    def _sizes(self, slots: list[Slot], page: int) -> dict[int, int]:
        """Map block positions to non-link character counts. Boilerplate counts only if there is no varying text."""
        blocks = [
            (block, self._evidence[slot].constant)
            for slot in slots
            for block in slot.blocks[page]
        ]
        sizes = {
            block.order: _count_non_link_chars([block])
            for block, constant in blocks
            if block.text not in constant
        }
        return (
            sizes
            if any(sizes.values())
            else {block.order: _count_non_link_chars([block]) for block, _ in blocks}
        )

    def _opening(
        self,
        page: int,
        slots: list[Slot],
        region_slots: list[Slot],
        content: list[Block],
    ) -> list[Block]:
        """If the region has no headline, return the nearest preceding one and the prose in between."""
        if not content or any(self._headline(slot, page) for slot in region_slots):
            return []
        body_start = min(content).order
        starts = [
            block.order
            for slot in slots
            for block in self._headline(slot, page)
            if block.order < body_start
        ]
        start = max(starts, default=body_start)
        prose = (
            block
            for slot in slots
            if slot.tag in PROSE_TAGS
            for block in self._content(slot, page)
        )
        return [block for block in prose if start <= block.order < body_start]

    def _headline(self, slot: Slot, page: int) -> list[Block]:
        return self._content(slot, page) if slot.tag == "h1" else []

    def _content(self, slot: Slot, page: int, is_body: bool = False) -> list[Block]:
        """Return the slot's blocks with boilerplate removed."""
        stats = self._evidence[slot]
        is_main_content = is_body or slot.tag == "h1"
        if stats.is_menu and not is_main_content:
            return []
        boilerplate = stats.firmly_constant if is_main_content else stats.constant
        return [block for block in slot.blocks[page] if block.text not in boilerplate]


class _SlotEvidence:
    """Text statistics for one slot across the deduplicated pages."""

    def __init__(self, slot: Slot, unique_pages: set[int]) -> None:
        self._fillings = [
            blocks for page, blocks in slot.blocks.items() if page in unique_pages
        ]
        self._witnesses = len(unique_pages)
        page_counts = Counter(
            text
            for blocks in self._fillings
            for text in {block.text for block in blocks}
        )
        self.constant = {
            text
            for text, count in page_counts.items()
            if count >= max(2, len(unique_pages) / 2)
        }
        strict_threshold = max(FIRM_WITNESSES, FIRM_SHARE * len(unique_pages))
        self.firmly_constant = {
            text for text in self.constant if page_counts[text] >= strict_threshold
        }

    @cached_property
    def varying_weight(self) -> float:
        """The mean character count per page, excluding boilerplate and links."""
        varying = [
            block
            for blocks in self._fillings
            for block in blocks
            if block.text not in self.constant
        ]
        return _count_non_link_chars(varying) / max(len(self._fillings), 1)

    @cached_property
    def is_menu(self) -> bool:
        """Whether the slot appears on most pages and has a high link density."""
        blocks = [block for blocks in self._fillings for block in blocks]
        mostly_links = sum(block.linked for block in blocks) > MENU_LINK_SHARE * sum(
            len(b.text) for b in blocks
        )
        return mostly_links and 2 * len(self._fillings) > self._witnesses


class _ArticleFingerprint:
    """Features for near-duplicate detection: headlines, plus shingles of the longest paragraph and the full text."""

    def __init__(self, tree: Node) -> None:
        self._texts = [block.text for node in tree.walk() for block in node.blocks]
        self.headlines = tuple(
            block.text
            for node in tree.walk()
            if node.tag == "h1"
            for block in node.blocks
        )

    def is_copy_of(self, other: _ArticleFingerprint) -> bool:
        """Compare two articles with equal headlines. If they have any, other text such as comments may differ."""
        return _is_near_duplicate(self._longest, other._longest) and (
            bool(self.headlines) or _is_near_duplicate(self._whole, other._whole)
        )

    @cached_property
    def _longest(self) -> set[int]:
        return _runs(max(self._texts, key=len, default=""))

    @cached_property
    def _whole(self) -> set[int]:
        return {shingle for text in self._texts for shingle in _runs(text)}


def _get_first_text(blocks: list[Block]) -> str:
    return blocks[0].text if blocks else ""


def _count_non_link_chars(blocks: list[Block]) -> int:
    return sum(len(block.text) - block.linked for block in blocks)


def _witnesses(pages: Sequence[Node]) -> set[int]:
    """Deduplicate pages by article and return the index of the last page for each."""
    fingerprints = list(map(_ArticleFingerprint, pages))
    pages_by_headline = defaultdict(list)
    for page, fingerprint in reversed(list(enumerate(fingerprints))):
        if not any(
            fingerprint.is_copy_of(fingerprints[other])
            for other in pages_by_headline[fingerprint.headlines]
        ):
            pages_by_headline[fingerprint.headlines].append(page)
    return set().union(*pages_by_headline.values())


def _runs(text: str) -> set[int]:
    starts = range(max(len(text) - RUN_CHARACTERS, 0) + 1)
    return {
        zlib.crc32(text[start : start + RUN_CHARACTERS].encode()) for start in starts
    }


def _is_near_duplicate(left: set[int], right: set[int]) -> bool:
    return len(left & right) > COPY_SHARE * max(len(left), len(right))
