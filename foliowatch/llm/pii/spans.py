"""Merge regex and tagger PII spans, and mask them in text."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa

from foliowatch.llm.pii.patterns import Span, find_pattern_spans

# Half-open (start, end) ranges within a single text.
Anchors = Iterable[tuple[int, int]]

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

# Each evidence pattern starts with a character class so the regex engine can skip ahead to it.
# This one matches @, (at) or [at], preceded by a word character or space and followed by a word.
AT_SIGN = re.compile(
    r"[@(\[](?<=[\w ].)(?:(?<=@)|(?<!@)at[)\]])(?= ?\w)", re.IGNORECASE
)
# The (pattern, minimum match count) a tagged span needs to identify anyone. Unlisted kinds need no evidence.
EVIDENCE_RULES = {
    "email_like": (AT_SIGN, 1),
    "ip_like": (re.compile(r"\d\d*"), 4),
    "card_like": (re.compile(r"\d"), 13),
    "phone_like": (re.compile(r"\d"), 9),
}
# A span starts with a letter, digit, plus sign or opening parenthesis, and ends with a letter or digit.
SPAN_CONTENT_PATTERN = re.compile(r"[+(]?\w(?:.*\w)?", re.DOTALL)


def spans_to_arrow(spans: Iterable[Sequence[Span]]) -> pa.Array:
    """Convert lists of spans to an Arrow array matching ``SPANS_TYPE``."""
    return pa.array(spans, _SPANS_ARROW_TYPE)


def find_evidence_anchors(text: str, kinds: Iterable[str]) -> Anchors:
    """Yield ranges of ``text`` such that every plausible span of the given kinds overlaps at least one.

    If a kind requires n matches, every n-th match is enough, since any n consecutive matches include one.
    Kinds without an evidence rule can occur anywhere, so they yield the whole text.
    """
    for kind in kinds:
        if kind in EVIDENCE_RULES:
            pattern, min_count = EVIDENCE_RULES[kind]
            yield from (
                match.span()
                for match in itertools.islice(
                    pattern.finditer(text), min_count - 1, None, min_count
                )
            )
        else:
            yield 0, len(text)


def all_spans(text: str, tagged: Sequence[Span]) -> list[Span]:
    """Return the regex spans, then the plausible tagged spans that add coverage, ordered by kind and start."""
    spans = find_pattern_spans(text)
    if not tagged:
        return spans
    covered = bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"\x01" * (end - start)
    for kind, start, end in sorted(tagged):
        match = SPAN_CONTENT_PATTERN.search(text, start, end)
        if (
            match
            and not all(covered[match.start() : match.end()])
            and _is_plausible_span(kind, match)
        ):
            spans.append(Span(kind, *match.span()))
    return spans


def masked(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with ``<KIND>``. Overlapping spans merge into one placeholder with the first span's kind."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.removesuffix('_like').upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _is_plausible_span(kind: str, match: re.Match[str]) -> bool:
    """Check that the match satisfies its kind's evidence rule and is not part of a longer alphanumeric token."""
    if kind not in EVIDENCE_RULES:
        return True
    pattern, min_count = EVIDENCE_RULES[kind]
    adjacent = (
        match.string[max(match.start() - 1, 0) : match.start()]
        + match.string[match.end() : match.end() + 1]
    )
    return len(pattern.findall(match[0])) >= min_count and not re.search(
        "[A-Za-z0-9]", adjacent
    )
