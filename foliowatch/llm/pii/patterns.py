"""Regex detection of PII in standard formats. Every search runs in time linear in the text length."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Every numeric match falls within a single run of these characters, so only those runs are searched.
NUMERIC_RUN = re.compile(r"[+0-9][+ ().0-9-]{6,}")
NUMBER_SHAPES = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}


class Span(NamedTuple):
    """A labelled text range with end-exclusive code point offsets."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return each PII type's leftmost non-overlapping matches that pass validation, ordered by type, then start."""
    numeric_runs = [run.span() for run in NUMERIC_RUN.finditer(text)]
    numeric_spans = (
        Span(kind, *match.span())
        for kind, pattern in NUMBER_SHAPES.items()
        for run in numeric_runs
        for match in pattern.finditer(text, *run)
        if _VALIDATORS[kind](match[0])
    )
    return [*_find_emails(text), *numeric_spans]


def extract_digits(text: str) -> list[int]:
    """Return the ASCII digits in the text as integers."""
    return [int(character) for character in text if character in string.digits]


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain first, then scan backwards over the local part to avoid quadratic time on long words."""
    cursor = 0
    for domain in MAIL_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(MAILBOX_CHARACTERS))
        if start < domain.start():
            yield Span("email", start, domain.end())
        cursor = domain.end() if start < domain.start() else start


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether the match has 16 to 19 digits and a valid Luhn checksum."""
    digits = extract_digits(match)
    checksum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(extract_digits(match)) <= 15


_VALIDATORS: dict[str, Callable[[str], bool]] = {
    "ip": _is_ip_address,
    "card": _is_card,
    "phone": _is_phone,
}
