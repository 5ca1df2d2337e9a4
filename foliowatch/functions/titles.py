"""Expressions that extract keywords, URL hosts and spam signals from page titles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    trim,
)

# Words too common to indicate a trending topic. Shorter ones are already excluded by the minimum length.
STOP_WORDS = ("the", "file", "and", "out")
MIN_KEYWORD_LENGTH = 3

HOST_PATTERN = r"https?://([A-Za-z0-9.-]+)"
# Word separators that are treated as equivalent when comparing titles.
KEY_SEPARATORS = "_ "


@dataclass(frozen=True)
class TitleRules:
    """Spam detection rules for page titles. Every rule evaluates to null for a null title.

    Lengths are in code points. The patterns are Java regular expressions, whose digit and whitespace
    classes are ASCII-only. ``digits_pattern`` matches seven digits on one line without backtracking.
    """

    short_up_to: int = 3
    long_from: int = 40
    url_pattern: str = r"https?://\S+"
    phone_pattern: str = r"\d[-.\s]?\(?\d{1,3}\)?[-.\s]?\d{1,4}[-.\s]?\d"
    digits_pattern: str = r"\d(?:[^\d\n\r\x{85}\x{2028}\x{2029}]*+\d){6}"

    def tests(self, title: Column) -> dict[str, Column]:
        """Return each rule's predicate, keyed by rule name."""
        return {
            "short": length(title) <= self.short_up_to,
            "long": length(title) >= self.long_from,
            "url": title.rlike(self.url_pattern),
            "phone": title.rlike(self.phone_pattern),
            "digits": title.rlike(self.digits_pattern),
        }

    def odd_length(self, title: Column) -> Column:
        """Check whether a title is unusually short or long."""
        predicates = self.tests(title)
        return predicates["short"] | predicates["long"]

    def advertises(self, title: Column) -> Column:
        """Check whether a title contains a URL, a phone-like number or many digits."""
        predicates = self.tests(title)
        return predicates["url"] | predicates["phone"] | predicates["digits"]


@dataclass(frozen=True)
class KeywordRules:
    """Rules for selecting keywords from a title's lowercase tokens."""

    stop_words: Sequence[str] = STOP_WORDS
    min_word_length: int = MIN_KEYWORD_LENGTH


TITLE_RULES = TitleRules()
KEYWORD_RULES = KeywordRules()


def tokenize_title(title: Column | str) -> Column:
    """Lowercase a title and split it on every space. Punctuation is preserved in the tokens."""
    return split(lower(title), " ")


def is_keyword(
    word: Column,
    stop_words: Sequence[str] = STOP_WORDS,
    min_length: int = MIN_KEYWORD_LENGTH,
) -> Column:
    """Check whether a lowercase word meets the minimum length and is not a stop word."""
    return (length(word) >= min_length) & ~word.isin(*stop_words)


def title_hosts(title: Column | str) -> Column:
    """Extract the lowercase hostnames of all URLs in a title."""
    return transform(
        regexp_extract_all(title, lit(HOST_PATTERN), 1), lambda host: lower(host)
    )


def title_key(title: Column | str) -> Column:
    """Build a comparison key by normalizing a title's case, spaces and underscores."""
    return trim(regexp_replace(lower(title), f"[{KEY_SEPARATORS}]+", " "))
