"""Brute-force reference implementations for validating the operators on small tables."""

from __future__ import annotations

import html
import itertools
import re
from collections import Counter
from collections.abc import Sequence

import numpy as np
import xxhash
from tokenizers import Tokenizer, models, pre_tokenizers

from foliowatch.llm.token_counts import UnigramVocabulary

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_pii_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each PII regex match that passes validation."""

    def is_valid(kind: str, match: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        luhn_digits = "".join(
            str(digit * (1 + pos % 2)) for pos, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def build_unigram_tokenizer(vocabulary: UnigramVocabulary) -> Tokenizer:
    """Build a full unigram tokenizer from the vocabulary's pieces."""
    min_score = min(vocabulary.scores.values())
    reserved = [
        (piece, min_score)
        for piece in ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    ]
    tokenizer = Tokenizer(
        models.Unigram(
            [*reserved, *vocabulary.scores.items()], 0, vocabulary.byte_fallback
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


def top_k_by_dot_product(
    rows: Sequence[tuple[int, list[int]]],
    queries: Sequence[tuple[int, list[int]]],
    k: int,
) -> list[tuple]:
    """Score all pairs and return the top k (query id, rank, row id, score) per query, excluding self-matches."""
    neighbours = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, row)), row_id)
            for row_id, row in rows
            if row_id != query_id
        ]
        neighbours += [
            (query_id, rank, row_id, -score)
            for rank, (score, row_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(neighbours)


def find_repeated_spans(
    texts: Sequence[bytes], length: int
) -> list[list[tuple[int, int]]]:
    """Count all byte windows and return each text's maximal spans covered by windows that occur more than once."""
    counts = Counter(
        hash(text[pos : pos + length])
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    result = []
    for text in texts:
        spans: list[tuple[int, int]] = []
        for pos in range(len(text) - length + 1):
            if counts[hash(text[pos : pos + length])] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= pos else pos,
                        pos + length,
                    )
                )
        result.append(spans)
    return result


def find_shared_spans(
    texts: Sequence[bytes], words: int
) -> list[list[tuple[int, int]]]:
    """Count all word n-grams and return each text's maximal spans covered by n-grams shared with another text."""

    def extract_ngrams(text: bytes) -> list[tuple[int, int, int]]:
        matches = list(re.finditer(rb"[^\x20\x09-\x0D]+", text))
        tokens = text.split()
        return [
            (
                hash(tuple(tokens[pos : pos + words])),
                matches[pos].start(),
                matches[pos + words - 1].end(),
            )
            for pos in range(len(matches) - words + 1)
        ]

    ngrams_by_text = [extract_ngrams(text) for text in texts]
    doc_frequency = Counter(
        ngram
        for ngrams in ngrams_by_text
        for ngram in {ngram for ngram, _, _ in ngrams}
    )
    result = []
    for ngrams in ngrams_by_text:
        spans: list[tuple[int, int]] = []
        for ngram, start, end in ngrams:
            if doc_frequency[ngram] > 1:
                spans.append(
                    (spans.pop()[0] if spans and spans[-1][1] >= start else start, end)
                )
        result.append(spans)
    return result


def remove_spans(text: bytes, spans: Sequence[tuple[int, int]]) -> bytes:
    """Return the text with the given spans removed."""
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Compute the unsigned SimHash of a text one bit at a time."""
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda match: match[0].lower(), text)
    )
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(
            " ".join(words[pos : pos + shingle_words]).encode(), seed=42
        )
        for pos in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Map each id to the minimum id in its connected component, comparing all pairs by Hamming distance."""
    labels: dict[int, int] = {}
    for start in sorted(fingerprints):
        frontier = [] if start in labels else [start]
        labels.setdefault(start, start)
        while frontier:
            current = fingerprints[frontier.pop()]
            neighbours = [
                i
                for i, fp in fingerprints.items()
                if i not in labels and (current ^ fp).bit_count() <= max_distance
            ]
            labels.update(dict.fromkeys(neighbours, start))
            frontier += neighbours
    return labels


def local_alignment(first: Sequence, second: Sequence) -> int:
    """Compute the Smith-Waterman score using the full dynamic programming matrix."""
    dp = [[0] * (len(second) + 1) for _ in range(len(first) + 1)]
    for i, a in enumerate(first):
        for j, b in enumerate(second):
            dp[i + 1][j + 1] = max(
                0, dp[i][j] + (2 if a == b else -1), dp[i][j + 1] - 1, dp[i + 1][j] - 1
            )
    return max(map(max, dp))


def aligned_parts(first: Sequence, second: Sequence) -> int:
    """Sum the best local alignment score and each further score of at least 8, less a reordering penalty of 1 each."""
    first, second, scores = list(first), list(second), []
    while not scores or scores[-1] >= 8:
        dp = {
            (i, j): (0, (i, j))
            for i in range(len(first) + 1)
            for j in range(len(second) + 1)
        }
        for (i, a), (j, b) in itertools.product(enumerate(first), enumerate(second)):
            candidates = (
                (dp[i, j], 2 if a == b else -1),
                (dp[i, j + 1], -1),
                (dp[i + 1, j], -1),
            )
            dp[i + 1, j + 1] = max(
                dp[i + 1, j + 1],
                *((score + delta, start) for (score, start), delta in candidates),
            )
        ends, (score, starts) = max(dp.items(), key=lambda cell: cell[1])
        for words, start, end in zip((first, second), starts, ends):
            words[start:end] = [object()] * (end - start)
        scores.append(score)
    return scores[0] + sum(score - 1 for score in scores[1:-1])


def article_element_text(page: str) -> str:
    """Extract the headline and paragraphs from a page's article element."""
    article = re.search("<article>(.*)</article>", page, re.DOTALL)
    blocks = re.split("</?(?:p|h1)>", article[1]) if article else []
    texts = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    )
    return "\n\n".join(filter(None, texts))


def compute_personalised_pagerank(
    hosts: Sequence[str], links: set[tuple[str, str]], seeds: set[str]
) -> dict[str, float]:
    """Compute personalised PageRank with a damping factor of 0.85 by solving its linear system."""
    transitions = np.array(
        [[(src, dst) in links for src in hosts] for dst in hosts], float
    )
    transitions /= np.maximum(transitions.sum(axis=0), 1)
    ranks = np.linalg.solve(
        np.eye(len(hosts)) - 0.85 * transitions,
        [0.15 * (host in seeds) for host in hosts],
    )
    return dict(zip(hosts, ranks))
