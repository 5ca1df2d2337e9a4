"""Vectorized tokenization of text batches into 64-bit word hashes."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from foliowatch.llm.common.batches import sizes_to_offsets

SPACE, MARK, LETTER, IDEOGRAPH = range(4)
# An odd multiplier, 2**64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15
BMP_SIZE = 1 << 16


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return IDEOGRAPH
    return LETTER if category[0] in "LNM" else MARK if category[0] in "PS" else SPACE


# The last entry of each lookup table covers all characters outside the Basic Multilingual Plane, mostly emoji.
_CLASSES = np.array(
    [*(_classify_character(chr(code)) for code in range(BMP_SIZE)), MARK], np.uint8
)
_LOWER_CASE = np.array(
    [*(ord(chr(code).lower()[0]) for code in range(BMP_SIZE)), 0xFFFF], np.uint16
)


class HashedWords(NamedTuple):
    """Word hashes for a batch of texts. The hashes for text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def hash_words(texts: pa.Array, normalize: bool) -> HashedWords:
    """Tokenize texts and hash each token: an alphanumeric run, a single ideograph, or a run of punctuation.

    If ``normalize`` is true, tokens are lowercased and punctuation is dropped.
    """
    strings = texts.to_pylist()
    code_points = to_code_points(" ".join(["", *strings, ""]))
    char_classes = _CLASSES.take(code_points, mode="clip")
    boundaries = (
        np.flatnonzero(
            (char_classes[1:] != char_classes[:-1]) | (char_classes[1:] == IDEOGRAPH)
        )
        + 1
    )
    token_indices = np.flatnonzero(
        char_classes[boundaries] >= (LETTER if normalize else MARK)
    )
    starts = boundaries[token_indices]
    ends = boundaries[token_indices + 1]
    hashes = _hash_slices(
        _LOWER_CASE.take(code_points, mode="clip") if normalize else code_points,
        starts,
        ends,
    )
    return HashedWords(
        hashes,
        np.searchsorted(
            starts, sizes_to_offsets(np.array([len(text) + 1 for text in strings]))
        ),
    )


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` consecutive words."""
    ngram_hashes = np.zeros(max(len(word_hashes) - n + 1, 0), np.uint64)
    for offset in range(n):
        ngram_hashes = ngram_hashes * np.uint64(HASH_BASE) + word_hashes[
            offset : offset + len(ngram_hashes)
        ].view(np.uint64)
    return _mix_hash_bits(ngram_hashes)


def _hash_slices(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute each slice's polynomial hash from a single prefix sum. Slices must not start at index 0."""
    powers, inverse_powers = (
        np.full(len(code_points), base, np.uint64).cumprod()
        for base in (HASH_BASE, pow(HASH_BASE, -1, 1 << 64))
    )
    prefix_sums = np.cumsum(powers * code_points)
    return _mix_hash_bits(
        (prefix_sums[ends - 1] - prefix_sums[starts - 1]) * inverse_powers[starts - 1]
    )


def _mix_hash_bits(hashes: np.ndarray) -> np.ndarray:
    """Apply avalanche mixing and return signed 64-bit integers to match Spark's ``LongType``."""
    hashes = (hashes ^ (hashes >> 32)) * np.uint64(HASH_BASE)
    return (hashes ^ (hashes >> 29)).view(np.int64)
