"""64-bit SimHash fingerprints of word shingles (Charikar)."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from foliowatch.llm.common.batches import as_bytes, map_chunks

SEED = 42
# Long texts are processed in blocks that end on a word boundary.
BLOCK_PATTERN = re.compile(rb".{1,60000}\S*", re.DOTALL)


def simhash(text: Column | str, shingle_words: int) -> Column:
    """Return the SimHash as a long. Each bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace with A-Z lowercased, and every occurrence of a shingle is counted.
    A text shorter than one shingle is hashed as a single shingle; a text without words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bits = np.array(
            [_majority_bits(text.lower(), shingle_words) for text in texts.to_pylist()]
        )
        return pa.array(np.packbits(bits).view(np.int64))

    return map_chunks(compute_fingerprints, as_bytes(text), "long")


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for block in BLOCK_PATTERN.finditer(text):
        words += block[0].split()
        bits = _hash_bits(zip(*(words[offset:] for offset in range(shingle_words))))
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles, words = num_shingles + len(bits), words[len(bits) :]
    return (
        _hash_bits([words])[0] == 1
        if words and not num_shingles
        else 2 * bit_counts > num_shingles
    )


def _hash_bits(shingles: Iterable[Iterable[bytes]]) -> np.ndarray:
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(SEED)),
        np.uint64,
    )
    return np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
