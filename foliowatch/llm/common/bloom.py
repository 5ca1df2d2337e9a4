"""A Bloom filter that is built with Spark and probed with NumPy inside tasks."""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr

# A key's low bits select a slot, and the six-bit fields at these offsets select bits within that slot.
BIT_FIELDS = (34, 40, 46, 52, 58)
SLOTS_PER_KEY = 4
# Caps the filter at 32 MB. Beyond a million keys, the false positive rate grows instead of the size.
MAX_SLOTS = 1 << 22


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit hashes that allows false positives but no false negatives."""

    slots: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str, max_slots: int = MAX_SLOTS) -> BloomFilter:
        """Build a filter from a column of hashes. ``max_slots`` must be a power of two."""
        num_slots = min(1 << (df.count() * SLOTS_PER_KEY).bit_length(), max_slots)
        bit_masks = [
            expr(f"shiftleft(1L, int(shiftright({column}, {offset}) & 63))")
            for offset in BIT_FIELDS
        ]
        populated_slots = (
            df.groupBy(col(column).bitwiseAND(num_slots - 1).alias("slot"))
            .agg(bit_or(functools.reduce(Column.bitwiseOR, bit_masks)).alias("bits"))
            .toArrow()
        )
        slots = np.zeros(num_slots, np.int64)
        slots[populated_slots["slot"].to_numpy()] = populated_slots["bits"].to_numpy()
        return cls(slots)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the set, in ascending order."""
        slots = self.slots[hashes & (len(self.slots) - 1)]
        candidates = np.flatnonzero(slots)
        for offset in BIT_FIELDS:
            candidates = candidates[
                (slots[candidates] >> ((hashes[candidates] >> offset) & 63)) & 1 == 1
            ]
        return candidates
