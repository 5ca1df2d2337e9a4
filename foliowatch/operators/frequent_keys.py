"""Flag rows with frequent keys using a broadcast Bloom filter, without shuffling the rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from foliowatch.operators.joins import MAX_BROADCAST_KEYS
from foliowatch.scratch import materialize

# A key sets four bits of one 64-bit word. Each bit index is a six-bit slice of its hash at one of these offsets.
_BIT_CHOICES = (40, 46, 52, 58)


def build_frequent_key_filter(
    df: DataFrame,
    keys: Sequence[str],
    min_rows: int,
    max_words: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Build and materialize a Bloom filter of the keys that have at least ``min_rows`` rows."""
    frequent = (
        df.groupBy(xxhash64(*keys).alias("hash"))
        .count()
        .filter(col("count") >= min_rows)
    )
    words = frequent.groupBy(pmod("hash", max_words).alias("_word")).agg(
        bit_or(_bloom_bit_mask("hash")).alias("_set")
    )
    return materialize(words, "frequent")


def flag_frequent_keys(
    df: DataFrame,
    keys: Sequence[str],
    min_rows: int,
    output_col: str,
    max_words: int = MAX_BROADCAST_KEYS,
    bloom: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col``, true for keys with at least ``min_rows`` rows. False positives are possible.

    Only hashes are shuffled. Frequent hashes are broadcast as a Bloom filter capped at ``max_words``
    words, so the false positive rate rises as it fills. Building the filter takes an extra scan of
    ``df``, which must be deterministic. To skip that scan, pass a ``bloom`` built by
    ``build_frequent_key_filter`` with the same arguments.
    """
    if bloom is None:
        bloom = build_frequent_key_filter(df, keys, min_rows, max_words)
    key_hash = xxhash64(*keys)
    mask = _bloom_bit_mask(key_hash)
    return (
        df.join(broadcast(bloom), pmod(key_hash, max_words) == col("_word"), "left")
        .withColumn(output_col, col("_set").bitwiseAND(mask).eqNullSafe(mask))
        .drop("_word", "_set")
    )


def _bloom_bit_mask(key_hash: Column | str) -> Column:
    bit_indices = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _BIT_CHOICES
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), index) for index in bit_indices
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
