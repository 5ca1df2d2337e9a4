"""Skew-aware joins that salt hot keys or use broadcasts to avoid a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from foliowatch.session import get_shuffle_partitions

MIN_SALTS = 32
# Keys are broadcast as 8-byte hashes, which caps the broadcast table at about 64 MB.
MAX_BROADCAST_KEYS = 1_000_000
MAX_HOT_KEYS = 10_000


def narrow_to(
    rows: DataFrame,
    wanted: DataFrame,
    keys: Sequence[Column | str],
    max_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Pre-filter rows to the keys in ``wanted`` with a broadcast semi-join, if there are at most ``max_keys``.

    This is only an optimization before an exact join: all matching rows are kept, but others may remain.
    """
    hashes = wanted.select(xxhash64(*keys).alias("_wanted")).distinct()
    if hashes.count() > max_keys:
        return rows
    return rows.join(broadcast(hashes), xxhash64(*keys) == col("_wanted"), "left_semi")


def split_by_candidate_keys(
    rows: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    max_keys: int = MAX_BROADCAST_KEYS,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidate matches and definite non-matches for the keys in ``wanted``, without a shuffle.

    If ``wanted`` is too large to broadcast, all rows are returned as candidates.
    """
    if wanted.count() > max_keys:
        return rows, rows.limit(0)
    hashes = broadcast(wanted.select(xxhash64(*keys).alias("_wanted")))
    join_condition = xxhash64(*keys) == col("_wanted")
    return rows.join(hashes, join_condition, "left_semi"), rows.join(
        hashes, join_condition, "left_anti"
    )


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join, since Spark's size estimates ignore the rows that ``explode`` adds."""
    return rows.hint("merge")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join potentially skewed rows on salted keys to a lookup table with a bounded number of rows per key.

    The salt is derived from ``spread_by``, columns that vary within a key. Lookup rows are replicated only
    for the salts that occur with their key, so cold keys add no overhead. ``how`` is inner or left.
    """
    salted = _with_salt(rows, spread_by)
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    count_col: str,
    how: str = "inner",
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Join rows to a lookup table with one small row per key, where ``count_col`` is the key's row count.

    A key is hot if it has more than ``1 / max_hot_keys`` of the rows, so fewer than ``max_hot_keys`` qualify.
    Hot keys use a broadcast join, so their rows are never shuffled. Both inputs are read more than
    once and should be materialized. ``how`` is inner or left.
    """
    total_rows = lookup.agg(F.sum(count_col)).first()[0] or 0
    is_hot = col(count_col) > total_rows / max_hot_keys
    hot_lookup = lookup.filter(is_hot)
    cold_rows = rows.join(broadcast(hot_lookup.select(*keys)), list(keys), "left_anti")
    return cold_rows.join(lookup.filter(~is_hot), list(keys), how).unionByName(
        rows.join(broadcast(hot_lookup), list(keys))
    )


def with_group_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    agg_func: Callable[[Column | str], Column],
    value_col: Column | str,
    output_col: str,
) -> DataFrame:
    """Add the group's minimum, maximum or sum of ``value_col`` to every row. Keys must not be null.

    Equivalent to a window aggregate over whole groups, but the window only processes one partial
    aggregate per key and salt, so the rows of a hot key stay distributed across partitions.
    """
    salted = _with_salt(rows, spread_by)
    partials = salted.groupBy(*keys, "_salt").agg(agg_func(value_col).alias(output_col))
    totals = partials.withColumn(
        output_col, agg_func(output_col).over(Window.partitionBy(*keys))
    )
    return salted.join(totals, [*keys, "_salt"]).drop("_salt")


def _with_salt(rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Add a deterministic hash-based salt, so a retried task partitions its rows the same way."""
    num_salts = max(MIN_SALTS, get_shuffle_partitions(rows.sparkSession))
    return rows.withColumn("_salt", pmod(xxhash64(*spread_by), lit(num_salts)))
