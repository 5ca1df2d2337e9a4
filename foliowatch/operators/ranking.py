"""Top-N rows per key, without shuffling all rows of a key to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank: str = "rank_no",
) -> DataFrame:
    """Keep each key's first ``limit`` rows and number them from 1 in the column ``rank``.

    For limits up to 1000 Spark applies the limit before the shuffle as well as after it, so
    each task shuffles at most ``limit`` rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(col(rank) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order. Null is treated as a regular key value."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")
