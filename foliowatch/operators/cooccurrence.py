"""Exact pairwise co-occurrence counts over small sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, posexplode, size


def count_cooccurrences(sets: DataFrame) -> DataFrame:
    """Sum ``weight`` as ``shared`` for each pair ``first < second`` in the sorted ``members`` arrays.

    Identical sets are aggregated before being exploded into pairs, so the cost scales with the
    number of distinct sets rather than the number of input rows.
    """
    distinct_sets = (
        sets.filter(size("members") > 1)
        .groupBy("members")
        .agg(F.sum("weight").alias("weight"))
    )
    remaining_members = F.slice("members", col("place") + 2, size("members"))
    return (
        distinct_sets.select("*", posexplode("members").alias("place", "first"))
        .select("weight", "first", explode(remaining_members).alias("second"))
        .groupBy("first", "second")
        .agg(F.sum("weight").alias("shared"))
    )
