"""Range and as-of lookups that union and sort queries with the data (a sweep line) to avoid a range join.

The cost is that of sorting both sides, plus the rows returned. It is independent of range width,
and keys that are hot on both sides are still distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from foliowatch.operators.joins import disable_broadcast, salted_join
from foliowatch.operators.ranking import top_per_key
from foliowatch.operators.scans import MIN, SUM, with_running_aggregate

# At the same position, range starts sort before points and range ends sort after them.
_START, _POINT, _END = 0, 1, 2
_NO_LIMIT = 2**31 - 1


def count_in_ranges(
    points: DataFrame, ranges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``points_before`` and ``points_inside`` to each range by summing the ``weight`` of its key's points.

    ``points`` has the keys, an integer ``position`` and a ``weight``. ``ranges`` has distinct rows
    with the keys and inclusive bounds ``low <= high``. None of these columns may be null.
    """
    sweep_line = _build_sweep_line(
        points.select(*keys, "position", "weight"), ranges, keys
    )
    return _aggregate_range_counts(sweep_line, ranges.columns)


def first_in_ranges(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    tie_breakers: Sequence[str],
) -> DataFrame:
    """Join each range to the first ``at_most`` points inside it, numbered from 1 in ``row_no``.

    Points are ordered by ``position``, then by ``tie_breakers``. A running count maps each range to consecutive
    point indices, which are fetched with an equi-join. The inputs may share only the key columns.
    The sweep line uses one count per position, which keeps the points' other columns out of that sort.
    """
    sweep_line = _build_sweep_line(
        points.groupBy(*keys, "position").agg(count("*").alias("weight")), ranges, keys
    )
    exploded_ranges = (
        _aggregate_range_counts(sweep_line, ranges.columns)
        .withColumn("_rows", least("at_most", "points_inside").cast("int"))
        .filter(col("_rows") > 0)
        .withColumn("row_no", explode(sequence(lit(1), "_rows")))
        .select(
            *ranges.columns,
            "row_no",
            (col("points_before") + col("row_no") - 1).alias("_passed"),
        )
    )
    # Ranges cover whole positions, so no position needs more points than the largest ``at_most``.
    (max_points,) = ranges.agg(
        zeroifnull(F.max(coalesce("at_most", lit(_NO_LIMIT))))
    ).first()
    position_offsets = sweep_line.filter(col("_side") == _POINT).select(
        *keys, "position", "_passed"
    )
    indexed_points = (
        top_per_key(
            points,
            [*keys, "position"],
            [*tie_breakers, "position"],
            max_points,
            "_place",
        )
        .join(disable_broadcast(position_offsets), [*keys, "position"])
        .select(*points.columns, (col("_passed") + col("_place") - 1).alias("_passed"))
    )
    return salted_join(
        disable_broadcast(exploded_ranges),
        indexed_points,
        [*keys, "_passed"],
        spread_by=ranges.columns,
    ).drop("_passed")


def forward_asof_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the first ``mark`` in ``lookup`` with the same key at or after each row's ``position``.

    Both sides have the keys and a ``position``. ``mark`` values must sort in the same order as their
    positions; ties use the smallest ``mark``. Unmatched rows and rows with a null key get null.
    """
    sweep_line = df.withColumn("_spread", xxhash64(*df.columns)).unionByName(
        lookup.dropna(subset=list(keys)).select(*keys, "position", "mark").distinct(),
        allowMissingColumns=True,
    )
    reverse_order = [desc("position"), asc_nulls_first("_spread")]
    backfilled = with_running_aggregate(
        sweep_line, keys, reverse_order, MIN, "mark", "_next"
    )
    return backfilled.filter(col("_spread").isNotNull()).select(
        *df.columns, col("_next").alias("mark")
    )


def _build_sweep_line(
    points: DataFrame, ranges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union points with range endpoints and add ``_passed``, the cumulative weight of preceding points.

    Ties between endpoints are broken by the range's own columns. The output is partitioned by
    ``_side``, so reading only points or only endpoints benefits from partition pruning.
    """
    endpoints = ranges.withColumn("_side", explode(lit([_START, _END]))).withColumn(
        "position", when(col("_side") == _START, col("low")).otherwise(col("high"))
    )
    sweep_line = points.withColumn("_side", lit(_POINT)).unionByName(
        endpoints, allowMissingColumns=True
    )
    order_by = [
        "position",
        "_side",
        *(name for name in ranges.columns if name not in keys),
    ]
    cumulative = with_running_aggregate(
        sweep_line, keys, order_by, SUM, "weight", "_passed", apart=["_side"]
    )
    return cumulative.fillna({"_passed": 0})


def _aggregate_range_counts(
    sweep_line: DataFrame, range_columns: Sequence[str]
) -> DataFrame:
    prefix_sum = col("_passed")
    return (
        sweep_line.filter(col("_side") != _POINT)
        .groupBy(*range_columns)
        .agg(
            F.min(prefix_sum).alias("points_before"),
            (F.max(prefix_sum) - F.min(prefix_sum)).alias("points_inside"),
        )
    )
