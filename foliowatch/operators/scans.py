"""Running aggregates and lags over ordered rows, computed as parallel prefix scans.

A plain window sorts all rows of a key in one task. These operators split each key into partitions,
run the window within each, and carry one row per partition forward to later partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    shiftright,
    spark_partition_id,
    when,
    zeroifnull,
)

from foliowatch.scratch import materialize_partitioned
from foliowatch.session import (
    collect_as_local_relation,
    settings,
    get_shuffle_partitions,
)

# ``with_previous_value`` works on blocks of 2**16 consecutive positions.
BLOCK_BITS = 16
# Concurrent writers let a task write a few output partitions without sorting its rows a second time.
_UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


class ScanAggregate(NamedTuple):
    """An associative aggregate and a function that merges two nullable partial results."""

    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


SUM = ScanAggregate(F.sum, lambda left, right: coalesce(left + right, left, right))
MAX = ScanAggregate(F.max, greatest)
MIN = ScanAggregate(F.min, least)


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg: ScanAggregate,
    value_col: str,
    output_col: str,
    apart: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the aggregate of ``value_col`` over the key's preceding rows, or null if none has a value.

    Rows with a null key must have a null value. Range partitioning keeps partitions evenly sized despite
    skew, except that rows tied on ``order_by`` can't be split. The ranges are materialized because their
    bounds are sampled and differ between runs. They are aggregated first, so downstream readers don't
    repeat the sort. The output is partitioned on disk by the low-cardinality columns in ``apart``, so
    filters on them benefit from partition pruning.
    """
    spark = df.sparkSession
    range_window = Window.partitionBy(*keys, "_range").orderBy(*order_by)
    running_value = agg.aggregate(value_col).over(
        range_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    partials = (
        df.repartitionByRange(*keys, *order_by)
        .withColumn("_range", spark_partition_id())
        .repartitionById(get_shuffle_partitions(spark), col("_range"))
        .withColumns(
            {
                output_col: running_value,
                "_last": lead("_range").over(range_window).isNull(),
            }
        )
    )
    # A key's last row in a range gives its range total. Duplicate it so computing carries reads only those rows.
    is_copy = explode(when(col("_last"), lit([False, True])).otherwise(lit([False])))
    with settings(spark, _UNSORTED_WRITES):
        materialized = materialize_partitioned(
            partials.withColumn("_copy", is_copy).drop("_last"),
            ["_copy", *apart],
            "ranges",
        )

    range_total = agg.combine(col(output_col), col(value_col))
    preceding_ranges = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a range's first key can continue from an earlier range, so there is at most one carry per range.
    carries = collect_as_local_relation(
        materialized.filter("_copy")
        .select(*keys, "_range", range_total.alias("_carry"))
        .withColumn("_carry", agg.aggregate("_carry").over(preceding_ranges))
        .filter(col("_carry").isNotNull())
    )
    with_carry = materialized.filter("NOT _copy").join(
        broadcast(carries), [*keys, "_range"], "left"
    )
    return with_carry.select(
        *df.columns, agg.combine(col(output_col), col("_carry")).alias(output_col)
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``row_no`` within each key. Keys must not be null and ``order_by`` must have no ties."""
    cumulative = with_running_aggregate(
        df.withColumn("_one", lit(1)), keys, order_by, SUM, "_one", "_before"
    )
    return cumulative.select(*df.columns, (zeroifnull("_before") + 1).alias("row_no"))


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    output_col: str,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add ``output_col``, the lag of ``value_col`` per key ordered by ``position_col``, or null for the first row.

    Positions must be in coarse units such as seconds and unique within a key. This keeps blocks few and
    bounded in size, so nothing has to be materialized. Positions and values must not be null.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(position_col)
    lagged = df.withColumn("_block", shiftright(position_col, block_bits)).withColumns(
        {
            output_col: lag(value_col).over(block_window),
            "_next": lead(position_col).over(block_window),
        }
    )
    is_boundary = col(output_col).isNull() | col("_next").isNull()
    cross_block_lag = lag(value_col).over(
        Window.partitionBy(*keys).orderBy(position_col)
    )
    boundary_rows = lagged.filter(is_boundary).withColumn(
        output_col, coalesce(output_col, cross_block_lag)
    )
    return (
        lagged.filter(~is_boundary).unionByName(boundary_rows).drop("_block", "_next")
    )
