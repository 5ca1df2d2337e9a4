"""Pre-aggregation for sliding windows (Li et al., "No Pane, No Gain")."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, pmod, window

from foliowatch.functions.clock import MINUTE, period_index

# ``filter_candidate_panes`` partitions each key's panes into blocks of this many minutes.
BLOCK_MINUTES = 360


def sliding_window(minutes: int) -> Column:
    """Return a sliding window over ``dt`` with the given duration and a one-minute slide."""
    return window("dt", f"{minutes} minutes", "1 minute")


def aggregate_minute_panes(
    events: DataFrame, keys: Sequence[str], greatest: Sequence[str] = ()
) -> DataFrame:
    """Count ``pages`` per key and minute (``dt``), with the maximum of each column in ``greatest``."""
    return (
        events.groupBy(*keys, window("dt", "1 minute"))
        .agg(count("*").alias("pages"), *(F.max(name).alias(name) for name in greatest))
        .select(*keys, col("window.start").alias("dt"), "pages", *greatest)
    )


def aggregate_sliding_windows(
    panes: DataFrame, keys: Sequence[str], minutes: int, greatest: Sequence[str] = ()
) -> DataFrame:
    """Aggregate panes per key and sliding ``window``."""
    return panes.groupBy(sliding_window(minutes), *keys).agg(
        F.sum("pages").alias("pages"), *(F.max(name).alias(name) for name in greatest)
    )


def sliding_counts(
    events: DataFrame, keys: Sequence[str], minutes: int, greatest: Sequence[str] = ()
) -> DataFrame:
    """Count ``pages`` per key and sliding ``window``.

    Spark copies each input row into all its windows, so batch input is pre-aggregated by minute.
    Streaming input is not: that would need a second state store and prevent updates to open windows.
    """
    panes = (
        events.withColumn("pages", lit(1))
        if events.isStreaming
        else aggregate_minute_panes(events, keys, greatest)
    )
    return aggregate_sliding_windows(panes, keys, minutes, greatest)


def filter_candidate_panes(
    panes: DataFrame,
    keys: Sequence[str],
    minutes: int,
    predicate: Callable[[WindowSpec], Column],
    time: str = "dt",
) -> DataFrame:
    """Filter panes by ``predicate`` before they are expanded into sliding windows.

    The predicate receives a window spec covering the key's panes that share a sliding window with the
    current pane. Panes whose frame crosses a block boundary are always kept.
    """
    minute = period_index(time, MINUTE)
    radius = minutes - 1
    bucketed = panes.withColumns(
        {
            "_block": floor(minute / BLOCK_MINUTES),
            "_minute": pmod(minute, BLOCK_MINUTES),
        }
    )
    window_spec = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_minute")
        .rangeBetween(-radius, radius)
    )
    crosses_boundary = ~col("_minute").between(radius, BLOCK_MINUTES - 1 - radius)
    return (
        bucketed.withColumn("_keep", crosses_boundary | predicate(window_spec))
        .filter("_keep")
        .select(panes.columns)
    )
