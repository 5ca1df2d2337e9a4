"""Language dashboard metrics: activity per domain and minute, using domain as a proxy for language."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    explode,
    floor,
    greatest,
    lag,
    least,
    length,
    lit,
    row_number,
    sequence,
    timestamp_seconds,
    window,
    zeroifnull,
)

from foliowatch.functions.clock import DAY, HOUR, MINUTE, floor_time, period_index
from foliowatch.functions.ratios import rounded_ratio
from foliowatch.operators.joins import disable_broadcast
from foliowatch.session import get_shuffle_partitions

MOVING_AVERAGE_MINUTES = 60


def compute_minute_metrics(events: DataFrame) -> DataFrame:
    """Compute page count, approximate distinct authors and mean title length per minute and domain. Supports streaming."""
    return (
        events.filter(col("domain").isNotNull())
        .withColumn("title_length", length("page_title"))
        .groupBy(window("dt", "1 minute"), "domain")
        .agg(
            count("*").alias("new_page_count"),
            approx_count_distinct("user_name").alias("unique_authors"),
            rounded_ratio(F.sum("title_length"), count("title_length")).alias(
                "average_title_length"
            ),
        )
        .select(col("window.start").alias("window_start"), "*")
        .drop("window")
    )


def trend() -> Column:
    """Return the change in page count from the domain's previous row, or 0 for its first row."""
    page_count = col("new_page_count")
    return zeroifnull(
        page_count
        - lag(page_count).over(Window.partitionBy("domain").orderBy("window_start"))
    )


def language_activity(events: DataFrame) -> DataFrame:
    """Compute the dashboard table of per-minute metrics and trend from a batch DataFrame of events."""
    return compute_minute_metrics(events).withColumn("trend", trend())


def compute_hour_start_activity(events: DataFrame) -> DataFrame:
    """Compute dashboard rows for the first minute of each hour. Other minutes are counted only to derive the trend."""
    minute = floor_time("dt", MINUTE)
    hour = floor_time("dt", HOUR)
    valid_events = events.dropna(subset=["dt", "domain"])
    counts = valid_events.groupBy(minute.alias("window_start"), "domain").agg(
        count("*").alias("new_page_count")
    )
    trends = counts.select("window_start", "domain", trend().alias("trend"))
    hour_start_trends = trends.filter(
        col("window_start") == floor_time("window_start", HOUR)
    )
    return compute_minute_metrics(valid_events.filter(minute == hour)).join(
        hour_start_trends, ["window_start", "domain"]
    )


def build_dashboard_series(
    events: DataFrame, window_minutes: int = MOVING_AVERAGE_MINUTES
) -> DataFrame:
    """Build a zero-filled series of per-minute page counts for each domain, with trend and moving average.

    The series spans the domain's first to last event and is partitioned by day, with a lookback into
    the previous day. This distributes the work across the cluster when an outlier timestamp adds years
    of empty minutes. ``window_minutes`` must not exceed one day.
    """
    minutes_per_day = DAY // MINUTE
    minute = col("minute")
    counts = (
        events.filter(col("dt").isNotNull() & col("domain").isNotNull())
        .groupBy("domain", period_index("dt", MINUTE).alias("minute"))
        .agg(count("*").alias("new_page_count"))
    )
    day_start = col("day") * minutes_per_day
    start_minute = greatest("first", day_start - window_minutes)
    end_minute = least("last", day_start + minutes_per_day - 1)
    minute_spine = (
        counts.groupBy("domain")
        .agg(F.min(minute).alias("first"), F.max(minute).alias("last"))
        .withColumn(
            "day",
            explode(
                sequence(
                    floor(col("first") / minutes_per_day),
                    floor(col("last") / minutes_per_day),
                )
            ),
        )
        .repartition(get_shuffle_partitions(events.sparkSession), "domain", "day")
        .select(
            "domain", "day", explode(sequence(start_minute, end_minute)).alias("minute")
        )
    )
    target_days = sequence(
        floor(minute / minutes_per_day),
        floor((minute + window_minutes) / minutes_per_day),
    )
    dense_counts = minute_spine.join(
        disable_broadcast(counts.withColumn("day", explode(target_days))),
        minute_spine.columns,
        "left",
    )

    day_window = Window.partitionBy("domain", "day").orderBy(minute)
    page_count = zeroifnull("new_page_count")
    rolling_pages = col("pages_so_far") - lag("pages_so_far", window_minutes, 0).over(
        day_window
    )
    rolling_minutes = least(row_number().over(day_window), lit(window_minutes))
    metrics = {
        "new_page_count": page_count,
        "trend": zeroifnull(page_count - lag(page_count).over(day_window)),
        "moving_average": rolling_pages / rolling_minutes,
    }
    return (
        dense_counts.withColumn("pages_so_far", F.sum(page_count).over(day_window))
        .withColumns(metrics)
        .filter(minute >= day_start)
        .select(
            timestamp_seconds(minute * MINUTE).alias("window_start"), "domain", *metrics
        )
    )
