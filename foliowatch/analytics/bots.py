"""Per-minute bot and human activity metrics, and flood detection for individual bots."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, window

from foliowatch.functions.clock import MINUTE, window_bounds
from foliowatch.functions.ratios import bot_percent, percent_text
from foliowatch.operators.panes import (
    aggregate_minute_panes,
    sliding_counts,
    sliding_window,
)
from foliowatch.operators.windows import SUM, WindowRule

# The share threshold is a percentage, not a fraction: 0.8 means 0.8%, not 80%.
MAX_BOT_PERCENT = 0.8
MAX_FLOOD_PAGES = 50
FLOOD_MINUTES = 10


def compute_bot_metrics_per_minute(events: DataFrame) -> DataFrame:
    """Compute total, bot and human page counts and the bot percentage per minute. Supports streaming."""
    return _with_bot_percentage(
        _count_by_bot_flag(events, [window("dt", "1 minute")]), ["accepted_rows"]
    )


def bot_share_alerts(
    events: DataFrame, max_percent: float = MAX_BOT_PERCENT, counted: bool = False
) -> DataFrame:
    """Find minutes in which the bot percentage exceeds ``max_percent``. Supports streaming.

    If ``counted`` is true, ``events`` is the pre-aggregated output of ``compute_bot_metrics_per_minute``.
    """
    if counted:
        minute_counts = events.withColumn("window", window("window_start", "1 minute"))
    else:
        minute_counts = _count_by_bot_flag(events, [window("dt", "1 minute")])
    return _build_share_alerts(minute_counts, (), max_percent)


def build_bot_share_rule(max_percent: float = MAX_BOT_PERCENT) -> WindowRule:
    """Build the ``WindowRule`` equivalent of ``bot_share_alerts`` for open one-minute windows."""
    return WindowRule(
        inputs=("user_is_bot",),
        keys=(),
        pane_seconds=MINUTE,
        window_seconds=MINUTE,
        reduce=lambda events, group_cols: _count_by_bot_flag(events, group_cols).drop(
            "accepted_rows"
        ),
        measures={"bot_count": SUM, "human_count": SUM},
        alerts=partial(_build_share_alerts, max_percent=max_percent),
    )


def bot_floods(
    events: DataFrame, max_pages: int = MAX_FLOOD_PAGES, latest: tuple[str, ...] = ()
) -> DataFrame:
    """Find ten-minute sliding windows in which a single bot exceeds ``max_pages``. Supports streaming.

    ``latest`` lists event columns whose maximum per window is included in the output.
    """
    windows = sliding_counts(
        events.filter("user_is_bot"), ["user_name"], FLOOD_MINUTES, latest
    )
    return _build_flood_alerts(windows, latest, max_pages)


def build_bot_flood_rule(max_pages: int = MAX_FLOOD_PAGES) -> WindowRule:
    """Build the ``WindowRule`` equivalent of ``bot_floods`` for open windows."""

    def count_bot_pages(events: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return (
            events.filter("user_is_bot")
            .groupBy(*group_cols, "user_name")
            .agg(count("*").alias("pages"))
        )

    return WindowRule(
        inputs=("user_name", "user_is_bot"),
        keys=("user_name",),
        pane_seconds=MINUTE,
        window_seconds=FLOOD_MINUTES * MINUTE,
        reduce=count_bot_pages,
        measures={"pages": SUM},
        alerts=partial(_build_flood_alerts, max_pages=max_pages),
        may_alert=lambda window_spec: F.sum("pages").over(window_spec) > max_pages,
    )


def _count_by_bot_flag(
    events: DataFrame, group_cols: Sequence[Column | str]
) -> DataFrame:
    is_bot = col("user_is_bot")
    return events.groupBy(*group_cols).agg(
        count("*").alias("accepted_rows"),
        count_if(is_bot).alias("bot_count"),
        count_if(~is_bot).alias("human_count"),
    )


def _with_bot_percentage(minutes: DataFrame, kept: Sequence[str]) -> DataFrame:
    percent = bot_percent(col("bot_count"), col("human_count"))
    return minutes.select(
        *window_bounds(),
        *kept,
        "bot_count",
        "human_count",
        percent.alias("bot_activity"),
        percent_text(percent).alias("bot_activity_percentage"),
    )


def _build_share_alerts(
    minutes: DataFrame, kept: Sequence[str], max_percent: float
) -> DataFrame:
    return _with_bot_percentage(minutes, kept).filter(col("bot_activity") > max_percent)


def _build_flood_alerts(
    windows: DataFrame, kept: Sequence[str], max_pages: int
) -> DataFrame:
    floods = windows.filter(col("pages") > max_pages)
    return floods.select(
        *window_bounds(), "user_name", col("pages").alias("bot_pages"), *kept
    )


def find_flood_incidents(
    events: DataFrame, max_pages: int = MAX_FLOOD_PAGES
) -> DataFrame:
    """Merge each bot's overlapping or adjacent flood windows into incidents.

    Events are pre-aggregated to at most one row per bot and minute. Each window tracks the bot's
    cumulative page count at its start and end, so incident totals are computed by subtraction.
    """
    minute_counts = aggregate_minute_panes(
        events.filter(col("user_is_bot") & col("user_name").isNotNull()), ["user_name"]
    )
    bot_window = Window.partitionBy("user_name")
    floods = (
        minute_counts.withColumn(
            "pages_so_far", F.sum("pages").over(bot_window.orderBy("dt"))
        )
        .groupBy("user_name", sliding_window(FLOOD_MINUTES))
        .agg(F.sum("pages").alias("pages"), F.max("pages_so_far").alias("pages_so_far"))
        .filter(col("pages") > max_pages)
        .select("user_name", *window_bounds(), "pages", "pages_so_far")
    )
    ordered_window = bot_window.orderBy("window_start")
    pages_before_window = col("pages_so_far") - col("pages")
    return (
        floods.withColumn(
            "after_break", col("window_start") > lag("window_end").over(ordered_window)
        )
        .withColumn("incident", count_if("after_break").over(ordered_window))
        .groupBy("user_name", "incident")
        .agg(
            F.min("window_start").alias("incident_start"),
            F.max("window_end").alias("incident_end"),
            count("*").alias("alert_windows"),
            F.max("pages").alias("peak_pages"),
            (F.max("pages_so_far") - F.min(pages_before_window)).alias("total_pages"),
        )
        .drop("incident")
    )
