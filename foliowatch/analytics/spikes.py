"""Detect activity spikes: five-minute slots in which a domain's page count far exceeds its average for the hour.

The spike ratio is a slot's page count divided by the mean of the hour's non-empty slots. Events are
pre-aggregated per slot, so windowing processes at most 288 rows per domain per day regardless of volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    lit,
    sort_array,
    struct,
    unix_seconds,
    when,
    window,
)

from foliowatch.functions.clock import HOUR, MINUTE, floor_time, window_bounds
from foliowatch.functions.ratios import rounded_ratio
from foliowatch.operators.ranking import top_per_key
from foliowatch.operators.windows import MAX, MIN, SUM, WindowRule

SLOT_SECONDS = 5 * MINUTE
MIN_SPIKE_RATIO = 3.0
SAMPLE_TITLES = 2


def _sliding_hour_window(slot_col: str) -> Column:
    return window(slot_col, f"{HOUR} seconds", f"{SLOT_SECONDS} seconds")


def _title_sample_struct() -> Column:
    return when(col("page_title").isNotNull(), struct("arrival_seq", "page_title"))


def _is_spike(min_ratio: float) -> Column:
    """Check ``peak >= min_ratio * pages / slots``, cross-multiplied to avoid rounding errors from division."""
    return col("peak") * col("slots") >= min_ratio * col("pages")


def _aggregate_slots(events: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    return events.groupBy(*by, "domain").agg(
        count("*").alias("pages"),
        F.min(_title_sample_struct()).alias("first_title"),
        F.max(_title_sample_struct()).alias("last_title"),
    )


def _build_spike_alerts(
    hours: DataFrame, kept: Sequence[str], min_ratio: float
) -> DataFrame:
    samples = array_distinct(
        array_compact(array("busiest.first_title", "busiest.last_title"))
    )
    return (
        hours.withColumns({"peak": col("busiest.pages"), "slots": col("panes")})
        .filter(_is_spike(min_ratio))
        .select(
            *window_bounds(),
            lit("activity_spike").alias("alert_type"),
            "domain",
            col("peak").alias("pages_last_5min"),
            rounded_ratio(col("pages"), col("slots")).alias("avg_pages_per_5min"),
            (col("peak") * col("slots") / col("pages")).alias("spike_ratio"),
            samples["page_title"].alias("sample_pages"),
            *kept,
        )
    )


def activity_spikes(events: DataFrame, min_ratio: float = MIN_SPIKE_RATIO) -> DataFrame:
    """Find the one-hour sliding windows whose peak slot is a spike. Supports streaming input in append mode.

    The sample titles are the first and last in the peak slot, by arrival order.
    """
    slots = _aggregate_slots(
        events, [window("dt", f"{SLOT_SECONDS} seconds").alias("slot")]
    )
    hour_windows = slots.groupBy(_sliding_hour_window("slot"), "domain").agg(
        F.sum("pages").alias("pages"),
        count("*").alias("panes"),
        F.max(struct("pages", "first_title", "last_title")).alias("busiest"),
    )
    return _build_spike_alerts(hour_windows, (), min_ratio)


def build_spike_rule(min_ratio: float = MIN_SPIKE_RATIO) -> WindowRule:
    """Build the rule that applies the ``activity_spikes`` logic to open windows."""
    return WindowRule(
        inputs=("arrival_seq", "domain", "page_title"),
        keys=("domain",),
        pane_seconds=SLOT_SECONDS,
        window_seconds=HOUR,
        reduce=_aggregate_slots,
        measures={"pages": SUM, "first_title": MIN, "last_title": MAX},
        alerts=partial(_build_spike_alerts, min_ratio=min_ratio),
        compares_panes=True,
    )


def find_spike_windows(
    minute_counts: DataFrame, min_ratio: float = MIN_SPIKE_RATIO
) -> DataFrame:
    """Return only the ``window`` and ``domain`` of each spike, given per-minute ``pages`` counts."""
    slots = minute_counts.groupBy(
        floor_time("dt", SLOT_SECONDS).alias("slot"), "domain"
    ).agg(F.sum("pages").alias("pages"))
    hour_windows = slots.groupBy(_sliding_hour_window("slot"), "domain").agg(
        F.sum("pages").alias("pages"),
        count("*").alias("slots"),
        F.max("pages").alias("peak"),
    )
    return hour_windows.filter(_is_spike(min_ratio)).select("window", "domain")


def count_pages_per_slot(events: DataFrame) -> DataFrame:
    """Count pages per slot and domain, with the first titles to arrive and their sequence numbers in ``first_titles``."""
    keys = ["window_start", "domain"]
    slotted_events = events.filter(col("dt").isNotNull()).withColumn(
        "window_start", floor_time("dt", SLOT_SECONDS)
    )
    counts = slotted_events.groupBy(keys).agg(count("*").alias("new_page_count"))
    first_events = top_per_key(
        slotted_events.filter(col("page_title").isNotNull()),
        keys,
        ["arrival_seq"],
        SAMPLE_TITLES,
    )
    sample_titles = first_events.select(
        *keys, array(_title_sample_struct()).alias("first_titles")
    )
    return merge_slot_counts(
        counts.unionByName(sample_titles, allowMissingColumns=True)
    )


def merge_slot_counts(partial_counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial aggregates per slot and domain, also computing ``extra_aggs``. Expects few rows per group."""
    titles = sort_array(flatten(collect_list("first_titles")))
    return partial_counts.groupBy("window_start", "domain").agg(
        F.sum("new_page_count").alias("new_page_count"),
        F.slice(titles, 1, SAMPLE_TITLES).alias("first_titles"),
        *extra_aggs,
    )


def assign_event_slots(events: DataFrame) -> DataFrame:
    """Drop events with a null timestamp or domain, and add ``slot_start``."""
    valid_events = events.filter(col("dt").isNotNull() & col("domain").isNotNull())
    return valid_events.withColumn("slot_start", floor_time("dt", SLOT_SECONDS))


def _filter_spike_slots(slots: DataFrame, min_ratio: float) -> DataFrame:
    """Keep the slots whose ``peak`` is a spike within the trailing hour, which includes the slot itself."""
    trailing_hour = (
        Window.partitionBy("domain")
        .orderBy(unix_seconds("slot_start"))
        .rangeBetween(SLOT_SECONDS - HOUR, 0)
    )
    totals = {
        "pages": F.sum("peak").over(trailing_hour),
        "slots": count("*").over(trailing_hour),
    }
    return slots.withColumns(totals).filter(_is_spike(min_ratio))


def detect_trailing_spikes(
    events: DataFrame, min_ratio: float = MIN_SPIKE_RATIO
) -> DataFrame:
    """Detect spikes by comparing each slot with its trailing hour only, so each spike is reported once."""
    slots = (
        assign_event_slots(events)
        .groupBy("slot_start", "domain")
        .agg(count("*").alias("peak"))
    )
    return _filter_spike_slots(slots, min_ratio).select(
        "slot_start",
        "domain",
        col("peak").alias("pages_last_5min"),
        col("slots").cast("int").alias("active_slots"),
        (col("pages") / col("slots")).alias("avg_pages_per_5min"),
        (col("peak") * col("slots") / col("pages")).alias("spike_ratio"),
    )


def attribute_spikes(
    events: DataFrame, min_ratio: float = MIN_SPIKE_RATIO
) -> DataFrame:
    """Return the bot page count, author count and top author's share for each trailing spike."""
    author_counts = (
        assign_event_slots(events)
        .groupBy("slot_start", "domain", "user_name")
        .agg(count("*").alias("pages"), count_if("user_is_bot").alias("bot_pages"))
    )
    author_sort_key = when(
        col("user_name").isNotNull(), struct(-col("pages"), "user_name", "pages")
    )
    slots = author_counts.groupBy("slot_start", "domain").agg(
        F.sum("pages").alias("peak"),
        F.sum("bot_pages").alias("bot_pages"),
        count("user_name").alias("author_count"),
        F.min(author_sort_key).alias("top"),
    )
    return _filter_spike_slots(slots, min_ratio).select(
        "slot_start",
        "domain",
        col("peak").alias("page_count"),
        "bot_pages",
        "author_count",
        col("top.user_name").alias("top_author"),
        (col("top.pages") / col("peak")).alias("top_author_share"),
    )
