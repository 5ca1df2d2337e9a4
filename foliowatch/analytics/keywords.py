"""News signals from title keywords: bursts, trends and cross-domain propagation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    flatten,
    lag,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from foliowatch.analytics.spikes import assign_event_slots, detect_trailing_spikes
from foliowatch.functions.clock import (
    HOUR,
    MINUTE,
    floor_time,
    seconds_between,
    shift_time,
    window_bounds,
)
from foliowatch.functions.titles import (
    KEYWORD_RULES,
    KeywordRules,
    is_keyword,
    tokenize_title,
)
from foliowatch.operators.frequent_keys import flag_frequent_keys
from foliowatch.operators.ranking import top_per_key
from foliowatch.operators.windows import SUM, UNION, Measure, WindowRule

BURST_SECONDS = 10 * MINUTE
MIN_BURST_OCCURRENCES = 5
BURST_SAMPLES = 3
TRENDING_KEYWORDS = 10


def explode_keywords(
    events: DataFrame, words: KeywordRules = KEYWORD_RULES
) -> DataFrame:
    """Explode ``page_title`` into one row per ``keyword`` occurrence and drop the title. Supports streaming."""
    tokens = events.withColumn("keyword", explode(tokenize_title("page_title"))).drop(
        "page_title"
    )
    return tokens.filter(
        is_keyword(col("keyword"), words.stop_words, words.min_word_length)
    )


def build_keyword_burst_rule(
    min_occurrences: int = MIN_BURST_OCCURRENCES, words: KeywordRules = KEYWORD_RULES
) -> WindowRule:
    """Build a rule that alerts when a keyword occurs at least ``min_occurrences`` times in a window.

    Regardless of frequency, state per keyword is limited to a count, its domains and its first three titles.
    """
    earliest_samples = Measure(
        collect_list,
        lambda arrays: F.slice(sort_array(flatten(arrays)), 1, BURST_SAMPLES),
    )
    return WindowRule(
        inputs=("arrival_seq", "domain", "page_title"),
        keys=("keyword",),
        pane_seconds=BURST_SECONDS,
        window_seconds=BURST_SECONDS,
        reduce=partial(_count_keywords, words=words),
        measures={"occurrences": SUM, "domains": UNION, "samples": earliest_samples},
        alerts=partial(_build_burst_alerts, min_occurrences=min_occurrences),
        reduce_whole=partial(
            _count_frequent_keywords, words=words, min_occurrences=min_occurrences
        ),
    )


def keyword_bursts(
    deliveries: DataFrame,
    min_occurrences: int = MIN_BURST_OCCURRENCES,
    words: KeywordRules = KEYWORD_RULES,
) -> DataFrame:
    """Find frequent keywords per window in a batch DataFrame, with their domains and sample titles."""
    rule = build_keyword_burst_rule(min_occurrences, words)
    return rule.alerts(rule.spread(rule.totals(rule.panes(deliveries))), ())


def _count_keywords(
    deliveries: DataFrame, by: Sequence[str], words: KeywordRules
) -> DataFrame:
    return _aggregate_within_partitions(
        _explode_keywords_with_samples(deliveries, by, words), by
    )


def _count_frequent_keywords(
    deliveries: DataFrame,
    by: Sequence[str],
    whole: Column,
    words: KeywordRules,
    min_occurrences: int,
) -> DataFrame:
    """Count keywords, first pruning infrequent ones from rows where ``whole`` is true.

    Most keywords in a window are below the burst threshold, and each would add a copy of its title to the shuffle.
    """
    flagged = flag_frequent_keys(
        _explode_keywords_with_samples(deliveries, by, words),
        ["pane", "keyword"],
        min_occurrences,
        "often",
    )
    return _aggregate_within_partitions(flagged.filter(col("often") | ~whole), by)


def _explode_keywords_with_samples(
    deliveries: DataFrame, by: Sequence[str], words: KeywordRules
) -> DataFrame:
    with_samples = deliveries.select(
        *by, "domain", "page_title", struct("arrival_seq", "page_title").alias("sample")
    )
    return explode_keywords(with_samples, words)


def _aggregate_within_partitions(
    occurrences: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Pre-aggregate to one row per keyword, ``by`` group and partition before the shuffle.

    Spark has no first-N aggregate, so each task sorts its occurrences and assigns them round-robin
    to buckets (``lane``). The bucket minimums are then the group's first three samples.
    """
    first_samples = (
        F.min(when(col("lane") == bucket, col("sample")))
        for bucket in range(BURST_SAMPLES)
    )
    return (
        occurrences.sortWithinPartitions("keyword", *by, "sample")
        .withColumns(
            {
                "task": spark_partition_id(),
                "lane": monotonically_increasing_id() % BURST_SAMPLES,
            }
        )
        .groupBy("keyword", *by, "task")
        .agg(
            count("*").alias("occurrences"),
            collect_set("domain").alias("domains"),
            array_compact(array(*first_samples)).alias("samples"),
        )
        .drop("task")
    )


def _build_burst_alerts(
    windows: DataFrame, kept: Sequence[str], min_occurrences: int
) -> DataFrame:
    return windows.filter(col("occurrences") >= min_occurrences).select(
        *window_bounds(),
        lit("keyword_burst").alias("alert_type"),
        "keyword",
        "occurrences",
        "domains",
        col("samples.page_title").alias("sample_pages"),
        *kept,
    )


def rank_trending_keywords(
    events: DataFrame,
    limit: int = TRENDING_KEYWORDS,
    min_occurrences: int = MIN_BURST_OCCURRENCES,
) -> DataFrame:
    """Rank the keywords in each UTC hour by hour-over-hour growth."""
    hourly_counts = (
        explode_keywords(events.filter(col("dt").isNotNull()))
        .groupBy(floor_time("dt", HOUR).alias("hour"), "keyword")
        .agg(count("*").alias("occurrences"))
    )
    keyword_window = Window.partitionBy("keyword").orderBy("hour")
    is_consecutive = lag("hour").over(keyword_window) == shift_time("hour", -HOUR)
    candidates = (
        hourly_counts.withColumn(
            "previous_occurrences",
            when(is_consecutive, lag("occurrences").over(keyword_window)).otherwise(0),
        )
        .filter(col("occurrences") >= min_occurrences)
        .withColumn("growth", col("occurrences") / (col("previous_occurrences") + 1))
    )
    ranked = top_per_key(
        candidates, ["hour"], [desc("growth"), desc("occurrences"), "keyword"], limit
    )
    return ranked.select(
        "hour", "rank_no", "keyword", "occurrences", "previous_occurrences", "growth"
    )


def spread(
    events: DataFrame, min_occurrences: int = MIN_BURST_OCCURRENCES
) -> DataFrame:
    """Trace how each keyword with at least one burst propagated from its origin domain to other domains."""
    window_counts = (
        explode_keywords(
            events.filter(col("dt").isNotNull() & col("domain").isNotNull())
        )
        .groupBy(
            "keyword", "domain", floor_time("dt", BURST_SECONDS).alias("window_start")
        )
        .agg(count("*").alias("occurrences"), F.min("dt").alias("first_seen"))
    )
    # Each keyword has at most one row per domain and window, so the remaining steps can share one shuffle.
    domain_stats = (
        window_counts.repartition("keyword")
        .withColumn(
            "burst",
            F.sum("occurrences").over(Window.partitionBy("keyword", "window_start")),
        )
        .groupBy("keyword", "domain")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.sum("occurrences").alias("occurrences"),
            F.max("burst").alias("burst"),
        )
    )
    keyword_window = Window.partitionBy("keyword")
    has_propagated = (F.max("burst").over(keyword_window) >= min_occurrences) & (
        count("*").over(keyword_window) > 1
    )
    origin = F.min(struct("first_seen", "domain")).over(keyword_window)
    return (
        domain_stats.withColumns({"travelled": has_propagated, "origin": origin})
        .filter("travelled")
        .select(
            "keyword",
            "domain",
            "first_seen",
            "occurrences",
            col("origin.domain").alias("origin_domain"),
            seconds_between("origin.first_seen", "first_seen").alias("lag_seconds"),
        )
    )


def find_spike_keywords(
    events: DataFrame, min_occurrences: int = MIN_BURST_OCCURRENCES
) -> DataFrame:
    """Find the keywords in each trailing spike that had a concurrent burst, counted across all domains."""
    slot_counts = (
        explode_keywords(assign_event_slots(events))
        .groupBy("slot_start", "domain", "keyword")
        .agg(count("*").alias("spike_occurrences"))
    )
    burst_window = Window.partitionBy(
        "keyword", floor_time("slot_start", BURST_SECONDS)
    )
    spikes = detect_trailing_spikes(events).withColumnRenamed(
        "pages_last_5min", "spike_pages"
    )
    return (
        slot_counts.withColumn(
            "burst_occurrences", F.sum("spike_occurrences").over(burst_window)
        )
        .filter(col("burst_occurrences") >= min_occurrences)
        .join(spikes, ["slot_start", "domain"])
        .select(
            "slot_start",
            "domain",
            "keyword",
            "spike_pages",
            "spike_occurrences",
            "burst_occurrences",
        )
    )
