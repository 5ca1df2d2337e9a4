"""Breaking news detection based on activity spikes and title keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foliowatch.analytics import keywords, spikes, stories
from foliowatch.plans._runs import run_alert, run_backlog, run_provisional
from foliowatch.sources.tables import read_table
from foliowatch.streaming import alerts
from foliowatch.streaming.heavy_keywords import (
    read_heavy_keywords,
    start_keyword_summary,
)
from foliowatch.streaming.slots import read_slot_counts, start_slot_counts


def stream_activity_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a domain's peak five-minute count reaches three times its five-minute mean over an hour."""
    return run_alert(spark, data_dir, alerts.activity_spike())


def stream_provisional_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate open one-hour windows every minute of arrival time and emit spike alerts with their issue time."""
    return run_provisional(spark, data_dir, alerts.activity_spike())


def stream_domain_five_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain five-minute page counts per domain, each with the first two titles in arrival order."""
    return read_slot_counts(run_backlog(spark, data_dir, start_slot_counts))


def trailing_hour_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes using the latest five-minute count instead of the hourly peak, so each is reported once."""
    return spikes.detect_trailing_spikes(read_table(spark, data_dir, "page_creations"))


def spike_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each activity spike to a single account, bots or many human editors."""
    return spikes.attribute_spikes(read_table(spark, data_dir, "page_creations"))


def stream_keyword_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a title keyword occurs at least five times within a ten-minute window."""
    return run_alert(spark, data_dir, alerts.keyword_burst())


def stream_provisional_keyword_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate keyword bursts every minute of arrival time, alerting on detection and whenever the count grows."""
    return run_provisional(spark, data_dir, alerts.keyword_burst())


def breaking_news_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join activity spikes with keyword bursts to identify the keywords behind each domain's spike."""
    return keywords.find_spike_keywords(read_table(spark, data_dir, "page_creations"))


def trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each hour's top ten title keywords by growth, so consistently frequent words don't dominate."""
    return keywords.rank_trending_keywords(
        read_table(spark, data_dir, "page_creations")
    )


def keyword_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the domain where each bursting keyword first appeared and the lag before it reached other domains."""
    return keywords.spread(read_table(spark, data_dir, "page_creations"))


def keyword_story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster co-occurring keyword bursts into stories, so each news event produces a single alert."""
    return stories.cluster_story_keywords(read_table(spark, data_dir, "page_creations"))


def approx_heavy_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the stream's heavy-hitter title keywords in bounded memory, as stop word candidates."""
    return read_heavy_keywords(run_backlog(spark, data_dir, start_keyword_summary))
