"""Bot activity: metrics, alerts, incidents and unflagged bots."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from foliowatch.analytics.bots import find_flood_incidents
from foliowatch.analytics.thresholds import sweep_thresholds
from foliowatch.functions.clock import floor_time
from foliowatch.models.bot_accounts import score_accounts
from foliowatch.plans._runs import (
    ARRIVAL_BLOCK_SECONDS,
    run_alert,
    run_backlog,
    run_provisional,
    run_replay,
)
from foliowatch.schemas import BOT_ACTIVITY_METRICS
from foliowatch.sources.tables import read_table
from foliowatch.streaming.alerts import bot_flood, bot_share
from foliowatch.streaming.provisional import flood_update_log, start_flood_updates
from foliowatch.streaming.tables import start_bot_metrics


def stream_bot_activity_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of per-minute bot and human page counts and the bot percentage."""
    metrics = run_backlog(spark, data_dir, start_bot_metrics).table(
        BOT_ACTIVITY_METRICS
    )
    return metrics.read().drop("accepted_rows")


def stream_late_row_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the bot metrics job in live mode, writing each minute once and dropping late rows."""
    metrics = run_replay(spark, data_dir, start_bot_metrics, "user_is_bot").table(
        BOT_ACTIVITY_METRICS
    )
    return metrics.read().select(
        "window_start", "accepted_rows", "bot_count", "human_count"
    )


def stream_bot_share_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on minutes in which the percentage of pages created by bots exceeds a threshold."""
    return run_alert(spark, data_dir, bot_share())


def stream_provisional_bot_share_alerts(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Evaluate bot share every ten seconds of arrival time, alerting before the one-minute window closes."""
    return run_provisional(spark, data_dir, bot_share())


def stream_bot_flood_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when one bot creates more than 50 pages within ten minutes."""
    return run_alert(spark, data_dir, bot_flood())


def stream_flood_alert_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stream, logging each flood when first detected and after every micro-batch that updates it."""
    job = partial(start_flood_updates, lateness=None)
    update_log = flood_update_log(
        run_replay(spark, data_dir, job, "user_name", "user_is_bot")
    )
    batch_start = floor_time("arrived_at", ARRIVAL_BLOCK_SECONDS).alias("batch_start")
    return update_log.read().select(
        batch_start, "window_start", "user_name", "bot_pages"
    )


def bot_alert_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish bot share and bot flood alerts to one topic as JSON messages, and read them back."""
    workspace = run_backlog(spark, data_dir, bot_share().start, bot_flood().start)
    flood_alerts = (
        bot_flood()
        .read_messages(workspace)
        .select(
            lit("flood").alias("kind"),
            "window_start",
            "user_name",
            "bot_pages",
            "message",
        )
    )
    share_alerts = (
        bot_share()
        .read_messages(workspace)
        .select(
            lit("share").alias("kind"),
            "window_start",
            col("bot_count").alias("bot_pages"),
            "message",
        )
    )
    return flood_alerts.unionByName(share_alerts, allowMissingColumns=True)


def bot_flood_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping flood alerts into one incident per bot and contiguous time range."""
    return find_flood_incidents(read_table(spark, data_dir, "page_creations"))


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that historical events would trigger at different thresholds."""
    return sweep_thresholds(read_table(spark, data_dir, "page_events"))


def bot_account_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on historical events and score live accounts to detect unflagged bots."""
    history = read_table(spark, data_dir, "page_events")
    return score_accounts(history, read_table(spark, data_dir, "page_creations"))
