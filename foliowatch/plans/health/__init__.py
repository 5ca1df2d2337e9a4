"""Health monitoring for the feed, event delivery and alert topics."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from foliowatch.analytics import delivery
from foliowatch.functions.clock import HOUR, period_index
from foliowatch.jobs.alert_audits import (
    compute_hourly_alert_volume,
    count_alerts_per_interval,
    measure_provisional_reliability,
)
from foliowatch.plans._runs import ARRIVAL_BLOCK_SECONDS
from foliowatch.schemas import BOT_ACTIVITY_METRICS
from foliowatch.sources.messages import from_topic_records
from foliowatch.sources.replay import Replay
from foliowatch.sources.tables import read_table, stream_table
from foliowatch.streaming.alerts import ALERT_SETTINGS, AlertSettings, all_alerts
from foliowatch.streaming.application import DeliveryStreams, start_alerts
from foliowatch.streaming.ingest import (
    HELD_DELIVERIES,
    read_deliveries,
    start_delivery_log,
    start_future_event_filter,
)
from foliowatch.streaming.runner import RunMode, StreamRunner
from foliowatch.streaming.tables import start_bot_metrics, start_page_tables
from foliowatch.workspace import Workspace


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed events per hour by category: control, malformed, test, incomplete or complete."""
    return delivery.summarize_feed_quality(read_table(spark, data_dir, "feed_events"))


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events per domain that exceed each streaming job's allowed lateness."""
    return delivery.count_late_deliveries(read_table(spark, data_dir, "page_creations"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery delay quantiles per domain, for tuning allowed lateness."""
    return delivery.estimate_delay_quantiles(
        read_table(spark, data_dir, "page_creations")
    )


def delivery_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods with no deliveries and count the events delayed by each outage."""
    return delivery.detect_outages(read_table(spark, data_dir, "page_creations"))


def hourly_alert_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly alerts for each of the seven rules, for topic sizing and moderator staffing."""
    return compute_hourly_alert_volume(read_table(spark, data_dir, "page_creations"))


def prompt_alerts_job(
    spark: SparkSession, data_dir: str, settings: AlertSettings = ALERT_SETTINGS
) -> DataFrame:
    """Publish and count all seven alert types per hour of arrival time, without waiting for windows to close."""
    alerts = [replace(alert, check_seconds=HOUR) for alert in all_alerts(settings)]
    with StreamRunner(Workspace.scratch(spark), RunMode.BACKLOG) as runner:
        deliveries = start_delivery_log(
            runner, stream_table(spark, data_dir, "page_messages")
        )
        start_alerts(
            runner, DeliveryStreams(every=deliveries, credible=deliveries), alerts
        )
    return count_alerts_per_interval(runner.workspace, alerts, HOUR)


def provisional_alert_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per alert type, how many provisional alerts are confirmed by final alerts, and their lead time."""
    return measure_provisional_reliability(
        read_table(spark, data_dir, "page_creations"), all_alerts()
    )


def stream_future_time_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic live with the future-event filter, and count quarantined, late and accepted rows per minute."""
    replay = Replay(
        read_table(spark, data_dir, "topic_records"),
        period_index("appended_at", ARRIVAL_BLOCK_SECONDS),
    )
    workspace = Workspace.scratch(spark)
    with StreamRunner(workspace, RunMode.LIVE) as runner:
        deliveries = start_delivery_log(runner, from_topic_records(replay.stream()))
        start_page_tables(runner, deliveries)
        start_bot_metrics(runner, start_future_event_filter(runner, deliveries))
        runner.play(replay)
    metrics = workspace.table(BOT_ACTIVITY_METRICS).read()
    return delivery.count_delivery_outcomes(
        read_deliveries(workspace), read_deliveries(workspace, HELD_DELIVERIES), metrics
    )
