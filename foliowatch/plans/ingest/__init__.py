"""Message pipeline queries: feed ingestion, topic parsing, the streaming application and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from foliowatch.functions.clock import time_span
from foliowatch.jobs.exports import export_messages, read_exported_messages
from foliowatch.jobs.reports import rebuild_hourly_reports
from foliowatch.plans._runs import run_backlog
from foliowatch.schemas import EVENT_FIELDS, HOURLY_ACTIVITY, PAGE_EVENTS
from foliowatch.sources.messages import validate_messages, parse_messages
from foliowatch.sources.tables import read_table, stream_table
from foliowatch.streaming import ingest
from foliowatch.streaming.application import count_outputs, start_application
from foliowatch.streaming.runner import RunMode, StreamRunner
from foliowatch.streaming.tables import start_page_upserts
from foliowatch.workspace import Workspace


def feed_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw feed into messages, skipping malformed and test events, and read them back."""
    workspace = run_backlog(
        spark, data_dir, ingest.start_feed_ingest, table="feed_events"
    )
    messages = validate_messages(ingest.read_new_pages(workspace))
    return messages.select(col("message_seq").alias("feed_seq"), *EVENT_FIELDS)


def parse_page_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every topic message into the seven event fields; unparseable values become null."""
    return validate_messages(read_table(spark, data_dir, "page_messages")).select(
        "message_seq", *EVENT_FIELDS
    )


def quarantine_page_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the topic into valid events and quarantined messages, and return the latter with rejection reasons."""
    return ingest.read_quarantine(
        run_backlog(spark, data_dir, ingest.start_screening, table="page_messages")
    )


def streaming_analytics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full streaming application on the topic and return row counts for its twelve outputs."""
    return count_outputs(
        run_backlog(spark, data_dir, start_application, table="page_messages")
    )


def feed_to_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: ingest the feed, upsert the events and report on all complete hours."""
    workspace = Workspace.scratch(spark)
    with StreamRunner(workspace, RunMode.BACKLOG) as runner:
        ingest.start_feed_ingest(runner, stream_table(spark, data_dir, "feed_events"))
        runner.wait()
        start_page_upserts(
            runner,
            parse_messages(ingest.stream_new_pages(workspace)),
            PAGE_EVENTS,
            read_once=True,
        )
    events = workspace.table(PAGE_EVENTS).read()
    rebuild_hourly_reports(workspace, events, *time_span(events, "dt"))
    return (
        workspace.table(HOURLY_ACTIVITY)
        .read()
        .select("hour", "domain", "pages_created", "bot_human_ratio")
    )


def export_history_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored events as topic messages partitioned by day, and read them back."""
    path = Workspace.scratch(spark).topics.path("history")
    export_messages(read_table(spark, data_dir, "page_events"), path)
    key = from_json("message", "user_name string, dt timestamp")
    return (
        read_exported_messages(spark, path)
        .withColumn("key", key)
        .select("key.*", "event_day", "message")
    )
