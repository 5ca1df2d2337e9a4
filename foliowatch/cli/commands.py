"""CLI command handlers. Each handler's docstring is used as its help text."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from foliowatch.functions.json_text import to_json_message
from foliowatch.jobs.exports import export_messages
from foliowatch.jobs.reports import (
    rebuild_hourly_reports,
    refresh_editor_profiles,
    refresh_affected_hours,
    run_reports,
    read_stored_events,
)
from foliowatch.jobs.takedown import take_down_spam
from foliowatch.plans import all_queries
from foliowatch.schemas import INPUT_SCHEMAS, PAGE_EVENTS, SERVED_TABLES
from foliowatch.sinks.store import TableStore
from foliowatch.sinks.topics import KafkaTopics
from foliowatch.sources.messages import stream_kafka, stream_message_lines
from foliowatch.sources.tables import stream_folder
from foliowatch.streaming.alerts import ALERT_SETTINGS, AlertSettings
from foliowatch.streaming.application import AlertTiming, start_application
from foliowatch.streaming.heavy_keywords import start_keyword_summary
from foliowatch.streaming.ingest import (
    PAGES_TOPIC,
    start_feed_ingest,
    start_feed_relay,
    start_screening,
    stream_new_pages,
)
from foliowatch.streaming.moderation import start_alert_cooldown, start_review_matching
from foliowatch.streaming.novelty import start_newcomer_notices, start_redelivery_filter
from foliowatch.streaming.provisional import start_flood_updates
from foliowatch.streaming.runner import Job, RunMode, StreamRunner
from foliowatch.streaming.sessions import start_editor_sessions
from foliowatch.streaming.tables import start_top_authors
from foliowatch.workspace import Workspace

# Optional jobs that `live --also` can run alongside the main application.
OPTIONAL_JOBS: dict[str, Job] = {
    "alert-cooldown": start_alert_cooldown,
    "flood-updates": start_flood_updates,
    "heavy-keywords": start_keyword_summary,
    "sessions": start_editor_sessions,
    "top-authors": start_top_authors,
    "unique-deliveries": start_redelivery_filter,
}
JOBS_WITHOUT_WINDOWS = ("heavy-keywords", "unique-deliveries")


class NoRowsFoundError(LookupError):
    """Raised when a valid read request returns no rows."""


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest the raw feed into the new-pages topic."""
    feed = stream_folder(
        spark, args.feed, "feed_events", args.format, **dict(args.source_option)
    )
    start_job = start_feed_relay if args.kafka else start_feed_ingest
    with _create_stream_runner(Workspace(spark, args.workspace), args) as runner:
        start_job(runner, feed)


def live(spark: SparkSession, args: Namespace) -> None:
    """Consume the new-pages topic, maintaining five tables and publishing seven alert streams."""
    workspace = _create_mirrored_workspace(spark, args)
    timing = args.alerts and AlertTiming[args.alerts.upper()]
    with _create_stream_runner(workspace, args) as runner:
        messages = _read_message_stream(workspace, args)
        deliveries = start_application(
            runner, messages, _build_alert_settings(args), timing, args.max_lead_seconds
        )
        if args.reviews:
            start_review_matching(
                runner,
                deliveries.every,
                stream_folder(spark, args.reviews, "page_reviews"),
            )
        if args.history:
            start_newcomer_notices(
                runner,
                deliveries.every,
                spark.read.schema(PAGE_EVENTS.columns).parquet(args.history),
            )
        for name in dict.fromkeys(args.also):
            OPTIONAL_JOBS[name](
                runner,
                (
                    deliveries.every
                    if name in JOBS_WITHOUT_WINDOWS
                    else deliveries.credible
                ),
            )


def screen(spark: SparkSession, args: Namespace) -> None:
    """Split the new-pages topic into valid events and quarantined messages with rejection reasons."""
    workspace = Workspace(spark, args.workspace)
    with _create_stream_runner(workspace, args) as runner:
        start_screening(runner, _read_message_stream(workspace, args))


def reports(spark: SparkSession, args: Namespace) -> None:
    """Write the editor profiles and the hourly report for the most recent completed hours."""
    workspace = _create_mirrored_workspace(spark, args)
    _print_rows(
        run_reports(
            workspace, _load_stored_events(workspace, args), args.run_time, args.hours
        )
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the hourly report for a range of hours."""
    workspace = _create_mirrored_workspace(spark, args)
    rebuild_hourly_reports(
        workspace, _load_stored_events(workspace, args), args.start, args.end
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Update only the hourly reports and editor profiles affected by the given deliveries."""
    workspace = _create_mirrored_workspace(spark, args)
    stored_events = _load_stored_events(workspace, args)
    deliveries = spark.read.schema(INPUT_SCHEMAS["page_creations"]).parquet(
        args.deliveries
    )
    refresh_affected_hours(workspace, stored_events, deliveries)
    refresh_editor_profiles(workspace, stored_events, deliveries)


def export(spark: SparkSession, args: Namespace) -> None:
    """Write the stored events as JSON lines, which `live --message-lines` can replay."""
    export_messages(
        _load_stored_events(_create_mirrored_workspace(spark, args), args), args.to
    )


def takedown(spark: SparkSession, args: Namespace) -> None:
    """Delete confirmed spam from the page tables and log the deleted rows. Run with no concurrent writers."""
    reviews = spark.read.schema(INPUT_SCHEMAS["page_reviews"]).parquet(args.reviews)
    take_down_spam(_create_mirrored_workspace(spark, args), reviews)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact tables and list the obsolete directories that can be deleted. Run with no concurrent writers."""
    for layout in SERVED_TABLES:
        if layout.name in args.tables:
            table = Workspace(spark, args.workspace).table(layout)
            table.compact()
            for path in table.outdated_paths():
                print(path)


def read(spark: SparkSession, args: Namespace) -> None:
    """Serve a single read request from the stored tables."""
    result_df = args.read(
        Workspace(spark, args.workspace),
        **{name: getattr(args, name) for name in args.parameters},
    )
    if args.output:
        result_df.write.parquet(args.output)
    elif _print_rows(result_df) == 0:
        raise NoRowsFoundError("nothing found")


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of captured tables."""
    result_df = all_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _print_rows(result_df)


def _create_mirrored_workspace(spark: SparkSession, args: Namespace) -> Workspace:
    return Workspace(
        spark,
        args.workspace,
        TableStore(args.store, dict(args.store_option)) if args.store else None,
    )


def _create_stream_runner(workspace: Workspace, args: Namespace) -> StreamRunner:
    return StreamRunner(
        workspace,
        RunMode(args.mode),
        args.interval,
        KafkaTopics(args.kafka) if args.kafka else None,
    )


def _read_message_stream(workspace: Workspace, args: Namespace) -> DataFrame:
    spark = workspace.spark
    options = dict(args.source_option)
    if args.message_lines:
        return stream_message_lines(spark, args.message_lines, **options)
    if args.messages:
        return stream_folder(spark, args.messages, "page_messages", **options)
    if args.kafka:
        return stream_kafka(spark, args.kafka, PAGES_TOPIC, **options)
    return stream_new_pages(workspace, **options)


def _load_stored_events(workspace: Workspace, args: Namespace) -> DataFrame:
    if args.events:
        return workspace.spark.read.schema(PAGE_EVENTS.columns).parquet(args.events)
    return read_stored_events(workspace, args.event_key)


def _build_alert_settings(args: Namespace) -> AlertSettings:
    groups = vars(ALERT_SETTINGS).values()
    return AlertSettings(
        *(
            replace(group, **{name: getattr(args, name) for name in vars(group)})
            for group in groups
        )
    )


def _print_rows(df: DataFrame) -> int:
    """Print rows as JSON lines, fetching one partition at a time, and return the row count."""
    count = 0
    for (line,) in df.select(
        to_json_message(*df.columns, keep_nulls=True)
    ).toLocalIterator():
        print(line)
        count += 1
    return count
