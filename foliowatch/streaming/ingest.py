"""Ingestion of the raw feed into the message topic, and parsing of its messages into typed events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get_json_object, lit, when

from foliowatch.functions.clock import MINUTE, shift_time
from foliowatch.schemas import INPUT_SCHEMAS
from foliowatch.session import empty_dataframe
from foliowatch.sinks.folder import Folder
from foliowatch.sources.feed import feed_to_messages
from foliowatch.sources.messages import validate_messages, parse_messages
from foliowatch.sources.tables import stream_folder
from foliowatch.streaming.runner import RunMode, StreamRunner
from foliowatch.workspace import Workspace

PAGES_TOPIC = "new-pages"
VALIDATED_MESSAGES = "screened_messages"
DELIVERIES = "deliveries"
HELD_DELIVERIES = "held_deliveries"
MAX_CLOCK_SKEW_SECONDS = MINUTE


def start_feed_ingest(runner: StreamRunner, feed: DataFrame) -> None:
    """Publish one flat message per well-formed, non-test data event to the new-pages topic."""
    runner.to_folder(
        "feed_ingest", feed_to_messages(feed), runner.workspace.topics.path(PAGES_TOPIC)
    )


def start_feed_relay(runner: StreamRunner, feed: DataFrame) -> None:
    """Publish feed messages to the new-pages topic on a broker, which assigns offsets and timestamps.

    Messages are keyed by ``page_id`` so that all deliveries of an event stay ordered within one partition.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        runner.topics.publish(batch_df, PAGES_TOPIC, "feed_relay", batch_id)

    value = col("payload").cast("string")
    messages = feed_to_messages(feed).select(
        get_json_object(value, "$.page_id").alias("key"), value.alias("value")
    )
    runner.to_writer("feed_relay", messages, publish_batch)


def read_new_pages(workspace: Workspace) -> DataFrame:
    """Read all messages from the new-pages topic."""
    return workspace.spark.read.schema(INPUT_SCHEMAS["page_messages"]).parquet(
        workspace.topics.path(PAGES_TOPIC)
    )


def stream_new_pages(workspace: Workspace, **options: str) -> DataFrame:
    """Stream messages from the new-pages topic, even if feed ingestion hasn't started yet."""
    topic_dir = Folder(workspace.spark, workspace.topics.path(PAGES_TOPIC))
    topic_dir.create()
    return stream_folder(workspace.spark, topic_dir.path, "page_messages", **options)


def start_delivery_log(runner: StreamRunner, messages: DataFrame) -> DataFrame:
    """Parse messages once into a Parquet delivery log and return a stream that reads from it.

    Any number of downstream queries can consume the log independently, each reading only the columns it needs.
    """
    parsed_df = parse_messages(messages)
    log_path = runner.workspace.table_path(DELIVERIES)
    runner.to_folder(DELIVERIES, parsed_df, log_path)
    if runner.mode is not RunMode.LIVE:
        # Downstream queries stop at the end of the log, so it must be fully written first.
        runner.wait()
    return runner.workspace.spark.readStream.schema(parsed_df.schema).parquet(log_path)


def start_future_event_filter(
    runner: StreamRunner,
    deliveries: DataFrame,
    max_lead_seconds: int = MAX_CLOCK_SKEW_SECONDS,
) -> DataFrame:
    """Route deliveries dated too far after their arrival, unchanged, to a separate log and return the rest.

    A single future-dated event could advance the watermark far enough to make all other events late.
    Only windowed outputs need the filtered stream.
    """
    is_future_dated = coalesce(
        col("dt") > shift_time("arrived_at", max_lead_seconds), lit(False)
    )
    runner.to_folder(
        HELD_DELIVERIES,
        deliveries.filter(is_future_dated),
        runner.workspace.table_path(HELD_DELIVERIES),
    )
    return deliveries.filter(~is_future_dated)


def read_deliveries(workspace: Workspace, log_name: str = DELIVERIES) -> DataFrame:
    """Read all logged deliveries, or pass ``HELD_DELIVERIES`` for those filtered out as future-dated."""
    return workspace.spark.read.schema(INPUT_SCHEMAS["page_creations"]).parquet(
        workspace.table_path(log_name)
    )


def start_screening(runner: StreamRunner, messages: DataFrame) -> None:
    """Validate messages, writing valid ones as typed events and quarantining the rest with reason and raw payload.

    Both outputs are partitions of one directory and are committed atomically, so a failure can't leave
    a message in both or neither.
    """
    path = runner.workspace.table_path(VALIDATED_MESSAGES)
    runner.to_folder(
        VALIDATED_MESSAGES,
        _add_validation_status(messages),
        path,
        partition_by="status",
    )


def read_accepted(workspace: Workspace) -> DataFrame:
    """Read the typed events that passed validation."""
    return _read_messages_by_status(workspace, "accepted").drop("reason", "payload")


def read_quarantine(workspace: Workspace) -> DataFrame:
    """Read the messages that failed validation."""
    return _read_messages_by_status(workspace, "quarantined").select(
        "message_seq", "appended_at", "reason", "payload"
    )


def _add_validation_status(messages: DataFrame) -> DataFrame:
    is_invalid = col("reason").isNotNull()
    return validate_messages(messages).withColumns(
        {
            "payload": when(is_invalid, col("payload")),
            "status": when(is_invalid, "quarantined").otherwise("accepted"),
        }
    )


def _read_messages_by_status(workspace: Workspace, status: str) -> DataFrame:
    schema = _add_validation_status(
        empty_dataframe(workspace.spark, INPUT_SCHEMAS["page_messages"])
    ).schema
    validated_df = workspace.spark.read.schema(schema).parquet(
        workspace.table_path(VALIDATED_MESSAGES)
    )
    return validated_df.filter(col("status") == status).drop("status")
