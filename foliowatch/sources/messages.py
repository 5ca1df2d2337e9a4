"""Topic messages: rows of ``message_seq``, ``appended_at`` and a flat JSON ``payload``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    shiftleft,
    shiftright,
    try_validate_utf8,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from foliowatch.functions.json_text import iso_time, to_json_message, with_parsed_json
from foliowatch.schemas import ARRIVAL_ORDER, EVENT_FIELDS

MESSAGE_SCHEMA = (
    "page_title:string, page_id:string, user_name:string, user_is_bot:boolean, user_edit_count:int, "
    "domain:string, dt:string"
)
# Fields used as table keys, in validation order. The first missing one is reported.
KEY_FIELDS = ("page_id", "user_name", "domain", "dt")
# A sequence number packs the offset into this many low bits and the partition into the high bits.
OFFSET_BITS = 48


def encode_event_message() -> Column:
    """Serialize the seven event fields as a JSON message, including null fields."""
    return to_json_message(*EVENT_FIELDS, keep_nulls=True)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the seven event fields and a rejection ``reason`` for messages a keyed table can't store.

    No rows are dropped: a malformed payload yields null for all seven fields, and a missing or
    wrongly typed field yields null for that field only. ``reason`` is null for valid messages.
    """
    payload_text = try_validate_utf8(col("payload").cast("string"))
    parsed_df = (
        with_parsed_json(messages, "_fields", payload_text, MESSAGE_SCHEMA)
        .select(*messages.columns, "_fields", "_fields.*")
        .withColumn("dt", iso_time(col("dt")))
    )
    reason = coalesce(
        when(zeroifnull(length("payload")) == 0, "empty"),
        when(col("_fields").isNull(), "malformed"),
        *(when(col("_fields")[field].isNull(), f"no_{field}") for field in KEY_FIELDS),
        when(col("dt").isNull(), "bad_dt"),
    )
    return parsed_df.select(*messages.columns, *EVENT_FIELDS, reason.alias("reason"))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse messages into deliveries: ``arrival_seq``, ``arrived_at``, event fields and ``arrival_tick`` if present."""
    arrival_cols = [name for name in messages.columns if name in ARRIVAL_ORDER]
    return validate_messages(messages).select(
        col("message_seq").alias("arrival_seq"),
        col("appended_at").alias("arrived_at"),
        *EVENT_FIELDS,
        *arrival_cols,
    )


def arrival_order_columns(deliveries: DataFrame) -> list[str]:
    """Return the columns that sort deliveries in arrival order."""
    return [name for name in ARRIVAL_ORDER if name in deliveries.columns]


def stream_message_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream a JSON Lines directory, such as a historical export, as messages.

    Lines are unordered, so ``message_seq`` is a content hash shared by identical lines. When different
    messages have the same key, deduplication therefore picks one arbitrarily but deterministically.
    """
    lines = spark.readStream.options(recursiveFileLookup="true", **options).text(path)
    return lines.select(
        xxhash64("value").alias("message_seq"),
        col("_metadata.file_modification_time").alias("appended_at"),
        col("value").cast("binary").alias("payload"),
    )


def from_topic_records(records: DataFrame) -> DataFrame:
    """Convert partitioned topic records to messages that sort by timestamp, then partition, then offset."""
    sequence = shiftleft(col("topic_partition").cast("long"), OFFSET_BITS) + col(
        "topic_offset"
    )
    arrival_micros = unix_micros("appended_at").alias("arrival_tick")
    return records.select(
        sequence.alias("message_seq"), "appended_at", "payload", arrival_micros
    )


def partition_offset_columns() -> list[Column]:
    """Decode the source record's ``topic_partition`` and ``topic_offset`` from ``arrival_seq``."""
    partition = shiftright("arrival_seq", OFFSET_BITS).cast("int")
    return [
        partition.alias("topic_partition"),
        (col("arrival_seq") % (1 << OFFSET_BITS)).alias("topic_offset"),
    ]


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Timestamps should come from the broker (LogAppendTime), not the producer."""
    column_mapping = {
        "offset": "topic_offset",
        "partition": "topic_partition",
        "timestamp": "appended_at",
        "value": "payload",
    }
    return from_topic_records(records.withColumnsRenamed(column_mapping))


def stream_kafka(
    spark: SparkSession, bootstrap_servers: str, topic: str, **options: str
) -> DataFrame:
    """Stream messages from a Kafka topic. Spark's Kafka connector must be on the classpath."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        **options,
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )
