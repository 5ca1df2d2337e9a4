"""Topic sinks for JSON alert messages, backed by JSON Lines directories or Kafka."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, lit, struct
from pyspark.sql.types import StructType

from foliowatch.functions.clock import window_bounds
from foliowatch.functions.json_text import to_json_message
from foliowatch.sinks.batch_log import BatchLog

_WINDOW_COLUMNS = ("window_start", "window_end")


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Serialize alerts to a JSON ``value`` column, nesting the window bounds in a ``window`` object."""
    fields = [col(name) for name in alerts.columns if name not in _WINDOW_COLUMNS]
    if "window_start" in alerts.columns:
        window = struct(
            col("window_start").alias("start"), col("window_end").alias("end")
        )
        fields.insert(0, window.alias("window"))
    return alerts.select(to_json_message(*fields).alias("value"))


def decode_alerts(messages: DataFrame, schema_ddl: str) -> DataFrame:
    """Deserialize ``encode_alerts`` output with the given schema, keeping the raw JSON as ``message``."""
    schema = StructType.fromDDL(schema_ddl)
    parsed = from_json(
        "value", f"window struct<start:timestamp, end:timestamp>, {schema_ddl}"
    )
    flattened_df = (
        messages.select("value", inline(array(parsed)))
        .drop(*_WINDOW_COLUMNS)
        .select("*", *window_bounds())
    )
    return flattened_df.select(*schema.names, col("value").alias("message"))


class Topics(Protocol):
    """Interface for publishing messages. Multiple producers may share a topic."""

    def publish(
        self, messages: DataFrame, topic: str, producer: str, batch_id: int
    ) -> None:
        """Publish the ``value`` column of one micro-batch."""


class FolderTopics:
    """Topics stored as JSON Lines directories, with exactly-once writes.

    Spark's file sink allows one query per directory, so each producer commits whole batches to its own
    subdirectory. ``spark.read.json`` and ``spark.readStream`` can read a topic directory directly.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root

    def path(self, topic: str) -> str:
        """Return a topic's directory path."""
        return f"{self._root}/{topic}"

    def publish(
        self, messages: DataFrame, topic: str, producer: str, batch_id: int
    ) -> None:
        """Write the ``value`` column of one micro-batch."""
        self._log(topic, producer).append(messages.select("value"), batch_id)

    def read(self, topic: str, producer: str) -> DataFrame:
        """Return the ``value`` of every message that a producer has written."""
        return self._log(topic, producer).read()

    def _log(self, topic: str, producer: str) -> BatchLog:
        return BatchLog(
            self._spark,
            f"{self.path(topic)}/producer={producer}",
            "value string",
            "text",
        )


class KafkaTopics:
    """Kafka topics with at-least-once delivery. Spark's Kafka connector must be on the classpath."""

    def __init__(self, bootstrap_servers: str) -> None:
        self._servers = bootstrap_servers

    def publish(
        self, messages: DataFrame, topic: str, producer: str, batch_id: int
    ) -> None:
        """Publish one micro-batch."""
        records = to_kafka_records(messages, topic, producer, batch_id)
        records.write.format("kafka").option(
            "kafka.bootstrap.servers", self._servers
        ).save()


def to_kafka_records(
    messages: DataFrame, topic: str, producer: str, batch_id: int
) -> DataFrame:
    """Add the topic and a batch header to rows of ``value`` and optional ``key``, so consumers can detect replays."""
    batch_header = struct(
        lit("batch").alias("key"),
        lit(f"{producer}/{batch_id}").cast("binary").alias("value"),
    )
    return messages.withColumns({"topic": lit(topic), "headers": array(batch_header)})
