"""Jobs that export the stored history in other formats and layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from foliowatch.analytics.stored_pages import build_domain_history
from foliowatch.functions.clock import utc_date
from foliowatch.session import empty_dataframe
from foliowatch.sinks.folder import Folder
from foliowatch.sources.messages import encode_event_message

EXPORT_SCHEMA = "message string, event_day date"


def export_messages(events: DataFrame, path: str) -> None:
    """Write stored events as topic messages in JSON lines, partitioned by UTC date.

    Previously exported messages are skipped, so a rerun appends only new messages and
    those that a failed run missed.
    """
    messages = events.withColumn("user_edit_count", lit(None).cast("int")).select(
        encode_event_message().alias("message"), utc_date("dt").alias("event_day")
    )
    new_messages = messages.join(
        read_exported_messages(events.sparkSession, path), messages.columns, "left_anti"
    )
    new_messages.hint("rebalance", "event_day").write.mode("append").partitionBy(
        "event_day"
    ).text(path)


def read_exported_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read ``message`` and ``event_day`` from an export directory."""
    if not Folder(spark, path).names():
        return empty_dataframe(spark, EXPORT_SCHEMA)
    return spark.read.schema(EXPORT_SCHEMA).text(path)


def write_history_by_domain(events: DataFrame, path: str) -> DataFrame:
    """Write the history to a new directory, numbered and sorted within each domain, and read it back."""
    pages = build_domain_history(events)
    pages.sortWithinPartitions("domain", "row_no").write.parquet(path)
    return events.sparkSession.read.schema(pages.schema).parquet(path)
