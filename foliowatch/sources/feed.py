"""Parsing of the raw source feed: nested JSON bodies mixed with control, malformed and test events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, array_size, coalesce, col, when

from foliowatch.functions.json_text import iso_time, with_parsed_json
from foliowatch.sources.messages import encode_event_message

# Path of each event field within the JSON body.
FIELD_PATHS = {
    "page_title": "page_title",
    "page_id": "meta.id",
    "user_name": "performer.user_text",
    "user_is_bot": "performer.user_is_bot",
    "user_edit_count": "performer.user_edit_count",
    "domain": "meta.domain",
    "dt": "dt",
}
DATA_EVENT_TYPE = "message"
TEST_DOMAIN = "canary"

_BODY_SCHEMA_TEMPLATE = (
    "page_title:string, dt:string, meta:struct<id:string, domain:string>, "
    "performer:struct<user_text:string, user_is_bot:{flag}, user_edit_count:{count}>"
)
_TYPED_BODY_SCHEMA = _BODY_SCHEMA_TEMPLATE.format(flag="boolean", count="int")
# Parsing as strings preserves values of any type, so only missing fields are null.
_STRING_BODY_SCHEMA = _BODY_SCHEMA_TEMPLATE.format(flag="string", count="string")


def _flatten_body(feed: DataFrame, body_schema: str) -> DataFrame:
    """Flatten ``body`` into the event fields and add ``skipped``, the reason to filter the event out, if any."""
    skip_reason = (
        when(~col("event_type").eqNullSafe(DATA_EVENT_TYPE), "not_message")
        .when(col("body").isNull(), "malformed")
        .when(col("body.meta.domain") == TEST_DOMAIN, "canary")
    )
    return with_parsed_json(feed, "body", col("body"), body_schema).select(
        "feed_seq",
        "received_at",
        skip_reason.alias("skipped"),
        *(col(f"body.{path}").alias(field) for field, path in FIELD_PATHS.items()),
    )


def feed_to_messages(feed: DataFrame) -> DataFrame:
    """Convert well-formed, non-test data events to flat topic messages. Missing fields become null."""
    events = _flatten_body(feed, _TYPED_BODY_SCHEMA).filter(col("skipped").isNull())
    return events.withColumn("dt", iso_time(col("dt"))).select(
        col("feed_seq").alias("message_seq"),
        col("received_at").alias("appended_at"),
        encode_event_message().cast("binary").alias("payload"),
    )


def classify_feed_events(feed: DataFrame) -> DataFrame:
    """Label each event with an ``outcome``: not_message, malformed, canary, incomplete or complete."""
    non_null_count = array_size(array_compact(array(*FIELD_PATHS)))
    completeness = when(non_null_count == len(FIELD_PATHS), "complete").otherwise(
        "incomplete"
    )
    return _flatten_body(feed, _STRING_BODY_SCHEMA).select(
        "feed_seq", "received_at", coalesce("skipped", completeness).alias("outcome")
    )
