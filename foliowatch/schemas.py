"""Input schemas and stored table layouts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType

EVENT_FIELDS = (
    "page_title",
    "page_id",
    "user_name",
    "user_is_bot",
    "user_edit_count",
    "domain",
    "dt",
)
EVENT_SCHEMA = (
    "page_title string, page_id string, user_name string, user_is_bot boolean, user_edit_count int, "
    "domain string, dt timestamp"
)

INPUT_SCHEMAS = {
    "feed_events": "feed_seq bigint, received_at timestamp, event_type string, body string",
    "page_messages": "message_seq bigint, appended_at timestamp, payload binary",
    "page_creations": f"arrival_seq bigint, arrived_at timestamp, {EVENT_SCHEMA}",
    "page_events": (
        "user_name string, page_id string, user_is_bot boolean, dt timestamp, domain string, page_title string"
    ),
    "read_requests": (
        "request_id bigint, requested_at timestamp, endpoint string, user_name string, page_id string, "
        "domain string, from_ts timestamp, to_ts timestamp, row_limit int, hours_back int, min_pages int"
    ),
    "page_reviews": "page_id string, reviewed_at timestamp, is_spam boolean",
    "topic_records": "topic_offset bigint, topic_partition int, appended_at timestamp, payload binary",
}
# These columns define arrival order. Only records from a partitioned topic have arrival_tick,
# because sequence numbers are not comparable across partitions.
ARRIVAL_ORDER = ("arrival_tick", "arrival_seq")


@dataclass(frozen=True)
class TableLayout:
    """Schema, primary key and physical layout of a keyed table.

    Files are sorted by ``keys``. The table is partitioned by the UTC date of ``time_column``, a key
    column sorted in descending order. If ``versions`` is set, the highest version of each key is kept
    regardless of write order. Version columns are stored alongside ``columns`` but hidden from readers.
    """

    name: str
    columns: str
    keys: tuple[str, ...]
    time_column: str | None = None
    versions: tuple[str, ...] = ()

    @cached_property
    def names(self) -> list[str]:
        """The column names."""
        return StructType.fromDDL(self.columns).names


PAGE_EVENTS = TableLayout(
    name="page_events",
    columns=INPUT_SCHEMAS["page_events"],
    keys=("user_name", "dt"),
    time_column="dt",
    versions=ARRIVAL_ORDER,
)
PAGES_BY_ID = TableLayout(
    name="pages_by_id",
    columns="page_id string, page_title string, domain string, user_name string, user_is_bot boolean, dt timestamp",
    keys=("page_id",),
    versions=ARRIVAL_ORDER,
)
PAGES_BY_DOMAIN = TableLayout(
    name="pages_by_domain",
    columns="domain string, dt timestamp, page_id string, page_title string, user_name string, user_is_bot boolean",
    keys=("domain", "dt", "page_id"),
    time_column="dt",
    versions=ARRIVAL_ORDER,
)
BOT_ACTIVITY_METRICS = TableLayout(
    name="bot_activity_metrics",
    columns=(
        "window_start timestamp, window_end timestamp, accepted_rows bigint, bot_count bigint, "
        "human_count bigint, bot_activity_percentage string"
    ),
    keys=("window_start",),
    time_column="window_start",
)
LANGUAGE_ACTIVITY = TableLayout(
    name="language_activity",
    columns=(
        "window_start timestamp, domain string, new_page_count bigint, unique_authors bigint, "
        "average_title_length double, trend bigint"
    ),
    keys=("window_start", "domain"),
    time_column="window_start",
)
LANGUAGE_DAY_ENDS = TableLayout(
    name="language_day_ends",
    columns="event_day date, domain string, window_start timestamp, new_page_count bigint",
    keys=("event_day", "domain"),
    versions=("minute_no",),
)
DOMAIN_SLOT_COUNTS = TableLayout(
    name="domain_slot_counts",
    columns=(
        "window_start timestamp, domain string, new_page_count bigint, "
        "first_titles array<struct<arrival_seq:bigint,page_title:string>>, batch_id bigint"
    ),
    keys=("window_start", "domain"),
    time_column="window_start",
)
THINNED_SPAM_ALERTS = TableLayout(
    name="thinned_spam_alerts",
    columns="arrival_seq bigint, user_name string, dt timestamp, page_title string, held_back bigint, batch_id bigint",
    keys=("dt", "user_name"),
    time_column="dt",
)
VERDICTS = TableLayout(
    name="verdicts",
    columns=INPUT_SCHEMAS["page_reviews"],
    keys=("reviewed_at", "page_id", "is_spam"),
    time_column="reviewed_at",
)
HOURLY_TOP_AUTHORS = TableLayout(
    name="hourly_top_authors",
    columns="hour timestamp, domain string, rank_no int, user_name string, user_is_bot boolean, page_count bigint",
    keys=("hour", "domain", "rank_no"),
    time_column="hour",
)
HOURLY_ACTIVITY = TableLayout(
    name="hourly_activity",
    columns=(
        "hour timestamp, domain string, pages_created bigint, unique_authors bigint, "
        "bot_human_ratio double, top_authors array<struct<name:string,pages:bigint,is_bot:boolean>>"
    ),
    keys=("hour", "domain"),
    time_column="hour",
)
HOURLY_AUTHOR_SKETCHES = TableLayout(
    name="hourly_author_sketches",
    columns="hour timestamp, domain string, pages bigint, authors binary",
    keys=("hour", "domain"),
    time_column="hour",
)
EDITOR_PATTERNS = TableLayout(
    name="editor_behavior_patterns",
    columns=(
        "user_name string, total_pages bigint, avg_gap_seconds double, unique_domains bigint, "
        "activity_hours array<int>, specialization string"
    ),
    keys=("user_name",),
)
TAKEDOWNS = TableLayout(
    name="takedowns",
    columns="table_name string, page_id string, user_name string, domain string, dt timestamp, page_title string",
    keys=("table_name", "page_id", "user_name", "domain", "dt"),
)

PAGE_TABLES = (PAGE_EVENTS, PAGES_BY_ID, PAGES_BY_DOMAIN)
METRIC_TABLES = (BOT_ACTIVITY_METRICS, LANGUAGE_ACTIVITY)
# Serving tables: the streaming application's outputs and the two batch reports.
SERVED_TABLES = (*PAGE_TABLES, *METRIC_TABLES, HOURLY_ACTIVITY, EDITOR_PATTERNS)
