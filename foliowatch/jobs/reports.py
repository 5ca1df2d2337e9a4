"""Idempotent jobs that write the hourly report and the editor profiles."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, lit, zeroifnull

from foliowatch.analytics.audiences import build_hourly_sketches
from foliowatch.analytics.editors import build_editor_profiles
from foliowatch.analytics.hourly import (
    REPORT_HOURS,
    get_completed_hour_range,
    hourly_report,
)
from foliowatch.analytics.stored_pages import merge_events, get_latest_records
from foliowatch.functions.clock import (
    EPOCH,
    HOUR,
    floor_time,
    hour_start,
    time_span,
    in_time_range,
)
from foliowatch.operators.joins import narrow_to
from foliowatch.schemas import (
    EDITOR_PATTERNS,
    HOURLY_ACTIVITY,
    HOURLY_AUTHOR_SKETCHES,
    PAGE_EVENTS,
    PAGES_BY_ID,
)
from foliowatch.scratch import materialize
from foliowatch.workspace import Workspace

# Event columns required by the two reports.
REPORTED_COLUMNS = ["user_name", "dt", "user_is_bot", "domain"]
# Source tables for the reports. The "usual" table deduplicates pages by user and timestamp.
EVENT_TABLES = {"usual": PAGE_EVENTS, "lossless": PAGES_BY_ID}


def read_stored_events(workspace: Workspace, event_key: str = "usual") -> DataFrame:
    """Read events with a non-null user and timestamp from the selected table in ``EVENT_TABLES``."""
    layout = EVENT_TABLES[event_key]
    events = (
        workspace.mirror.read(workspace.spark, layout)
        if workspace.mirror
        else workspace.table(layout).read()
    )
    return events.select(PAGE_EVENTS.names).dropna(subset=PAGE_EVENTS.keys)


def get_latest_event_time(workspace: Workspace, events: DataFrame) -> datetime:
    """Return the max timestamp of ``events``, as read by ``read_stored_events`` with the default key.

    Falls back to a full scan only if the workspace is mirrored or the last day has no valid events.
    """
    if not workspace.mirror:
        last_day_events = (
            workspace.table(PAGE_EVENTS).read_last_day().dropna(subset=PAGE_EVENTS.keys)
        )
        if (latest_time := time_span(last_day_events, "dt")[1]) != EPOCH:
            return latest_time
    return time_span(events, "dt")[1]


def write_all_reports(
    workspace: Workspace, events: DataFrame, run_time: datetime
) -> None:
    """Write the editor profiles and the reports for every hour completed by ``run_time``."""
    rebuild_hourly_reports(workspace, events, None, run_time)
    write_editor_profiles(workspace, events)


def read_report_metrics(workspace: Workspace, prefix: str) -> DataFrame:
    """Read both reports into a common schema: a page count and one metric (bot ratio or mean gap)."""
    hourly_df = workspace.table(HOURLY_ACTIVITY).read()
    editors_df = workspace.table(EDITOR_PATTERNS).read()
    return (
        hourly_df.select(
            lit(HOURLY_ACTIVITY.name),
            "hour",
            "domain",
            "pages_created",
            "bot_human_ratio",
        )
        .union(
            editors_df.select(
                lit(EDITOR_PATTERNS.name),
                lit(None),
                "user_name",
                "total_pages",
                "avg_gap_seconds",
            )
        )
        .toDF("report_name", "hour", "subject", f"{prefix}_pages", f"{prefix}_measure")
    )


def compare_event_keys(workspace: Workspace, deliveries: DataFrame) -> DataFrame:
    """Store deliveries under each event key, build reports from both tables, and return the metrics side by side."""
    valid_deliveries = deliveries.dropna(subset=["user_name", "dt", "page_id"])
    run_time = time_span(valid_deliveries, "dt")[1]

    def build_metrics(event_key: str) -> DataFrame:
        key_workspace = Workspace(workspace.spark, f"{workspace.root}/{event_key}")
        table = key_workspace.table(EVENT_TABLES[event_key])
        table.upsert(get_latest_records(valid_deliveries, table.layout))
        write_all_reports(
            key_workspace, read_stored_events(key_workspace, event_key), run_time
        )
        return read_report_metrics(key_workspace, event_key)

    metric_columns = [
        f"{event_key}_{metric}"
        for metric in ("pages", "measure")
        for event_key in EVENT_TABLES
    ]
    combined_df = build_metrics("usual").unionByName(
        build_metrics("lossless"), allowMissingColumns=True
    )
    return combined_df.groupBy("report_name", "hour", "subject").agg(
        *(F.max(name).alias(name) for name in metric_columns)
    )


def run_reports(
    workspace: Workspace,
    events: DataFrame,
    run_time: datetime,
    hours: int = REPORT_HOURS,
) -> DataFrame:
    """Run both batch reports and return each table's resulting row count and page total."""
    write_recent_hourly_reports(workspace, events, run_time, hours)
    write_editor_profiles(workspace, events)
    hourly_summary, editor_summary = (
        workspace.table(layout)
        .read()
        .select(
            lit(layout.name).alias("table_name"),
            count("*").alias("row_count"),
            zeroifnull(F.sum(page_count_col)).alias("pages_covered"),
        )
        for layout, page_count_col in (
            (HOURLY_ACTIVITY, "pages_created"),
            (EDITOR_PATTERNS, "total_pages"),
        )
    )
    return hourly_summary.union(editor_summary)


def write_recent_hourly_reports(
    workspace: Workspace,
    events: DataFrame,
    run_time: datetime,
    hours: int = REPORT_HOURS,
) -> None:
    """Write the reports for the most recent completed hours before ``run_time``."""
    rebuild_hourly_reports(
        workspace, events, *get_completed_hour_range(run_time, hours)
    )


def rebuild_hourly_reports(
    workspace: Workspace, events: DataFrame, start: datetime | None, end: datetime
) -> None:
    """Overwrite the hourly reports in ``[start, end)``, with both bounds truncated to the hour.

    If ``start`` is None, all history before ``end`` is rebuilt. Reports outside the range are unchanged.
    """
    start = start and hour_start(start)
    end = hour_start(end)
    report = hourly_report(events.filter(in_time_range("dt", start, end)))
    workspace.table(HOURLY_ACTIVITY).replace_range(report, start, end)


def write_author_sketches(
    workspace: Workspace,
    events: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
) -> None:
    """Overwrite the mergeable author sketches for a range of hours (all hours by default)."""
    start = start and hour_start(start)
    end = end and hour_start(end)
    sketches = build_hourly_sketches(events.filter(in_time_range("dt", start, end)))
    workspace.table(HOURLY_AUTHOR_SKETCHES).replace_range(sketches, start, end)


def write_editor_profiles(workspace: Workspace, events: DataFrame) -> None:
    """Upsert the profile of every editor in the events."""
    workspace.table(EDITOR_PATTERNS).upsert(build_editor_profiles(events))


def refresh_affected_hours(
    workspace: Workspace, stored_events: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Recompute only the hours affected by merging the deliveries into the stored events.

    Returns those hours' reports with ``pages_before``. A domain with no remaining pages in an hour
    is returned with zeros and deleted from the table.
    """
    table = workspace.table(HOURLY_ACTIVITY)
    latest_deliveries = _winners(deliveries)
    min_time, max_time = time_span(latest_deliveries, "dt")
    start = hour_start(min_time)
    end = hour_start(max_time) + timedelta(hours=1)
    hour = floor_time("dt", HOUR)

    affected_events = narrow_to(
        stored_events.filter(in_time_range("dt", start, end)), latest_deliveries, [hour]
    )
    changes = (
        table.read(start, end)
        .select("hour", "domain", col("pages_created").alias("pages_before"))
        .join(
            hourly_report(merge_events(affected_events, latest_deliveries)),
            ["hour", "domain"],
            "full",
        )
        .join(
            latest_deliveries.select(hour.alias("hour")).distinct(), "hour", "left_semi"
        )
        .fillna(0)
    )
    changes = materialize(changes, "hour-changes")
    table.upsert(changes, remove=col("pages_created") == 0)
    return changes


def refresh_editor_profiles(
    workspace: Workspace, stored_events: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Recompute only the profiles of users in the deliveries, and return them with ``pages_before``."""
    latest_deliveries = _winners(deliveries)
    affected_events = narrow_to(stored_events, latest_deliveries, ["user_name"])
    affected_users = (
        affected_events.select("user_name", lit(True).alias("was_stored"))
        .union(latest_deliveries.select("user_name", lit(False)))
        .groupBy("user_name")
        .agg(
            count_if("was_stored").alias("pages_before"),
            bool_and("was_stored").alias("untouched"),
        )
        .filter(~col("untouched"))
        .drop("untouched")
    )
    changes = materialize(
        affected_users.join(
            build_editor_profiles(merge_events(affected_events, latest_deliveries)),
            "user_name",
        ),
        "profiles",
    )
    workspace.table(EDITOR_PATTERNS).upsert(changes)
    return changes


def _winners(deliveries: DataFrame) -> DataFrame:
    return materialize(
        get_latest_records(deliveries, PAGE_EVENTS).select(REPORTED_COLUMNS), "winners"
    )
