"""Sessionization of editor activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    session_window,
    size,
)

from foliowatch.streaming.runner import StreamRunner, restore_event_times
from foliowatch.workspace import Workspace

EDITOR_SESSIONS = "editor_sessions"
SESSION_GAP = "30 minutes"
SESSION_LATENESS = "10 minutes"
SESSION_SCHEMA = (
    "user_name string, session_start timestamp, session_end timestamp, page_count bigint, "
    "bot_pages bigint, domain_count bigint"
)


def editor_sessions(events: DataFrame, gap_duration: str = SESSION_GAP) -> DataFrame:
    """Group each account's pages into sessions that end after more than ``gap_duration`` of inactivity."""
    return (
        events.filter(col("user_name").isNotNull())
        .groupBy("user_name", session_window("dt", gap_duration))
        .agg(
            F.min("dt").alias("session_start"),
            F.max("dt").alias("session_end"),
            count("*").alias("page_count"),
            count_if("user_is_bot").alias("bot_pages"),
            size(collect_set("domain")).cast("long").alias("domain_count"),
        )
        .drop("session_window")
    )


def start_editor_sessions(runner: StreamRunner, deliveries: DataFrame) -> None:
    """Write each session once, when it closes. Open sessions are kept in checkpointed state."""
    sessions = editor_sessions(
        runner.with_closing_windows(EDITOR_SESSIONS, deliveries, SESSION_LATENESS)
    )
    closed_sessions = restore_event_times(sessions, "session_start", "session_end")
    runner.to_folder(
        EDITOR_SESSIONS, closed_sessions, runner.workspace.table_path(EDITOR_SESSIONS)
    )


def read_editor_sessions(workspace: Workspace) -> DataFrame:
    """Read the closed sessions."""
    return workspace.spark.read.schema(SESSION_SCHEMA).parquet(
        workspace.table_path(EDITOR_SESSIONS)
    )
