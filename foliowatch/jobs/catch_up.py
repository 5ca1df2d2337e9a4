"""Catch-up jobs that update a workspace's tables from stored history and a backlog of deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from foliowatch.jobs.reports import (
    get_latest_event_time,
    read_stored_events,
    write_all_reports,
)
from foliowatch.schemas import PAGE_EVENTS
from foliowatch.streaming.runner import Job, RunMode, StreamRunner
from foliowatch.streaming.tables import start_language_activity, start_page_tables
from foliowatch.workspace import Workspace


def upsert_pages(
    workspace: Workspace, history: DataFrame, deliveries: DataFrame, *extra_jobs: Job
) -> None:
    """Seed the history, then upsert a stream of deliveries into all three page tables. Idempotent."""
    workspace.table(PAGE_EVENTS).seed(history)
    with StreamRunner(workspace, RunMode.BACKLOG) as runner:
        for start_job in (start_page_tables, *extra_jobs):
            start_job(runner, deliveries)


def build_serving_tables(
    workspace: Workspace, history: DataFrame, deliveries: DataFrame
) -> None:
    """Write the six tables that the endpoints read. The latest event's hour is incomplete and is not reported."""
    upsert_pages(workspace, history, deliveries, start_language_activity)
    events = read_stored_events(workspace)
    write_all_reports(workspace, events, get_latest_event_time(workspace, events))
