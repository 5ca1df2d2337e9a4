"""Activity reports by hour, day and domain. The latest stored event timestamp is used as the run time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from foliowatch.analytics import audiences, hourly
from foliowatch.functions.clock import time_span
from foliowatch.jobs import reports
from foliowatch.models.forecast import backtest_last_day
from foliowatch.plans._runs import run_backlog
from foliowatch.schemas import (
    HOURLY_ACTIVITY,
    HOURLY_AUTHOR_SKETCHES,
    HOURLY_TOP_AUTHORS,
)
from foliowatch.sources.tables import read_table
from foliowatch.streaming.tables import start_top_authors
from foliowatch.workspace import Workspace


def _get_run_time(events: DataFrame) -> datetime:
    return time_span(events, "dt")[1]


def batch_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch application and count the rows and pages in its two tables."""
    events = read_table(spark, data_dir, "page_events")
    return reports.run_reports(Workspace.scratch(spark), events, _get_run_time(events))


def hourly_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each domain's last six complete hours: pages, authors, bot-to-human ratio, top authors."""
    workspace = Workspace.scratch(spark)
    events = read_table(spark, data_dir, "page_events")
    reports.write_recent_hourly_reports(workspace, events, _get_run_time(events))
    return workspace.table(HOURLY_ACTIVITY).read()


def hourly_activity_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the hourly report for every complete hour of the stored history."""
    workspace = Workspace.scratch(spark)
    events = read_table(spark, data_dir, "page_events")
    reports.rebuild_hourly_reports(workspace, events, None, _get_run_time(events))
    return workspace.table(HOURLY_ACTIVITY).read()


def hourly_activity_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report from historical events, then refresh only the hours affected by the live stream."""
    workspace = Workspace.scratch(spark)
    history = read_table(spark, data_dir, "page_events")
    workspace.table(HOURLY_ACTIVITY).seed(hourly.hourly_report(history))
    changes = reports.refresh_affected_hours(
        workspace, history, read_table(spark, data_dir, "page_creations")
    )
    return changes.drop("top_authors")


def stream_hourly_top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten authors per domain and hour from the stream, without waiting for the batch report."""
    return (
        run_backlog(spark, data_dir, start_top_authors).table(HOURLY_TOP_AUTHORS).read()
    )


def daily_domain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up activity by day, domain and grand total, with exact author counts at each level."""
    return hourly.build_daily_rollup(read_table(spark, data_dir, "page_events"))


def domain_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each domain's human and bot activity by hour of day."""
    return hourly.build_hour_of_day_profile(read_table(spark, data_dir, "page_events"))


def approx_unique_authors_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an author sketch per hour and domain, then merge them to estimate daily and all-time distinct authors."""
    workspace = Workspace.scratch(spark)
    reports.write_author_sketches(workspace, read_table(spark, data_dir, "page_events"))
    return audiences.roll_up_sketches(workspace.table(HOURLY_AUTHOR_SKETCHES).read())


def approx_rolling_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 24-hour and 7-day distinct author counts for each domain and hour."""
    sketches = audiences.build_hourly_sketches(
        read_table(spark, data_dir, "page_events")
    )
    rolling_day, rolling_week = (
        audiences.compute_rolling_totals(sketches, hours) for hours in (24, 168)
    )
    return rolling_day.join(rolling_week, ["hour", "domain"]).select(
        "hour", "domain", "pages_24h", "pages_168h", "authors_24h", "authors_168h"
    )


def domain_activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each domain's forecast of human-created pages against actuals for the last 24 complete hours."""
    events = read_table(spark, data_dir, "page_events")
    return backtest_last_day(events, _get_run_time(events))


def lossless_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both reports from a table that retains every page, and show how default-key collisions distort them."""
    return reports.compare_event_keys(
        Workspace.scratch(spark), read_table(spark, data_dir, "page_creations")
    )
