"""Queries for the language dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from foliowatch.analytics.languages import build_dashboard_series
from foliowatch.functions.clock import time_span
from foliowatch.plans._runs import run_backlog
from foliowatch.schemas import LANGUAGE_ACTIVITY
from foliowatch.sources.replay import Replay
from foliowatch.sources.tables import read_table
from foliowatch.streaming.runner import RunMode, StreamRunner
from foliowatch.streaming.tables import start_language_activity
from foliowatch.workspace import Workspace


def stream_language_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the dashboard table: pages, authors, mean title length and trend per domain and minute."""
    return (
        run_backlog(spark, data_dir, start_language_activity)
        .table(LANGUAGE_ACTIVITY)
        .read()
    )


def stream_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the dashboard job at the arrival-time midpoint, restart it, and compare its table before and after."""
    deliveries = read_table(spark, data_dir, "page_creations").drop("page_id")
    first, last = time_span(deliveries, "arrived_at")
    replay = Replay(
        deliveries, (col("arrived_at") > first + (last - first) // 2).cast("int")
    )
    workspace = Workspace.scratch(spark)

    def run_batch(batch_index: int, mode: RunMode) -> DataFrame:
        replay.deliver(batch_index)
        with StreamRunner(workspace, mode) as runner:
            start_language_activity(runner, replay.stream())
        return workspace.table(LANGUAGE_ACTIVITY).read()

    join_keys = list(LANGUAGE_ACTIVITY.keys)
    before_restart = run_batch(0, RunMode.BACKLOG_PART).select(
        *join_keys, col("new_page_count").alias("count_at_stop")
    )
    after_restart = run_batch(1, RunMode.BACKLOG)
    return after_restart.join(before_restart, join_keys, "left").select(
        *join_keys,
        zeroifnull("count_at_stop").alias("count_at_stop"),
        "new_page_count",
        "trend",
    )


def language_dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled per-minute series for each domain, with trend and an hourly moving average, for charts."""
    return build_dashboard_series(read_table(spark, data_dir, "page_creations"))
