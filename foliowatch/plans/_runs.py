"""Helpers that the predefined queries use to run streaming jobs over the captured deliveries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foliowatch.functions.clock import HOUR, period_index
from foliowatch.sources.replay import Replay
from foliowatch.sources.tables import read_table, stream_table
from foliowatch.streaming.alerts import AlertStream
from foliowatch.streaming.provisional import read_provisional_alerts, start_provisional
from foliowatch.streaming.runner import Job, RunMode, StreamRunner
from foliowatch.workspace import Workspace

ARRIVAL_BLOCK_SECONDS = 6 * HOUR


def run_backlog(
    spark: SparkSession, data_dir: str, *jobs: Job, table: str = "page_creations"
) -> Workspace:
    """Stream a table through the jobs in backlog mode, where no rows are late and all windows close."""
    with StreamRunner(Workspace.scratch(spark), RunMode.BACKLOG) as runner:
        for start_job in jobs:
            start_job(runner, stream_table(spark, data_dir, table))
    return runner.workspace


def run_alert(spark: SparkSession, data_dir: str, alert: AlertStream) -> DataFrame:
    """Run an alert stream in backlog mode and read the published alerts from its topic."""
    return alert.read(run_backlog(spark, data_dir, alert.start))


def run_provisional(
    spark: SparkSession, data_dir: str, alert: AlertStream
) -> DataFrame:
    """Publish provisional alerts for each check interval and read them back from their topic."""
    return read_provisional_alerts(
        run_backlog(spark, data_dir, partial(start_provisional, alert=alert)), alert
    )


def run_replay(
    spark: SparkSession, data_dir: str, start_job: Job, *columns: str
) -> Workspace:
    """Run a job in live mode, with one micro-batch per non-empty six-hour UTC interval of arrival time.

    The replay copies its input, so only ``arrived_at``, ``dt`` and the ``columns`` the job needs are selected.
    """
    deliveries = read_table(spark, data_dir, "page_creations").select(
        "arrived_at", "dt", *columns
    )
    replay = Replay(deliveries, period_index("arrived_at", ARRIVAL_BLOCK_SECONDS))
    with StreamRunner(Workspace.scratch(spark), RunMode.LIVE) as runner:
        start_job(runner, replay.stream())
        runner.play(replay)
    return runner.workspace
