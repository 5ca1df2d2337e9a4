"""The end-to-end streaming application: five tables and seven alert streams fed by one message topic."""

from __future__ import annotations

from collections.abc import Sequence
from enum import Flag, auto
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from foliowatch.schemas import BOT_ACTIVITY_METRICS, METRIC_TABLES, PAGE_TABLES
from foliowatch.streaming.alerts import (
    ALERT_SETTINGS,
    AlertSettings,
    AlertStream,
    all_alerts,
    bot_share,
)
from foliowatch.streaming.ingest import (
    MAX_CLOCK_SKEW_SECONDS,
    start_delivery_log,
    start_future_event_filter,
)
from foliowatch.streaming.provisional import start_provisional
from foliowatch.streaming.runner import StreamRunner
from foliowatch.streaming.tables import (
    start_bot_metrics,
    start_language_activity,
    start_page_tables,
)
from foliowatch.workspace import Workspace


class AlertTiming(Flag):
    """When a windowed alert is published: as soon as its condition is met, when its window closes, or both."""

    PROMPT = auto()
    FINAL = auto()
    BOTH = PROMPT | FINAL


class DeliveryStreams(NamedTuple):
    """Input streams for downstream queries. Watermarked queries should use ``credible``."""

    every: DataFrame
    credible: DataFrame


def start_alerts(
    runner: StreamRunner,
    deliveries: DeliveryStreams,
    alerts: Sequence[AlertStream],
    timing: AlertTiming = AlertTiming.PROMPT,
) -> None:
    """Start publishing alerts. Per-title alerts are published immediately regardless of ``timing``."""
    for alert in alerts:
        if not alert.rule:
            alert.start(runner, deliveries.every)
        if alert.rule and AlertTiming.PROMPT in timing:
            start_provisional(runner, deliveries.credible, alert)
        if alert.rule and AlertTiming.FINAL in timing:
            alert.start(
                runner, deliveries.credible, at_once=runner.is_new_backlog(alert.name)
            )


def start_application(
    runner: StreamRunner,
    messages: DataFrame,
    settings: AlertSettings = ALERT_SETTINGS,
    timing: AlertTiming | None = None,
    max_lead_seconds: int = MAX_CLOCK_SKEW_SECONDS,
) -> DeliveryStreams:
    """Start all twelve outputs from their checkpoints and return their input streams.

    By default, both provisional and final alerts are published. Backlog runs aren't latency-sensitive and
    default to final only. In modes that drop late rows, events dated more than ``max_lead_seconds`` after their
    arrival are excluded from the windows. The page tables and title alerts still receive them unchanged.

    Allowed lateness doesn't apply to a fresh backlog run, so bot metrics and the bot share alert share one aggregation.
    """
    timing = timing or (
        AlertTiming.BOTH if runner.mode.drops_late_rows else AlertTiming.FINAL
    )
    all_deliveries = start_delivery_log(runner, messages)
    filter_future_events = runner.mode.drops_late_rows or AlertTiming.PROMPT in timing
    deliveries = DeliveryStreams(
        all_deliveries,
        (
            start_future_event_filter(runner, all_deliveries, max_lead_seconds)
            if filter_future_events
            else all_deliveries
        ),
    )
    alerts = {alert.name: alert for alert in all_alerts(settings)}
    bot_share_name = bot_share().name
    reuse_aggregation = timing is AlertTiming.FINAL and runner.is_new_backlog(
        BOT_ACTIVITY_METRICS.name, bot_share_name
    )
    start_page_tables(runner, all_deliveries)
    start_bot_metrics(
        runner,
        deliveries.credible,
        share_alert=alerts.pop(bot_share_name) if reuse_aggregation else None,
    )
    start_language_activity(runner, deliveries.credible)
    start_alerts(runner, deliveries, list(alerts.values()), timing)
    return deliveries


def count_outputs(workspace: Workspace) -> DataFrame:
    """Return the name, destination and row count of each output."""
    outputs = [
        *(
            (f"{layout.name}_upsert", "table", workspace.table(layout).read())
            for layout in PAGE_TABLES
        ),
        *(
            (layout.name, "table", workspace.table(layout).read())
            for layout in METRIC_TABLES
        ),
        *(
            (alert.name, alert.topic, workspace.topics.read(alert.topic, alert.name))
            for alert in all_alerts()
        ),
    ]
    counts = (
        df.select(lit(name), lit(destination), count("*"))
        for name, destination, df in outputs
    )
    return reduce(DataFrame.union, counts).toDF(
        "output_name", "destination", "row_count"
    )
