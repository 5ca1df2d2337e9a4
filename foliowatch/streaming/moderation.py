"""Moderation streams: throttled spam alerts, and alerts matched with their review verdicts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from foliowatch.analytics.spam import low_severity_alerts
from foliowatch.analytics.verdicts import REVIEW_WAIT_SECONDS, match_reviews
from foliowatch.functions.clock import MINUTE, shift_time, time_span
from foliowatch.functions.titles import TITLE_RULES
from foliowatch.operators.joins import narrow_to
from foliowatch.operators.throttle import with_cooldown_start
from foliowatch.schemas import THINNED_SPAM_ALERTS, VERDICTS
from foliowatch.sinks.batch_log import BatchLog
from foliowatch.streaming.runner import StreamRunner, restore_event_times
from foliowatch.workspace import Workspace

ALERT_OUTCOMES = "alert_outcomes"
COOLDOWN_SECONDS = 10 * MINUTE
ALLOWED_LATENESS_SECONDS = 2 * MINUTE


def start_alert_cooldown(
    runner: StreamRunner, deliveries: DataFrame, pause_seconds: int = COOLDOWN_SECONDS
) -> None:
    """Emit at most one low-severity alert per account and cooldown period, and count the suppressed ones.

    Candidates are buffered in state until the watermark passes them, so micro-batches emit them in
    event-time order. Alerts stored within one cooldown period before a batch mark its active cooldowns;
    they are throttled together with the batch and upserted with their increased ``held_back`` count.
    """
    table = runner.workspace.table(THINNED_SPAM_ALERTS)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        active_cooldowns = table.read(
            start=time_span(batch_df, "dt")[0] - timedelta(seconds=pause_seconds)
        )
        if not active_cooldowns.filter(col("batch_id") >= batch_id).isEmpty():
            return
        candidates = batch_df.unionByName(active_cooldowns.drop("batch_id"))
        throttled_alerts = (
            with_cooldown_start(candidates, "user_name", "dt", pause_seconds)
            .groupBy("user_name", "pause_start")
            .agg(
                F.min(struct("dt", "arrival_seq", "page_title")).alias("first"),
                (F.sum(col("held_back") + 1) - 1).alias("held_back"),
            )
        )
        table.upsert(
            throttled_alerts.select(
                "*", "first.*", lit(batch_id).cast("long").alias("batch_id")
            )
        )

    alerts_per_timestamp = (
        low_severity_alerts(
            runner.with_closing_windows(
                table.layout.name, deliveries, f"{ALLOWED_LATENESS_SECONDS} seconds"
            )
        )
        .filter(col("user_name").isNotNull())
        .groupBy("user_name", "dt")
        .agg(
            F.min(struct("arrival_seq", "page_title")).alias("first"),
            (count("*") - 1).alias("held_back"),
        )
        .select("user_name", "dt", "first.*", "held_back")
    )
    runner.to_merger(
        table.layout.name, restore_event_times(alerts_per_timestamp, "dt"), merge_batch
    )


def alert_outcomes(workspace: Workspace) -> BatchLog:
    """Return the log of link alerts and their review verdicts."""
    schema = "arrival_seq bigint, page_id string, arrived_at timestamp, reviewed_at timestamp, outcome string"
    return workspace.log(ALERT_OUTCOMES, schema)


def start_review_matching(
    runner: StreamRunner,
    deliveries: DataFrame,
    reviews: DataFrame,
    wait_seconds: int = REVIEW_WAIT_SECONDS,
) -> None:
    """Log each link alert once, with its page's first verdict within ``wait_seconds`` or as unreviewed.

    A stream-stream join would pair every delivery of a page with every review of it in a single
    task. Instead, verdicts are stored on arrival, and each alert is buffered in state until both
    watermarks pass its deadline, then matched against the verdicts in that time range. Spark checkpoints
    only the slower stream's watermark, so after a restart alerts wait until both streams receive a new row.
    """
    verdict_table = runner.workspace.table(VERDICTS)
    outcome_log = alert_outcomes(runner.workspace)

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        verdict_table.upsert(batch_df.select(VERDICTS.names).dropna().distinct())
        due_alerts = batch_df.filter(col("arrival_seq").isNotNull())
        if not due_alerts.isEmpty():
            min_time, max_time = time_span(due_alerts, "arrived_at")
            verdicts = narrow_to(
                verdict_table.read(
                    min_time, max_time + timedelta(seconds=wait_seconds + 1)
                ),
                due_alerts,
                ["page_id"],
            )
            outcome_log.append(
                match_reviews(due_alerts, verdicts, wait_seconds), batch_id
            )

    def with_watermark(
        stream: DataFrame, time_col: str, offset_seconds: int
    ) -> DataFrame:
        return runner.with_closing_windows(
            ALERT_OUTCOMES,
            stream,
            f"{offset_seconds + ALLOWED_LATENESS_SECONDS} seconds",
            time_col,
        )

    expired_alerts = (
        with_watermark(
            deliveries.withColumn("deadline", shift_time("arrived_at", wait_seconds)),
            "deadline",
            wait_seconds,
        )
        .filter(col("page_title").rlike(TITLE_RULES.url_pattern))
        .groupBy("deadline", "arrival_seq", "page_id")
        .agg(F.max("arrived_at").alias("arrived_at"))
        .drop("deadline")
    )
    combined = expired_alerts.unionByName(
        with_watermark(reviews, "reviewed_at", offset_seconds=0),
        allowMissingColumns=True,
    )
    runner.to_merger(
        ALERT_OUTCOMES, restore_event_times(combined, "reviewed_at"), match_batch
    )
