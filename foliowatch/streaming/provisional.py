"""Early alerts that fire as soon as their rule is met, and again as their windows receive more rows.

A final alert has to wait for its window to close. A provisional alert is emitted at the first check
where its rule is met, on the same topic, with ``"provisional": true`` and the check time as
``alert_time``. Later rows may invalidate it, in which case no final alert follows.

Checks are scheduled by arrival time, independently of micro-batch boundaries. A job that catches up
on a day in one batch emits the same alerts and drops the same late rows as it would have live.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from foliowatch.analytics import bots
from foliowatch.functions.clock import shift_time
from foliowatch.operators.joins import MAX_BROADCAST_KEYS, salted_join
from foliowatch.operators.windows import compute_check_watermarks, next_check_time
from foliowatch.scratch import materialize, temporary_scratch
from foliowatch.sinks.batch_log import BatchLog
from foliowatch.sinks.topics import decode_alerts, encode_alerts
from foliowatch.streaming import alerts
from foliowatch.streaming.alerts import AlertStream
from foliowatch.streaming.runner import StreamRunner, restore_event_times
from foliowatch.streaming.tumbling import create_pane_state_table
from foliowatch.workspace import Workspace


def start_provisional(
    runner: StreamRunner, deliveries: DataFrame, alert: AlertStream
) -> None:
    """At every check, publish an alert for each open window that has new rows and meets the alert's rule.

    A check runs once a later delivery has arrived or the input has ended. Until then its rows are kept
    in state, along with the open panes' totals and the maximum event time. Rows that arrive after their
    check has run are assigned to the next one.
    """
    events = deliveries.select("arrived_at", "dt", *alert.rule.inputs)
    query_name = _producer_name(alert)
    state_store = create_pane_state_table(
        runner, query_name, events, alert.rule, "check timestamp, latest timestamp"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(batch_df.sparkSession):
            detected_alerts, next_state = _run_due_checks(
                batch_df, state_store.load(before_batch=batch_id), alert
            )
            provisional_alerts = detected_alerts.withColumnRenamed(
                "check", "alert_time"
            ).withColumn("provisional", lit(True))
            runner.topics.publish(
                encode_alerts(provisional_alerts), alert.topic, query_name, batch_id
            )
            state_store.save(next_state, batch_id)

    runner.to_writer(
        query_name, runner.with_end_marker(query_name, events), process_batch
    )


def read_provisional_alerts(workspace: Workspace, alert: AlertStream) -> DataFrame:
    """Read all published provisional alerts as typed rows, with ``alert_time`` as the first column."""
    messages = workspace.topics.read(alert.topic, _producer_name(alert))
    return decode_alerts(messages, f"alert_time timestamp, {alert.columns}").drop(
        "message"
    )


def flood_update_log(workspace: Workspace) -> BatchLog:
    """Return the log of bot flood updates. ``arrived_at`` is the arrival time of the last row counted in an entry."""
    return workspace.log(
        "flood_updates", f"{alerts.bot_flood().columns}, arrived_at timestamp"
    )


def start_flood_updates(
    runner: StreamRunner, deliveries: DataFrame, lateness: str | None = "10 minutes"
) -> None:
    """Log a bot flood as soon as it is detected, and again after each micro-batch that adds to it.

    Without ``lateness`` there is no watermark: late rows are never dropped and window state is never evicted.
    """
    events = runner.with_lateness(deliveries, lateness) if lateness else deliveries
    floods = bots.bot_floods(events, latest=("arrived_at",))
    updates = (
        restore_event_times(floods, "window_start", "window_end")
        if lateness
        else floods
    )
    runner.to_writer(
        "flood_updates", updates, flood_update_log(runner.workspace).append, "update"
    )


def _producer_name(alert: AlertStream) -> str:
    return f"provisional_{alert.name}"


def _run_due_checks(
    batch_df: DataFrame, prev_state: DataFrame, alert: AlertStream
) -> tuple[DataFrame, DataFrame]:
    """Return the alerts from all due checks, and the state for the next batch.

    Besides the panes for each check, the state has rows with a null pane that hold each check's ``latest`` event time.
    """
    rule = alert.rule
    lateness_seconds = alert.lateness_seconds
    pending_check, last_pane = prev_state.agg(
        unix_micros(F.max("check")), unix_micros(F.max("pane"))
    ).first()
    events = batch_df.withColumn(
        "check",
        greatest(
            next_check_time(alert.check_seconds), _micros_to_timestamp(pending_check)
        ),
    )
    new_check_times = events.groupBy("check").agg(
        F.max("dt").alias("latest"), bool_or("ended").alias("ended")
    )
    check_times = materialize(
        _union_all(new_check_times, prev_state.filter(col("pane").isNull())), "times"
    )

    last_check, input_ended, num_checks = check_times.agg(
        unix_micros(F.max("check")), bool_or("ended"), count("*")
    ).first()
    is_due = (
        lit(True)
        if input_ended
        else coalesce(col("check") < _micros_to_timestamp(last_check), lit(True))
    )
    max_event_time_df = check_times.filter(is_due).agg(F.max("latest").alias("latest"))
    max_event_time = _micros_to_timestamp(
        max_event_time_df.select(unix_micros("latest")).first()[0]
    )
    stays_open = coalesce(
        shift_time("pane", rule.window_seconds + lateness_seconds) > max_event_time,
        lit(True),
    )
    is_new = coalesce(col("pane") > _micros_to_timestamp(last_pane), lit(True))

    new_panes = rule.panes(events, "check", whole=is_new & ~stays_open)
    all_panes = materialize(
        _union_all(new_panes, prev_state.filter(col("pane").isNotNull())), "panes"
    )
    due_panes = _with_watermarks(
        all_panes.filter(is_due),
        compute_check_watermarks(check_times, "latest"),
        num_checks,
        rule.keys,
    )
    detected_alerts = rule.alerts(
        rule.running_windows(due_panes, lateness_seconds), ["check"]
    )

    open_totals = rule.totals(
        rule.in_time(due_panes, lateness_seconds).filter(stays_open)
    )
    return detected_alerts, _union_all(
        all_panes.filter(~is_due),
        check_times.filter(~is_due).drop("ended"),
        open_totals,
        max_event_time_df,
    )


def _with_watermarks(
    panes: DataFrame, watermarks: DataFrame, num_checks: int, keys: Sequence[str]
) -> DataFrame:
    """Join each pane to the watermark of its check.

    The number of checks grows with a batch's time span, not its row count, so a broadcast join nearly always works.
    """
    if num_checks <= MAX_BROADCAST_KEYS:
        return panes.join(broadcast(watermarks), "check", "left")
    return salted_join(panes, watermarks, ["check"], ["pane", *keys], "left")


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _micros_to_timestamp(micros: int | None) -> Column:
    return timestamp_micros(lit(micros).cast("long"))
