"""Tumbling windows with metrics that streaming aggregations don't support, such as a bounded set of samples."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, lit, unix_seconds

from foliowatch.operators.windows import WindowRule
from foliowatch.scratch import materialize, temporary_scratch
from foliowatch.session import empty_dataframe
from foliowatch.sinks.batch_log import BatchStateStore
from foliowatch.streaming.runner import BatchWriter, StreamRunner


def create_pane_state_table(
    runner: StreamRunner,
    name: str,
    events: DataFrame,
    rule: WindowRule,
    extra_schema: str,
) -> BatchStateStore:
    """Return the state table that persists a rule's open panes, plus the ``extra_schema`` columns, between batches."""
    spark = runner.workspace.spark
    panes = rule.panes(empty_dataframe(spark, events.schema.toNullable().toDDL()))
    return BatchStateStore(
        spark,
        runner.workspace.progress_path(f"{name}-panes"),
        f"{panes.schema.toDDL()}, {extra_schema}",
    )


def start_tumbling_window_query(
    runner: StreamRunner,
    name: str,
    deliveries: DataFrame,
    rule: WindowRule,
    lateness_seconds: int,
    write_batch: BatchWriter,
) -> None:
    """Pass each window's alerts to ``write_batch`` once, when it closes. The rule's windows must be single panes.

    Each batch is aggregated and merged with the state, which has one row per open window and key. An extra
    state row stores the watermark in ``closed``: the epoch second up to which windows have closed.
    """
    events = deliveries.select("dt", *rule.inputs)
    state_store = create_pane_state_table(runner, name, events, rule, "closed double")
    window_end = unix_seconds("pane") + rule.pane_seconds
    is_new_backlog = runner.is_new_backlog(name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_state = state_store.load(before_batch=batch_id)
        watermark = prev_watermark = prev_state.agg(
            coalesce(F.max("closed"), lit(-math.inf))
        ).first()[0]
        if is_new_backlog and batch_id == 0:
            # No window has closed yet and this batch closes them all, so skip the scan for its event-time range.
            min_time, max_time, input_ended = None, None, True
        else:
            epoch_seconds = unix_seconds("dt")
            min_time, max_time, input_ended = batch_df.agg(
                F.min(epoch_seconds), F.max(epoch_seconds), bool_or("ended")
            ).first()
        if max_time is not None and runner.mode.drops_late_rows:
            watermark = float(max(prev_watermark, max_time - lateness_seconds))
        elif (
            min_time is not None
            and (min_time // rule.pane_seconds + 1) * rule.pane_seconds
            <= prev_watermark
        ):
            raise RuntimeError(
                f"{name} got rows for windows that an earlier run closed"
            )

        with temporary_scratch(batch_df.sparkSession):
            totals = rule.totals(
                rule.panes(batch_df)
                .unionByName(prev_state.drop("closed"))
                .filter(window_end > prev_watermark)
            )
            if input_ended:
                watermark, open_totals = math.inf, totals.limit(0)
            else:
                totals = materialize(totals, "totals")
                open_totals = totals.filter(window_end > watermark)
            write_batch(
                rule.alerts(rule.spread(totals.filter(window_end <= watermark)), ()),
                batch_id,
            )
            watermark_df = batch_df.sparkSession.range(1, numPartitions=1).select(
                lit(watermark).alias("closed")
            )
            state_store.save(
                open_totals.unionByName(watermark_df, allowMissingColumns=True),
                batch_id,
            )

    runner.to_writer(name, runner.with_end_marker(name, events), process_batch)
