"""Sliding windows over high-cardinality keys, with one state row per minute instead of one per window."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from foliowatch.functions.clock import time_span
from foliowatch.operators.panes import sliding_window
from foliowatch.sinks.batch_log import BatchStateStore
from foliowatch.streaming.runner import BatchWriter, StreamRunner, restore_event_times

Transform = Callable[[DataFrame], DataFrame]


def start_sliding_window_query(
    runner: StreamRunner,
    name: str,
    events: DataFrame,
    minutes: int,
    to_panes: Transform,
    to_windows: Transform,
    write_batch: BatchWriter,
    at_once: bool = False,
) -> None:
    """Pass each sliding window's rows to ``write_batch`` once, when the watermark of ``events`` closes it.

    ``to_panes`` aggregates the stream by minute (``dt``), and ``to_windows`` combines those panes
    into rows with a ``window_start``. A second aggregation, grouped only by window, detects which
    windows have closed. Closed panes are kept in state as long as an open window covers them.

    A new backlog closes all windows in one batch, so it can set ``at_once`` to skip both the second
    aggregation and the pane state, provided that ``to_windows`` reads its panes only once.
    """
    panes = to_panes(events)
    if at_once:

        def write_all_windows(batch_df: DataFrame, batch_id: int) -> None:
            write_batch(to_windows(batch_df), batch_id)

        # This query has different state, so it uses a separate checkpoint. A restart then takes this branch again.
        runner.to_writer(
            f"{name}-at-once", restore_event_times(panes, "dt"), write_all_windows
        )
        return

    closed_windows = (
        events.groupBy(sliding_window(minutes))
        .count()
        .select(col("window.start").alias("closed"))
    )
    pane_schema = ", ".join(
        f"{column} {data_type}" for column, data_type in panes.dtypes
    )
    state_store = BatchStateStore(
        runner.workspace.spark,
        runner.workspace.progress_path(f"{name}-panes"),
        pane_schema,
    )

    def write_closed_windows(batch_df: DataFrame, batch_id: int) -> None:
        # The filter lets the scan skip the pane files, which make up most of a batch.
        min_start, max_start = time_span(
            batch_df.filter(col("closed").isNotNull()), "closed"
        )
        all_panes = (
            batch_df.filter(col("closed").isNull())
            .drop("closed")
            .unionByName(state_store.load(before_batch=batch_id))
        )
        write_batch(
            to_windows(all_panes).filter(
                col("window_start").between(min_start, max_start)
            ),
            batch_id,
        )
        state_store.save(all_panes.filter(col("dt") > max_start), batch_id)

    runner.to_merger(
        name,
        restore_event_times(
            panes.unionByName(closed_windows, allowMissingColumns=True), "dt", "closed"
        ),
        write_closed_windows,
    )
