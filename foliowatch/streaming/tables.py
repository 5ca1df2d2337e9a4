"""Streaming upserts into keyed tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, equal_null, window

from foliowatch import schemas
from foliowatch.analytics.bots import compute_bot_metrics_per_minute
from foliowatch.analytics.hourly import rank_authors
from foliowatch.analytics.languages import compute_minute_metrics, trend
from foliowatch.analytics.stored_pages import (
    get_latest_records,
    get_latest_records_per_table,
)
from foliowatch.functions.clock import MINUTE, period_index, time_span, utc_date
from foliowatch.operators.ranking import first_per_key
from foliowatch.scratch import temporary_scratch
from foliowatch.streaming.alerts import AlertStream
from foliowatch.streaming.runner import RunMode, StreamRunner, restore_event_times

BOT_METRICS_LATENESS = "1 minute"
LANGUAGE_LATENESS = "2 minutes"
TOP_AUTHORS_LATENESS = "1 hour"


def start_page_upserts(
    runner: StreamRunner,
    deliveries: DataFrame,
    layout: schemas.TableLayout,
    read_once: bool = False,
    also: Sequence[schemas.TableLayout] = (),
) -> None:
    """Upsert the latest delivery for each key into a page table, and into the tables in ``also``, in one query.

    Most keys appear only once, so a non-live run scans its large batches several times to avoid a full
    shuffle. Set ``read_once`` to disable this for deliveries that are expensive to compute or come from
    a stateful operator; each table then reads a batch once.
    """
    layouts = (layout, *also)
    tables = [runner.workspace.table(table_layout) for table_layout in layouts]

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(batch_df.sparkSession):
            if read_once or runner.mode is RunMode.LIVE:
                latest_per_table = [
                    get_latest_records(batch_df, table_layout)
                    for table_layout in layouts
                ]
            else:
                latest_per_table = get_latest_records_per_table(batch_df, layouts)
            for table, latest_records in zip(tables, latest_per_table, strict=True):
                table.upsert(latest_records)

    # Select up front, because column pruning inside foreachBatch doesn't reach the streaming source.
    required_columns = {
        name
        for table_layout in layouts
        for name in (*table_layout.names, *schemas.ARRIVAL_ORDER)
    }
    projected = deliveries.select(
        [name for name in deliveries.columns if name in required_columns]
    )
    runner.to_writer(_query_name(layouts), projected, upsert_batch)


def start_page_tables(runner: StreamRunner, deliveries: DataFrame) -> None:
    """Start upserting into all three page tables.

    A non-live run uses a single query so that the tables share duplicate-key detection. A live run skips
    that step and uses one query per table. Later runs keep whichever setup the first run checkpointed.
    """
    first_layout, *other_layouts = schemas.PAGE_TABLES
    has_separate_checkpoints = any(
        runner.workspace.has_progress(layout.name) for layout in schemas.PAGE_TABLES
    )
    has_shared_checkpoint = runner.workspace.has_progress(
        _query_name(schemas.PAGE_TABLES)
    )
    if (
        has_separate_checkpoints or runner.mode is RunMode.LIVE
    ) and not has_shared_checkpoint:
        for layout in schemas.PAGE_TABLES:
            start_page_upserts(runner, deliveries, layout)
    else:
        start_page_upserts(runner, deliveries, first_layout, also=other_layouts)


def _query_name(layouts: Sequence[schemas.TableLayout]) -> str:
    return "-".join(layout.name for layout in layouts)


def start_bot_metrics(
    runner: StreamRunner, deliveries: DataFrame, share_alert: AlertStream | None = None
) -> None:
    """Write the bot and human counts for each one-minute window once, when it closes.

    If given, ``share_alert`` is published from the same counts, so it has the same allowed lateness as the table.
    """
    table = runner.workspace.table(schemas.BOT_ACTIVITY_METRICS)
    minute_metrics = compute_bot_metrics_per_minute(
        runner.with_closing_windows(table.layout.name, deliveries, BOT_METRICS_LATENESS)
    )
    closed_windows = restore_event_times(minute_metrics, "window_start", "window_end")

    def upsert_and_alert(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df)
        share_alert.publish(
            runner, share_alert.detect(batch_df, counted=True), batch_id
        )

    if share_alert:
        runner.to_merger(
            f"{table.layout.name}-{share_alert.name}", closed_windows, upsert_and_alert
        )
    else:
        runner.to_writer(
            table.layout.name,
            closed_windows,
            lambda batch_df, batch_id: table.upsert(batch_df),
        )


def start_language_activity(runner: StreamRunner, deliveries: DataFrame) -> None:
    """Upsert each domain's per-minute metrics as they change, and recompute the affected trends.

    Batches contain full counts rather than increments, so the merge is idempotent. It reads stored
    metrics only from the batch's earliest day onward. A domain's last active minute before that day,
    however old, comes from an auxiliary table with one row per domain and day.
    """
    table = runner.workspace.table(schemas.LANGUAGE_ACTIVITY)
    day_end_table = runner.workspace.table(schemas.LANGUAGE_DAY_ENDS)
    latest_first = [desc("window_start")]

    def merge_batch(updates: DataFrame, batch_id: int) -> None:
        first_day = time_span(updates, "window_start")[0].replace(hour=0, minute=0)
        unchanged_metrics = table.read(start=first_day).join(
            updates, list(table.layout.keys), "left_anti"
        )
        prev_metrics = first_per_key(
            day_end_table.read().filter(col("event_day") < first_day.date()),
            ["domain"],
            latest_first,
        )
        merged_metrics = (
            updates.unionByName(unchanged_metrics, allowMissingColumns=True)
            .unionByName(prev_metrics, allowMissingColumns=True)
            .withColumns({"stored_trend": col("trend"), "trend": trend()})
        )
        table.upsert(
            merged_metrics.filter(
                (col("window_start") >= first_day)
                & ~equal_null("trend", "stored_trend")
            )
        )

        dated_updates = updates.withColumns(
            {
                "event_day": utc_date("window_start"),
                "minute_no": period_index("window_start", MINUTE),
            }
        )
        day_end_table.upsert(
            first_per_key(dated_updates, day_end_table.layout.keys, latest_first)
        )

    metrics = compute_minute_metrics(
        runner.with_lateness(deliveries, LANGUAGE_LATENESS)
    )
    runner.to_merger(
        table.layout.name,
        restore_event_times(metrics, "window_start"),
        merge_batch,
        "update",
    )


def start_top_authors(runner: StreamRunner, deliveries: DataFrame) -> None:
    """Maintain the ranking of top authors for each hour and domain.

    Counts only increase, so a new ranking can contain only previously ranked authors and authors whose
    count has just changed. No other authors are read.
    """
    table = runner.workspace.table(schemas.HOURLY_TOP_AUTHORS)
    author_keys = ["domain", "user_name", "user_is_bot"]

    def merge_batch(updates: DataFrame, batch_id: int) -> None:
        min_hour, max_hour = time_span(updates, "hour")
        updated_keys = updates.select("hour", "domain").distinct()
        stored_rankings = table.read(min_hour, max_hour + timedelta(hours=1)).join(
            updated_keys, updated_keys.columns, "left_semi"
        )
        candidates = updates.unionByName(stored_rankings.drop("rank_no")).groupBy(
            "hour", *author_keys
        )
        table.upsert(
            rank_authors(candidates.agg(F.max("page_count").alias("page_count")))
        )

    counts = (
        runner.with_lateness(deliveries, TOP_AUTHORS_LATENESS)
        .dropna(subset=["domain", "user_name"])
        .groupBy(window("dt", "1 hour"), *author_keys)
        .agg(count("*").alias("page_count"))
        .select(col("window.start").alias("hour"), *author_keys, "page_count")
    )
    runner.to_merger(
        table.layout.name, restore_event_times(counts, "hour"), merge_batch, "update"
    )
