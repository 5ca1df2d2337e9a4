"""Maintains the table of page counts per domain and five-minute slot."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from foliowatch.analytics.spikes import (
    SLOT_SECONDS,
    merge_slot_counts,
    count_pages_per_slot,
)
from foliowatch.functions.clock import shift_time, time_span
from foliowatch.schemas import DOMAIN_SLOT_COUNTS
from foliowatch.streaming.runner import StreamRunner
from foliowatch.workspace import Workspace


def start_slot_counts(runner: StreamRunner, deliveries: DataFrame) -> None:
    """Merge each micro-batch into the stored counts. Late rows are never dropped.

    Stored rows record the id of the batch that wrote them, so replayed batches are detected and skipped.
    """
    table = runner.workspace.table(DOMAIN_SLOT_COUNTS)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        min_time, max_time = time_span(batch_df, "dt")
        stored_counts = table.read(
            min_time - timedelta(seconds=SLOT_SECONDS), max_time + timedelta.resolution
        )
        if not stored_counts.filter(col("batch_id") >= batch_id).isEmpty():
            return
        partial_counts = (
            count_pages_per_slot(batch_df)
            .withColumn("batch_id", lit(batch_id))
            .unionByName(stored_counts)
        )
        totals = merge_slot_counts(partial_counts, F.max("batch_id").alias("batch_id"))
        table.upsert(totals.filter(col("batch_id") == batch_id))

    # Select up front, because column pruning inside foreachBatch doesn't reach the streaming source.
    projected = deliveries.select("arrival_seq", "dt", "domain", "page_title")
    runner.to_writer(table.layout.name, projected, merge_batch)


def read_slot_counts(workspace: Workspace) -> DataFrame:
    """Read the page count and first two titles for each slot and domain."""
    counts = workspace.table(DOMAIN_SLOT_COUNTS).read()
    return counts.select(
        "window_start",
        shift_time("window_start", SLOT_SECONDS).alias("window_end"),
        "domain",
        "new_page_count",
        col("first_titles.page_title").alias("sample_pages"),
    )
