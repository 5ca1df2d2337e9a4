"""Upserts, maintenance and audits for the three keyed page tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from foliowatch.analytics import stored_pages
from foliowatch.jobs.catch_up import upsert_pages
from foliowatch.jobs.exports import write_history_by_domain
from foliowatch.jobs.takedown import take_down_spam, build_takedown_report
from foliowatch.plans._runs import run_backlog
from foliowatch.schemas import (
    PAGE_EVENTS,
    PAGE_TABLES,
    PAGES_BY_DOMAIN,
    PAGES_BY_ID,
    TableLayout,
)
from foliowatch.sources.messages import from_topic_records, partition_offset_columns
from foliowatch.sources.tables import read_table, stream_table
from foliowatch.streaming.ingest import start_delivery_log
from foliowatch.streaming.novelty import start_redelivery_filter, unique_deliveries
from foliowatch.streaming.runner import RunMode, StreamRunner
from foliowatch.streaming.tables import start_page_tables, start_page_upserts
from foliowatch.workspace import Workspace


def _upsert_stream(
    workspace: Workspace, data_dir: str, layout: TableLayout
) -> DataFrame:
    with StreamRunner(workspace, RunMode.BACKLOG) as runner:
        start_page_upserts(
            runner, stream_table(workspace.spark, data_dir, "page_creations"), layout
        )
    return workspace.table(layout).read()


def stream_page_events_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the live stream into a copy of the stored events, keyed by account and event time (last write wins)."""
    workspace = Workspace.scratch(spark)
    workspace.table(PAGE_EVENTS).seed(read_table(spark, data_dir, "page_events"))
    return _upsert_stream(workspace, data_dir, PAGE_EVENTS)


def stream_pages_by_id_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the live stream into the page lookup table keyed by event id."""
    return _upsert_stream(Workspace.scratch(spark), data_dir, PAGES_BY_ID)


def stream_pages_by_domain_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the live stream into the table of pages by domain and event time."""
    return _upsert_stream(Workspace.scratch(spark), data_dir, PAGES_BY_DOMAIN)


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream so that redeliveries don't inflate counts and alerts."""
    return (
        unique_deliveries(run_backlog(spark, data_dir, start_redelivery_filter))
        .read()
        .drop("arrived_at")
    )


def domain_page_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write historical events by domain, newest first, with a row number for pagination."""
    path = Workspace.scratch(spark).table_path("domain_page_order")
    return write_history_by_domain(read_table(spark, data_dir, "page_events"), path)


def page_events_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the inserts, updates and no-ops from merging the stream into the stored events."""
    history = read_table(spark, data_dir, "page_events")
    return stored_pages.build_change_set(
        history, read_table(spark, data_dir, "page_creations")
    )


def key_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that lose pages to collisions on the event table's (account, event time) key."""
    return stored_pages.find_key_collisions(
        read_table(spark, data_dir, "page_creations")
    )


def page_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages that are missing or duplicated in any of the three keyed page tables."""
    deliveries = read_table(spark, data_dir, "page_creations")
    return stored_pages.reconcile_page_tables(
        by_id=stored_pages.get_distinct_keys(deliveries, PAGES_BY_ID),
        by_user=stored_pages.get_latest_records(deliveries, PAGE_EVENTS),
        by_domain=stored_pages.get_distinct_keys(deliveries, PAGES_BY_DOMAIN),
    )


def partitioned_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a multi-partition topic into the three page tables, with last-write-wins across partitions."""
    with StreamRunner(Workspace.scratch(spark), RunMode.BACKLOG) as runner:
        messages = from_topic_records(stream_table(spark, data_dir, "topic_records"))
        start_page_tables(runner, start_delivery_log(runner, messages))

    def read_with_offsets(layout: TableLayout) -> DataFrame:
        fields = ("page_id", "page_title", "user_name", "user_is_bot", "domain", "dt")
        df = runner.workspace.table(layout).read(versions=True)
        return df.select(
            lit(layout.name).alias("table_name"), *partition_offset_columns(), *fields
        )

    return reduce(DataFrame.union, map(read_with_offsets, PAGE_TABLES))


def spam_takedown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete moderator-confirmed spam pages from all three page tables, and log the deletions."""
    workspace = Workspace.scratch(spark)
    upsert_pages(
        workspace,
        read_table(spark, data_dir, "page_events"),
        stream_table(spark, data_dir, "page_creations"),
    )
    take_down_spam(workspace, read_table(spark, data_dir, "page_reviews"))
    return build_takedown_report(workspace)
