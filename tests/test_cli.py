"""End-to-end tests that run CLI commands in the same order as a deployment."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from foliowatch import schemas
from foliowatch.cli import EXIT_INVALID, EXIT_NOT_FOUND, main
from foliowatch.functions.clock import time_span
from foliowatch.jobs.catch_up import upsert_pages
from foliowatch.jobs.takedown import build_takedown_report
from foliowatch.sinks.keyed_table import KeyedTable
from foliowatch.sources.tables import read_table, stream_table
from foliowatch.streaming import alerts
from foliowatch.streaming.ingest import read_accepted, read_quarantine
from foliowatch.streaming.novelty import newcomer_notices
from foliowatch.streaming.sessions import read_editor_sessions
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.expected import assert_matches_sql


@pytest.fixture
def command(spark, capsys):
    def run(*argv, status=0):
        assert main(argv, spark) == status
        return capsys.readouterr().out.splitlines()

    return run


def test_pipeline_from_raw_feed_to_served_reports(command, workspace, data_dirs):
    workspace_args = ("--workspace", workspace.root)
    feed_path = f"{data_dirs['awkward']}/feed_events.parquet"
    command(
        "ingest",
        *workspace_args,
        "--feed",
        feed_path,
        "--mode",
        "catch-up",
        "--source-option",
        "maxFilesPerTrigger=1",
    )
    title_args = (
        "--stop-words",
        "storm",
        "--min-word-length",
        "5",
        "--short-up-to",
        "-1",
        "--keyword-lateness",
        "3",
    )
    command(
        "live",
        *workspace_args,
        "--mode",
        "backlog",
        "--max-bot-percent",
        "80",
        *title_args,
    )
    assert (
        min(row.bot_activity for row in alerts.bot_share().read(workspace).collect())
        > 80
    )
    burst_keywords = {
        keyword
        for (keyword,) in collect_sorted_rows(
            alerts.keyword_burst().read(workspace), "keyword"
        )
    }
    assert "coast" in burst_keywords and not burst_keywords & {"storm", "hits"}
    assert (
        min(
            len(title)
            for (title,) in collect_sorted_rows(
                alerts.spam_low().read(workspace), "page_title"
            )
        )
        == 40
    )

    now = time_span(workspace.table(schemas.PAGE_EVENTS).read(), "dt")[1].isoformat()
    table_names = [
        json.loads(line)["table_name"]
        for line in command("reports", *workspace_args, "--run-time", now)
    ]
    assert table_names == ["hourly_activity", "editor_behavior_patterns"]
    command("backfill", *workspace_args, "--end", now)
    assert len(command("compact", *workspace_args, "hourly_activity")) == 2
    report = (
        workspace.table(schemas.HOURLY_ACTIVITY)
        .read()
        .drop("unique_authors", "top_authors")
    )
    assert_matches_sql("feed_to_hourly_report", report.toArrow(), data_dirs["awkward"])

    pages = [
        json.loads(line)
        for line in command(
            "read", *workspace_args, "user-pages", "HotBot", "--limit", "3"
        )
    ]
    times = [datetime.fromisoformat(row["dt"]) for row in pages]
    assert len(times) == 3 and times == sorted(times, reverse=True)
    for endpoint in (
        ["domains"],
        ["domain-pages", "aa.example"],
        ["hourly-report", "aa.example", "--hours", "2"],
    ):
        assert command("read", *workspace_args, *endpoint, "--now", now)
    assert command("read", *workspace_args, "editor-patterns", "--min-pages", "100")


def test_read_exit_code_distinguishes_not_found_from_invalid_request(
    command, workspace
):
    command(
        "read",
        "--workspace",
        workspace.root,
        "user-pages",
        "nobody",
        status=EXIT_NOT_FOUND,
    )
    command(
        "read", "--workspace", workspace.root, "page", "no-uuid", status=EXIT_INVALID
    )


def test_query_writes_result_to_output_directory(spark, command, data_dirs, tmp_path):
    command(
        "query",
        "late_event_audit",
        "--data",
        data_dirs["awkward"],
        "--output",
        str(tmp_path / "result"),
    )
    assert_matches_sql(
        "late_event_audit",
        spark.read.parquet(str(tmp_path / "result")).toArrow(),
        data_dirs["awkward"],
    )


def test_replaying_export_reproduces_event_history(
    command, workspace, data_dirs, tmp_path
):
    workspace_args = ("--workspace", workspace.root)
    history_path = f"{data_dirs['awkward']}/page_events.parquet"
    store_args = (
        "--store",
        "orc",
        "--store-option",
        f"path={tmp_path}/store/{{table}}",
    )
    command(
        "export",
        *workspace_args,
        "--events",
        history_path,
        "--to",
        str(tmp_path / "lines"),
    )
    extra_args = ("--history", history_path, "--also", "sessions")
    command(
        "live",
        *workspace_args,
        *store_args,
        "--message-lines",
        str(tmp_path / "lines"),
        "--mode",
        "backlog",
        *extra_args,
    )

    stored_events = run_sql(data_dirs["awkward"], "FROM page_events")
    assert_same_rows(workspace.table(schemas.PAGE_EVENTS).read(), stored_events)
    assert_same_rows(
        workspace.spark.read.orc(f"{tmp_path}/store/page_events").drop("removed"),
        stored_events,
    )
    assert newcomer_notices(workspace).read().isEmpty()
    assert (
        sum(
            page_count
            for (page_count,) in collect_sorted_rows(
                read_editor_sessions(workspace), "page_count"
            )
        )
        == stored_events.num_rows
    )


def test_screen_and_refresh_write_to_workspace(command, workspace, data_dirs):
    workspace_args = ("--workspace", workspace.root)
    data_dir = data_dirs["awkward"]
    command(
        "screen",
        *workspace_args,
        "--messages",
        f"{data_dir}/page_messages.parquet",
        "--mode",
        "catch-up",
    )
    assert_matches_sql(
        "quarantine_page_messages", read_quarantine(workspace).toArrow(), data_dir
    )
    processed_messages = (
        read_accepted(workspace)
        .select("message_seq")
        .union(read_quarantine(workspace).select("message_seq"))
    )
    assert_same_rows(
        processed_messages, run_sql(data_dir, "SELECT message_seq FROM page_messages")
    )
    command(
        "refresh", *workspace_args, "--deliveries", f"{data_dir}/page_creations.parquet"
    )
    assert (
        len(command("read", *workspace_args, "editor-patterns", "--min-pages", "300"))
        == 1
    )


def test_takedown_is_idempotent_after_crash(
    spark, command, workspace, data_dirs, monkeypatch
):
    def raise_disk_error(*args):
        raise OSError("the disk is gone")

    data_dir = data_dirs["awkward"]
    upsert_pages(
        workspace,
        read_table(spark, data_dir, "page_events"),
        stream_table(spark, data_dir, "page_creations"),
    )
    takedown_args = (
        "takedown",
        "--workspace",
        workspace.root,
        "--reviews",
        f"{data_dir}/page_reviews.parquet",
    )
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="the disk is gone"
    ):
        patch.setattr(KeyedTable, "clustered", raise_disk_error)
        command(*takedown_args)
    for _ in range(2):
        command(*takedown_args)
        assert_matches_sql(
            "spam_takedown_job", build_takedown_report(workspace).toArrow(), data_dir
        )
