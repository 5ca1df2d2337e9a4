"""Tests that a new backlog run aggregates each minute once and writes all rows and alerts. All pages are synthetic."""

from __future__ import annotations

import pytest

from foliowatch.schemas import BOT_ACTIVITY_METRICS
from foliowatch.sources.messages import encode_event_message
from foliowatch.sources.tables import stream_folder
from foliowatch.streaming import alerts
from foliowatch.streaming.application import start_application
from foliowatch.streaming.runner import RunMode, StreamRunner
from tests.support.compare import collect_sorted_rows
from tests.support.crashes import delete_last_commits
from tests.support.rows import NOON, at, deliveries, page

PAGES = [
    *[page(arrival_seq=99, page_id="twice")] * 11,
    *[page(at(1), user_name=None, domain=None, page_title=None)] * 11,
    page(user_is_bot=True, page_title=""),
    page(at(2), user_is_bot=None, page_id=None),
    page(None, user_is_bot=True),
]
ALERTS = (alerts.bot_share(), alerts.spam_high())


@pytest.fixture
def run(spark, workspace, tmp_path):
    messages = deliveries(spark, PAGES).select(
        "arrival_seq", "arrived_at", encode_event_message().cast("binary")
    )
    messages.toDF("message_seq", "appended_at", "payload").write.parquet(
        str(tmp_path / "input")
    )

    def run_application():
        with StreamRunner(workspace, RunMode.BACKLOG) as runner:
            start_application(
                runner, stream_folder(spark, str(tmp_path / "input"), "page_messages")
            )
        return runner

    return run_application


def count_input_scans(runner, prefix):
    queries = (
        query for name, query in runner.queries.items() if name.startswith(prefix)
    )
    return sum(
        progress.numInputRows for query in queries for progress in query.recentProgress
    ) // len(PAGES)


def assert_outputs_complete(spark, workspace):
    minute_metrics = collect_sorted_rows(
        workspace.table(BOT_ACTIVITY_METRICS).read(),
        "window_start",
        "bot_count",
        "human_count",
    )
    assert minute_metrics == [(NOON, 1, 11), (at(1), 0, 11), (at(2), 0, 0)]
    for alert in ALERTS:
        expected = alert.find(deliveries(spark, PAGES))
        assert (
            collect_sorted_rows(alert.read(workspace), *expected.columns)
            == collect_sorted_rows(expected)
            != []
        )


def test_new_backlog_aggregates_minutes_once_and_recovers_from_crash(
    spark, workspace, run
):
    runner = run()
    assert_outputs_complete(spark, workspace)
    assert count_input_scans(runner, ("bot_activity", "bot_share")) == 1
    assert count_input_scans(runner, "spam_high") == 1

    delete_last_commits(workspace)
    resumed_runner = run()
    assert_outputs_complete(spark, workspace)
    assert (
        count_input_scans(resumed_runner, ("bot_activity", "bot_share", "spam_high"))
        == 0
    )
