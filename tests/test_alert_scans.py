"""Tests that alerts detect closed windows without rescanning all input rows. All pages are synthetic."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from foliowatch.functions.clock import time_span
from foliowatch.sources.tables import stream_folder
from foliowatch.streaming import alerts, sliding
from foliowatch.streaming.runner import RunMode, StreamRunner
from tests.support.compare import get_physical_plan, collect_sorted_rows
from tests.support.crashes import delete_last_commits
from tests.support.rows import NOON, at, deliveries, page
from tests.support.scans import count_streamed_rows

KEYWORD_BURST_ALERT = alerts.keyword_burst()
COMET_PAGE = page(page_title="Comet")


@pytest.fixture
def run(spark, workspace, tmp_path):
    def append_and_run(alert, pages, mode=RunMode.BACKLOG):
        deliveries(spark, pages).write.mode("append").parquet(str(tmp_path / "input"))
        with StreamRunner(workspace, mode) as runner:
            alert.start(
                runner, stream_folder(spark, str(tmp_path / "input"), "page_creations")
            )
        return runner

    return append_and_run


def test_keyword_burst_scans_new_backlog_once(workspace, run):
    duplicate_page = {**COMET_PAGE, "arrival_seq": 99, "page_id": None, "domain": None}
    pages = [
        *[COMET_PAGE] * 3,
        *[duplicate_page] * 2,
        page(None, page_title="Comet"),
        page(page_title=None),
        page(page_title=""),
    ]
    runner = run(KEYWORD_BURST_ALERT, pages)
    assert collect_sorted_rows(
        KEYWORD_BURST_ALERT.read(workspace), "window_start", "keyword", "occurrences"
    ) == [(NOON, "comet", 5)]
    # The extra row is the end-of-input marker.
    assert count_streamed_rows(runner) == len(pages) + 1


@pytest.mark.parametrize("pages", [[], [COMET_PAGE]])
def test_new_backlog_closes_windows_permanently(run, pages):
    run(KEYWORD_BURST_ALERT, pages)
    with pytest.raises(
        StreamingQueryException, match="windows that an earlier run closed"
    ):
        run(KEYWORD_BURST_ALERT, [COMET_PAGE])


def test_replaying_first_batch_in_backlog_mode_keeps_windows_open(workspace, run):
    run(KEYWORD_BURST_ALERT, [COMET_PAGE] * 5, RunMode.BACKLOG_PART)
    delete_last_commits(workspace)
    run(KEYWORD_BURST_ALERT, [COMET_PAGE] * 2)
    run(KEYWORD_BURST_ALERT, [])
    assert collect_sorted_rows(
        KEYWORD_BURST_ALERT.read(workspace), "keyword", "occurrences"
    ) == [("comet", 7)]


def test_closed_sliding_window_lookup_skips_panes_with_filter_pushdown(
    workspace, run, monkeypatch
):
    plans = []

    def time_span_spy(df, column):
        plans.append(get_physical_plan(df))
        return time_span(df, column)

    monkeypatch.setattr(sliding, "time_span", time_span_spy)
    run(alerts.spam_high(), [*[page()] * 11, page(None)])
    assert collect_sorted_rows(alerts.spam_high().read(workspace), "window_start") == [
        (at(minute),) for minute in range(-4, 1)
    ]
    assert plans and all("PushedFilters: [IsNotNull(closed)]" in plan for plan in plans)
