"""Tests that storing and serving pages avoids redundant scans. All names and IDs are synthetic."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from foliowatch.analytics.stored_pages import get_latest_records
from foliowatch.functions.clock import EPOCH
from foliowatch.jobs import reports
from foliowatch.operators.ranges import first_in_ranges
from foliowatch.operators.scans import SUM, with_running_aggregate
from foliowatch.schemas import INPUT_SCHEMAS, PAGE_EVENTS, PAGE_TABLES, PAGES_BY_ID
from foliowatch.serving.responses import build_responses
from foliowatch.sources.tables import read_table, stream_folder
from foliowatch.streaming.runner import RunMode, StreamRunner
from foliowatch.streaming.tables import start_page_tables, start_page_upserts
from tests.support.compare import get_physical_plan, collect_sorted_rows
from tests.support.rows import (
    NOON,
    at,
    deliveries,
    make_dataframe,
    page,
    page_id,
    make_stored_events,
)
from tests.support.scans import count_streamed_rows, count_file_scans

DAY = 24 * 60


@pytest.fixture
def delivered(spark, tmp_path):
    """Return deliveries covering every duplicate and null key case, as batch and streaming DataFrames."""
    pages = [page(at(minute)) for minute in range(20)]
    pages += [
        page(at(1)),
        page(at(30), page_id=page_id(2)),
        page(at(3), page_id=page_id(3), page_title=None),
    ]
    pages += [page(at(40), page_id=page_id(40), arrival_seq=99)] * 2
    pages += [
        page(at(50), **{key: None}) for key in ("page_id", "user_name", "domain")
    ] * 2
    pages += [
        page(None, page_id=page_id(4)),
        page(at(5), page_id=page_id(5), domain=None),
    ]
    deliveries_df = deliveries(spark, pages)
    deliveries_df.write.parquet(str(tmp_path / "input"))
    return deliveries_df, stream_folder(
        spark, str(tmp_path / "input"), "page_creations"
    )


def test_page_tables_share_duplicate_key_scan(workspace, delivered):
    deliveries_df, stream_df = delivered
    with StreamRunner(workspace, RunMode.BACKLOG) as runner:
        start_page_tables(runner, stream_df)
    for layout in PAGE_TABLES:
        assert collect_sorted_rows(
            workspace.table(layout).read()
        ) == collect_sorted_rows(
            get_latest_records(deliveries_df, layout), *layout.names
        )
    assert 0 < count_streamed_rows(runner) <= 6 * deliveries_df.count()


def test_page_tables_resume_from_per_table_checkpoints(workspace, delivered):
    with StreamRunner(workspace, RunMode.BACKLOG_PART) as runner:
        for layout in PAGE_TABLES:
            start_page_upserts(runner, delivered[1], layout)
    with StreamRunner(workspace, RunMode.BACKLOG) as runner:
        start_page_tables(runner, delivered[1])
    assert count_streamed_rows(runner) == 0


def test_live_run_resumes_from_shared_page_tables_checkpoint(workspace, delivered):
    with StreamRunner(workspace, RunMode.CATCH_UP) as runner:
        start_page_tables(runner, delivered[1])
    with StreamRunner(workspace, RunMode.LIVE) as runner:
        start_page_tables(runner, delivered[1])
        runner.settle()
        runner.stop()
    assert count_streamed_rows(runner) == 0


def test_latest_event_time_prunes_earlier_day_partitions(spark, workspace):
    workspace.table(PAGE_EVENTS).seed(
        make_stored_events(
            spark,
            [page(event_time) for event_time in (None, NOON, at(DAY), at(DAY + 1))],
        )
    )
    earlier_day_file, *_ = Path(workspace.table_path(PAGE_EVENTS.name)).glob(
        f"*/day={NOON.date()}/*.parquet"
    )
    # Deliberately corrupt the file so that any attempt to read it fails.
    earlier_day_file.write_bytes(b"unreadable")
    assert reports.get_latest_event_time(
        workspace, reports.read_stored_events(workspace)
    ) == at(DAY + 1)


def test_latest_event_time_ignores_deleted_rows_and_null_users(spark, workspace):
    assert (
        reports.get_latest_event_time(workspace, reports.read_stored_events(workspace))
        == EPOCH
    )
    table = workspace.table(PAGE_EVENTS)
    table.seed(
        make_stored_events(
            spark, [page(), page(at(DAY)), page(at(DAY + 1), user_name=None)]
        )
    )
    table.upsert(deliveries(spark, [page(at(DAY))]), remove=lit(True))
    assert (
        reports.get_latest_event_time(workspace, reports.read_stored_events(workspace))
        == NOON
    )


def test_requests_are_read_once_for_all_endpoints(spark, workspace, tmp_path):
    workspace.table(PAGES_BY_ID).upsert(deliveries(spark, [page()]))
    requests = [
        (0, "page", page_id(0)),
        (1, "page", None),
        (2, None, None),
        *[(3, "domains", None)] * 2,
    ]
    rows = [
        {
            "request_id": request_id,
            "requested_at": NOON,
            "endpoint": endpoint,
            "page_id": target_id,
        }
        for request_id, endpoint, target_id in requests
    ]
    make_dataframe(spark, rows, INPUT_SCHEMAS["read_requests"]).write.parquet(
        str(tmp_path / "read_requests.parquet")
    )
    responses_df = build_responses(
        workspace, read_table(spark, str(tmp_path), "read_requests")
    )
    assert collect_sorted_rows(responses_df, "request_id", "status", "page_ids") == [
        (0, 200, [page_id(0)]),
        *[(3, 200, [])] * 2,
    ]
    assert not any(
        "read_requests.parquet" in path for path in responses_df.inputFiles()
    )


def test_first_in_ranges_scans_points_and_range_bounds_once_each(spark, as_if_large):
    points_df = make_dataframe(
        spark, [("a", i, i) for i in range(9)], "key string, position bigint, id bigint"
    )
    ranges_df = make_dataframe(
        spark,
        [(0, "a", 5, 8, 2)],
        "span bigint, key string, low bigint, high bigint, at_most int",
    )
    result_df = first_in_ranges(points_df, ranges_df, ["key"], ["id"])
    assert collect_sorted_rows(result_df, "row_no", "id") == [(1, 5), (2, 6)]
    # One scan reads the partition directories for the points, the other those for the range bounds.
    assert count_file_scans(result_df) == 2


def test_reading_running_totals_requires_no_extra_sort_or_shuffle(spark, as_if_large):
    rows = [
        *(("a", i, 1) for i in range(7)),
        *[("a", 7, None)] * 2,
        ("a", 8, 5),
        ("a", 9, 1),
    ]
    rows += [*[("", 0, 2)] * 2, ("b", None, None), ("b", 0, 3), (None, 0, None)]
    weights_df = make_dataframe(spark, rows, "key string, position bigint, weight int")
    totals_df = with_running_aggregate(
        weights_df, ["key"], ["position"], SUM, "weight", "before"
    )
    expected = [
        *(("a", i, i or None) for i in range(7)),
        *[("a", 7, 7)] * 2,
        ("a", 8, 7),
        ("a", 9, 12),
    ]
    expected += [
        ("", 0, None),
        ("", 0, 2),
        ("b", None, None),
        ("b", 0, None),
        (None, 0, None),
    ]
    assert Counter(
        collect_sorted_rows(totals_df, "key", "position", "before")
    ) == Counter(expected)
    assert with_running_aggregate(
        weights_df.limit(0), ["key"], ["position"], SUM, "weight", "before"
    ).isEmpty()
    assert count_file_scans(totals_df) == 1
    assert "Sort" not in get_physical_plan(totals_df)
