"""Tests that batch jobs write the expected output, preserve unaffected rows and are idempotent."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from foliowatch.jobs import exports, reports
from foliowatch.schemas import EDITOR_PATTERNS, HOURLY_ACTIVITY
from foliowatch.sources.tables import read_table
from foliowatch.workspace import Workspace
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.rows import NOON, at, deliveries, page, make_stored_events


def test_reports_cover_last_six_complete_hours_and_preserve_older_rows(
    spark, workspace
):
    events = make_stored_events(
        spark, [page(at(minute)) for minute in (-361, -360, -1, 0, 20)]
    )
    table = workspace.table(HOURLY_ACTIVITY)
    for _ in range(2):
        summary = reports.run_reports(workspace, events, at(20))
        assert collect_sorted_rows(summary) == [
            ("editor_behavior_patterns", 1, 5),
            ("hourly_activity", 2, 2),
        ]
    reports.write_recent_hourly_reports(workspace, events, at(60), hours=1)
    assert collect_sorted_rows(table.read(), "hour", "pages_created") == [
        (at(-360), 1),
        (at(-60), 1),
        (NOON, 2),
    ]


def test_top_authors_are_ordered_by_page_count_then_name_then_bot_flag(
    spark, workspace
):
    authors = [("zed", True)] * 2 + [("ada", is_bot) for is_bot in (True, None, False)]
    authors += [(f"user{index}", True) for index in range(9)]
    pages = [
        page(at(0, second), user_name=name, user_is_bot=is_bot)
        for second, (name, is_bot) in enumerate(authors)
    ]
    reports.write_recent_hourly_reports(
        workspace, make_stored_events(spark, pages), at(60)
    )
    ((*totals, top_authors),) = collect_sorted_rows(
        workspace.table(HOURLY_ACTIVITY).read()
    )
    assert totals == [NOON, "aa", 14, 11, 12.0]
    expected_first_authors = [
        ("zed", 2, True),
        ("ada", 1, None),
        ("ada", 1, False),
        ("ada", 1, True),
    ]
    assert top_authors == expected_first_authors + [
        (f"user{index}", 1, True) for index in range(6)
    ]


def test_profiles_truncate_timestamps_to_seconds_and_prefer_non_null_domain_on_ties(
    spark, workspace
):
    seconds_and_domains = [(0.9, None), (1.1, None), (2, "b"), (3, "b"), (3600.1, "a")]
    pages = [
        page(at(0, second), domain=domain) for second, domain in seconds_and_domains
    ]
    below_threshold_pages = [page(at(minute), user_name="bob") for minute in range(4)]
    reports.write_editor_profiles(
        workspace, make_stored_events(spark, pages + below_threshold_pages)
    )
    assert collect_sorted_rows(workspace.table(EDITOR_PATTERNS).read()) == [
        ("ada", 5, 900.0, 2, [12, 13], "b")
    ]


def test_overlapping_backfills_match_single_backfill(spark, workspace, data_dirs):
    events = read_table(spark, data_dirs["awkward"], "page_events")
    reference_workspace = Workspace.scratch(spark)
    reports.rebuild_hourly_reports(reference_workspace, events, None, at(180))
    for start, end in [(at(-600), at(190)), (None, at(-500))]:
        reports.rebuild_hourly_reports(workspace, events, start, end)
    assert_same_rows(
        workspace.table(HOURLY_ACTIVITY).read(),
        reference_workspace.table(HOURLY_ACTIVITY).read(),
    )


def test_refresh_overwrites_affected_hours_and_deletes_stale_reports(spark, workspace):
    stored_events = make_stored_events(spark, [page(), page(at(60)), page(at(120))])
    # Seed the unaffected hour's report with an extra event to verify that it isn't recomputed.
    reports.rebuild_hourly_reports(
        workspace,
        stored_events.union(make_stored_events(spark, [page(at(61))])),
        None,
        at(180),
    )
    for _ in range(2):
        reports.refresh_affected_hours(
            workspace,
            stored_events,
            deliveries(spark, [page(domain="moved"), page(at(121))]),
        )
        report_rows = collect_sorted_rows(
            workspace.table(HOURLY_ACTIVITY).read(), "hour", "domain", "pages_created"
        )
        assert report_rows == [
            (NOON, "moved", 1),
            (at(60), "aa", 2),
            (at(120), "aa", 2),
        ]


def test_refresh_updates_only_affected_profiles(spark, workspace):
    stored_events = make_stored_events(
        spark,
        [
            page(at(minute), user_name=name)
            for name in ("ada", "bob")
            for minute in range(5)
        ],
    )
    reports.write_editor_profiles(workspace, stored_events)
    incoming_events = deliveries(
        spark, [page(at(4)), page(at(5)), page(None, user_name="bob")]
    )
    for _ in range(2):
        changes = reports.refresh_editor_profiles(
            workspace, stored_events, incoming_events
        )
        assert collect_sorted_rows(
            changes, "user_name", "pages_before", "total_pages"
        ) == [("ada", 5, 6)]
        assert collect_sorted_rows(
            workspace.table(EDITOR_PATTERNS).read(), "user_name", "total_pages"
        ) == [("ada", 6), ("bob", 5)]


def test_export_rerun_adds_only_missing_messages(spark, tmp_path):
    pages = [page(), page(at(12 * 60)), page(at(1))]
    for pages_to_export in (pages[:2], pages, pages):
        exports.export_messages(
            make_stored_events(spark, pages_to_export), str(tmp_path)
        )
    assert exports.read_exported_messages(spark, str(tmp_path)).count() == 3
    assert sorted(partition.name for partition in tmp_path.glob("event_day=*")) == [
        "event_day=2024-05-06",
        "event_day=2024-05-07",
    ]


def test_pagination_table_files_are_sorted_by_domain_and_row_number(
    spark, tmp_path, data_dirs, as_if_large
):
    path = str(tmp_path / "pages")
    exports.write_history_by_domain(
        read_table(spark, data_dirs["awkward"], "page_events"), path
    )
    for file in Path(path).glob("*.parquet"):
        sort_keys = [
            (row["domain"], row["row_no"]) for row in pq.read_table(file).to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)
