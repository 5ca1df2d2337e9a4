"""Tests for the spam takedown job: deleted rows, retained rows and table scan counts. All pages are synthetic."""

from __future__ import annotations

from functools import partial

import pytest

from foliowatch.analytics.stored_pages import get_latest_records
from foliowatch.jobs import takedown
from foliowatch.operators.joins import narrow_to
from foliowatch.schemas import INPUT_SCHEMAS, PAGE_TABLES
from tests.support.compare import collect_sorted_rows
from tests.support.rows import NOON, at, deliveries, make_dataframe, page
from tests.support.scans import scans_of_writes

TAKEN_DOWN = [
    ("page_events", NOON, 3),
    ("page_events", at(1), 3),
    ("pages_by_domain", NOON, 2),
    ("pages_by_id", at(1), 2),
]


@pytest.fixture(autouse=True)
def stored_pages(spark, workspace):
    pages = [
        page(page_id="spam"),
        page(page_id="spam"),
        page(at(1), page_id="spam", domain=None, page_title=None),
    ]
    pages += [
        page(at(2), page_id="fine"),
        page(at(3), page_id="undecided"),
        page(at(4), page_id=None),
    ]
    for layout in PAGE_TABLES:
        workspace.table(layout).upsert(
            get_latest_records(deliveries(spark, pages), layout)
        )


@pytest.fixture
def reviews(spark):
    labels = [
        ("spam", True),
        ("spam", True),
        ("spam", False),
        ("fine", False),
        ("undecided", None),
    ]
    labels += [(None, True), ("stored nowhere", True)]
    return make_dataframe(
        spark,
        [(page_id, None, is_spam) for page_id, is_spam in labels],
        INPUT_SCHEMAS["page_reviews"],
    )


def report(workspace):
    return collect_sorted_rows(
        takedown.build_takedown_report(workspace), "table_name", "dt", "rows_left"
    )


def test_scans_each_table_once(spark, workspace, reviews):
    with scans_of_writes(spark) as scans:
        takedown.take_down_spam(workspace, reviews)
    assert report(workspace) == TAKEN_DOWN
    for layout in PAGE_TABLES:
        assert sum(workspace.table_path(layout.name) in scan for scan in scans) == 1


def test_deletes_spam_when_keys_exceed_broadcast_limit(workspace, reviews, monkeypatch):
    monkeypatch.setattr(takedown, "narrow_to", partial(narrow_to, max_keys=1))
    takedown.take_down_spam(workspace, reviews)
    assert report(workspace) == TAKEN_DOWN


def test_deletes_nothing_without_reviews(workspace, reviews):
    rows_before = [
        collect_sorted_rows(workspace.table(layout).read()) for layout in PAGE_TABLES
    ]
    takedown.take_down_spam(workspace, reviews.limit(0))
    assert report(workspace) == []
    assert [
        collect_sorted_rows(workspace.table(layout).read()) for layout in PAGE_TABLES
    ] == rows_before
