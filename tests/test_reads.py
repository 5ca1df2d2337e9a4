"""Tests for single-request reads of workspace tables."""

from __future__ import annotations

import re

import pytest

from foliowatch import schemas
from foliowatch.analytics.languages import language_activity
from foliowatch.jobs.reports import run_reports
from foliowatch.serving import answers, reads
from foliowatch.serving.requests import InvalidRequestError
from foliowatch.workspace import Workspace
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

MINUTES = (-1441, -1440, -120, 0, 30, 60)


@pytest.fixture(scope="module")
def served(spark):
    events_df = deliveries(
        spark,
        [*(page(at(minute)) for minute in MINUTES), page(user_name="bob", domain="bb")],
    )
    workspace = Workspace.scratch(spark)
    for layout in schemas.PAGE_TABLES:
        workspace.table(layout).upsert(events_df)
    workspace.table(schemas.LANGUAGE_ACTIVITY).upsert(language_activity(events_df))
    run_reports(workspace, events_df, at(120))
    return workspace


def collect_column(df, column):
    return df.toArrow()[column].to_pylist()


@pytest.mark.parametrize(
    ("now", "domains"),
    [(at(70), ["aa", "bb"]), (at(130), ["aa"]), (at(10), ["aa", "bb"]), (at(180), [])],
)
def test_active_domains_prefers_previous_hour_over_current(served, now, domains):
    assert collect_column(reads.active_domains(served, now), "domain") == domains


def test_pages_by_user_returns_newest_first(served):
    assert collect_column(reads.pages_by_user(served, "ada", limit=2), "dt") == [
        at(60),
        at(30),
    ]
    assert collect_column(reads.pages_by_user(served, "Ada"), "dt") == []


def test_limits_near_powers_of_two_return_exact_rows(spark):
    limits = sorted(
        {
            1,
            1000,
            *(2**power + offset for power in range(1, 10) for offset in (-1, 0, 1)),
        }
    )
    base_request = {"requested_at": NOON, "endpoint": "user_pages", "user_name": "ada"}
    requests = (
        {**base_request, "request_id": limit, "row_limit": limit} for limit in limits
    )
    events_df = make_stored_events(spark, [page(at(-age)) for age in range(1, 1100)])
    result_df = answers.get_pages_by_user(
        make_dataframe(spark, requests, schemas.INPUT_SCHEMAS["read_requests"]),
        events_df,
    )
    expected = [
        (limit, age, at(-age)) for limit in limits for age in range(1, limit + 1)
    ]
    assert (
        sorted(collect_sorted_rows(result_df, "request_id", "row_no", "dt")) == expected
    )


def test_page_by_id_is_case_insensitive(served):
    assert collect_column(
        reads.page_by_id(served, page_id(6).upper()), "user_name"
    ) == ["bob"]


def test_pages_by_domain_time_range_is_inclusive(served):
    assert collect_column(reads.pages_by_domain(served, "aa", NOON), "dt") == [
        NOON,
        at(-120),
        at(-1440),
    ]
    assert collect_column(
        reads.pages_by_domain(served, "aa", NOON, NOON, at(60), limit=2), "dt"
    ) == [at(60), at(30)]


def test_hourly_reports_exclude_current_hour(served):
    assert collect_column(reads.hourly_reports(served, "aa", at(70)), "hour") == [
        NOON,
        at(-120),
    ]
    assert collect_column(
        reads.hourly_reports(served, "aa", at(70), hours=2), "hour"
    ) == [NOON]


def test_editor_patterns_filters_by_min_pages(served):
    assert collect_column(reads.editor_patterns(served, min_pages=1), "user_name") == [
        "ada"
    ]
    assert collect_column(reads.editor_patterns(served, min_pages=7), "user_name") == []


@pytest.mark.parametrize(
    ("read", "parameters"),
    [
        (reads.pages_by_user, ("ada", 0)),
        (reads.pages_by_user, ("ada", 1001)),
        (reads.page_by_id, (f"{page_id(1)}\n",)),
        (reads.pages_by_domain, ("aa", NOON, NOON)),
        (reads.hourly_reports, ("aa", NOON, 169)),
        (reads.editor_patterns, (0,)),
    ],
)
def test_rejects_invalid_parameters(served, read, parameters):
    with pytest.raises(InvalidRequestError):
        read(served, *parameters)


def test_read_uses_partition_pruning_and_predicate_pushdown_without_shuffle(served):
    plan = get_physical_plan(reads.pages_by_domain(served, "aa", NOON))
    assert re.search(r"PartitionFilters: .*day#\d+ >= 2024-05-05", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(domain,aa\)", plan)
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
