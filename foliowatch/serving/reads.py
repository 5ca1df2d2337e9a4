"""Single-request queries against a workspace's tables.

Each query filters on its table's sort columns, so file statistics allow most files to be skipped.
Invalid parameters raise InvalidRequestError; queries with no matches return an empty DataFrame.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from foliowatch import schemas
from foliowatch.analytics.hourly import get_completed_hour_range
from foliowatch.functions.clock import as_utc
from foliowatch.serving.requests import (
    DEFAULT_RANGE_SECONDS,
    HOURS_BACK,
    MIN_PAGES,
    ROW_LIMIT,
    UUID_PATTERN,
    InvalidRequestError,
)
from foliowatch.workspace import Workspace


def active_domains(workspace: Workspace, now: datetime) -> DataFrame:
    """Read domain metrics for the first minute of the previous hour, or of the current hour if there are none."""
    table = workspace.table(schemas.LANGUAGE_ACTIVITY)
    previous, current = (
        table.read(hour, hour + timedelta(minutes=1))
        for hour in get_completed_hour_range(now, 1)
    )
    return (current if previous.isEmpty() else previous).orderBy("domain")


def pages_by_user(
    workspace: Workspace, user_name: str, limit: int | None = None
) -> DataFrame:
    """Read a user's latest pages."""
    pages = (
        workspace.table(schemas.PAGE_EVENTS)
        .read()
        .filter(col("user_name") == user_name)
    )
    latest_pages = pages.orderBy(desc("dt")).limit(ROW_LIMIT.resolve(limit))
    return latest_pages.select("page_id", "page_title", "domain", "dt", "user_is_bot")


def page_by_id(workspace: Workspace, page_id: str) -> DataFrame:
    """Look up a page by its event ID, a case-insensitive UUID."""
    if not re.fullmatch(UUID_PATTERN, page_id):
        raise InvalidRequestError(f"page_id must be a UUID, not {page_id!r}")
    return (
        workspace.table(schemas.PAGES_BY_ID)
        .read()
        .filter(col("page_id") == page_id.lower())
    )


def pages_by_domain(
    workspace: Workspace,
    domain: str,
    now: datetime,
    since: datetime | None = None,
    until: datetime | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Read a domain's latest pages from ``since`` to ``until`` inclusive, defaulting to the last 24 hours."""
    since = as_utc(since or as_utc(now) - timedelta(seconds=DEFAULT_RANGE_SECONDS))
    until = as_utc(until or now)
    if since >= until:
        raise InvalidRequestError(f"the time range from {since} to {until} is empty")
    pages = workspace.table(schemas.PAGES_BY_DOMAIN).read(
        since, until + timedelta.resolution
    )
    sorted_pages = pages.filter(col("domain") == domain).orderBy(desc("dt"), "page_id")
    return sorted_pages.limit(ROW_LIMIT.resolve(limit)).select(
        "page_id", "page_title", "user_name", "user_is_bot", "dt"
    )


def hourly_reports(
    workspace: Workspace, domain: str, now: datetime, hours: int | None = None
) -> DataFrame:
    """Read a domain's reports for the most recent completed hours, newest first."""
    reports = workspace.table(schemas.HOURLY_ACTIVITY).read(
        *get_completed_hour_range(now, HOURS_BACK.resolve(hours))
    )
    return reports.filter(col("domain") == domain).orderBy(desc("hour"))


def editor_patterns(workspace: Workspace, min_pages: int | None = None) -> DataFrame:
    """Read the editor profiles with at least ``min_pages`` pages."""
    profiles = workspace.table(schemas.EDITOR_PATTERNS).read()
    return profiles.filter(col("total_pages") >= MIN_PAGES.resolve(min_pages))
