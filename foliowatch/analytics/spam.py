"""Spam detection at three severity levels, and summary reports for moderators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    size,
    sort_array,
    when,
    zeroifnull,
)

from foliowatch.functions.clock import MINUTE, window_bounds
from foliowatch.functions.titles import (
    KEY_SEPARATORS,
    TITLE_RULES,
    TitleRules,
    title_key,
)
from foliowatch.operators.panes import (
    aggregate_minute_panes,
    filter_candidate_panes,
    aggregate_sliding_windows,
)
from foliowatch.operators.windows import MAX, SUM, UNION, WindowRule
from foliowatch.schemas import EVENT_FIELDS

BURST_MINUTES = 5
MAX_HUMAN_PAGES = 10

_ACCOUNT_COLUMNS = ("user_name", "user_is_bot")


def low_severity_alerts(
    events: DataFrame, rules: TitleRules = TITLE_RULES
) -> DataFrame:
    """Flag each page with a very short or very long title. Supports streaming input."""
    flagged = events.filter(rules.odd_length(col("page_title")))
    return flagged.select("arrival_seq", *EVENT_FIELDS, lit("low").alias("severity"))


def medium_severity_alerts(
    events: DataFrame, rules: TitleRules = TITLE_RULES
) -> DataFrame:
    """Flag each page whose title contains a link, a phone-like number or many digits. Supports streaming input."""
    flagged = events.filter(rules.advertises(col("page_title")))
    return flagged.select("arrival_seq", *EVENT_FIELDS, lit("medium").alias("severity"))


def account_minutes(events: DataFrame) -> DataFrame:
    """Count pages per minute, account, bot flag and domain. Supports streaming input.

    Including the domain in the grouping key limits streaming state to two numbers per row and
    allows an exact distinct domain count without sets or sketches.
    """
    return aggregate_minute_panes(
        events, [*_ACCOUNT_COLUMNS, "domain"], greatest=["user_edit_count"]
    )


def high_severity_alerts(
    minutes: DataFrame, max_pages: int = MAX_HUMAN_PAGES
) -> DataFrame:
    """Flag non-bot accounts that exceed ``max_pages`` and new accounts active on multiple domains.

    Both conditions are evaluated in sliding windows over the output of ``account_minutes``.
    """
    candidate_panes = filter_candidate_panes(
        minutes,
        _ACCOUNT_COLUMNS,
        BURST_MINUTES,
        partial(_is_alert_candidate, "user_edit_count", max_pages),
    )
    account_windows = (
        aggregate_sliding_windows(
            candidate_panes,
            [*_ACCOUNT_COLUMNS, "domain"],
            BURST_MINUTES,
            greatest=["user_edit_count"],
        )
        .groupBy("window", *_ACCOUNT_COLUMNS)
        .agg(
            F.sum("pages").alias("pages"),
            count("domain").alias("domains"),
            F.max("user_edit_count").alias("edits"),
        )
    )
    return _build_high_severity_alerts(account_windows, max_pages)


def build_high_severity_rule(max_pages: int = MAX_HUMAN_PAGES) -> WindowRule:
    """Build the rule that applies the ``high_severity_alerts`` logic to open windows."""

    def aggregate_by_account(events: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return events.groupBy(*group_cols, *_ACCOUNT_COLUMNS).agg(
            count("*").alias("pages"),
            collect_set("domain").alias("domains"),
            F.max("user_edit_count").alias("edits"),
        )

    def build_alerts(windows: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        return _build_high_severity_alerts(
            windows.withColumn("domains", size("domains").cast("long")),
            max_pages,
            passthrough_cols,
        )

    return WindowRule(
        inputs=(*_ACCOUNT_COLUMNS, "domain", "user_edit_count"),
        keys=_ACCOUNT_COLUMNS,
        pane_seconds=MINUTE,
        window_seconds=BURST_MINUTES * MINUTE,
        reduce=aggregate_by_account,
        measures={"pages": SUM, "domains": UNION, "edits": MAX},
        alerts=build_alerts,
        may_alert=partial(_is_alert_candidate, "edits", max_pages),
    )


def _is_suspicious(
    pages: Column, domains: Column, edits: Column, max_pages: int
) -> Column:
    """Build the high-severity predicate. An account is new if its total edits do not exceed its pages in the window.

    The predicate is monotonic: it stays true with more pages, more domains or fewer edits, so bounds
    on those values can safely prune candidates.
    """
    is_human_burst = (pages > max_pages) & ~col("user_is_bot")
    is_new_multi_domain_account = (domains > 1) & (edits <= pages)
    return is_human_burst | is_new_multi_domain_account


def _is_alert_candidate(edits: str, max_pages: int, around: WindowSpec) -> Column:
    pages = F.sum("pages").over(around)
    return _is_suspicious(pages, pages, F.min(edits).over(around), max_pages)


def _build_high_severity_alerts(
    account_windows: DataFrame, max_pages: int, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    pages = col("pages")
    domains = col("domains")
    edits = col("edits")
    return account_windows.filter(
        _is_suspicious(pages, domains, edits, max_pages)
    ).select(
        *window_bounds(),
        *_ACCOUNT_COLUMNS,
        pages.alias("total_pages_created"),
        domains.alias("unique_domains_count"),
        edits.alias("user_edit_count"),
        lit("high").alias("severity"),
        *passthrough_cols,
    )


def summarize_offenders(
    events: DataFrame, rules: TitleRules = TITLE_RULES
) -> DataFrame:
    """Return alert counts by severity for each account that triggered an alert."""
    events_with_user = events.filter(col("user_name").isNotNull())
    title_alert_counts = events_with_user.groupBy("user_name").agg(
        count("*").alias("page_count"),
        count_if(rules.odd_length(col("page_title"))).alias("low_alerts"),
        count_if(rules.advertises(col("page_title"))).alias("medium_alerts"),
    )
    high_alert_counts = (
        high_severity_alerts(account_minutes(events_with_user))
        .groupBy("user_name")
        .agg(count("*").alias("high_alerts"))
    )
    worst_severity = coalesce(
        *(
            when(col(f"{level}_alerts") > 0, level)
            for level in ("high", "medium", "low")
        )
    )
    return (
        title_alert_counts.join(high_alert_counts, "user_name", "left")
        .withColumns(
            {"high_alerts": zeroifnull("high_alerts"), "worst_severity": worst_severity}
        )
        .filter(col("worst_severity").isNotNull())
    )


def find_title_campaigns(events: DataFrame) -> DataFrame:
    """Find titles posted to multiple domains by one account not flagged as a bot, regardless of posting rate."""
    posts = (
        events.dropna(subset=["user_name", "domain", "dt", "page_title"])
        .filter(~col("user_is_bot").eqNullSafe(True))
        .filter(btrim("page_title", lit(KEY_SEPARATORS)) != "")
        .withColumn("title_key", title_key("page_title"))
    )
    return (
        posts.groupBy("user_name", "title_key")
        .agg(
            sort_array(collect_set("domain")).alias("domains"),
            count_distinct("page_id").alias("page_count"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
        .filter(size("domains") > 1)
    )
