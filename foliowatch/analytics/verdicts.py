"""Derive labels from moderator verdicts and evaluate the spam detector against them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from foliowatch.functions.clock import HOUR, shift_time
from foliowatch.functions.titles import TITLE_RULES, TitleRules
from foliowatch.operators.ranges import forward_asof_join

REVIEW_WAIT_SECONDS = HOUR


def derive_page_labels(reviews: DataFrame) -> DataFrame:
    """Return a ``label`` for each page with a verdict: true if any review marks it as spam."""
    valid_reviews = reviews.dropna(subset=["page_id", "is_spam"])
    return valid_reviews.groupBy("page_id").agg(bool_or("is_spam").alias("label"))


def evaluate_rules(
    pages: DataFrame, reviews: DataFrame, rules: TitleRules = TITLE_RULES
) -> DataFrame:
    """Compute each title rule's precision and recall on reviewed pages. ``pages`` must have one row per page id."""
    is_spam = col("label")
    confusion_counts = [
        struct(
            lit(rule_name).alias("rule_name"),
            count_if(is_flagged & is_spam).alias("true_positives"),
            count_if(is_flagged & ~is_spam).alias("false_positives"),
            count_if(is_spam & ~is_flagged.eqNullSafe(True)).alias("false_negatives"),
        )
        for rule_name, is_flagged in rules.tests(col("page_title")).items()
    ]
    totals = pages.join(derive_page_labels(reviews), "page_id").agg(
        array(*confusion_counts).alias("scores")
    )
    true_positives = col("true_positives")
    return totals.select(inline("scores")).select(
        "*",
        try_divide(true_positives, true_positives + col("false_positives")).alias(
            "rule_precision"
        ),
        try_divide(true_positives, true_positives + col("false_negatives")).alias(
            "rule_recall"
        ),
    )


def match_reviews(
    alerts: DataFrame, reviews: DataFrame, wait_seconds: int = REVIEW_WAIT_SECONDS
) -> DataFrame:
    """Set each alert's ``outcome`` from the first verdict on its page within ``wait_seconds`` after arrival.

    The as-of join avoids a many-to-many row explosion for pages with many alerts and reviews.
    If reviews share a timestamp, a spam verdict takes precedence.
    """
    verdicts = reviews.dropna(subset=["page_id", "reviewed_at", "is_spam"]).select(
        "page_id",
        col("reviewed_at").alias("position"),
        struct("reviewed_at", (~col("is_spam")).alias("dismissed")).alias("mark"),
    )
    pending_alerts = alerts.select(
        "arrival_seq", "page_id", "arrived_at", col("arrived_at").alias("position")
    )
    within_deadline = col("mark.reviewed_at") <= shift_time("arrived_at", wait_seconds)
    decision = when(col("mark.dismissed"), "dismissed").otherwise("confirmed")
    return forward_asof_join(pending_alerts, verdicts, ["page_id"]).select(
        "arrival_seq",
        "page_id",
        "arrived_at",
        when(within_deadline, col("mark.reviewed_at")).alias("reviewed_at"),
        when(within_deadline, decision).otherwise("unreviewed").alias("outcome"),
    )
