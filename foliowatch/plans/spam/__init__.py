"""Spam detection plans: alerts at three severities, moderation reports, link rings and a classifier."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foliowatch.analytics import rings, spam
from foliowatch.analytics.stored_pages import get_latest_records
from foliowatch.analytics.verdicts import evaluate_rules
from foliowatch.models.spam_pages import score_latest_pages
from foliowatch.plans._runs import run_alert, run_backlog, run_provisional
from foliowatch.schemas import PAGES_BY_ID, THINNED_SPAM_ALERTS
from foliowatch.sources.tables import read_table, stream_table
from foliowatch.streaming import alerts
from foliowatch.streaming.moderation import (
    alert_outcomes,
    start_alert_cooldown,
    start_review_matching,
)


def stream_spam_low_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a low-severity alert for each page with a very short or long title."""
    return run_alert(spark, data_dir, alerts.spam_low())


def stream_spam_medium_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a medium-severity alert for each title containing a link, a phone-like number or many digits."""
    return run_alert(spark, data_dir, alerts.spam_medium())


def stream_spam_high_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit high-severity alerts for non-bot users creating pages rapidly and new users active on multiple domains."""
    return run_alert(spark, data_dir, alerts.spam_high())


def stream_provisional_spam_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit provisional high-severity alerts for open five-minute windows after each minute of arrival time."""
    return run_provisional(spark, data_dir, alerts.spam_high())


def stream_spam_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle low-severity alerts to one per user every ten minutes and count the suppressed alerts."""
    return (
        run_backlog(spark, data_dir, start_alert_cooldown)
        .table(THINNED_SPAM_ALERTS)
        .read()
        .drop("batch_id")
    )


def stream_alert_review_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streaming link alerts to moderator reviews and flag alerts not reviewed within an hour."""
    job = partial(
        start_review_matching, reviews=stream_table(spark, data_dir, "page_reviews")
    )
    return alert_outcomes(run_backlog(spark, data_dir, job)).read()


def spam_offender_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alerts of all three severities into a moderation report with one row per user."""
    return spam.summarize_offenders(read_table(spark, data_dir, "page_creations"))


def cross_domain_title_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect users who post the same title to multiple domains, regardless of the time between posts."""
    return spam.find_title_campaigns(read_table(spark, data_dir, "page_creations"))


def spam_rule_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision and recall of each title rule against moderator reviews."""
    pages = get_latest_records(
        read_table(spark, data_dir, "page_creations"), PAGES_BY_ID
    )
    return evaluate_rules(pages, read_table(spark, data_dir, "page_reviews"))


def spam_link_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into rings connected by the hosts linked in their page titles."""
    return rings.find_link_rings(read_table(spark, data_dir, "page_creations"))


def spam_ring_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distances from users with a confirmed spam page to users connected to them by shared hosts."""
    page_creations = read_table(spark, data_dir, "page_creations")
    return rings.compute_ring_distances(
        page_creations, read_table(spark, data_dir, "page_reviews")
    )


def spam_page_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a spam classifier on moderator reviews and score the pages from the last six hours."""
    pages = get_latest_records(
        read_table(spark, data_dir, "page_creations"), PAGES_BY_ID
    )
    return score_latest_pages(pages, read_table(spark, data_dir, "page_reviews"))
