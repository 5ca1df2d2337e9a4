"""Boundary tests for alert rule thresholds."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pytest

from foliowatch.analytics import bots, stories
from foliowatch.operators.components import find_min_reachable_nodes
from foliowatch.operators.windows import compute_check_watermarks, next_check_time
from foliowatch.scratch import materialize
from foliowatch.sources.tables import read_table
from foliowatch.streaming import alerts
from tests.support.compare import collect_sorted_rows
from tests.support.expected import assert_matches_sql
from tests.support.rows import NOON, at, deliveries, page


@pytest.mark.parametrize("alert", alerts.all_alerts(), ids=lambda alert: alert.name)
def test_alerts_match_declared_message_schema(spark, alert):
    alerts_df = alert.find(deliveries(spark, []))
    assert (
        ", ".join(f"{name} {data_type}" for name, data_type in alerts_df.dtypes)
        == alert.columns
    )


def test_spike_requires_three_times_mean_of_non_empty_slots(spark):
    def make_spike_pages(domain, peak_count):
        baseline_pages = [page(at(minute), domain=domain) for minute in (0, 20, 59.9)]
        return baseline_pages + [
            page(at(30), domain=domain, page_title=f"Peak {index}")
            for index in range(peak_count)
        ]

    events = deliveries(
        spark, make_spike_pages(None, 9) + make_spike_pages("almost", 8)
    )
    assert collect_sorted_rows(alerts.activity_spike().find(events)) == [
        (NOON, at(60), "activity_spike", None, 9, 3.0, 3.0, ["Peak 0", "Peak 8"])
    ]
    assert collect_sorted_rows(
        alerts.activity_spike(min_ratio=2.9).find(events), "domain"
    ) == [(None,), ("almost",)]


def test_burst_requires_five_occurrences_in_one_window(spark):
    events = [
        page(page_title="Storm STORM rain", domain="b"),
        page(at(5), page_title="the storm rain rain", domain=None),
        page(at(9, 59), page_title="storm storm rain", domain="a"),
        page(at(10), page_title="storm rain"),
        page(None, page_title="rain"),
        page(page_title=None),
    ]
    bursts = alerts.keyword_burst().find(deliveries(spark, events))
    samples = ["Storm STORM rain", "Storm STORM rain", "the storm rain rain"]
    assert collect_sorted_rows(bursts) == [
        (NOON, at(10), "keyword_burst", "storm", 5, ["a", "b"], samples)
    ]


def test_burst_returns_three_samples_for_duplicates_with_same_arrival_seq(spark):
    bursts = alerts.keyword_burst().find(
        deliveries(spark, [page(page_title="Storm", arrival_seq=7)] * 5)
    )
    assert collect_sorted_rows(bursts, "occurrences", "sample_pages") == [
        (5, ["Storm"] * 3)
    ]


def test_bot_share_percentage_excludes_null_bot_flags(spark):
    def make_minute_pages(minute, bot_count, human_count):
        return [
            page(at(minute), user_is_bot=is_bot)
            for is_bot in [True] * bot_count + [False] * human_count + [None]
        ]

    events = deliveries(
        spark,
        make_minute_pages(0, 1, 124)
        + make_minute_pages(1, 1, 123)
        + make_minute_pages(2, 0, 0),
    )
    assert collect_sorted_rows(alerts.bot_share().find(events)) == [
        (at(1), at(2), 1, 123, 0.81, "0.81%")
    ]
    assert collect_sorted_rows(alerts.bot_share(max_percent=80).find(events)) == []
    assert collect_sorted_rows(bots.compute_bot_metrics_per_minute(events))[-1] == (
        at(2),
        at(3),
        1,
        0,
        0,
        None,
        None,
    )


def test_flood_requires_more_than_fifty_bot_pages(spark):
    def make_bot_pages(name, last_is_bot):
        return [page(user_name=name, user_is_bot=True)] * 50 + [
            page(at(9), user_name=name, user_is_bot=last_is_bot)
        ]

    floods = alerts.bot_flood().find(
        deliveries(
            spark, make_bot_pages("over", True) + make_bot_pages("at limit", None)
        )
    )
    assert collect_sorted_rows(floods) == [(NOON, at(10), "over", 51)]


def test_high_severity_requires_high_page_rate_or_new_account_on_multiple_domains(
    spark,
):
    def make_account_pages(name, is_bot, edit_count, domains):
        times = [NOON] * (len(domains) - 1) + [at(4)]
        fields = {
            "user_name": name,
            "user_is_bot": is_bot,
            "user_edit_count": edit_count,
        }
        return [
            page(time, domain=domain, **fields)
            for time, domain in zip(times, domains, strict=True)
        ]

    events = [
        *make_account_pages("hasty", False, 500, ["a"] * 11),
        *make_account_pages("at limit", False, 500, ["a"] * 10),
        *make_account_pages("no flag", None, 500, ["a"] * 11),
        *make_account_pages("new bot", True, 2, ["a", "b"]),
        *make_account_pages("experienced", False, 3, ["a", "b"]),
        *make_account_pages("guest", False, None, ["a", "b"]),
        *make_account_pages("one domain", False, 0, ["a", None]),
    ]
    assert collect_sorted_rows(alerts.spam_high().find(deliveries(spark, events))) == [
        (NOON, at(5), "hasty", False, 11, 1, 500, "high"),
        (NOON, at(5), "new bot", True, 2, 2, 2, "high"),
    ]


@pytest.mark.parametrize(
    "start",
    [-2, 30, 356],
    ids=["across noon", "inside a block of panes", "across 18:00"],
)
def test_high_edit_count_in_low_activity_minute_suppresses_window_alert(spark, start):
    cross_domain_pages = [
        page(at(start), domain=domain, user_edit_count=1) for domain in "ab"
    ]
    alerts_df = alerts.spam_high().find(
        deliveries(
            spark, [*cross_domain_pages, page(at(start + 4), user_edit_count=99)]
        )
    )
    assert collect_sorted_rows(alerts_df, "window_start") == [
        (at(start - offset),) for offset in (4, 3, 2, 1)
    ]


@pytest.mark.parametrize(
    "alert",
    [alerts.spam_high(max_pages=3), alerts.bot_flood(max_pages=3)],
    ids=["spam", "flood"],
)
def test_pruning_low_activity_accounts_preserves_provisional_alerts(
    spark, data_dirs, alert
):
    events = read_table(spark, data_dirs["sample"], "page_creations").withColumn(
        "check", next_check_time(60)
    )
    panes = alert.rule.panes(events, "check").join(
        compute_check_watermarks(events), "check"
    )
    pruned, unpruned = (
        collect_sorted_rows(
            rule.alerts(rule.running_windows(panes, alert.lateness_seconds), ["check"])
        )
        for rule in (alert.rule, replace(alert.rule, may_alert=None))
    )
    assert pruned and pruned == unpruned


def test_adjacent_flood_windows_merge_into_one_incident(spark):
    events = [
        page(at(minute), user_is_bot=True) for minute in (0, 19, 39) for _ in range(51)
    ]
    assert collect_sorted_rows(
        bots.find_flood_incidents(deliveries(spark, events))
    ) == [
        ("ada", at(-9), at(29), 20, 51, 102),
        ("ada", at(30), at(49), 10, 51, 51),
    ]


def test_keyword_cooccurrence_counts_both_short_and_long_titles(spark):
    padding = " ".join(f"filler{index}" for index in range(stories.LONG_TITLE_WORDS))
    titles = ["storm coast"] * 3 + [f"storm coast {padding}"] * 2
    titles += ["vote count"] * 4 + [f"vote {padding}", f"count {padding}"]
    clusters = stories.cluster_story_keywords(
        deliveries(spark, [page(page_title=title) for title in titles])
    )
    assert collect_sorted_rows(clusters) == [
        (NOON, "coast", 5, "coast", 2),
        (NOON, "storm", 5, "coast", 2),
    ]


def test_story_clusters_are_independent_of_long_title_threshold(spark, data_dirs):
    events = read_table(spark, data_dirs["awkward"], "page_creations")
    clusters = stories.cluster_story_keywords(events, long_title_words=2)
    assert_matches_sql(
        "keyword_story_clusters", clusters.toArrow(), data_dirs["awkward"]
    )


def test_clusters_long_titles_without_materializing_all_keyword_pairs(
    spark, monkeypatch
):
    def materialize_spy(df, label):
        materialized[label] = materialize(df, label)
        return materialized[label]

    rng, materialized = random.Random(0), {}
    monkeypatch.setattr(stories, "materialize", materialize_spy)
    title_word_matrix = np.array(
        [[rng.random() < 0.5 for _ in range(1500)] for _ in range(30)], float
    )
    titles = [
        " ".join(f"w{word:04d}" for word in np.flatnonzero(row))
        for row in title_word_matrix
    ]
    clusters = stories.cluster_story_keywords(
        deliveries(spark, [page(page_title=title) for title in titles])
    )

    cooccurrences = title_word_matrix.T @ title_word_matrix
    word_counts = title_word_matrix.sum(axis=0)
    edges = np.array(
        np.nonzero(
            np.triu(
                (cooccurrences >= 5)
                & (5 * cooccurrences >= np.maximum.outer(word_counts, word_counts)),
                1,
            )
        )
    )
    component_ids = find_min_reachable_nodes(edges, 1500)
    assert collect_sorted_rows(clusters, "keyword", "story_id") == [
        (f"w{n:04d}", f"w{component_ids[n]:04d}") for n in np.unique(edges)
    ]
    assert (
        materialized["likely-links"].count() + materialized["keyword-pairs"].count()
        < 20 * 1500
        < edges.shape[1] / 20
    )
