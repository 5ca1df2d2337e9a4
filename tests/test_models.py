"""Tests for data leakage in the models and for their behaviour with insufficient training data.

Accuracy on held-out rows is measured in ``test_queries``.
"""

from __future__ import annotations

import math

import pytest

from foliowatch.analytics.editors import build_editor_profiles
from foliowatch.models.bot_accounts import build_account_features, score_accounts
from foliowatch.models.forecast import backtest_last_day
from foliowatch.models.scoring import DEFAULT_SCORE
from foliowatch.models.segments import segment_editors
from foliowatch.models.spam_pages import score_latest_pages
from foliowatch.schemas import INPUT_SCHEMAS
from tests.support.compare import collect_sorted_rows
from tests.support.rows import (
    NOON,
    at,
    deliveries,
    make_dataframe,
    page,
    make_stored_events,
)

DAY = 24 * 60
# Synthetic advertisement text.
SPAM_TITLE = "Cheap pills at http://shop.example"


def make_user_pages(user_name, is_bot, gap_seconds):
    return [
        page(at(0, gap_seconds * i), user_name=user_name, user_is_bot=is_bot)
        for i in range(10)
    ]


def compute_spam_scores(spark, labels):
    pages = [
        page(event_time, page_id=f"{age} {kind}", page_title=title)
        for age, event_time in (("old", at(-DAY)), ("new", NOON))
        for kind, title in (("spam", SPAM_TITLE), ("plain", None))
    ]
    reviews_df = make_dataframe(
        spark,
        [(page_id, NOON, label) for page_id, label in labels.items()],
        INPUT_SCHEMAS["page_reviews"],
    )
    return dict(
        collect_sorted_rows(
            score_latest_pages(deliveries(spark, pages), reviews_df),
            "page_id",
            "spam_score",
        )
    )


def test_held_out_labels_do_not_affect_spam_scores(spark):
    training_labels = {"old spam": True, "old plain": False}
    scores = compute_spam_scores(spark, training_labels)
    assert scores["new spam"] > 0.5 > scores["new plain"]
    assert compute_spam_scores(
        spark, training_labels | {"new spam": False, "new plain": True}
    ) == pytest.approx(scores)


def test_single_class_labels_yield_default_score(spark):
    assert set(
        compute_spam_scores(spark, {"old spam": True, "old plain": None}).values()
    ) == {DEFAULT_SCORE}


def test_bot_score_depends_on_creation_rate_not_name_or_flag(spark):
    history_df = make_stored_events(
        spark, make_user_pages("FastBot", True, 1) + make_user_pages("ada", False, 900)
    )
    live_df = deliveries(
        spark,
        make_user_pages("ada", False, 1)
        + make_user_pages("OtherBot", True, 1)
        + make_user_pages("FastBot", True, 900),
    )
    scores = dict(
        collect_sorted_rows(
            score_accounts(history_df, live_df), "user_name", "bot_score"
        )
    )
    assert scores["ada"] == pytest.approx(scores["OtherBot"])
    assert scores["ada"] > 0.5 > scores["FastBot"]


def test_forecast_captures_daily_seasonality_without_leaking_target_day(spark):
    def compute_forecast(pages):
        return dict(
            collect_sorted_rows(
                backtest_last_day(make_stored_events(spark, pages), at(6 * 60)),
                "hour",
                "forecast_pages",
            )
        )

    noon_peak_pages = [
        page(at(minute - days_ago * DAY))
        for days_ago in (1, 2, 3)
        for minute in range(20)
    ]
    expected = compute_forecast(noon_peak_pages)
    assert len(expected) == 24 and max(expected, key=expected.get) == NOON
    assert compute_forecast(
        noon_peak_pages + make_user_pages("bob", False, 1)
    ) == pytest.approx(expected)


def test_editors_with_identical_features_share_one_segment(spark):
    profiles_df = build_editor_profiles(
        make_stored_events(
            spark, make_user_pages("ada", False, 60) + make_user_pages("bob", None, 60)
        )
    )
    assert collect_sorted_rows(
        segment_editors(profiles_df), "user_name", "segment"
    ) == [("ada", 0), ("bob", 0)]


def test_account_features_use_exact_distinct_domain_count(spark):
    (account,) = build_account_features(
        deliveries(spark, [page(domain=str(i)) for i in range(100)])
    ).collect()
    assert account.features[1] == pytest.approx(math.log1p(100))
