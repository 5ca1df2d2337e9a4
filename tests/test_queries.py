"""End-to-end tests for every built-in query on realistic, edge-case and empty datasets."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from foliowatch.plans import expected_sql
from foliowatch.schemas import EVENT_FIELDS
from foliowatch.session import settings
from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)
from tests.support.expected import QUERIES, assert_matches_sql
from tests.support.parallel import computed_ahead
from tests.support.sessions import LARGE_DATA_SETTINGS

DATASETS = ("sample", "awkward", "empty")
# Only the large dataset has enough holdout rows to evaluate every model.
MODEL_DATASETS = (*DATASETS, "large")
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if expected_sql(query)]
# These two vectorized NumPy graph functions are the only Python code that runs on executors.
ARROW_FUNCTION_PATTERN = r"\b(to_stars|_relax)\("
PRE_EPOCH_QUERIES = [
    *(
        f"stream_{kind}_alerts"
        for kind in (
            "activity_spike",
            "keyword_burst",
            "bot_share",
            "bot_flood",
            "spam_high",
        )
    ),
    *(
        "stream_bot_activity_metrics",
        "stream_language_activity",
        "stream_editor_sessions",
        "stream_hourly_top_authors",
    ),
    *(
        "stream_spam_alert_cooldown",
        "bot_alert_topic_messages",
        "stream_restart_recovery",
        "stream_late_row_cutoff",
    ),
]


class QueryResult(NamedTuple):
    rows: pa.Table
    plan: str
    data_dir: str

    def input(self, table: str) -> list[dict]:
        return run_sql(self.data_dir, f"SELECT * FROM {table}").to_pylist()


@pytest.fixture(scope="module")
def written_plans():
    """Capture the physical plan of every write, since streaming and materialized queries execute there."""
    plans = []

    def with_plan_capture(write):
        def capture_and_write(writer, *args, **options):
            plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
            return write(writer, *args, **options)

        return capture_and_write

    with pytest.MonkeyPatch.context() as patch:
        for method in ("save", "parquet", "text"):
            patch.setattr(
                DataFrameWriter,
                method,
                with_plan_capture(getattr(DataFrameWriter, method)),
            )
        yield plans


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dirs, written_plans):
    def run_query(session, name, data):
        with settings(session, LARGE_DATA_SETTINGS if data == "awkward" else {}):
            result_df = QUERIES[name](session, data_dirs[data])
            return QueryResult(
                result_df.toArrow(), get_physical_plan(result_df), data_dirs[data]
            )

    with computed_ahead(request, spark, run_query, "name", "data") as futures:
        yield futures


@pytest.fixture
def outcome(outcomes, name, data):
    return outcomes[name, data].result()


def of(*names, on=DATASETS):
    return pytest.mark.parametrize(
        ("name", "data"), [(name, data) for name in names for data in on]
    )


def keywords(title):
    words = (title or "").lower().split(" ")
    return [
        word
        for word in words
        if len(word) >= 3 and word not in ("the", "file", "and", "out")
    ]


def area_under_curve(rows, label_col, score_col):
    positive, negative = (
        [row[score_col] for row in rows if row[label_col] is value]
        for value in (True, False)
    )
    assert min(len(positive), len(negative)) >= 30
    return (np.sign(np.subtract.outer(positive, negative)).mean() + 1) / 2


@of(*QUERIES_WITH_SQL)
def test_result_matches_sql(name, outcome):
    assert_matches_sql(name, outcome.rows, outcome.data_dir)


@of(*QUERIES, on=["sample", "awkward"])
def test_returns_rows_without_cross_joins_or_python_udfs(outcome, written_plans):
    assert outcome.rows.num_rows > 0
    # Queries run concurrently, so each test checks all write plans captured since the previous test.
    for plan in [
        outcome.plan,
        *(written_plans.pop() for _ in range(len(written_plans))),
    ]:
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan
        ), plan
        assert all(
            re.search(ARROW_FUNCTION_PATTERN, line)
            for line in plan.splitlines()
            if "InArrow" in line
        ), plan


@of(*PRE_EPOCH_QUERIES, on=["awkward"])
def test_includes_pre_epoch_events(outcome):
    assert any(
        isinstance(value, datetime) and value.year == 1969
        for row in collect_sorted_rows(outcome.rows)
        for value in row
    )


@of("serve_pages_by_domain", "serve_hourly_report", on=["sample"])
def test_exploded_requests_are_not_broadcast(outcome):
    exchanges = re.findall(r"\) (\w*Exchange)\nInput .*request_id", outcome.plan)
    assert set(exchanges) == {"Exchange"}


@of("stream_keyword_burst_alerts")
def test_burst_alerts_sample_titles_from_three_distinct_occurrences(outcome):
    title_counts = defaultdict(Counter)
    for row in outcome.input("page_creations"):
        for word in keywords(row["page_title"]) if row["dt"] else ():
            title_counts[row["dt"].timestamp() // 600, word][row["page_title"]] += 1
    for alert in outcome.rows.to_pylist():
        assert len(alert["sample_pages"]) == 3
        assert (
            Counter(alert["sample_pages"])
            <= title_counts[alert["window_start"].timestamp() // 600, alert["keyword"]]
        )


@of("bot_alert_topic_messages")
def test_bot_alert_messages_contain_window_and_metrics(outcome):
    for alert in outcome.rows.to_pylist():
        message = json.loads(alert["message"])
        window = {
            bound: datetime.fromisoformat(text)
            for bound, text in message.pop("window").items()
        }
        duration = timedelta(minutes=10 if alert["kind"] == "flood" else 1)
        assert window == {
            "start": alert["window_start"],
            "end": alert["window_start"] + duration,
        }
        if alert["kind"] == "flood":
            assert message == {
                key: alert[key]
                for key in ("user_name", "bot_pages")
                if alert[key] is not None
            }
        else:
            assert set(message) == {
                "bot_count",
                "human_count",
                "bot_activity",
                "bot_activity_percentage",
            }
            assert message["bot_activity_percentage"] == f"{message['bot_activity']}%"


@of("export_history_messages")
def test_exported_messages_round_trip_to_stored_rows(outcome):
    stored_by_key = {
        (row["user_name"], row["dt"]): row for row in outcome.input("page_events")
    }
    for row in outcome.rows.to_pylist():
        message = json.loads(row["message"])
        assert set(message) == set(EVENT_FIELDS) and message["dt"].endswith("Z")
        assert len(row["message"].splitlines()) == 1
        message["dt"] = datetime.fromisoformat(message["dt"])
        assert message == {
            **stored_by_key.pop((row["user_name"], row["dt"])),
            "user_edit_count": None,
        }
        assert row["event_day"] == message["dt"].date()
    assert not stored_by_key


@of("approx_heavy_keywords")
def test_finds_all_heavy_hitter_keywords_within_error_bound(outcome):
    counts = Counter(
        word
        for row in outcome.input("page_creations")
        for word in keywords(row["page_title"])
    )
    total = counts.total()
    for keyword, estimate, total_words in collect_sorted_rows(outcome.rows):
        assert total_words == total
        assert abs(estimate - counts[keyword]) <= total / 2000 <= counts[keyword]
    assert {word for word in counts if counts[word] >= total / 1000} <= set(
        outcome.rows["keyword"].to_pylist()
    )


@of("approx_delay_quantiles")
def test_delay_quantile_rank_error_is_within_half_a_percent(outcome):
    delays = defaultdict(list)
    for row in outcome.input("page_creations"):
        if row["dt"]:
            delays[row["domain"]].append(
                (row["arrived_at"] - row["dt"]).total_seconds()
            )
    assert outcome.rows.num_rows == len(delays)
    for domain, count, *estimates, max_delay in collect_sorted_rows(outcome.rows):
        sorted_delays = sorted(delays[domain])
        assert (count, max_delay) == (len(sorted_delays), sorted_delays[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            low = max(1, math.floor((quantile - 0.005) * count))
            high = min(count, math.ceil((quantile + 0.005) * count))
            assert sorted_delays[low - 1] <= estimate <= sorted_delays[high - 1]


@of("bot_account_classifier", on=MODEL_DATASETS)
def test_bot_classifier_scores_active_accounts_and_meets_auc_threshold(outcome, data):
    accounts_sql = """
        SELECT user_name, count(*) AS page_count,
               count(*) FILTER (user_is_bot) > count(*) FILTER (NOT user_is_bot) AS flagged_bot
        FROM page_creations WHERE user_name IS NOT NULL AND dt IS NOT NULL GROUP BY user_name HAVING count(*) >= 5
    """
    assert_same_rows(
        outcome.rows.drop_columns("bot_score"), run_sql(outcome.data_dir, accounts_sql)
    )
    assert all(0 <= score <= 1 for score in outcome.rows["bot_score"].to_pylist())
    if data in ("sample", "large"):
        assert (
            area_under_curve(outcome.rows.to_pylist(), "flagged_bot", "bot_score")
            >= 0.9
        )


@of("spam_page_classifier", on=MODEL_DATASETS)
def test_spam_classifier_scores_holdout_pages_and_meets_auc_threshold(outcome, data):
    holdout_sql = """
        WITH pages AS (SELECT DISTINCT ON (page_id) * FROM page_creations WHERE page_id IS NOT NULL
                       ORDER BY page_id, arrival_seq DESC)
        SELECT page_id, (SELECT bool_or(is_spam) FROM page_reviews r WHERE r.page_id = pages.page_id) AS label
        FROM pages WHERE dt > (SELECT max(dt) - INTERVAL 6 HOUR FROM pages)
    """
    assert_same_rows(
        outcome.rows.drop_columns("spam_score"), run_sql(outcome.data_dir, holdout_sql)
    )
    assert all(0 <= score <= 1 for score in outcome.rows["spam_score"].to_pylist())
    if data == "large":
        assert area_under_curve(outcome.rows.to_pylist(), "label", "spam_score") >= 0.85


@of("editor_segments", on=MODEL_DATASETS)
def test_segments_cover_all_profiles_and_form_compact_clusters(outcome, data):
    profiles_sql = f"""
        SELECT user_name, total_pages, avg_gap_seconds, unique_domains, len(activity_hours) AS active_hours
        FROM ({expected_sql(QUERIES["editor_behavior_patterns"])})
    """
    assert_same_rows(
        outcome.rows.drop_columns("segment"), run_sql(outcome.data_dir, profiles_sql)
    )
    if data in ("sample", "large"):
        _, pages, gap, domains, hours, segment = (
            column.to_numpy() for column in outcome.rows.columns
        )
        features = np.column_stack(
            [np.log(pages), np.log1p(gap), np.log1p(domains), hours]
        )
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        assert set(segment) == set(range(5))
        distances = np.stack(
            [
                ((features - features[segment == k].mean(axis=0)) ** 2).sum(axis=1)
                for k in range(5)
            ]
        )
        assert (distances.argmin(axis=0) == segment).mean() >= 0.95
        assert np.choose(segment, distances).sum() <= 0.55 * (features**2).sum()


@of("domain_activity_forecast", on=MODEL_DATASETS)
def test_forecast_covers_holdout_day_and_beats_mean_baseline(outcome, data):
    baseline_sql = """
        WITH day AS (SELECT time_bucket(INTERVAL 1 HOUR, max(dt)) - INTERVAL 24 HOUR AS start FROM page_events),
        used AS (SELECT domain, time_bucket(INTERVAL 1 HOUR, dt) AS hour, (SELECT start FROM day) AS start
                 FROM page_events WHERE NOT user_is_bot AND domain IS NOT NULL),
        means AS (SELECT domain, start + to_hours(unnest(range(24))) AS hour,
                         count(*) / date_diff('hour', min(min(hour)) OVER (), start) AS forecast_pages
                  FROM used WHERE used.hour < start GROUP BY domain, start)
        SELECT hour, domain, count(start) AS actual_pages, forecast_pages
        FROM means LEFT JOIN used USING (hour, domain) GROUP BY ALL
    """
    baseline = run_sql(outcome.data_dir, baseline_sql)
    assert_same_rows(
        outcome.rows.drop_columns("forecast_pages"),
        baseline.drop_columns("forecast_pages"),
    )
    assert all(
        0 <= pages < math.inf for pages in outcome.rows["forecast_pages"].to_pylist()
    )
    if data in ("sample", "large"):
        model_error, baseline_error = (
            sum(
                (actual - forecast) ** 2
                for _, _, actual, forecast in collect_sorted_rows(table)
            )
            for table in (outcome.rows, baseline)
        )
        assert model_error < (0.85 if data == "large" else 1) * baseline_error
