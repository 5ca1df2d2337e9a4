"""Tests for live streams: late data, state eviction, provisional alerts and failure handling."""

from __future__ import annotations

import json
from collections import Counter
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, size

from foliowatch import schemas
from foliowatch.analytics.bots import compute_bot_metrics_per_minute
from foliowatch.scratch import new_scratch_path
from foliowatch.sinks.topics import FolderTopics
from foliowatch.sources.messages import encode_event_message
from foliowatch.sources.tables import stream_folder, stream_table
from foliowatch.streaming import (
    alerts,
    heavy_keywords,
    ingest,
    moderation,
    novelty,
    provisional,
    sessions,
    tables,
)
from foliowatch.streaming.application import (
    DeliveryStreams,
    start_alerts,
    start_application,
)
from foliowatch.streaming.runner import RunMode, StreamRunner, restore_event_times
from tests.support.compare import collect_sorted_rows
from tests.support.crashes import delete_last_batches, delete_last_commits
from tests.support.rows import NOON, at, deliveries, make_dataframe, page

WATERMARKED_JOBS = {
    "language_activity": tables.start_language_activity,
    **{
        alert.name: alert.start
        for alert in alerts.all_alerts()
        if alert.rule and not alert.needs_table
    },
}


@pytest.fixture
def run(spark, workspace, tmp_path):
    """Provide a function that appends pages to the input and runs a job until it has processed them."""

    def append_and_run(start_job, pages, mode=RunMode.CATCH_UP):
        deliveries(spark, pages).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "input")
        )
        with StreamRunner(workspace, mode) as runner:
            start_job(
                runner, stream_folder(spark, str(tmp_path / "input"), "page_creations")
            )
        return runner

    return append_and_run


def read_pane_state(workspace, query_name):
    latest_batch_path = max(
        Path(workspace.progress_path(f"{query_name}-panes")).glob("batch=*")
    )
    return workspace.spark.read.parquet(str(latest_batch_path)).filter(
        "pane IS NOT NULL"
    )


def count_removed_state_rows(runner):
    (query,) = runner.queries.values()
    return sum(
        operator.numRowsRemoved
        for progress in query.recentProgress
        for operator in progress.stateOperators
    )


def test_minute_window_is_written_after_allowed_lateness_and_never_updated(
    run, workspace
):
    def read_metrics():
        return collect_sorted_rows(
            workspace.table(schemas.BOT_ACTIVITY_METRICS).read(),
            "window_start",
            "human_count",
        )

    run(tables.start_bot_metrics, [page(), page(at(1, 59))])
    assert read_metrics() == []
    runner = run(tables.start_bot_metrics, [page(at(0, 30)), page(at(2))])
    assert read_metrics() == [(NOON, 2)]
    assert count_removed_state_rows(runner) == 1
    run(tables.start_bot_metrics, [page(at(0, 45)), page(at(3))])
    assert read_metrics() == [(NOON, 2), (at(1), 1)]


def test_rows_ignored_by_alert_still_advance_watermark(run, workspace):
    flood_alert = alerts.bot_flood(max_pages=0)
    run(flood_alert.start, [page(user_is_bot=True), page(at(11))])
    assert collect_sorted_rows(flood_alert.read(workspace)) == [
        (at(-9), at(1), "ada", 1)
    ]


def test_sliding_windows_close_in_order_and_retain_closed_panes(run, workspace):
    alert = alerts.spam_high()

    def run_and_read_alerts(pages):
        run(alert.start, pages)
        delete_last_commits(workspace)
        return collect_sorted_rows(
            alert.read(workspace), "window_start", "total_pages_created"
        )

    assert run_and_read_alerts([page(at(10))] * 6 + [page(at(13))] * 4) == []
    assert run_and_read_alerts([page(at(12)), page(at(16), user_name="bob")]) == [
        (at(9), 11)
    ]
    assert run_and_read_alerts([page(at(17), user_name="bob")]) == [
        (at(9), 11),
        (at(10), 11),
    ]


def test_trends_span_multi_day_gaps_and_are_corrected_by_late_rows(run, workspace):
    gap_minutes = 3 * 24 * 60
    run(tables.start_language_activity, [page()] * 5, RunMode.BACKLOG_PART)
    run(
        tables.start_language_activity,
        [page(at(gap_minutes))] * 2 + [page(at(gap_minutes + 5))],
        RunMode.BACKLOG_PART,
    )
    table = workspace.table(schemas.LANGUAGE_ACTIVITY)
    assert collect_sorted_rows(table.read(), "window_start", "trend") == [
        (NOON, 0),
        (at(gap_minutes), -3),
        (at(gap_minutes + 5), -1),
    ]
    run(tables.start_language_activity, [page(at(60))], RunMode.BACKLOG_PART)
    assert [
        trend for _, trend in collect_sorted_rows(table.read(), "window_start", "trend")
    ] == [0, -4, 1, -1]


def test_provisional_alerts_are_emitted_before_windows_close(spark, run, workspace):
    baseline_pages = [page(at(minute)) for minute in (0, 5, 10)]
    burst_pages = [
        page(at(15), page_title="Storm", user_is_bot=is_bot)
        for is_bot in [True] * 51 + [False] * 11
    ]
    pages = [*baseline_pages, *burst_pages, page(at(16))]
    run(
        lambda runner, df: start_alerts(
            runner, DeliveryStreams(df, df), alerts.all_alerts()
        ),
        pages,
    )
    topic_paths = [
        workspace.topics.path(topic)
        for topic in (alerts.NEWS_TOPIC, alerts.BOT_TOPIC, alerts.SPAM_TOPIC)
    ]
    messages = [
        (row.producer, json.loads(row.value))
        for path in topic_paths
        for row in spark.read.text(path).collect()
    ]
    expected_producers = {
        f"provisional_{alert.name}" for alert in alerts.all_alerts() if alert.rule
    }
    assert {
        producer
        for producer, message in messages
        if message["alert_time"] < message["window"]["end"]
    } == expected_producers
    assert all(message["provisional"] for _, message in messages)


def test_provisional_burst_is_reemitted_as_it_grows_and_then_evicted(run, workspace):
    alert = alerts.keyword_burst()
    start_job = partial(provisional.start_provisional, alert=alert)
    run(start_job, [page(page_title="Storm")] * 5 + [page(at(2), page_title="Storm")])
    run(start_job, [page(at(2, 30), page_title="Storm"), page(at(20)), page(at(21))])
    emitted_alerts = collect_sorted_rows(
        provisional.read_provisional_alerts(workspace, alert),
        "alert_time",
        "occurrences",
        "sample_pages",
    )
    assert emitted_alerts == [(at(1), 5, ["Storm"] * 3), (at(3), 7, ["Storm"] * 3)]
    assert {
        keyword
        for (keyword,) in collect_sorted_rows(
            read_pane_state(workspace, f"provisional_{alert.name}"), "keyword"
        )
    } == {"plain"}


def test_keyword_state_stays_bounded_and_is_evicted(run, workspace):
    def read_state_sizes():
        return collect_sorted_rows(
            read_pane_state(workspace, alert.name).select(
                "keyword", size("samples"), size("domains")
            )
        )

    alert = alerts.keyword_burst()
    pages = [page(page_title="storm coast")] * 5
    run(alert.start, pages)
    assert read_state_sizes() == [("coast", 3, 1), ("storm", 3, 1)]
    run(alert.start, pages * 100)
    assert read_state_sizes() == [("coast", 3, 1), ("storm", 3, 1)]
    run(alert.start, [page(at(20), page_title=None)])
    run(alert.start, pages)
    assert read_state_sizes() == []
    assert collect_sorted_rows(alert.read(workspace), "keyword", "occurrences") == [
        ("coast", 505),
        ("storm", 505),
    ]


@pytest.mark.parametrize("start", WATERMARKED_JOBS.values(), ids=WATERMARKED_JOBS)
def test_expired_state_is_evicted(run, start):
    assert (
        count_removed_state_rows(run(start, [page(user_is_bot=True), page(at(180))]))
        > 0
    )


def test_flood_update_is_logged_only_when_count_increases(run, workspace):
    def make_bot_page(minute):
        return page(at(minute), user_is_bot=True)

    start_job = partial(provisional.start_flood_updates, lateness=None)
    run(start_job, [make_bot_page(0)] * 50 + [make_bot_page(9)])
    delete_last_commits(workspace)
    run(start_job, [page(at(9))])
    run(start_job, [make_bot_page(9)])
    log_df = provisional.flood_update_log(workspace).read()
    assert collect_sorted_rows(log_df, "window_start", "bot_pages") == [
        (NOON, 51),
        (NOON, 52),
    ]


def test_redelivery_is_dropped_even_with_lower_arrival_seq(run, workspace):
    run(
        novelty.start_redelivery_filter,
        [page(page_id="x", arrival_seq=9), page(page_id="x", arrival_seq=8)],
    )
    run(
        novelty.start_redelivery_filter,
        [page(page_id="x"), page(page_id=None), page(page_id=None)],
    )
    assert collect_sorted_rows(
        novelty.unique_deliveries(workspace).read(), "arrival_seq"
    ) == [(1,), (2,), (8,)]


def test_session_continues_across_gap_of_exactly_30_minutes(run, workspace):
    run(
        sessions.start_editor_sessions,
        [page(), page(at(60, 0.001))],
        RunMode.BACKLOG_PART,
    )
    run(
        sessions.start_editor_sessions,
        [page(at(30), domain=None, user_is_bot=True)],
        RunMode.BACKLOG,
    )
    assert collect_sorted_rows(sessions.read_editor_sessions(workspace)) == [
        ("ada", NOON, at(30), 2, 1, 1),
        ("ada", at(60, 0.001), at(60, 0.001), 1, 0, 1),
    ]


def test_alert_outcome_waits_for_review_watermark_to_pass_deadline(
    spark, run, workspace, tmp_path
):
    def run_and_read_outcomes(pages, reviews):
        reviews_path = str(tmp_path / "reviews")
        make_dataframe(
            spark, reviews, schemas.INPUT_SCHEMAS["page_reviews"]
        ).write.mode("append").parquet(reviews_path)
        run(
            partial(
                moderation.start_review_matching,
                reviews=stream_folder(spark, reviews_path, "page_reviews"),
            ),
            pages,
        )
        return collect_sorted_rows(
            moderation.alert_outcomes(workspace).read(),
            "page_id",
            "reviewed_at",
            "outcome",
        )

    link_pages = [
        page(page_id=page_id, page_title="see http://shop.example") for page_id in "abc"
    ]
    assert (
        run_and_read_outcomes([*link_pages, page(at(300))], [("a", at(10), False)])
        == []
    )
    later_reviews = [
        ("a", at(20), True),
        ("b", at(60), False),
        ("b", at(60), True),
        ("c", at(62), True),
    ]
    expected = [
        ("a", at(10), "dismissed"),
        ("b", at(60), "confirmed"),
        ("c", None, "unreviewed"),
    ]
    # Each call restarts the query, after which the watermark advances only once both streams have received a row.
    assert run_and_read_outcomes([], later_reviews) == []
    assert run_and_read_outcomes([page(at(301))], [("d", at(63), True)]) == expected


def test_live_application_tolerates_future_dated_event(spark, workspace, tmp_path):
    topic_path = tmp_path / "topic"
    metrics_table = workspace.table(schemas.BOT_ACTIVITY_METRICS)
    topic_path.mkdir()
    with StreamRunner(workspace, RunMode.LIVE) as runner:
        start_application(
            runner,
            stream_folder(spark, str(topic_path), "page_messages"),
            max_lead_seconds=3600,
        )
        for pages in (
            [page(), page(at(10**6), arrived_at=NOON, page_id="ahead")],
            [page(at(0, 30)), page(at(5))],
        ):
            messages_df = deliveries(spark, pages).select(
                "arrival_seq", "arrived_at", encode_event_message().cast("binary")
            )
            messages_df.toDF("message_seq", "appended_at", "payload").coalesce(
                1
            ).write.mode("append").parquet(str(topic_path))
            runner.settle()
        runner.stop()
    assert collect_sorted_rows(metrics_table.read(), "window_start", "human_count") == [
        (NOON, 2)
    ]
    assert collect_sorted_rows(
        ingest.read_deliveries(workspace, ingest.HELD_DELIVERIES), "dt"
    ) == [(at(10**6),)]
    assert all(
        (at(10**6),) in collect_sorted_rows(workspace.table(layout).read(), "dt")
        for layout in schemas.PAGE_TABLES
    )
    assert "provisional_bot_share_alerts" in runner.queries


def test_feed_relay_publishes_same_messages_as_feed_ingest(
    spark, workspace, data_dirs, tmp_path
):
    broker = FolderTopics(spark, str(tmp_path / "broker"))
    feed_df = stream_table(spark, data_dirs["awkward"], "feed_events")
    with StreamRunner(workspace, RunMode.CATCH_UP, topics=broker) as runner:
        ingest.start_feed_ingest(runner, feed_df)
        ingest.start_feed_relay(runner, feed_df)
    ingested_df = ingest.read_new_pages(workspace).select(col("payload").cast("string"))
    assert (
        collect_sorted_rows(broker.read(ingest.PAGES_TOPIC, "feed_relay"))
        == collect_sorted_rows(ingested_df)
        != []
    )


def test_keyword_summary_is_bounded_and_idempotent_on_batch_replay(run, workspace):
    exact_counts = Counter()
    start_job = partial(heavy_keywords.start_keyword_summary, counters=10)
    for batch_index in range(3):
        words = (
            ["heavy"] * 40
            + [f"burst{batch_index}"] * 15
            + [f"rare{batch_index}-{i}" for i in range(45)]
        )
        exact_counts.update(words)
        run(start_job, [page(page_title=word) for word in words])
        delete_last_commits(workspace)
    assert (
        heavy_keywords.keyword_summary(workspace)
        .load()
        .select(size("counters"))
        .first()[0]
        <= 10
    )
    ((keyword, estimate, total),) = collect_sorted_rows(
        heavy_keywords.read_heavy_keywords(workspace, one_in=4)
    )
    assert (keyword, total) == ("heavy", 300)
    assert exact_counts["heavy"] <= estimate <= exact_counts["heavy"] + total / 10


def test_micro_batches_clean_up_scratch_tables(spark, run):
    scratch_dir = Path(new_scratch_path(spark, "probe").removeprefix("file:")).parent
    paths_before = set(scratch_dir.glob("*"))
    run(tables.start_top_authors, [page()])
    assert set(scratch_dir.glob("*")) == paths_before


def test_sink_failure_stops_all_queries_and_propagates_error(spark, workspace):
    def raise_sink_error(batch_df, batch_id):
        raise OSError("the sink is gone")

    rate_df = spark.readStream.format("rate").load()
    with pytest.raises(StreamingQueryException, match="the sink is gone"), StreamRunner(
        workspace, RunMode.LIVE
    ) as runner:
        runner.to_writer("healthy", rate_df, lambda batch_df, batch_id: None)
        runner.to_writer("broken", rate_df, raise_sink_error)
    assert not any(query.isActive for query in runner.queries.values())


def test_backlog_closes_pending_windows_on_restart_after_crash(
    spark, workspace, tmp_path
):
    deliveries(spark, [page()]).write.parquet(str(tmp_path / "input"))

    def run_and_collect_closed_windows():
        closed_windows = []
        with StreamRunner(workspace, RunMode.BACKLOG) as runner:
            events_df = stream_folder(spark, str(tmp_path / "input"), "page_creations")
            metrics_df = restore_event_times(
                compute_bot_metrics_per_minute(
                    runner.with_closing_windows("minutes", events_df, "1 minute")
                ),
                "window_start",
            )
            runner.to_writer(
                "minutes",
                metrics_df,
                lambda batch_df, batch_id: closed_windows.extend(
                    collect_sorted_rows(batch_df, "window_start")
                ),
            )
        return closed_windows

    assert run_and_collect_closed_windows() == [(NOON,)]
    delete_last_batches(workspace)
    assert run_and_collect_closed_windows() == [(NOON,)]
    assert run_and_collect_closed_windows() == []


def test_reopening_closed_windows_raises(run):
    run(tables.start_bot_metrics, [page()], RunMode.BACKLOG)
    with pytest.raises(ValueError, match="has ended"):
        run(tables.start_bot_metrics, [page()], RunMode.CATCH_UP)
    with pytest.raises(RuntimeError, match="dropped rows"):
        run(tables.start_bot_metrics, [page()], RunMode.BACKLOG)


@pytest.mark.parametrize("mode", [RunMode.BACKLOG, RunMode.CATCH_UP])
def test_pre_epoch_events_are_counted(run, workspace, mode):
    run(tables.start_bot_metrics, [page(), page(NOON.replace(year=1904))], mode)
    assert collect_sorted_rows(
        workspace.table(schemas.BOT_ACTIVITY_METRICS).read(), "window_start"
    )[0] == (NOON.replace(year=1904),)
