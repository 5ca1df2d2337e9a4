"""Tests that provisional keyword alerts shuffle few titles and detect every burst. The random words are synthetic."""

from __future__ import annotations

import random

import pytest

from foliowatch.sources.tables import stream_folder
from foliowatch.streaming import alerts, provisional
from foliowatch.streaming.runner import RunMode, StreamRunner
from tests.support.compare import collect_sorted_rows
from tests.support.rows import at, deliveries, page
from tests.support.shuffles import measure_shuffle_bytes

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def run(spark, workspace, tmp_path):
    """Provide a function that appends pages, processes them, and returns all alerts so far and the shuffle bytes."""
    alert = alerts.keyword_burst()
    input_path = str(tmp_path / "input")

    def run_catch_up():
        with StreamRunner(workspace, RunMode.CATCH_UP) as runner:
            provisional.start_provisional(
                runner, stream_folder(spark, input_path, "page_creations"), alert
            )
        return provisional.read_provisional_alerts(workspace, alert)

    def append_and_run(pages):
        deliveries(spark, pages).coalesce(1).write.mode("append").parquet(input_path)
        return measure_shuffle_bytes(spark, run_catch_up)

    return append_and_run


def test_titles_of_rare_keywords_are_not_shuffled(run):
    rng = random.Random(1)
    titles = [" ".join(rng.randbytes(100).hex() for _ in range(5)) for _ in range(500)]
    burst_pages = [page(at(minute), page_title="comet") for minute in range(6)]
    alerts_df, shuffle_bytes = run(
        [
            *(page(page_title=title) for title in titles),
            *burst_pages,
            page(at(30)),
            page(at(31)),
        ]
    )
    assert collect_sorted_rows(alerts_df, "alert_time", "keyword", "occurrences") == [
        (at(5), "comet", 5),
        (at(6), "comet", 6),
    ]
    assert shuffle_bytes < sum(map(len, titles)) / 4


def test_samples_are_shuffled_only_twice(run):
    rng = random.Random(2)
    titles = [f"topic{i // 5} {rng.randbytes(1000).hex()}" for i in range(500)]
    pages = [page(at(i % 5), page_title=title) for i, title in enumerate(titles)]
    alerts_df, shuffle_bytes = run([*pages, page(at(30)), page(at(31))])
    assert collect_sorted_rows(alerts_df, "keyword", "occurrences") == sorted(
        (f"topic{i}", 5) for i in range(100)
    )
    assert shuffle_bytes < 2.6 * sum(map(len, titles))


@pytest.mark.parametrize(
    "broadcast_checks", [0, 1000], ids=["salted clocks", "broadcast clocks"]
)
def test_detects_keyword_burst_spread_across_batches(
    run, monkeypatch, broadcast_checks
):
    monkeypatch.setattr(provisional, "MAX_BROADCAST_KEYS", broadcast_checks)
    pages = [
        page(at(minute), page_title=f"comet {minute}", arrival_seq=minute)
        for minute in range(5)
    ]
    run(pages[:3])
    alerts_df, _ = run(
        [
            *pages[3:],
            page(at(30)),
            page(at(5), page_title="comet", arrived_at=at(31)),
            page(at(32)),
        ]
    )
    assert collect_sorted_rows(alerts_df, "alert_time", "occurrences") == [(at(5), 5)]
    assert alerts_df.first()["sample_pages"] == ["comet 0", "comet 1", "comet 2"]
