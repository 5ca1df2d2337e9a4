"""Tests that storing and serving pages keeps shuffle and storage sizes low. The random titles and IDs are synthetic."""

from __future__ import annotations

import random
import uuid
from pathlib import Path

import pytest

from foliowatch import schemas
from foliowatch.operators.ranges import first_in_ranges
from foliowatch.sources.tables import stream_folder
from foliowatch.streaming.runner import RunMode, StreamRunner
from foliowatch.streaming.tables import start_page_upserts
from tests.support.compare import collect_sorted_rows
from tests.support.rows import deliveries, make_dataframe, page, page_id
from tests.support.shuffles import measure_shuffle_bytes

pytestmark = pytest.mark.usefixtures("as_if_large")

RANGE_SCHEMA = "span bigint, key string, low bigint, high bigint, at_most int"


@pytest.fixture
def titles():
    rng = random.Random(1)
    return [rng.randbytes(500).hex() for _ in range(1000)]


def test_backlog_shuffles_only_pages_with_duplicate_keys(
    spark, workspace, tmp_path, titles
):
    pages = [
        page(page_id=page_id(i % 990), page_title=title)
        for i, title in enumerate(titles)
    ]
    deliveries(spark, [*pages, page(page_id=None)]).write.parquet(
        str(tmp_path / "input")
    )

    def upsert_pages():
        with StreamRunner(workspace, RunMode.BACKLOG) as runner:
            stream_df = stream_folder(spark, str(tmp_path / "input"), "page_creations")
            start_page_upserts(runner, stream_df, schemas.PAGES_BY_ID)

    _, shuffle_bytes = measure_shuffle_bytes(spark, upsert_pages)
    latest_titles = {event["page_id"]: event["page_title"] for event in pages}
    assert collect_sorted_rows(
        workspace.table(schemas.PAGES_BY_ID).read(), "page_id", "page_title"
    ) == sorted(latest_titles.items())
    assert shuffle_bytes < sum(map(len, titles)) / 4


def test_first_in_ranges_does_not_shuffle_unused_columns(spark, titles):
    rows = [("a", i // 10, i, title) for i, title in enumerate(titles)]
    points_df = make_dataframe(
        spark, rows, "key string, position bigint, id bigint, title string"
    )
    ranges_df = make_dataframe(spark, [(0, "a", 5, 50, 15)], RANGE_SCHEMA)
    result_rows, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: collect_sorted_rows(
            first_in_ranges(points_df, ranges_df, ["key"], ["id"]).select(
                "row_no", "id"
            )
        ),
    )
    assert result_rows == list(enumerate(range(50, 65), 1))
    assert shuffle_bytes < sum(map(len, titles)) / 4


@pytest.mark.parametrize("at_most", [3, None])
def test_first_in_ranges_handles_many_points_at_same_position(spark, at_most):
    rows = [
        ("a", 0, 0),
        *(("a", 1, i) for i in range(1, 50)),
        ("a", 2, 50),
        ("a", 3, 51),
    ]
    points_df = make_dataframe(spark, rows, "key string, position bigint, id bigint")
    ranges_df = make_dataframe(
        spark, [(0, "a", 0, 3, at_most), (1, "a", 2, 3, 3)], RANGE_SCHEMA
    )
    expected_first_range = [(0, i + 1, i) for i in range(52)][:at_most]
    result_df = first_in_ranges(points_df, ranges_df, ["key"], ["id"])
    assert collect_sorted_rows(result_df, "span", "row_no", "id") == [
        *expected_first_range,
        (1, 1, 50),
        (1, 2, 51),
    ]


def test_stored_page_ids_are_compressed(spark, workspace):
    rng = random.Random(2)
    page_ids = [str(uuid.UUID(bytes=rng.randbytes(16))) for _ in range(5000)]
    table = workspace.table(schemas.PAGES_BY_ID)
    table.upsert(
        deliveries(spark, [page(page_id=page_uuid) for page_uuid in page_ids])
        .select(table.layout.names)
        .coalesce(1)
    )
    parquet_files = Path(workspace.table_path(table.layout.name)).rglob("*.parquet")
    assert (
        0
        < sum(path.stat().st_size for path in parquet_files)
        < 0.7 * sum(map(len, page_ids))
    )
