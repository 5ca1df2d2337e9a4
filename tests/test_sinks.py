"""Tests for keyed tables, batch logs, topics and scratch storage."""

from __future__ import annotations

import json
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit, raise_error

from foliowatch import scratch
from foliowatch.schemas import PAGE_EVENTS, PAGES_BY_ID, TableLayout
from foliowatch.sinks.batch_log import BatchStateStore
from foliowatch.sinks.keyed_table import MERGE_FAN_IN
from foliowatch.sinks.store import TableStore
from foliowatch.sinks.topics import decode_alerts, encode_alerts, to_kafka_records
from foliowatch.workspace import Workspace
from tests.support.compare import get_physical_plan, collect_sorted_rows
from tests.support.rows import (
    NOON,
    at,
    deliveries,
    make_dataframe,
    page,
    make_stored_events,
)

READINGS = TableLayout(
    "readings",
    "dt timestamp, name string, value int",
    keys=("dt", "name"),
    time_column="dt",
)
DAY = 24 * 60


@pytest.fixture
def readings(spark):
    return lambda *rows: make_dataframe(spark, rows, READINGS.columns)


def children(path):
    return sorted(child.name for child in Path(path.removeprefix("file:")).iterdir())


def test_upserts_match_dict_semantics_across_merges_and_compaction(workspace, readings):
    rng, table, expected = random.Random(2), workspace.table(READINGS), {}
    for _ in range(MERGE_FAN_IN + 3):
        changes = {
            (at(DAY * rng.randrange(3)), rng.choice("abc")): rng.choice([None, 0, 1, 2])
            for _ in range(4)
        }
        table.upsert(
            readings(*((*key, value) for key, value in changes.items())),
            remove=expr("value <=> 0"),
        )
        expected = {
            key: value for key, value in (expected | changes).items() if value != 0
        }
        assert collect_sorted_rows(table.read()) == [
            (*key, expected[key]) for key in sorted(expected)
        ]
    assert len(table.outdated_paths()) == MERGE_FAN_IN
    table.compact()
    assert collect_sorted_rows(table.read()) == [
        (*key, expected[key]) for key in sorted(expected)
    ]
    assert "Exchange" not in get_physical_plan(table.read())


def test_keeps_highest_version_regardless_of_write_order(spark, workspace):
    table = workspace.table(PAGE_EVENTS)
    table.seed(make_stored_events(spark, [page(page_title="stored")]))
    table.upsert(deliveries(spark, [page(arrival_seq=-1, page_title=None)]))
    table.upsert(deliveries(spark, [page(arrival_seq=-2, page_title="older")]))
    table.seed(make_stored_events(spark, [page(at(1), page_title="seeded again")]))
    assert collect_sorted_rows(table.read(), "page_title") == [(None,)]


def test_read_returns_snapshot(workspace, readings):
    table = workspace.table(READINGS)
    table.upsert(readings((NOON, "a", 1)))
    snapshot_df = table.read()
    table.upsert(readings((NOON, "a", 2)))
    assert collect_sorted_rows(snapshot_df) == [(NOON, "a", 1)]


def test_failed_and_empty_writes_leave_no_files(workspace, readings):
    table = workspace.table(READINGS)
    table.upsert(readings((NOON, "a", 1)))
    with pytest.raises(PySparkException):
        table.upsert(
            table.read().withColumn("value", raise_error("broken").cast("int"))
        )
    table.upsert(readings())
    assert len(children(workspace.table_path("readings"))) == 1


def test_replace_range_deletes_only_stale_rows_in_range(workspace, readings):
    table = workspace.table(READINGS)
    table.upsert(
        readings(
            (at(-1), "before", 1),
            (NOON, "stale", 1),
            (NOON, "kept", 1),
            (at(60), "at the end", 1),
        )
    )
    table.replace_range(readings((NOON, "kept", 2)), NOON, at(60))
    assert collect_sorted_rows(table.read()) == [
        (at(-1), "before", 1),
        (NOON, "kept", 2),
        (at(60), "at the end", 1),
    ]


def test_retains_layers_from_previous_runs(workspace, readings):
    for value in range(3):
        workspace.table(READINGS).upsert(readings((NOON, "a", value)))
        workspace.table(READINGS).compact()
    assert len(workspace.table(READINGS).outdated_paths()) == 4


def test_mirrors_only_serving_tables(spark, tmp_path, readings):
    store = TableStore("orc", {"path": f"{tmp_path}/store/{{table}}"})
    workspace = Workspace(spark, str(tmp_path / "workspace"), store)
    workspace.table(PAGE_EVENTS).upsert(deliveries(spark, [page(), page(at(1))]))
    workspace.table(READINGS).upsert(readings((NOON, "a", 1)))
    assert collect_sorted_rows(store.read(spark, PAGE_EVENTS)) == collect_sorted_rows(
        workspace.table(PAGE_EVENTS).read()
    )
    assert children(f"{tmp_path}/store") == ["page_events"]


def test_mirror_handles_out_of_order_versions_and_deletes(spark, tmp_path):
    def write_and_read_mirror(write_id, write):
        store = TableStore("orc", {"path": f"{tmp_path}/write-{write_id}"})
        table = Workspace(spark, str(tmp_path / "workspace"), store).table(PAGE_EVENTS)
        write(table)
        assert collect_sorted_rows(
            store.read(spark, PAGE_EVENTS)
        ) == collect_sorted_rows(table.read())
        return collect_sorted_rows(
            spark.read.orc(store.options["path"]), "user_name", "page_title", "removed"
        )

    new_df, old_df = (
        deliveries(spark, [page(arrival_seq=version, page_title=str(version))])
        for version in (9, 1)
    )
    assert write_and_read_mirror(0, lambda table: table.upsert(new_df)) == [
        ("ada", "9", False)
    ]
    assert write_and_read_mirror(1, lambda table: table.upsert(old_df)) == [
        ("ada", "9", False)
    ]
    assert write_and_read_mirror(
        2, lambda table: table.upsert(table.read(versions=True), lit(True))
    ) == [("ada", None, True)]
    assert write_and_read_mirror(3, lambda table: table.upsert(new_df)) == [
        ("ada", None, True)
    ]


def test_small_upsert_avoids_full_shuffle_of_unpartitioned_table(spark, workspace):
    table = workspace.table(PAGES_BY_ID)
    table.upsert(deliveries(spark, [page()] * 500))
    table.upsert(deliveries(spark, [page(arrival_seq=999, page_title="new")]))
    assert Counter(collect_sorted_rows(table.read(), "page_title")) == {
        ("Plain",): 499,
        ("new",): 1,
    }
    plan = get_physical_plan(table.read())
    assert "BroadcastHashJoin LeftAnti" in plan and "BroadcastHashJoin LeftSemi" in plan
    assert plan.count(") Exchange") == 1


def test_kafka_records_include_key_topic_and_batch_header(spark):
    records_df = to_kafka_records(
        make_dataframe(spark, [("id", "{}")], "key string, value string"),
        "new-pages",
        "relay",
        7,
    )
    assert records_df.columns == ["key", "value", "topic", "headers"]
    assert collect_sorted_rows(records_df) == [
        ("id", "{}", "new-pages", [("batch", b"relay/7")])
    ]


def test_publish_is_idempotent_and_skips_empty_batches(spark, workspace):
    for batch_id, values in [(0, ["1"]), (0, ["1"]), (1, []), (2, ["2", "3"])]:
        workspace.topics.publish(
            make_dataframe(spark, [(value,) for value in values], "value string"),
            "topic",
            "me",
            batch_id,
        )
    assert collect_sorted_rows(workspace.topics.read("topic", "me")) == [
        ("1",),
        ("2",),
        ("3",),
    ]
    assert len(children(f"{workspace.topics.path('topic')}/producer=me")) == 2


def test_replayed_batch_loads_previous_batch_state(spark, tmp_path):
    state_store = BatchStateStore(spark, str(tmp_path), "id bigint")
    assert collect_sorted_rows(state_store.load(before_batch=0)) == []
    for batch_id in range(4):
        state_store.save(spark.range(batch_id, batch_id + 1), batch_id)
    assert (
        collect_sorted_rows(state_store.load(before_batch=3)),
        collect_sorted_rows(state_store.load()),
    ) == ([(2,)], [(3,)])
    assert len(children(str(tmp_path))) == 2


def test_alert_encoding_nests_window_omits_nulls_and_round_trips(spark):
    schema = "window_start timestamp, window_end timestamp, user_name string, titles array<string>"
    alerts_df = make_dataframe(spark, [(NOON, at(1, 0.000001), None, ["a\nb"])], schema)
    ((*decoded, message),) = collect_sorted_rows(
        decode_alerts(encode_alerts(alerts_df), schema)
    )
    assert [tuple(decoded)] == collect_sorted_rows(alerts_df)
    window = {
        "start": "2024-05-06T12:00:00.000000Z",
        "end": "2024-05-06T12:01:00.000001Z",
    }
    assert json.loads(message) == {"window": window, "titles": ["a\nb"]}


def test_temporary_scratch_uses_checkpoint_dir_and_deletes_only_its_own_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda key, default=None: {"spark.checkpoint.dir": str(tmp_path)}[key],
    )
    retained_df = scratch.materialize(spark.range(3), "lasting")
    with scratch.temporary_scratch(spark):
        scratch.materialize(retained_df, "passing")
        assert len(children(f"{tmp_path}/foliowatch")) == 2
    assert len(children(f"{tmp_path}/foliowatch")) == 1
    assert retained_df.count() == 3


@pytest.mark.parametrize("count", [0, 50])
def test_bucketed_data_joins_without_shuffle_and_leaves_no_catalog_table(
    spark, as_if_large, count
):
    bucketed_df = scratch.materialize_bucketed(spark.range(count), ["id"], "bucketed")
    joined_df = bucketed_df.join(spark.range(0, 100, 7), "id")
    assert get_physical_plan(joined_df).count(") Exchange") == 1
    assert sorted(collect_sorted_rows(joined_df)) == [
        (row_id,) for row_id in range(0, count, 7)
    ]
    assert collect_sorted_rows(spark.sql("SHOW TABLES LIKE 'foliowatch_*'")) == []


def test_scratch_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default=None: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(spark, "anything")
