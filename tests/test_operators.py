"""Tests comparing the generic operators with brute-force results on skewed data, where one key has half the rows."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from foliowatch.operators import joins, paths, ranges, ranking, scans
from foliowatch.operators.components import connected_components
from foliowatch.operators.cooccurrence import count_cooccurrences
from foliowatch.operators.panes import sliding_counts
from foliowatch.operators.throttle import with_cooldown_start
from foliowatch.session import settings
from tests.support.compare import get_physical_plan, collect_sorted_rows
from tests.support.rows import at, make_dataframe

pytestmark = pytest.mark.usefixtures("as_if_large")

POINT_SCHEMA = "key string, position bigint, id bigint, weight bigint"


@pytest.fixture
def rng():
    return random.Random(5)


def generate_skewed_key(rng):
    return rng.choice(["hot", rng.choice(["", "a", "b", "z"])])


@pytest.fixture
def points(rng):
    return sorted(
        (generate_skewed_key(rng), rng.randint(-20, 20), point_id, rng.randint(1, 9))
        for point_id in range(300)
    )


@pytest.fixture
def spans(rng):
    bounds = (sorted(rng.choices(range(-25, 25), k=2)) for _ in range(80))
    return [
        (span_id, rng.choice([generate_skewed_key(rng), "absent"]), *endpoints)
        for span_id, endpoints in enumerate(bounds)
    ]


def group_by_key(rows):
    return [
        list(group)
        for _, group in itertools.groupby(sorted(rows), key=lambda row: row[0])
    ]


def test_top_per_key_limits_rows_before_shuffle(spark, points):
    top_df = ranking.top_per_key(
        make_dataframe(spark, points, POINT_SCHEMA), ["key"], ["position", "id"], 3
    )
    assert collect_sorted_rows(top_df) == [
        (*row, rank)
        for group in group_by_key(points)
        for rank, row in enumerate(group[:3], 1)
    ]
    assert "row_number(), 3, Partial" in get_physical_plan(top_df)


def test_row_numbers_continue_across_range_partitions(spark, points):
    numbered_df = scans.with_row_number(
        make_dataframe(spark, points[::-1], POINT_SCHEMA), ["key"], ["position", "id"]
    )
    assert collect_sorted_rows(numbered_df) == [
        (*row, row_number)
        for group in group_by_key(points)
        for row_number, row in enumerate(group, 1)
    ]


@pytest.mark.parametrize(
    ("fold", "combine"), [(scans.SUM, sum), (scans.MAX, max), (scans.MIN, min)]
)
def test_running_aggregate_spans_range_partitions_and_ignores_nulls(
    spark, rng, points, fold, combine
):
    rows = [(*row[:3], rng.choice([None, rng.randrange(1000)])) for row in points]
    expected = []
    for group in group_by_key(rows):
        for i, row in enumerate(group):
            values = [
                preceding_row[3]
                for preceding_row in group[:i]
                if preceding_row[3] is not None
            ]
            expected.append((*row, combine(values) if values else None))
    aggregated_df = scans.with_running_aggregate(
        make_dataframe(spark, rows, POINT_SCHEMA),
        ["key"],
        ["position", "id"],
        fold,
        "weight",
        "fold",
    )
    assert collect_sorted_rows(aggregated_df) == expected


def test_running_aggregate_distributes_single_key_evenly_across_partitions(spark):
    df = spark.range(3000).withColumn("key", lit("hot"))
    aggregated_df = scans.with_running_aggregate(
        df, ["key"], ["id"], scans.SUM, "id", "total"
    )
    partition_sizes = Counter(
        partition_id
        for *_, partition_id in collect_sorted_rows(
            aggregated_df.withColumn("task", spark_partition_id())
        )
    )
    assert len(partition_sizes) == 3 and max(partition_sizes.values()) < 1400


def test_previous_value_crosses_block_boundaries_and_gaps(spark, rng):
    rows = {
        (generate_skewed_key(rng), rng.choice([1, 50]) * rng.randint(-40, 40))
        for _ in range(300)
    }
    lagged_df = scans.with_previous_value(
        make_dataframe(spark, rows, "key string, place bigint"),
        ["key"],
        "place",
        "place",
        "lag",
        3,
    )
    expected = [
        (*row, previous_row and previous_row[1])
        for group in group_by_key(rows)
        for previous_row, row in itertools.pairwise([None, *group])
    ]
    assert collect_sorted_rows(lagged_df) == expected


def test_count_in_ranges_uses_inclusive_bounds(spark, points, spans):
    ranges_df = make_dataframe(
        spark, spans, "span bigint, key string, low bigint, high bigint"
    )

    def sum_weights(key, low, high):
        return sum(
            point[3] for point in points if point[0] == key and low <= point[1] <= high
        )

    counts_df = ranges.count_in_ranges(
        make_dataframe(spark, points, POINT_SCHEMA), ranges_df, ["key"]
    )
    expected = [
        (span_id, sum_weights(key, -99, low - 1), sum_weights(key, low, high))
        for span_id, key, low, high in spans
    ]
    assert (
        collect_sorted_rows(counts_df, "span", "points_before", "points_inside")
        == expected
    )


def test_first_in_ranges_returns_first_points_up_to_limit(spark, points, spans):
    ranges_df = make_dataframe(
        spark, spans, "span bigint, key string, low bigint, high bigint"
    ).withColumn("at_most", col("span"))
    result_df = ranges.first_in_ranges(
        make_dataframe(spark, points, POINT_SCHEMA).drop("weight"),
        ranges_df,
        ["key"],
        ["id"],
    )
    expected = []
    for span_id, key, low, high in spans:
        ids_in_range = [
            point[2] for point in points if point[0] == key and low <= point[1] <= high
        ]
        expected += [
            (span_id, *numbered_id)
            for numbered_id in enumerate(ids_in_range[:span_id], 1)
        ]
    assert collect_sorted_rows(result_df, "span", "row_no", "id") == expected


def test_forward_asof_join_matches_at_or_after_each_position(spark, rng, points):
    right_rows = [
        (key, position, 10 * position + weight)
        for key, position, _, weight in points[::7]
    ] + [(None, 30, 300)]
    left_rows = [
        (row_id, rng.choice([generate_skewed_key(rng), None]), rng.randint(-25, 25))
        for row_id in range(200)
    ]
    joined_df = ranges.forward_asof_join(
        make_dataframe(spark, left_rows, "id bigint, key string, position bigint"),
        make_dataframe(spark, right_rows, "key string, position bigint, mark bigint"),
        ["key"],
    )
    assert collect_sorted_rows(joined_df) == [
        (
            *row,
            min(
                (
                    value
                    for key, position, value in right_rows[:-1]
                    if key == row[1] and position >= row[2]
                ),
                default=None,
            ),
        )
        for row in left_rows
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join(spark, points, how):
    df = make_dataframe(spark, [*points, points[0], (None, 0, 0, 0)], POINT_SCHEMA)
    lookup_df = make_dataframe(
        spark,
        [("hot", 1), ("hot", 2), ("a", 3), ("absent", 4), (None, 5)],
        "key string, value int",
    )
    assert collect_sorted_rows(
        joins.salted_join(df, lookup_df, ["key"], ["id"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_hot_keys", [1, 3, 100])
def test_skew_join_matches_regular_join_for_any_hot_key_limit(
    spark, points, how, max_hot_keys
):
    df = make_dataframe(spark, [*points, points[0], (None, 0, 0, 0)], POINT_SCHEMA)
    lookup_df = df.filter("key != 'z'").groupBy("key").count()
    joined_df = joins.skew_join(df, lookup_df, ["key"], "count", how, max_hot_keys)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(3000).withColumn("key", col("id") % 1)
    lookup_df = spark.range(5).toDF("key")
    partition_ids_df = joins.salted_join(df, lookup_df, ["key"], ["id"]).select(
        spark_partition_id()
    )
    assert len(set(collect_sorted_rows(partition_ids_df))) == 3


def test_group_aggregate_is_added_to_every_row(spark, points):
    totals_df = joins.with_group_aggregate(
        make_dataframe(spark, points, POINT_SCHEMA),
        ["key"],
        ["id"],
        F.sum,
        "weight",
        "total",
    )
    assert collect_sorted_rows(totals_df) == [
        (*row, sum(group_row[3] for group_row in group))
        for group in group_by_key(points)
        for row in group
    ]


def test_narrow_to_broadcasts_only_up_to_max_keys(spark, points):
    df = make_dataframe(spark, points, POINT_SCHEMA)
    keys_df = make_dataframe(spark, [("a",), ("a",), ("b",)], "key string")
    filtered_df = joins.narrow_to(df, keys_df, ["key"], max_keys=2)
    assert collect_sorted_rows(filtered_df) == [
        point for point in points if point[0] in ("a", "b")
    ]
    assert joins.narrow_to(df, keys_df, ["key"], max_keys=1) is df


def test_sliding_counts_include_each_row_in_all_overlapping_windows(spark, rng):
    rows = [(generate_skewed_key(rng), rng.randrange(0, 900, 20)) for _ in range(200)]
    events_df = make_dataframe(
        spark,
        [*((key, at(0, second)) for key, second in rows), ("a", None)],
        "key string, dt timestamp",
    )
    expected = Counter(
        (at(second // 60 - offset), key) for key, second in rows for offset in range(5)
    )
    counts_df = sliding_counts(events_df, ["key"], 5).select(
        "window.start", "key", "pages"
    )
    assert {
        (window_start, key): page_count
        for window_start, key, page_count in collect_sorted_rows(counts_df)
    } == expected


def test_cooccurrence_counts_sum_weights_for_each_pair(spark, rng):
    weighted_sets = [
        (sorted(rng.sample(range(6), rng.randint(0, 4))), rng.randint(1, 3))
        for _ in range(100)
    ]
    expected = Counter(
        pair
        for members, weight in weighted_sets
        for pair in weight * list(itertools.combinations(members, 2))
    )
    counts_df = count_cooccurrences(
        make_dataframe(spark, weighted_sets, "members array<int>, weight int")
    )
    assert {
        (first, second): count
        for first, second, count in collect_sorted_rows(counts_df)
    } == expected


def compute_shortest_distances(source, edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


@pytest.mark.parametrize("edges_per_batch", ["1", "10000"])
def test_connected_components_handles_long_chains_and_large_stars(
    spark, rng, edges_per_batch
):
    node_ids = [f"n{i}" for i in rng.sample(range(700), 700)]
    chain_edges = list(itertools.pairwise(node_ids[:250]))
    star_edges = [(node_ids[250], leaf) for leaf in node_ids[251:500]]
    edges = [
        *chain_edges,
        *star_edges,
        *star_edges[:5],
        *(tuple(rng.sample(node_ids[500:], 2)) for _ in range(90)),
        ("😀", "～"),
    ]
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch}
    ):
        components_df = connected_components(
            make_dataframe(spark, [*edges, ("loop", "loop")], "src string, dst string")
        )
    nodes = set(itertools.chain(*edges))
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(compute_shortest_distances(node, edges))) for node in nodes
    )


@pytest.mark.parametrize(
    "part_edges",
    [120, 10_000],
    ids=["web and star in several parts", "components whole"],
)
def test_finds_nearest_source_and_breaks_ties_by_smallest_id(spark, rng, part_edges):
    random_edges = [
        (f"web{rng.randrange(60)}", f"web{rng.randrange(60)}") for _ in range(150)
    ]
    chain_edges = list(itertools.pairwise(f"chain{i}" for i in range(100)))
    star_edges = [("hub", f"leaf{i}") for i in range(3000)]
    edges = [
        *random_edges,
        *chain_edges,
        *star_edges,
        ("no", "source"),
        ("source", "source"),
    ]
    sources = [
        "web3",
        "web17",
        "web40",
        "chain10",
        "chain20",
        "leaf7",
        "leaf1234",
        "alone",
    ]
    nearest_by_node = {}
    for source in sources:
        for node, distance in compute_shortest_distances(source, edges).items():
            nearest_by_node[node] = min(
                nearest_by_node.get(node, (distance, source)), (distance, source)
            )
    sources_df = make_dataframe(spark, [(node,) for node in sources * 2], "node string")
    result_df = paths.find_nearest_sources(
        make_dataframe(spark, edges, "src string, dst string"), sources_df, part_edges
    )
    assert collect_sorted_rows(result_df, "node", "distance", "source") == sorted(
        (node, *nearest) for node, nearest in nearest_by_node.items()
    )


def test_follow_pointers_returns_all_reachable_nodes(spark, rng):
    pointers = {node: node + rng.randint(1, 9) for node in range(200)}
    visited = [0, 100, 500]
    start_nodes_df = make_dataframe(spark, [(node,) for node in visited], "node int")
    for node in visited:
        visited += [pointers[node]] if node in pointers else []
    reachable_df = paths.follow_pointers(
        make_dataframe(spark, pointers.items(), "src int, dst int"), start_nodes_df
    )
    assert collect_sorted_rows(reachable_df) == [
        (node,) for node in sorted(set(visited))
    ]


def test_cooldown_starts_at_first_event_once_previous_cooldown_ends(spark, rng):
    rows = {
        (
            generate_skewed_key(rng),
            at(0, 10 * rng.randrange(200) + rng.choice([0, 0, 0.001])),
        )
        for _ in range(400)
    }
    expected = []
    for group in group_by_key(rows):
        cooldown_start = group[0][1]
        for key, event_time in group:
            cooldown_start = (
                event_time
                if event_time >= cooldown_start + timedelta(seconds=60)
                else cooldown_start
            )
            expected.append((key, event_time, cooldown_start))
    assert (
        collect_sorted_rows(
            with_cooldown_start(
                make_dataframe(spark, rows, "name string, dt timestamp"),
                "name",
                "dt",
                60,
            )
        )
        == expected
    )
