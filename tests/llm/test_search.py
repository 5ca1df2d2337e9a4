"""Tests for top-k search against a brute-force all-pairs reference."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from foliowatch.llm import search as searching
from foliowatch.llm.search import quantize, top_inner_products
from foliowatch.llm.search.ball_tree import (
    HIGHEST,
    LOWEST,
    BallTree,
    TopKResults,
    drop_excess_duplicates,
)
from tests.llm.brute_force import top_k_by_dot_product
from tests.llm.made_up import collect, table, with_clashing_columns


def search(spark, rows, queries, k, **options):
    columns = {"vec_id": pa.int64(), "vector": pa.list_(pa.int64())}
    inputs = (
        with_clashing_columns(table(spark, columns, input_rows))
        for input_rows in (rows, queries)
    )
    return collect(
        top_inner_products(*inputs, k, **options), "query_id", "rank", "vec_id", "score"
    )


def test_handles_ties_and_duplicates_across_shards_blocks_and_rounds(
    spark, as_if_large
):
    vectors = np.random.default_rng(0).integers(-3, 4, (900, 5)).tolist()
    rows = [
        (vec_id, [3, 3, 0, 0, 1] if vec_id % 3 == 0 else vector)
        for vec_id, vector in enumerate(vectors)
    ]
    assert search(
        spark, rows, rows[::20], 5, shard_rows=40, block_queries=16
    ) == top_k_by_dot_product(rows, rows[::20], 5)


@pytest.fixture
def shard_sizes(monkeypatch):
    """Record the row count of each shard searched during a test."""
    sizes, search_tiles = [], searching._search_tiles

    def record_shard_sizes(rows, queries, k):
        sizes.extend(
            size for (size,) in collect(rows.groupBy("shard", "block").count(), "count")
        )
        return search_tiles(rows, queries, k)

    monkeypatch.setattr(searching, "_search_tiles", record_shard_sizes)
    return sizes


def test_heavily_duplicated_row_does_not_skew_shards(spark, shard_sizes):
    rows = [
        *enumerate(np.random.default_rng(0).integers(-9, 9, (800, 3)).tolist()),
        *[(7, [9, 9, 9])] * 400,
    ]
    assert search(
        spark, rows, rows[:800:50], 5, shard_rows=100
    ) == top_k_by_dot_product(rows, rows[:800:50], 5)
    assert sum(shard_sizes) == len(rows) and max(shard_sizes) < 150


def test_high_dimensional_vectors_reduce_shard_size(spark, shard_sizes, monkeypatch):
    monkeypatch.setattr(searching, "MAX_COMPONENTS", 1000)
    rows = list(
        enumerate(np.random.default_rng(0).integers(-9, 9, (400, 100)).tolist())
    )
    assert search(spark, rows, rows[::50], 5) == top_k_by_dot_product(
        rows, rows[::50], 5
    )
    assert max(shard_sizes) < 30


def test_dropping_excess_duplicates_preserves_results():
    rng = np.random.default_rng(0)
    ids = rng.integers(12, size=600)
    points = rng.integers(-1, 2, (600, 2))
    rows, retained_rows = (
        list(zip(i.tolist(), p.tolist()))
        for i, p in [(ids, points), drop_excess_duplicates(ids, points, 3)]
    )
    assert len(retained_rows) == 9 * 2 * 3
    for vector in np.unique(points, axis=0).tolist():
        queries = [(query_id, vector) for query_id in range(13)]
        assert top_k_by_dot_product(retained_rows, queries, 3) == top_k_by_dot_product(
            rows, queries, 3
        )


def test_edge_case_rows(spark):
    valid_rows = [(1, [1, 2]), (2, [5]), (3, []), (4, [-1, -1, 7]), (4, [-1, -1, 7])]
    rows = [*valid_rows, (5, None), (6, [9, None]), (None, [9, 9])]
    assert search(spark, rows, [*rows, (1, [0, 9])], 9) == top_k_by_dot_product(
        valid_rows, valid_rows[:4], 9
    )


def test_scores_are_exact_beyond_double_precision_and_saturate_on_int64_overflow(spark):
    rows = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**40, 0]), (4, [-(2**40), 0])]
    scores = [row[2:] for row in search(spark, rows, [(0, [2**30, 1])], 4)]
    assert scores == [(3, HIGHEST), (2, 2**60 + 2), (1, 2**60 + 1), (4, LOWEST)]


def test_empty_tables_and_single_row_self_search_return_no_results(spark):
    single_row = [(1, [1])]
    assert (
        search(spark, [], single_row, 5)
        == search(spark, single_row, [], 5)
        == search(spark, single_row, single_row, 5)
        == []
    )


def test_quantization(spark):
    rows = table(
        spark,
        {"embedding": pa.list_(pa.float32())},
        [([0.5, -0.001, math.nan, -math.inf, None],)],
    )
    assert rows.select(quantize("embedding", 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
    ]


def test_bounds_prune_clustered_points_and_shared_thresholds_prune_more():
    rng = np.random.default_rng(0)
    points = np.repeat(rng.integers(-900, 900, (32, 8)), 128, axis=0) + rng.integers(
        -9, 9, (4096, 8)
    )

    def run_search(min_scores):
        tree = BallTree(np.arange(4096), points)
        top_k = TopKResults(min_scores, 3)
        tree.search(np.arange(0, 4096, 512), points[::512], top_k)
        return tree.pairs_scored, top_k

    baseline_pairs_scored, top_k = run_search(np.full(8, LOWEST))
    rows = list(enumerate(points.tolist()))
    assert top_k.ids.ravel().tolist() == [
        hit[2] for hit in top_k_by_dot_product(rows, rows[::512], 3)
    ]
    assert run_search(top_k.floors)[0] < baseline_pairs_scored < 0.5 * 8 * 4096
