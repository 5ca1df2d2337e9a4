"""Tests for SimHash grouping against bit-by-bit reference fingerprints and an all-pairs comparison."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from foliowatch.llm.simhash import drop_near_duplicates, group_near_duplicates
from foliowatch.llm.simhash.pivots import (
    find_near_duplicate_edges,
    iter_candidate_pairs,
)
from foliowatch.operators.components import find_min_reachable_nodes
from tests.llm.brute_force import fingerprint, find_connected_components
from tests.llm.made_up import (
    collect,
    documents,
    make_edge_case_rows,
    sort_nulls_last,
    generate_text,
    table,
)

ORIGINAL_TEXT = generate_text("original", 1500)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_fingerprints_and_groups_for_edge_case_rows(spark):
    short_texts = [
        "One",
        "one\x0bTWO",
        "ONE two  three",
        "É b c d",
        "é b c d",
        "a\u00a0b\x1cc",
    ]
    edited_texts = [
        ORIGINAL_TEXT.replace(f" {word} ", " edit ", 1)
        for word in ORIGINAL_TEXT.split()[5:400:40]
    ]
    rows = [*enumerate(short_texts + edited_texts), *make_edge_case_rows()]
    fingerprints = dict(enumerate(fingerprint(text or "") for _, text in rows))
    groups = find_connected_components(fingerprints, 3)

    def get_min_doc_id(group):
        return min(
            (
                rows[i][0]
                for i in groups
                if groups[i] == group and rows[i][0] is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, to_signed_int64(fingerprints[i]), get_min_doc_id(groups[i]))
        for i, (doc_id, _) in enumerate(rows)
    ]
    assert collect(
        group_near_duplicates(documents(spark, rows)), "*"
    ) == sort_nulls_last(expected)
    assert len(set(groups.values())) < len(set(fingerprints.values()))


@pytest.mark.parametrize(
    ("max_distance", "cell_rows"), [(3, 1024), (3, 40), (1, 10), (0, 10)]
)
def test_connected_components_match_brute_force_even_when_cells_are_split(
    spark, as_if_large, max_distance, cell_rows
):
    rng = random.Random(0)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre, chain = rng.getrandbits(64), [0]
    for _ in range(200):
        chain.append(flip_random_bits(chain[-1], rng.randint(1, 4)))
    cluster = [flip_random_bits(centre, rng.randint(1, 5)) for _ in range(400)]
    fingerprints = sorted(
        {*chain, *cluster, *(rng.getrandbits(64) for _ in range(400))}
    )
    fingerprints_df = table(
        spark,
        {"fingerprint": pa.int64()},
        [(to_signed_int64(value),) for value in fingerprints],
    )
    edges = find_near_duplicate_edges(
        fingerprints_df, max_distance, cell_rows
    ).collect()
    pairs = (
        np.array(
            [[fingerprints.index(node % 2**64) for node in edge] for edge in edges], int
        )
        .reshape(-1, 2)
        .T
    )
    assert dict(
        enumerate(find_min_reachable_nodes(pairs, len(fingerprints)))
    ) == find_connected_components(dict(enumerate(fingerprints)), max_distance)


def test_pivots_prune_nearly_all_distant_pairs():
    fingerprints = np.random.default_rng(1).integers(0, 2**64, 500, np.uint64)
    assert (
        sum(
            pairs.shape[1]
            for pairs in iter_candidate_pairs(fingerprints, np.zeros(500, int), 3)
        )
        < 50
    )


def test_deduplication_keeps_one_row_per_group(spark):
    expected_rows = [
        (1, ORIGINAL_TEXT),
        (3, generate_text(3, 50)),
        (4, generate_text(4, 50)),
        (4, generate_text(5, 50)),
        (5, None),
        (None, generate_text(6, 50)),
    ]
    duplicate_rows = [
        (2, ORIGINAL_TEXT + " more"),
        (None, ORIGINAL_TEXT),
        (3, generate_text(3, 50)),
        (6, ""),
        *((10 + i, ORIGINAL_TEXT) for i in range(30)),
    ]
    docs = documents(spark, duplicate_rows + expected_rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect(deduplicated_df, "doc_id", "text") == sort_nulls_last(expected_rows)


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
