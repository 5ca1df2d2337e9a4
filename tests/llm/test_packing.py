"""Tests for tokenization, chunking and sequence packing."""

from __future__ import annotations

import bisect
import itertools
import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foliowatch.llm.packing import assemble_sequences, pack_pieces
from foliowatch.llm.packing.bin_slack import find_best_fit_subset, place_items
from foliowatch.llm.packing.pieces import tokenize_into_pieces
from foliowatch.llm.queries import PACKING_TOKENIZER, tokenizer_file
from tests.llm.made_up import (
    collect,
    documents,
    make_edge_case_rows,
    sort_nulls_last,
    generate_text,
    table,
    with_clashing_columns,
)


def count_gapless_sequences(packed_df, capacity):
    placements = collect(packed_df, "sequence_id", "offset", "length")
    for _, sequence in itertools.groupby(
        placements, key=lambda placement: placement[0]
    ):
        _, offsets, lengths = zip(*sequence)
        assert [*offsets, sum(lengths)] == [0, *itertools.accumulate(lengths)]
        assert sum(lengths) <= capacity
    return len({placement[0] for placement in placements})


@settings(max_examples=300, database=None, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 30), max_size=8), st.integers(0, 60))
def test_best_fit_subset_is_optimal(items, capacity):
    subsets = [
        sorted(subset)
        for size in range(len(items) + 1)
        for subset in itertools.combinations(items, size)
    ]
    best_subset = find_best_fit_subset(items, capacity)
    assert sorted(best_subset) in subsets
    assert sum(best_subset) == max(
        total for total in map(sum, subsets) if total <= capacity
    )


def test_finds_exact_fit_missed_by_best_fit_decreasing():
    assert place_items(np.array([5, 4, 4, 3, 2, 2]), 10)[0].tolist().count(0) == 3
    assert place_items(np.array([5, 4, 4, 3, 2, 2]), 10)[0].max() == 1


def count_best_fit_decreasing_bins(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def test_packing_skewed_lengths_is_comparable_to_best_fit_decreasing(
    spark, as_if_large
):
    lengths = [*np.random.default_rng(0).integers(1, 60, 2000).tolist(), *[17] * 1000]
    packed_df = pack_pieces(
        table(spark, {"length": pa.int64()}, zip(lengths)), 100, group_pieces=800
    )
    assert (
        count_gapless_sequences(packed_df, 100)
        <= count_best_fit_decreasing_bins(lengths, 100) + 4
    )


def test_wastes_at_most_one_sequence_per_group_and_leaves_invalid_lengths_unassigned(
    spark, as_if_large
):
    lengths = np.random.default_rng(0).integers(1, 60, 3000).tolist()
    pieces_df = table(
        spark,
        {"length": pa.int64()},
        [(length,) for length in [*lengths, None, 0, 101]],
    )
    packed_df = pack_pieces(with_clashing_columns(pieces_df), 100, group_pieces=800)
    assert (
        count_gapless_sequences(packed_df.filter("offset IS NOT NULL"), 100)
        <= math.ceil(sum(lengths) / 100) + 4
    )
    assert collect(packed_df.filter("sequence_id IS NULL"), "length", "serial") == [
        (0, "extra"),
        (101, "extra"),
        (None, "extra"),
    ]
    assert packed_df.count() == len(lengths) + 3


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_pieces_match_tokenizer_ids_for_edge_case_rows(spark, name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    rows = [
        *make_edge_case_rows(),
        (1, "IT'S  ΟΔΟΣ \u0301x\u00a0y<|endoftext|> z Été!, İ. x'."),
        (2, "a " * 127),
        (3, "a " * 128),
    ]
    expected = [
        (
            doc_id,
            start // 128,
            start,
            len(ids[start : start + 128]),
            ids[start : start + 128].tobytes(),
        )
        for doc_id, text in rows
        for ids in [
            np.array(
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7], "<u4"
            )
        ]
        for start in range(0, len(ids), 128)
    ]
    assert collect(
        tokenize_into_pieces(
            documents(spark, rows), tokenizer_file(name), 128, end_id=7
        ),
        "*",
    ) == sort_nulls_last(expected)


def test_pieces_round_trip_through_sequences(spark):
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id, 3 * doc_id)) for doc_id in range(60)]
    )
    pieces_df = tokenize_into_pieces(
        docs_df, tokenizer_file(PACKING_TOKENIZER), 200, end_id=0
    )
    unpacked = [
        (doc_id, ids[4 * start : 4 * end])
        for ids, doc_ids, offsets in collect(
            assemble_sequences(pack_pieces(pieces_df, 200)), "ids", "doc_ids", "offsets"
        )
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], 200])
    ]
    assert sort_nulls_last(unpacked) == collect(pieces_df, "doc_id", "ids")


def test_empty_table(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                documents(spark, []), tokenizer_file(PACKING_TOKENIZER), 8, 0
            ),
            8,
        ).collect()
        == []
    )
