"""Tests for substring deduplication against a brute-force sliding-window count."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import inline

from foliowatch.llm.common.batches import as_bytes
from foliowatch.llm.common.documents import build_key_columns
from foliowatch.llm.repeats import remove_duplicate_substrings
from foliowatch.llm.repeats.sieve import select_candidate_suffixes
from tests.llm.brute_force import find_repeated_spans, find_shared_spans, remove_spans
from tests.llm.made_up import (
    collect,
    documents,
    make_edge_case_rows,
    sort_nulls_last,
    generate_text,
)
from tests.support.compare import get_physical_plan


def assert_repeated_spans_match(spark, rows, length, **options):
    texts = [(text or "").encode() for _, text in rows]
    expected = [
        (doc_id, spans, remove_spans(text, spans), "extra")
        for (doc_id, _), text, spans in zip(
            rows, texts, find_repeated_spans(texts, length)
        )
    ]
    result = remove_duplicate_substrings(documents(spark, rows), length, **options)
    assert collect(result, "doc_id", "spans", "kept", "row") == sort_nulls_last(
        expected
    )
    return {doc_id: spans for doc_id, spans, *_ in expected}


def assert_shared_spans_match(spark, rows, words):
    distinct_rows = list(dict.fromkeys(rows))
    spans_by_row = dict(
        zip(
            distinct_rows,
            find_shared_spans(
                [(text or "").encode() for _, text in distinct_rows], words
            ),
        )
    )
    result = remove_duplicate_substrings(
        documents(spark, rows), spacings=(160,), shared_words=words
    )
    assert collect(result, "doc_id", "shared") == sort_nulls_last(
        (row[0], spans_by_row[row]) for row in rows
    )
    return {doc_id: shared_spans for (doc_id, _), shared_spans in spans_by_row.items()}


def generate_overlapping_texts(seed, source_length, max_slice_length):
    """Build texts from random slices of one source string, so duplicates vary in length and offset."""
    rng = random.Random(seed)
    source = "".join(rng.choices("abé", k=source_length))
    starts_per_doc = (
        [rng.randrange(source_length) for _ in range(rng.randrange(6))]
        for _ in range(40)
    )
    return list(
        enumerate(
            "".join(
                source[start : start + rng.randint(1, max_slice_length)]
                for start in starts
            )
            for starts in starts_per_doc
        )
    )


def test_edge_case_rows_and_passages_near_length_threshold(spark):
    ascii_text = generate_text("shared", 400).encode("ascii", "ignore").decode()
    at_threshold = ascii_text[:400]
    below_threshold = ascii_text[400:799]
    split_passage = ascii_text[800:1400]
    rows = [
        (1, f"<{at_threshold}>"),
        (2, f"[{at_threshold}]"),
        (3, f"<{below_threshold}>"),
        (4, f"[{below_threshold}]"),
        (5, split_passage),
        (6, split_passage[:300]),
        (7, split_passage[300:]),
        (8, "x" * 400),
        (9, "y" * 401),
        (10, "ha " * 900),
        (11, generate_text("long", 60_000)[61_000:68_000]),
        *(
            (
                100 + i,
                generate_text(i, i)
                + generate_text("common", 150)
                + generate_text(-i, 9),
            )
            for i in range(60)
        ),
        *make_edge_case_rows(),
    ]
    spans = assert_repeated_spans_match(spark, rows, 400)
    assert [spans[doc_id] for doc_id in (1, 3, 5, 8, 9)] == [
        [(1, 401)],
        [],
        [],
        [],
        [(0, 401)],
    ]


@pytest.mark.parametrize(
    ("length", "spacings"), [(400, (160, 12)), (301, ()), (131, (123,)), (23, (9, 3))]
)
def test_repeated_spans_match_brute_force_for_any_prefilter_spacing(
    spark, as_if_large, length, spacings
):
    assert any(
        assert_repeated_spans_match(
            spark,
            generate_overlapping_texts(length, 30 * length, 3 * length),
            length,
            spacings=spacings,
        ).values()
    )


def test_long_duplicate_yields_one_candidate_suffix_per_threshold_length(spark):
    text = generate_text("copied", 4000)
    texts = documents(spark, [(1, text), (2, text)]).select(
        *build_key_columns(), as_bytes("text").alias("text")
    )
    ranges = select_candidate_suffixes(texts, 400, [160]).select(inline("ranges"))
    last_start = len(text.encode()) - 400
    assert collect(ranges, "start", "size") == sort_nulls_last(
        [(start, 1) for start in [*range(0, last_start, 400), last_start]] * 2
    )


def test_span_join_does_not_reshuffle_texts(spark, as_if_large):
    result = remove_duplicate_substrings(
        documents(spark, [(1, generate_text(1, 200)), (2, generate_text(2, 200))]),
        spacings=(),
    )
    assert get_physical_plan(result).count(") Exchange") == 1
    assert collect(result, "doc_id", "spans") == [(1, []), (2, [])]


def test_single_byte_duplicates(spark):
    assert_repeated_spans_match(spark, [(1, "abc"), (2, "cdé"), (3, "è")], 1)


def test_empty_table(spark):
    assert_repeated_spans_match(spark, [], 400)


def test_length_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        remove_duplicate_substrings(documents(spark, []), 0)


def test_shared_spans_handle_edge_case_rows_and_whitespace_differences(spark):
    passage = generate_text("quoted", 51)
    self_repeated = generate_text("own", 70)
    rows = [
        (1, passage),
        (2, "> " + passage.replace(" ", "\r\n\t") + " <"),
        (3, passage.rpartition(" ")[0]),
        (4, passage + "s"),
        (5, f"{self_repeated} {self_repeated}"),
        (6, "ha " * 900),
        (7, "ha " * 51),
        (8, generate_text("long", 60_000)[61_000:68_000]),
        (9, generate_text("no id", 60) + " " + generate_text("two texts", 60)),
        *(
            (
                100 + i,
                f"{generate_text(i, i)} {generate_text('common', 55)} {generate_text(-i, 9)}",
            )
            for i in range(60)
        ),
        *make_edge_case_rows(),
    ]
    shared_spans = assert_shared_spans_match(spark, rows, 51)
    num_bytes = len(passage.encode())
    assert [shared_spans[doc_id] for doc_id in (1, 2, 3, 4, 5, 903)] == [
        [(0, num_bytes)],
        [(2, num_bytes + 102)],
        [],
        [],
        [],
        [],
    ]


@pytest.mark.parametrize("words", [1, 6, 20, 51])
def test_shared_spans_match_brute_force(spark, as_if_large, words):
    rows = [
        (doc_id, " ".join(text))
        for doc_id, text in generate_overlapping_texts(words, 30 * words, 3 * words)
    ]
    assert any(assert_shared_spans_match(spark, rows, words).values())


def test_passages_repeated_within_near_duplicates_are_reported_as_shared(spark):
    text = generate_text("copied", 400)
    rows = [
        (
            start,
            f"{text} x{start} {' '.join(text.split()[start : start + 51])} y{start}",
        )
        for start in (60, 170, 280)
    ]
    assert [
        len(spans) for spans in assert_shared_spans_match(spark, rows, 51).values()
    ] == [2, 2, 2]


def test_shared_spans_on_empty_table(spark):
    assert_shared_spans_match(spark, [], 51)


def test_shared_words_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        remove_duplicate_substrings(documents(spark, []), shared_words=0)
