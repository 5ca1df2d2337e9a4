"""Tests for benchmark decontamination. The benchmark items and their edited copies are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from foliowatch.llm.decontamination import LeakRule, drop_leaking_documents, flag_leaks
from foliowatch.llm.decontamination.alignment import (
    find_best_local_alignments,
    score_unordered_alignments,
)
from tests.llm.brute_force import aligned_parts, local_alignment
from tests.llm.made_up import (
    collect,
    documents,
    make_edge_case_rows,
    sort_nulls_last,
    generate_text,
    table,
    with_clashing_columns,
)

ITEM = generate_text("item", 40)
LONG_ITEM = generate_text("long item", 300)


def benchmark(spark, rows):
    return with_clashing_columns(
        table(spark, {"item_id": pa.int64(), "text": pa.string()}, rows)
    )


def embed_passage(seed, passage):
    return f"{generate_text(f'before {seed}', 100 + seed % 50)} {passage} {generate_text(f'after {seed}', 60)}"


def test_local_alignment_matches_brute_force():
    rng = np.random.default_rng(0)
    queries = rng.integers(4, size=(200, 9))
    targets = rng.integers(4, size=(200, 17))
    assert find_best_local_alignments(queries, targets).scores.tolist() == list(
        map(local_alignment, queries, targets)
    )


def test_unordered_alignment_matches_brute_force():
    rng = np.random.default_rng(0)
    queries = rng.integers(2, 10, (100, 24))
    targets = rng.integers(2, 10, (100, 70))
    scores = score_unordered_alignments(queries, targets)
    assert scores.tolist() == list(
        map(aligned_parts, queries.tolist(), targets.tolist())
    )
    assert (scores > find_best_local_alignments(queries, targets).scores).sum() >= 5


def test_scores_reordered_clauses_without_double_counting(spark):
    clauses = [generate_text(f"clause {i}", 6) for i in range(3)]
    repeated_phrase = generate_text("refrain", 6)
    items = [(1, " ".join(clauses)), (2, " ".join([repeated_phrase] * 4))]
    passages = [
        " ".join(reversed(clauses)),
        " ".join([clauses[0]] * 9),
        repeated_phrase,
    ]
    rows = [
        (doc_id, embed_passage(doc_id, passage))
        for doc_id, passage in enumerate(passages)
    ]
    flagged_df = flag_leaks(
        documents(spark, rows), benchmark(spark, items), LeakRule(max_seed_chance=1.0)
    )
    assert collect(flagged_df, "doc_id", "leaks") == [
        (0, [(17 / 18, 1)]),
        (1, []),
        (2, []),
    ]


@pytest.mark.parametrize(
    "rule", [LeakRule(), LeakRule(max_seed_chance=1e-5)], ids=["default", "lenient"]
)
def test_seeded_search_matches_all_pairs_alignment(spark, as_if_large, rule):
    words = ITEM.split()
    copies = [
        ITEM,
        ITEM.upper().replace(" ", ",\n"),
        " ".join(
            "changed" if index % 5 == 4 else word for index, word in enumerate(words)
        ),
        " ".join(word for index, word in enumerate(words) if index % 6),
        " ".join(
            f"{word} added" if index % 4 == 0 else word
            for index, word in enumerate(words)
        ),
        " ".join(words[20:] + words[:20]),
    ]
    negatives = [
        " ".join(words[:7]),
        " ".join(sorted(words)),
        *(generate_text(seed, 40) for seed in range(20)),
    ]
    rows = [
        (doc_id, embed_passage(doc_id, passage))
        for doc_id, passage in enumerate(copies + negatives)
    ]

    def tokenize(text):
        return text.lower().replace(",", " ").replace(".", " ").split()

    scores = [aligned_parts(tokenize(ITEM), tokenize(text)) for _, text in rows]
    expected = [
        (doc_id, [(score / 80, 1)] if score >= 26 else [])
        for doc_id, score in enumerate(scores)
    ]
    flagged_df = flag_leaks(documents(spark, rows), benchmark(spark, [(1, ITEM)]), rule)
    assert collect(flagged_df, "doc_id", "leaks") == expected
    assert [doc_id for doc_id, leaks in expected if leaks] == list(range(len(copies)))


def test_shared_passage_flags_all_matching_items(spark):
    passage = generate_text("shared passage", 45)

    def make_variant(item_id):
        return " ".join(
            f"v{item_id}x{pos}" if pos in (9, 19, 29) else word
            for pos, word in enumerate(ITEM.split())
        )

    items = [
        (item_id, f"{passage} {generate_text(f'question {item_id}', 10)}")
        for item_id in range(17)
    ]
    items += [(item_id, make_variant(item_id)) for item_id in range(100, 140)]
    rows = [
        (1, embed_passage(1, passage)),
        (2, embed_passage(2, make_variant(140))),
        (3, embed_passage(3, "")),
    ]
    flagged_df = flag_leaks(documents(spark, rows), benchmark(spark, items))
    actual = [
        sorted(item_ids)
        for _, item_ids in collect(flagged_df, "doc_id", "leaks.item_id")
    ]
    assert actual == [list(range(17)), list(range(100, 140)), []]


def test_detects_any_excerpt_of_item_with_only_common_words(spark):
    words = [f"w{i}" for i in range(60)]
    excerpts = [words[start : start + 13] for start in range(48)]
    edits = [
        ["changed" if pos % 5 == offset else word for pos, word in enumerate(words)][
            25:
        ]
        for offset in range(5)
    ]
    negative = words[::-1] * 5 + words[:11:-1] * 20
    rows = list(enumerate(map(" ".join, [negative, *excerpts, *edits])))
    clean_df = drop_leaking_documents(
        documents(spark, rows), benchmark(spark, [(1, " ".join(words))])
    )
    assert collect(clean_df, "doc_id") == [(0,)]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [
        (1, ITEM),
        (1, ITEM),
        (2, ITEM),
        (None, LONG_ITEM),
        (3, None),
        (4, ""),
        (5, "the of and"),
        (6, "the " * 30),
    ]
    rows = [
        (1, f"{generate_text('longest', 60_000)} {ITEM}"),
        (2, embed_passage(2, " ".join(LONG_ITEM.split()[-70:]))),
        (3, "the of and"),
        (4, "the " * 500),
    ]
    expected = [(1, [(1.0, 2), (1.0, 1)]), (2, [(1.0, None)]), (3, []), (4, [(1.0, 6)])]
    flagged_df = flag_leaks(
        documents(spark, rows + make_edge_case_rows()), benchmark(spark, items)
    )
    assert collect(flagged_df, "doc_id", "leaks") == sort_nulls_last(
        expected + [(doc_id, []) for doc_id, _ in make_edge_case_rows()]
    )


def test_detects_item_present_in_a_third_of_the_corpus(spark):
    rows = [
        (doc_id, embed_passage(doc_id, "" if doc_id % 3 else ITEM))
        for doc_id in range(300)
    ] + [(None, ITEM), (1, ITEM)]
    docs_df = documents(spark, rows)
    clean_df = drop_leaking_documents(docs_df, benchmark(spark, [(1, ITEM)]))
    assert clean_df.columns == docs_df.columns
    assert collect(clean_df, "doc_id", "text") == [
        row for row in rows if ITEM not in row[1]
    ]


def test_empty_tables(spark):
    assert collect(
        flag_leaks(documents(spark, [(1, ITEM)]), benchmark(spark, [])),
        "doc_id",
        "leaks",
    ) == [(1, [])]
    assert (
        flag_leaks(documents(spark, []), benchmark(spark, [(1, ITEM)])).collect() == []
    )
