"""Tests for token counting against a full unigram tokenizer."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from foliowatch.llm.queries import TOKEN_COUNT_VOCABULARY, tokenizer_file
from foliowatch.llm.token_counts import TokenCounter, UnigramVocabulary, count_tokens
from tests.llm.brute_force import build_unigram_tokenizer
from tests.llm.made_up import collect, documents, make_edge_case_rows, sort_nulls_last

# A small alphabet and small integer scores often produce ties between segmentations of different lengths.
VOCABULARIES = st.dictionaries(
    st.text("▁abé", min_size=1, max_size=3), st.integers(-4, -1).map(float), min_size=1
)


@settings(max_examples=400, database=None, deadline=None, derandomize=True)
@given(
    VOCABULARIES,
    st.booleans(),
    st.lists(st.text("aabb é😀\n", max_size=14), min_size=1, max_size=6),
)
def test_counts_match_reference_tokenizer(scores, byte_fallback, texts):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    expected = [
        len(encoding)
        for encoding in map(build_unigram_tokenizer(vocabulary).encode, texts)
    ]
    assert TokenCounter(vocabulary).count_texts(pa.array(texts)).to_pylist() == expected


def test_tie_break_prefers_longer_last_piece_over_fewer_tokens():
    scores = {"▁": -1.0, "a": -1.0, "bc": -2.0, "▁ab": -2.0, "c": -2.0, "b": -9.0}
    assert TokenCounter(UnigramVocabulary(scores)).count_texts(
        pa.array(["abc"])
    ).to_pylist() == [3]


def test_edge_case_rows_with_real_vocabulary(spark):
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_file(TOKEN_COUNT_VOCABULARY)
    )
    rows = [*make_edge_case_rows(), (1, "▁a▁ b  "), (2, "x" * 50_000)]
    tokenizer = build_unigram_tokenizer(vocabulary)
    expected = [
        (doc_id, len(tokenizer.encode(text or "")), "extra") for doc_id, text in rows
    ]
    assert collect(
        count_tokens(documents(spark, rows), vocabulary), "doc_id", "n_tokens", "row"
    ) == sort_nulls_last(expected)
    assert count_tokens(documents(spark, []), vocabulary).collect() == []
