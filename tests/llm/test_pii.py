"""Tests for PII detection and masking. All addresses, names and numbers are synthetic."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foliowatch.llm.pii import (
    train_corpus_tagger,
    crf,
    find_personal_data,
    lstm,
    mask_personal_data,
)
from foliowatch.llm.pii.patterns import Span, find_pattern_spans
from foliowatch.llm.pii.spans import (
    EVIDENCE_RULES,
    all_spans,
    find_evidence_anchors,
    masked,
)
from foliowatch.llm.pii.tagger import (
    CORE,
    Tagger,
    compute_loss_and_gradients,
    train_tagger,
)
from tests.llm import brute_force
from tests.llm.made_up import (
    collect,
    documents,
    make_edge_case_rows,
    sort_nulls_last,
    generate_text,
    table,
)

FRAGMENTS = [
    *"@@..-+ ()_é\n",
    "a",
    "b.c",
    "1",
    "25",
    "256",
    "007",
    "1.2",
    "10.0.0.1",
    "+49 30",
    "4111 1111 1111 1111",
]
UNUSUAL_PII_FORMATS = {
    "(212) 555-0147": "phone_like",
    "303-555-0199": "phone_like",
    "1234 5678 9012 3456": "card_like",
    "203[.]0[.]113[.]77": "ip_like",
    "mira[at]sample[dot]org": "email_like",
}


@pytest.fixture(scope="module")
def tagger(spark):
    return train_corpus_tagger(
        documents(
            spark,
            [*((i, generate_text(i, 150)) for i in range(200)), *make_edge_case_rows()],
        )
    )


@settings(max_examples=1000, database=None, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == brute_force.find_pii_spans(text)


def test_at_sign_pattern_matches_reference_regex():
    reference = re.compile(r"(?<=[\w ])(?:@|[(\[]at[)\]])(?= ?\w)", re.IGNORECASE)
    pattern = EVIDENCE_RULES["email_like"][0]
    for text in map("".join, itertools.product([*"@([ \né", "at)", "AT]"], repeat=5)):
        assert [m.span() for m in pattern.finditer(text)] == [
            m.span() for m in reference.finditer(text)
        ]


def test_patterns_stay_fast_on_pathological_input():
    text = (
        "a" * 500_000
        + " "
        + "1" * 500_000
        + ".1.1.1 +"
        + "1 " * 100_000
        + "@" * 100_000
    )
    assert find_pattern_spans(text) == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: value.astype(float)
        for name, value in lstm.init_weights(5, 3, 2, 3, rng).items()
    }
    weights["transitions"] = rng.normal(size=(3, 3))
    symbols = rng.integers(5, size=(6, 2))
    tags = rng.integers(3, size=(6, 2))
    loss, gradients = compute_loss_and_gradients(weights, symbols, tags)
    for name, value in weights.items():
        for index in np.ndindex(value.shape):
            value[index] += 1e-6
            numerical_gradient = (
                compute_loss_and_gradients(weights, symbols, tags)[0] - loss
            ) / 1e-6
            value[index] -= 1e-6
            assert gradients[name][index] == pytest.approx(
                numerical_gradient, abs=1e-4
            ), name


@pytest.mark.parametrize("seed", range(5))
def test_windowed_viterbi_finds_globally_optimal_path(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=(2, 3, 4))
    transitions = 2 * rng.normal(size=(3, 3))
    decoded = crf.viterbi_decode(
        scores, transitions, np.array([False, True, True, False])
    )
    for chain in ([0, 1, 2], [3]):
        emissions = np.concatenate([scores[:, :, window] for window in chain])
        path_scores = {
            path: emissions[range(len(emissions)), path].sum()
            + transitions[[0, *path], [*path, 0]].sum()
            for path in itertools.product(range(3), repeat=len(emissions))
        }
        assert tuple(decoded[:, chain].T.ravel()) == max(
            path_scores, key=path_scores.get
        )


@pytest.mark.parametrize(("value", "kind"), UNUSUAL_PII_FORMATS.items())
def test_tagger_detects_unusual_formats_across_window_boundaries(tagger, value, kind):
    texts = [
        f"{generate_text(-pos, 80)[:pos]} {value} {generate_text(pos, 30)}"
        for pos in range(CORE - 30, CORE + 10)
    ]
    actual = list(map(all_spans, texts, tagger.spans(texts)))
    is_correct = [
        spans == [(kind, text.index(value), text.index(value) + len(value))]
        for text, spans in zip(texts, actual)
    ]
    assert np.mean(is_correct) >= 0.9


def test_tagger_ignores_unseen_prose_and_non_pii_numbers(tagger):
    negatives = [
        "2024-05-17",
        "version 3.12.1",
        "$1,299.00",
        "(1987)",
        "9f86d081884c7d659a2feaa0c55ad015",
        "12:30:45",
    ]
    texts = [
        f"{generate_text(f'a{i}', 99)} {negatives[i % len(negatives)]} {generate_text(f'b{i}', 99)}"
        for i in range(120)
    ]
    assert not any(map(all_spans, texts, tagger.spans(texts)))


@pytest.fixture
def scored(monkeypatch):
    """Record the number of windows in each LSTM forward pass."""
    batch_sizes = []
    original_tag_scores = lstm.tag_scores

    def spy_tag_scores(weights, symbols):
        batch_sizes.append(symbols.shape[1])
        return original_tag_scores(weights, symbols)

    monkeypatch.setattr(lstm, "tag_scores", spy_tag_scores)
    return batch_sizes


def make_constant_tagger(tagger, kind):
    output = np.zeros_like(tagger.weights["output"][:, :2])
    output[:, 1, -1] = 1
    return Tagger(
        {
            **tagger.weights,
            "output": output,
            "transitions": np.zeros((2, 2), np.float32),
        },
        (kind,),
    )


@pytest.mark.parametrize("operator", [find_personal_data, mask_personal_data])
def test_windows_that_cannot_change_the_result_are_not_scored(
    spark, tagger, scored, monkeypatch, operator
):
    prefix = f"{generate_text(1, 5000)} "
    value = "(212) 555-0147"
    suffix = f" {generate_text(2, 5000)}"
    results = []

    def map_chunks_locally(function, texts, *_):
        results.extend(function(pa.array([prefix + value + suffix])).to_pylist())
        return texts

    monkeypatch.setattr("foliowatch.llm.pii.map_chunks", map_chunks_locally)
    operator(documents(spark, []), tagger)
    span = {"kind": "phone_like", "start": len(prefix), "end": len(prefix + value)}
    assert results == [
        [span] if operator is find_personal_data else f"{prefix}<PHONE>{suffix}"
    ]
    assert sum(scored) <= 10


@pytest.mark.parametrize("seed", range(3))
def test_anchored_tagging_matches_full_scan(tagger, seed):
    rng = random.Random(seed)
    edge_cases = [
        "mira (AT) sample (dot) org",
        "٣٠٣-٥٥٥-٠١٩٩",
        "a.b" * 150 + "[at]c[dot]de",
    ]
    values = [*UNUSUAL_PII_FORMATS, *FRAGMENTS, *edge_cases]
    parts = [
        f"{generate_text(i, rng.randrange(150))} {rng.choice(values)}"
        for i in range(400)
    ]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(6))) for _ in range(400)]
    expected = list(map(all_spans, texts, tagger.spans(texts)))
    assert {span.kind for spans in expected for span in spans} >= set(tagger.kinds)
    anchors = [find_evidence_anchors(text, tagger.kinds) for text in texts]
    assert list(map(all_spans, texts, tagger.spans(texts, anchors))) == expected


@settings(max_examples=200, database=None, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, "(at)", "[AT]", "٣٠", "𝟏𝟐"]),
        min_size=5,
        max_size=20,
    ).map("".join)
)
def test_every_span_with_enough_evidence_overlaps_an_anchor(text):
    for kind, (pattern, min_matches) in EVIDENCE_RULES.items():
        anchors = list(find_evidence_anchors(text, [kind]))
        for start, end in itertools.combinations(range(len(text) + 1), 2):
            if len(pattern.findall(text[start:end])) >= min_matches:
                assert any(
                    anchor_start < end and start < anchor_end
                    for anchor_start, anchor_end in anchors
                )


def test_expands_long_span_to_both_boundaries_in_few_passes(tagger, scored):
    long_text = "a" * 100 * CORE + "@" + "b" * 200 * CORE
    texts = ["before", long_text, "", "after"]
    anchors = [find_evidence_anchors(text, ["email_like"]) for text in texts]
    actual = make_constant_tagger(tagger, "email_like").spans(texts, anchors)
    assert actual == [[], [("email_like", 0, len(long_text))], [], []]
    assert len(scored) <= 10


def test_detects_kinds_without_evidence_rules_anywhere(spark, tagger):
    result_df = find_personal_data(
        documents(spark, [(1, "mira")]), make_constant_tagger(tagger, "name")
    )
    assert collect(result_df, "doc_id", "spans") == [(1, [("name", 0, 4)])]


def test_tagger_learns_custom_kind_from_labelled_spans(spark):
    def make_example(seed):
        prefix = f"{generate_text(seed, 12)} dr: "
        name = "".join(random.Random(seed).choices("abdefiklmno", k=7))
        return f"{prefix}{name} {generate_text(-seed, 8)}", [
            Span("name", len(prefix), len(prefix) + 7)
        ]

    invalid_rows = [
        (None, None),
        ("x", [None, ("other", 0, 1), ("name", None, 1), ("name", 5, 9)]),
    ]
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    labelled_df = table(
        spark,
        {"text": pa.string(), "spans": pa.list_(span_type)},
        [*map(make_example, range(1, 300)), *invalid_rows],
    )
    texts, expected = zip(*map(make_example, range(1000, 1050)))
    actual = train_tagger(labelled_df, ["name"], steps=120).spans(texts)
    assert (
        sum(
            actual_spans == expected_spans
            for actual_spans, expected_spans in zip(actual, expected)
        )
        >= 45
    )


def test_handles_edge_case_rows_and_pii_at_end_of_long_text(spark, tagger):
    long_text = generate_text("longest", 60_000) + " 😀 ada@mail.example"
    result_df = find_personal_data(
        documents(spark, [*make_edge_case_rows(), (1, long_text)]), tagger
    )
    expected = [(doc_id, [], "extra") for doc_id, _ in make_edge_case_rows()] + [
        (1, [("email", len(long_text) - 16, len(long_text))], "extra")
    ]
    assert collect(result_df, "doc_id", "spans", "`a.b`") == sort_nulls_last(expected)


def test_masks_pii_with_placeholders(spark, tagger):
    docs_df = documents(
        spark,
        [
            (1, "the ada@mail.example of (212) 555-0147 and 10.1.2.3"),
            (2, None),
            (3, generate_text(3, 50)),
        ],
    )
    expected = [
        (1, "the <EMAIL> of <PHONE> and <IP>"),
        (2, ""),
        (3, generate_text(3, 50)),
    ]
    assert collect(mask_personal_data(docs_df, tagger), "doc_id", "text") == expected
    assert (
        masked("0123456", [Span("ip", 2, 5), Span("card", 1, 3), Span("phone", 3, 4)])
        == "0<CARD>56"
    )


def test_tagger_trained_on_empty_table_finds_no_spans(spark):
    empty_df = documents(spark, [])
    noop_tagger = train_corpus_tagger(empty_df)
    assert noop_tagger.spans(["(212) 555-0147", ""]) == [[], []]
    assert find_personal_data(empty_df, noop_tagger).count() == 0
