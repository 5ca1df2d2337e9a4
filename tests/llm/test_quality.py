"""Tests for the quality classifier. The low-quality texts are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from foliowatch.llm.quality import (
    keep_good_documents,
    score_quality,
    train_quality_model,
)
from foliowatch.llm.quality.network import fit_temperature, fit_network
from foliowatch.llm.quality.word_vectors import learn_word_vectors
from tests.llm.made_up import (
    collect,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
)


def make_document_text(doc_id):
    words = generate_text(doc_id, 40 + doc_id % 90).split()
    low_quality_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:4] * 20)),
    ]
    return " ".join(words) if doc_id % 2 else low_quality_texts[doc_id % 3]


def labels(spark, rows):
    return table(spark, {"doc_id": pa.int64(), "quality": pa.int32()}, rows)


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [*((i, make_document_text(i)) for i in range(600)), *make_edge_case_rows()],
    )
    labels_df = labels(
        spark,
        [
            *((i, i % 2) for i in range(600)),
            (1, 1),
            (900, 0),
            (903, None),
            (None, 1),
            (7777, 0),
        ],
    )
    return train_quality_model(docs, labels_df, max_examples=500)


def test_classifies_held_out_documents(spark, model):
    docs = documents(spark, [(i, make_document_text(i)) for i in range(1000, 1200)])
    filtered_df = keep_good_documents(docs, model, 0.3)
    assert filtered_df.columns == docs.columns
    assert (
        len(
            {doc_id for (doc_id,) in collect(filtered_df, "doc_id")}
            ^ set(range(1001, 1200, 2))
        )
        <= 4
    )


def test_edge_case_scores_depend_only_on_text(spark, model):
    scored_rows = collect(
        score_quality(documents(spark, make_edge_case_rows()), model),
        "doc_id",
        "text",
        "score",
    )
    assert len(scored_rows) == len(make_edge_case_rows())
    for _, text, score in scored_rows:
        assert 0 <= score <= 1
        assert score == pytest.approx(
            model.scores(pa.array([(text or "").strip()]))[0].as_py()
        )


def test_scores_default_to_one_half_without_labels(spark):
    untrained_model = train_quality_model(documents(spark, []), labels(spark, []))
    assert untrained_model.scores(pa.array(["", "some words"])).to_pylist() == [
        0.5,
        0.5,
    ]
    assert score_quality(documents(spark, []), untrained_model).collect() == []


def test_word_vectors_reflect_context_similarity_regardless_of_partitioning(spark):
    docs = documents(
        spark,
        enumerate(
            ["a fat cat sat down", "a fat dog sat down", "we all pay our tax"] * 3
        ),
    )
    vectors = learn_word_vectors(docs, dimensions=96, rows=4096)
    cat, dog, pay = vectors.pool(pa.array(["cat", "dog", "pay"]))[:, :96]
    assert cat @ dog > 0.7 > abs(cat @ pay)
    assert np.array_equal(
        vectors.table,
        learn_word_vectors(docs.coalesce(1), dimensions=96, rows=4096).table,
    )


def test_hidden_layer_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).uniform(-1, 1, (1500, 2))
    targets = (points.prod(axis=1) > 0).astype(int)
    assert (
        np.mean(
            (
                fit_network(points[:1000], targets[:1000]).probabilities(points[1000:])
                > 0.5
            )
            == targets[1000:]
        )
        > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    outcomes = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, outcomes) == pytest.approx(3, rel=0.1)
