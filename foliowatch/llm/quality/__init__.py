"""Document quality classifier: a small neural network over corpus-trained word vectors, pooled per document.

Training scans the corpus twice and scoring scans it once. Document text is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from foliowatch.llm.common.batches import as_text, map_chunks, to_padded_matrix
from foliowatch.llm.common.learning import sample_by_hash
from foliowatch.llm.quality.network import Network, fit_network
from foliowatch.llm.quality.word_vectors import WordVectors, learn_word_vectors


@dataclass(frozen=True)
class QualityModel:
    """A classifier that scores a text using only its words. The model is about 6 MB."""

    vectors: WordVectors
    network: Network

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality."""
        return pa.array(self.network.probabilities(self.vectors.pool(texts)))


def train_quality_model(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Train word vectors on all documents and the network on at most ``max_examples`` labelled documents.

    ``labels_df`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad); other values and null ids are
    ignored. Duplicate labels count once. With no training examples, every text scores 0.5.
    """
    vectors = learn_word_vectors(docs_df)

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(vectors.pool(texts)), pa.list_(pa.float32()))

    valid_df = labels_df.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    sampled_df = sample_by_hash(
        valid_df.select("doc_id", "quality", xxhash64("doc_id").alias("draw")),
        max_examples,
        "draw",
    )
    examples = (
        docs_df.select("doc_id", "text")
        .join(broadcast(sampled_df), "doc_id")
        .select(
            "draw",
            "quality",
            map_chunks(extract_features, as_text("text"), "array<float>").alias(
                "features"
            ),
        )
        .orderBy("draw", "quality", "features")
        .limit(max_examples)
        .toArrow()
    )
    features = to_padded_matrix(examples["features"], vectors.pooled_size)
    return QualityModel(vectors, fit_network(features, examples["quality"].to_numpy()))


def score_quality(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column between 0 and 1. Texts with no words, including nulls, all get the same score."""
    return docs_df.withColumn(
        "score", map_chunks(model.scores, as_text("text"), "double")
    )


def keep_good_documents(
    docs_df: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Filter to rows that score at least ``min_score``, leaving their columns unchanged."""
    return docs_df.filter(
        map_chunks(model.scores, as_text("text"), "double") >= min_score
    )
