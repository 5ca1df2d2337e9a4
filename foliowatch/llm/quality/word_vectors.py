"""Word vectors learned by random indexing (Sahlgren, "An Introduction to Random Indexing").

Every word has a fixed, sparse, random *index vector*. Its *context vector* is the sum of the index
vectors of its neighbours across the corpus, so words used in similar contexts get similar vectors. Words
are hashed into a fixed number of buckets, which bounds the model size regardless of corpus size.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from foliowatch.llm.common.batches import as_text, to_padded_matrix, iter_row_chunks
from foliowatch.llm.common.words import hash_words

# The non-zero entries of an index vector.
INDEX_SIGNS = (1, -1, 1, -1)
STRIDE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with one row per word hash bucket."""

    table: np.ndarray

    @property
    def pooled_size(self) -> int:
        """The number of features that ``pool`` returns per text."""
        return self.table.shape[1] + 5

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean word vector plus five features that distinguish prose from repetitive text.

        The features are the squared norm of the mean, the mean squared distance between consecutive word vectors,
        the log word count, the log distinct word count and the word entropy. Texts with no words get all zeros.
        """
        words = hash_words(texts, normalize=False)
        buckets = (words.hashes % len(self.table)).astype(np.int32)
        features = np.zeros((len(texts), self.pooled_size), np.float32)
        for i, (start, end) in enumerate(itertools.pairwise(words.offsets.tolist())):
            if end > start:
                distinct, counts = np.unique(buckets[start:end], return_counts=True)
                frequencies = (counts / (end - start)).astype(np.float32)
                mean = frequencies @ self.table[distinct]
                word_stats = [
                    np.log(end - start),
                    np.log(len(distinct)),
                    -frequencies @ np.log(frequencies),
                ]
                features[i] = np.concatenate(
                    [
                        mean,
                        [mean @ mean, self._mean_stride(buckets[start:end])],
                        word_stats,
                    ]
                )
        return features

    def _mean_stride(self, rows: np.ndarray) -> float:
        total = 0.0
        for start in range(0, len(rows) - 1, STRIDE_BATCH_SIZE):
            deltas = np.diff(
                self.table.take(rows[start : start + STRIDE_BATCH_SIZE + 1], axis=0),
                axis=0,
            )
            total += float(np.vdot(deltas, deltas))
        return total / max(len(rows) - 1, 1)


def learn_word_vectors(
    docs_df: DataFrame,
    rows: int = 1 << 15,
    dimensions: int = 48,
    context_radius: int = 2,
    seed: int = 0,
) -> WordVectors:
    """Learn word vectors from ``context_radius`` words on each side, preserving case and punctuation.

    Each task shuffles one table of partial sums regardless of its input size. A word's vector is its context
    vector plus its own index vector, both L2-normalized, so words with similar contexts remain distinguishable.
    """
    nonzero_dims = (
        np.random.default_rng(seed)
        .random((rows, dimensions))
        .argsort(axis=1)[:, : len(INDEX_SIGNS)]
    )
    nonzero_dims = np.ascontiguousarray(nonzero_dims.T, np.int16)

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((rows, dimensions), np.int64)
        for chunk in iter_row_chunks(batches):
            _add_contexts(sums, nonzero_dims, chunk["text"], context_radius)
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *sums[nonzero_rows].T],
            ["row", *map("d{}".format, range(dimensions))],
        )

    schema = ", ".join(["row long", *map("d{} long".format, range(dimensions))])
    partial_df = docs_df.select(as_text("text").alias("text")).mapInArrow(
        sum_contexts, schema
    )
    totals = (
        partial_df.groupBy("row")
        .agg(array(*map(F.sum, partial_df.columns[1:])).alias("sums"))
        .toArrow()
    )

    table = np.zeros((rows, dimensions), np.float32)
    table[totals["row"].to_numpy()] = to_padded_matrix(totals["sums"], dimensions)
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)
    for dims, sign in zip(nonzero_dims, INDEX_SIGNS):
        table[np.arange(rows), dims] += sign / np.sqrt(len(INDEX_SIGNS))
    return WordVectors(table)


def _add_contexts(
    sums: np.ndarray, nonzero_dims: np.ndarray, texts: pa.Array, context_radius: int
) -> None:
    words = hash_words(texts, normalize=False)
    buckets = words.hashes % len(sums)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    for distance in range(1, context_radius + 1):
        same_text = text_indices[distance:] == text_indices[:-distance]
        left = buckets[:-distance][same_text]
        right = buckets[distance:][same_text]
        for word, neighbour in ((left, right), (right, left)):
            row_offsets = word * sums.shape[1]
            for dims, sign in zip(nonzero_dims, INDEX_SIGNS):
                np.add.at(sums.reshape(-1), row_offsets + dims[neighbour], sign)
