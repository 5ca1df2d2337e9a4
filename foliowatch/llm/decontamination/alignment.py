"""Batched Smith-Waterman local alignment of word sequences.

A single alignment can't capture reordered clauses, so the best alignment is masked and the remaining words
are realigned until no segment reaches the minimum score (following Waterman and Eggert).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from foliowatch.llm.common.batches import to_padded_matrix

MATCH, MISMATCH, GAP = 2, -1, -1
# A reordered segment must score at least four matches and incurs the same penalty as any other edit.
MIN_PART, MOVE = 4 * MATCH, -1
# Sentinels for padding and masked words. Each side has its own, so they never match.
FIRST_BLANK, SECOND_BLANK = 0, 1
PAIR_BATCH_SIZE = 256


class Alignments(NamedTuple):
    """Each pair's alignment score and the half-open ``[start, end)`` span of aligned words on each side."""

    scores: np.ndarray
    first_spans: np.ndarray
    second_spans: np.ndarray


def alignment_score(query_col: Column | str, target_col: Column | str) -> Column:
    """Return the total score of all aligned segments of two word hash arrays. Pass the shorter as ``query_col``."""

    def score_pairs(queries: pa.Array, targets: pa.Array) -> pa.Array:
        def score_batch(batch_slice: slice) -> np.ndarray:
            matrices = to_padded_matrix(
                queries[batch_slice], fill=FIRST_BLANK
            ), to_padded_matrix(targets[batch_slice], fill=SECOND_BLANK)
            return score_unordered_alignments(*matrices)

        batch_slices = (
            slice(start, start + PAIR_BATCH_SIZE)
            for start in range(0, len(queries), PAIR_BATCH_SIZE)
        )
        return pa.array(
            np.concatenate(list(map(score_batch, batch_slices))), pa.int32()
        )

    return arrow_udf(score_pairs, "int")(query_col, target_col)


def score_unordered_alignments(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Sum the scores of each row pair's best local alignment and any additional segments. No word matches twice."""
    pair_indices = np.arange(len(queries))
    alignments = find_best_local_alignments(queries, targets)
    total_scores = alignments.scores.copy()
    while (is_active := alignments.scores >= MIN_PART).any():
        queries = _mask_spans(queries, alignments.first_spans, FIRST_BLANK)[is_active]
        targets = _mask_spans(targets, alignments.second_spans, SECOND_BLANK)[is_active]
        pair_indices = pair_indices[is_active]
        alignments = find_best_local_alignments(queries, targets)
        total_scores[pair_indices] += np.where(
            alignments.scores >= MIN_PART, alignments.scores + MOVE, 0
        )
    return total_scores


def find_best_local_alignments(queries: np.ndarray, targets: np.ndarray) -> Alignments:
    """Align corresponding rows of two matrices, storing only one row of each dynamic programming table.

    Each cell is encoded as ``score * table_size + start``, where ``start`` is the flat index of the cell where
    its alignment begins. This avoids a traceback. The gap penalty is linear, so gaps within a row can be
    computed with a cumulative maximum.
    """
    width = targets.shape[1] + 1
    col_indices = np.arange(width)
    table_size = (queries.shape[1] + 1) * width
    gap_offsets = -GAP * table_size * col_indices
    dp_row = np.tile(col_indices, (len(targets), 1))
    best_values, ends = np.zeros((2, len(targets)), np.int64)
    for row_index, words in enumerate(queries.T, start=1):
        diagonal = dp_row[:, :-1] + np.where(
            targets == words[:, None], MATCH * table_size, MISMATCH * table_size
        )
        dp_row[:, 1:] = np.maximum(diagonal, dp_row[:, 1:] + GAP * table_size)
        dp_row = (
            np.maximum.accumulate(
                np.maximum(dp_row, row_index * width + col_indices) + gap_offsets,
                axis=1,
            )
            - gap_offsets
        )
        row_max = dp_row.max(axis=1)
        is_better = row_max > best_values
        best_values[is_better], ends[is_better] = row_max[
            is_better
        ], row_index * width + dp_row[is_better].argmax(axis=1)
    scores, starts = np.divmod(best_values, table_size)
    return Alignments(scores, *np.divmod(np.column_stack([starts, ends]), width))


def _mask_spans(words: np.ndarray, spans: np.ndarray, fill_value: int) -> np.ndarray:
    positions = np.arange(words.shape[1])
    return np.where(
        (spans[:, :1] <= positions) & (positions < spans[:, 1:]), fill_value, words
    )
