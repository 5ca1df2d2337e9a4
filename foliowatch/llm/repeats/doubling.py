"""Distributed prefix doubling (Manber and Myers), discarding suffixes as they become unique (Dementiev et al.).

Two suffixes have the same *rank* at a given width if their prefixes of that many bytes are equal. A position's
rank paired with the rank one width ahead identifies a prefix of twice the width. Each pass sorts those pairs,
assigns new ranks and drops the positions that have become unique. Iteration stops at the length threshold,
or as soon as every position is unique.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from foliowatch.llm.common.batches import (
    expand_ranges,
    positions_to_item_indices,
    iter_row_chunks,
)
from foliowatch.llm.common.documents import DOC_KEY
from foliowatch.llm.repeats.selection import fingerprints, unpack_ranges
from foliowatch.operators.joins import skew_join
from foliowatch.scratch import materialize, self_contained

# Initial ranks are 64-bit fingerprints of up to this many bytes. Nearly all shorter prefixes would be duplicates.
INITIAL_PREFIX_WIDTH = 64
# ``needed`` is the maximum width at which a selected suffix depends on the position's rank.
RANK_PAIR_SCHEMA = (
    "id_hash long, text_hash long, position int, needed int, head long, tail long"
)


def find_duplicate_suffixes(
    candidates_df: DataFrame, length: int, initial_width: int = INITIAL_PREFIX_WIDTH
) -> DataFrame:
    """Return the document key and ``position`` of each candidate whose first ``length`` bytes match another's."""
    widths = [-(-length // 2), length]
    while widths[0] > initial_width:
        widths.insert(0, -(-widths[0] // 2))
    ranks_df = _rerank(
        candidates_df.mapInArrow(
            functools.partial(_build_initial_pairs, widths=widths), RANK_PAIR_SCHEMA
        )
    )
    for width, next_width in itertools.pairwise(widths[1:]):
        if ranks_df.isEmpty():
            break
        ranks_df = _rerank(
            _build_rank_pairs(ranks_df, next_width - width).filter(
                col("needed") >= next_width
            )
        )
    return ranks_df.select(*DOC_KEY, "position")


@self_contained
def _rerank(pairs: DataFrame) -> DataFrame:
    """Rank positions by the sort order of their rank pairs, dropping positions whose pair is unique.

    Pairs are aggregated before sorting, so even the most frequent pair contributes only one row to the sort.
    """
    pairs = materialize(pairs, "pairs")
    duplicates_df = (
        pairs.groupBy("head", "tail")
        .agg(count("*").alias("positions"))
        .filter("positions > 1")
    )
    ranks_df = materialize(
        duplicates_df.orderBy("head", "tail").withColumn(
            "rank", monotonically_increasing_id()
        ),
        "ranks",
    )
    return skew_join(pairs, ranks_df, ["head", "tail"], "positions").select(
        *DOC_KEY, "position", "needed", "rank"
    )


def _build_rank_pairs(ranks_df: DataFrame, offset: int) -> DataFrame:
    """Pair each rank with the rank ``offset`` bytes ahead, dropping the pair if that one was discarded as unique."""
    offset_window = (
        Window.partitionBy(*DOC_KEY).orderBy("position").rangeBetween(offset, offset)
    )
    pairs_df = ranks_df.withColumn(
        "tail", F.max("rank").over(offset_window)
    ).withColumnRenamed("rank", "head")
    return pairs_df.filter(col("tail").isNotNull())


def _build_initial_pairs(
    batches: Iterator[pa.RecordBatch], widths: list[int]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_row_chunks(batches):
        ranges = unpack_ranges(chunk)
        positions, max_widths = _get_required_positions(
            expand_ranges(ranges.origins + ranges.starts, ranges.sizes), widths
        )
        range_indices = positions_to_item_indices(positions, ranges.origins)
        yield pa.record_batch(
            {
                **{
                    name: chunk[name].take(ranges.rows[range_indices])
                    for name in DOC_KEY
                },
                "position": (positions - ranges.origins[range_indices]).astype(
                    np.int32
                ),
                "needed": max_widths,
                "head": fingerprints(ranges.data, positions, positions + widths[0]),
                "tail": fingerprints(
                    ranges.data,
                    positions + widths[1] - widths[0],
                    positions + widths[1],
                ),
            }
        )


def _get_required_positions(
    starts: np.ndarray, widths: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions whose initial pairs the suffixes depend on, and the maximum width that requires each."""
    offsets, max_widths = [0], [widths[-1]]
    for next_width, width in itertools.pairwise(widths[:0:-1]):
        max_widths += [width] * len(offsets)
        offsets += [offset + next_width - width for offset in offsets]
    positions, first_indices = np.unique(
        np.add.outer(offsets, starts), return_index=True
    )
    return positions, np.array(max_widths, np.int32)[first_indices // len(starts)]
