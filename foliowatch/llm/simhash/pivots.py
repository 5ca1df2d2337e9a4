"""Find near-duplicate fingerprints using pivot-based filtering on Hamming distance.

If two fingerprints are within distance ``d``, their distances to any pivot differ by at most ``d``. A
table of distances to many fixed pivots therefore prunes most pairs, and only the rest are compared.

Each table covers one *cell*, a bucket of bounded size. To avoid missing pairs across cells, the bits
that vary within a cell are partitioned into ``d + 1`` masks, and each member goes to one subcell per mask:
a near-duplicate pair matches under at least one mask. Oversized cells are split until none remain.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    col,
    collect_list,
    count,
    expr,
    lit,
    posexplode,
    size,
    transform,
    xxhash64,
)

from foliowatch.llm.common.batches import iter_chunk_slices
from foliowatch.operators.components import find_min_reachable_nodes
from foliowatch.operators.joins import skew_join
from foliowatch.scratch import materialize

PIVOTS = np.random.default_rng(0).integers(0, 1 << 64, 16, np.uint64)
MEMBERS_PER_CHUNK = 4096


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Return edges (``src``, ``dst``) that connect distinct ``fingerprint`` values into near-duplicate components.

    Each cell emits at most one edge per member rather than every matching pair.
    """
    initial_masks = [
        sum(1 << bit for bit in range(mask_index, 64, max_distance + 1))
        for mask_index in range(max_distance + 1)
    ]
    root_cell = fingerprints.select("fingerprint", lit(0).alias("cell"))
    members = _split_cells(
        root_cell, lit(np.array(initial_masks, np.uint64).view(np.int64))
    )
    leaf_cells = []
    # More than 2**d members vary in more than d bits, so no mask is empty and every split makes progress.
    while not (
        oversized_cells := _find_oversized_cells(
            members, max_distance, max(cell_rows, 2.0**max_distance)
        )
    ).isEmpty():
        members_with_masks = materialize(
            skew_join(members, oversized_cells, ["cell"], "members", how="left"),
            "cells",
        )
        leaf_cells.append(
            members_with_masks.filter(col("masks").isNull()).select(*members.columns)
        )
        members = _split_cells(members_with_masks, col("masks"))

    cells = functools.reduce(DataFrame.union, leaf_cells, members).groupBy("cell")
    member_lists = (
        cells.agg(collect_list("fingerprint").alias("members"))
        .filter(size("members") > 1)
        .select("members")
    )
    return member_lists.mapInArrow(
        functools.partial(_build_cell_edges, max_distance=max_distance),
        "src long, dst long",
    )


def iter_candidate_pairs(
    fingerprints: np.ndarray, cells: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield 2 x N arrays of same-cell index pairs whose pivot distances all differ by at most ``max_distance``.

    Rows are sorted by distance to the first pivot, so each is compared only with the following rows in range.
    """
    distances = np.bitwise_count(fingerprints ^ PIVOTS[:, None]).astype(np.int8)
    order = np.lexsort((distances[0], cells))
    distances, sort_keys = distances[:, order], cells[order] * 256 + distances[0, order]
    candidate_counts = (
        np.searchsorted(sort_keys, sort_keys + max_distance, side="right")
        - np.arange(len(order))
        - 1
    )
    rows = np.arange(len(order))
    for offset in itertools.count(1):
        rows = rows[candidate_counts[rows] >= offset]
        if not len(rows):
            return
        candidates = rows[
            np.abs(
                distances.take(rows, axis=1) - distances.take(rows + offset, axis=1)
            ).max(axis=0)
            <= max_distance
        ]
        yield order[np.stack([candidates, candidates + offset])]


def _split_cells(members: DataFrame, masks: Column) -> DataFrame:
    exploded = members.select(
        "fingerprint", "cell", posexplode(masks).alias("part", "mask")
    )
    masked = col("fingerprint").bitwiseAND(col("mask"))
    return exploded.select(
        "fingerprint", xxhash64("cell", "part", masked).alias("cell")
    )


def _find_oversized_cells(
    members: DataFrame, max_distance: int, limit: float
) -> DataFrame:
    """Return the cells with more than ``limit`` members, along with the bit masks used to split them."""
    cell_stats = members.groupBy("cell").agg(
        count("*").alias("members"),
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying"),
    )
    varying_bits = expr(
        "array_remove(transform(sequence(0, 63), place -> varying & shiftleft(1L, place)), 0L)"
    )

    def build_mask(mask_index: Column) -> Column:
        mask_bits = F.filter(
            varying_bits, lambda _, index: index % (max_distance + 1) == mask_index
        )
        return aggregate(
            mask_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    masks = transform(lit(list(range(max_distance + 1))), build_mask)
    return materialize(
        cell_stats.filter(col("members") > limit).select(
            "cell", "members", masks.alias("masks")
        ),
        "crowded",
    )


def _build_cell_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.list_value_length(batch["members"]).to_numpy()
        for chunk in iter_chunk_slices(sizes, MEMBERS_PER_CHUNK):
            signed = batch["members"][chunk].flatten().to_numpy()
            fingerprints, cells = signed.view(np.uint64), np.repeat(
                np.arange(len(sizes[chunk])), sizes[chunk]
            )
            verified_pairs = (
                pairs[
                    :,
                    np.bitwise_count(fingerprints[pairs[0]] ^ fingerprints[pairs[1]])
                    <= max_distance,
                ]
                for pairs in iter_candidate_pairs(fingerprints, cells, max_distance)
            )
            roots = find_min_reachable_nodes(
                np.hstack([np.empty((2, 0), int), *verified_pairs]), len(fingerprints)
            )
            non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
            yield pa.record_batch(
                {"src": signed[non_roots], "dst": signed[roots[non_roots]]}
            )
