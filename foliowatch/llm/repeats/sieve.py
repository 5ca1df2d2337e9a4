"""Select a small subset of suffixes whose sort removes the same bytes as a full suffix sort.

A *window* is the first ``length`` bytes of a suffix. Its *anchor* is the position, among its first
``spacing``, whose 8-byte n-gram has the minimum hash (winnowing; Schleimer, Wilkerson and Aiken).
Consecutive windows with the same anchor form a *run*. The run's *core* is the span, starting at the
anchor, that any such window must contain, and its *extent* is the full span that its windows cover.

Equal windows have equal cores, so comparing fingerprints gives three cases:

- a run with a unique core has no duplicate windows and needs no sorting;
- runs with a duplicate extent are covered by a few of their windows, each sorted with one duplicate;
- a core with different extents marks where a repeat may end. One run per extent stays *open* (unresolved).

Open runs are filtered again at a finer spacing, and any that remain open are sorted in full. This
module only selects candidates; it does not remove any text.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    first,
    lag,
    last,
    lead,
    lit,
    pmod,
    struct,
    when,
)

from foliowatch.llm.common.batches import (
    CHUNK_BYTES,
    iter_chunk_slices,
    expand_ranges,
    sizes_to_offsets,
    positions_to_item_indices,
)
from foliowatch.llm.common.documents import DOC_KEY
from foliowatch.llm.common.words import HASH_BASE
from foliowatch.llm.repeats.selection import (
    fingerprints,
    select_all_suffixes,
    select_suffix_ranges,
    unpack_ranges,
)
from foliowatch.operators.joins import skew_join
from foliowatch.scratch import materialize, self_contained

NGRAM_BYTES = 8
LOCATION_COLUMNS = [*DOC_KEY, "start"]
RUN_SCHEMA = "id_hash long, text_hash long, start int, size int, core long, extent long"


def select_candidate_suffixes(
    texts: DataFrame, length: int, spacings: Sequence[int]
) -> DataFrame:
    """Filter suffixes at each spacing that fits in a window, in order. If none fits, select all suffixes."""
    selected = select_all_suffixes(texts, length)
    covering_ranges = []
    unresolved = selected
    for spacing in (spacing for spacing in spacings if spacing + NGRAM_BYTES <= length):
        candidates = _sift(_shared_runs(unresolved, length, spacing), length)
        selected = select_suffix_ranges(
            texts, functools.reduce(DataFrame.unionByName, covering_ranges, candidates)
        )
        unresolved = select_suffix_ranges(texts, candidates.filter("open"))
        covering_ranges.append(candidates.filter("NOT open"))
    return selected


@self_contained
def _shared_runs(selected: DataFrame, length: int, spacing: int) -> DataFrame:
    """Return the runs with a duplicate core. ``mixed`` flags cores that occur with different extents."""
    runs = materialize(
        selected.mapInArrow(
            functools.partial(_runs, length=length, spacing=spacing), RUN_SCHEMA
        ),
        "runs",
    )
    core_stats = runs.groupBy("core").agg(
        count("*").alias("runs"), (F.min("extent") != F.max("extent")).alias("mixed")
    )
    return skew_join(
        runs, materialize(core_stats.filter("runs > 1"), "cores"), ["core"], "runs"
    ).drop("runs")


@self_contained
def _sift(runs: DataFrame, length: int) -> DataFrame:
    """Return the ``open`` ranges, plus the individual windows that cover runs with duplicate extents."""
    location_aggs = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for agg_fn in (first, last)
        for name in LOCATION_COLUMNS
    ]
    extents = materialize(
        runs.groupBy("core", "extent", "size", "mixed").agg(
            count("*").alias("copies"), *location_aggs
        ),
        "extents",
    )
    open_ranges = extents.filter("mixed").select(
        _location_struct("first").alias("at"), "size", lit(True).alias("open")
    )

    duplicate_runs = skew_join(
        runs,
        extents.filter("copies > 1").drop("mixed"),
        ["core", "extent", "size"],
        "copies",
    )
    duplicate_location = when(
        _location_struct("first") != struct(*LOCATION_COLUMNS),
        _location_struct("first"),
    ).otherwise(_location_struct("last"))
    covering_windows = _get_covering_windows(
        duplicate_runs.select(
            *LOCATION_COLUMNS, "size", duplicate_location.alias("twin")
        ),
        length,
    )
    return open_ranges.union(covering_windows.select("at", lit(1), lit(False))).select(
        "at.*", "size", "open"
    )


def _location_struct(prefix: str) -> Column:
    return struct(*(col(f"{prefix}_{name}").alias(name) for name in LOCATION_COLUMNS))


def _get_covering_windows(runs: DataFrame, length: int) -> DataFrame:
    """Return the locations (``at``) of a few windows covering the same bytes as the runs, and of their duplicates.

    Adjacent runs form a contiguous span, which is covered by its first window, its last window, and
    the windows in between that start at a multiple of ``length``.
    """
    start = col("start")
    size = col("size")
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start")
    is_span_start = ~lag(start + size).over(doc_window).eqNullSafe(start)
    is_span_end = ~lead(start).over(doc_window).eqNullSafe(start + size)
    offsets = array(
        when(is_span_start, 0), pmod(-start, lit(length)), when(is_span_end, size - 1)
    )
    windows = (
        runs.withColumn("skips", offsets)
        .withColumn("skip", explode("skips"))
        .filter(col("skip") < size)
    )
    locations = (
        run.withField("start", run["start"] + col("skip"))
        for run in (struct(*LOCATION_COLUMNS), col("twin"))
    )
    return windows.select(explode(array(*locations)).alias("at")).distinct()


def _runs(
    batches: Iterator[pa.RecordBatch], length: int, spacing: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ranges = unpack_ranges(batch)
        byte_starts, byte_counts = ranges.origins + ranges.starts, ranges.sizes + (
            length - 1
        )
        for chunk in iter_chunk_slices(byte_counts, CHUNK_BYTES):
            data = b"".join(
                ranges.data[start : start + size]
                for start, size in zip(byte_starts[chunk], byte_counts[chunk])
            )
            offsets = sizes_to_offsets(byte_counts[chunk])
            windows = expand_ranges(offsets[:-1], ranges.sizes[chunk])
            anchors = compute_anchors(compute_byte_ngrams(data), spacing)[windows]
            boundaries = np.flatnonzero(np.diff(anchors, prepend=-1))
            run_starts = windows[boundaries]
            anchors = anchors[boundaries]
            sizes = np.diff(boundaries, append=len(windows))
            range_indices = positions_to_item_indices(run_starts, offsets)
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(ranges.rows[chunk][range_indices])
                        for name in DOC_KEY
                    },
                    "start": (
                        run_starts
                        - offsets[range_indices]
                        + ranges.starts[chunk][range_indices]
                    ).astype(np.int32),
                    "size": sizes.astype(np.int32),
                    "core": fingerprints(
                        data, anchors, anchors + (length - spacing + 1)
                    ),
                    "extent": fingerprints(
                        data, run_starts, run_starts + sizes + (length - 1)
                    ),
                }
            )


def compute_byte_ngrams(data: bytes) -> np.ndarray:
    """Return the 8-byte n-gram at each position as a little-endian uint64."""
    return np.ndarray(len(data) - NGRAM_BYTES + 1, "<u8", data, strides=(1,))


def compute_anchors(ngrams: np.ndarray, spacing: int) -> np.ndarray:
    """Return each position's anchor, using a sliding minimum of hashes with the position in the low 32 bits."""
    min_hashes = (
        (ngrams * np.uint64(HASH_BASE)).view(np.int64) & (-1 << 32)
    ) | np.arange(len(ngrams))
    width = 1
    while width < spacing:
        step = min(width, spacing - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return min_hashes & ((1 << 32) - 1)
