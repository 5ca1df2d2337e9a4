"""Find long word sequences shared across documents, regardless of their byte length.

Windows, runs, cores and extents are defined as in ``sieve``, but measured in words. A run whose core occurs in
no other document has no shared windows, and a run whose extent occurs in another is fully shared. Only the
remaining runs, where a shared passage may end, are compared window by window.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    length,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from foliowatch.llm.common.batches import (
    CHUNK_BYTES,
    iter_chunk_slices,
    expand_ranges,
    sizes_to_offsets,
    positions_to_item_indices,
)
from foliowatch.llm.common.documents import DOC_KEY
from foliowatch.llm.repeats.selection import (
    fingerprints,
    select_suffix_ranges,
    unpack_ranges,
)
from foliowatch.llm.repeats.sieve import (
    NGRAM_BYTES,
    RUN_SCHEMA,
    compute_anchors,
    compute_byte_ngrams,
)
from foliowatch.operators.joins import skew_join
from foliowatch.scratch import materialize, self_contained

RANGE_COLUMNS = [*DOC_KEY, "start", "size"]
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5)


@self_contained
def shared_spans(texts: DataFrame, words: int) -> DataFrame:
    """Return the document key and ``shared`` spans of texts that share ``words`` consecutive words with another."""
    size = length("text")
    full_ranges_df = texts.filter(size >= words).withColumn(
        "ranges", array(struct(lit(0).alias("start"), size.alias("size")))
    )
    # This spacing keeps the bytes used for anchor selection inside the window, even if every word is one letter.
    runs_df = _shared_runs(full_ranges_df, words, spacing=max(words // 2 - 1, 1))

    mixed_df = runs_df.filter("mixed").select(*RANGE_COLUMNS, "extent")
    location = struct(*RANGE_COLUMNS)
    # A shared extent's two examples come from different documents, so every document is compared with another's.
    extents_df = mixed_df.groupBy("extent").agg(
        *_spread(), array(F.min(location), F.max(location)).alias("examples")
    )
    extents_df = materialize(extents_df.filter("several"), "extents")
    classified_df = skew_join(
        mixed_df, extents_df.drop("examples"), ["extent"], "runs", "left"
    )
    classified_df = materialize(
        classified_df.select(*RANGE_COLUMNS, "several"), "judged"
    )
    candidates_df = (
        classified_df.filter("several IS NULL")
        .select(*RANGE_COLUMNS)
        .union(extents_df.select(inline("examples")))
    )
    windows_df = _shared_runs(
        select_suffix_ranges(texts, candidates_df), words, spacing=1
    )

    shared_dfs = (
        runs_df.filter("NOT mixed"),
        classified_df.filter("several"),
        windows_df,
    )
    return _merge_overlapping_ranges(
        functools.reduce(
            DataFrame.union, (df.select(*RANGE_COLUMNS) for df in shared_dfs)
        )
    )


@self_contained
def _shared_runs(selected: DataFrame, words: int, spacing: int) -> DataFrame:
    """Return runs whose core occurs in another document. ``mixed`` flags cores with more than one distinct extent."""
    runs_df = materialize(
        selected.mapInArrow(
            functools.partial(_runs, words=words, spacing=spacing), RUN_SCHEMA
        ),
        "runs",
    )
    cores_df = runs_df.groupBy("core").agg(
        *_spread(), (F.min("extent") != F.max("extent")).alias("mixed")
    )
    cores_df = materialize(cores_df.filter("several").drop("several"), "cores")
    return skew_join(runs_df, cores_df, ["core"], "runs").select(
        *RANGE_COLUMNS, "extent", "mixed"
    )


def _spread() -> list[Column]:
    """Return aggregates for a group's run count (``runs``) and whether it spans multiple documents (``several``)."""
    doc_hash = xxhash64(*DOC_KEY)
    return [
        count("*").alias("runs"),
        (F.min(doc_hash) != F.max(doc_hash)).alias("several"),
    ]


def _merge_overlapping_ranges(ranges_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping ranges into spans."""
    start = col("start")
    end = col("start") + col("size")
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start")
    prev_max_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_starts_df = ranges_df.withColumn(
        "opening", when(coalesce(prev_max_end, lit(-1)) < start, start)
    )
    assigned_df = span_starts_df.select(
        *DOC_KEY, F.max("opening").over(doc_window).alias("first"), end.alias("end")
    )
    spans_df = assigned_df.groupBy(*DOC_KEY, col("first").alias("start")).agg(
        F.max("end").alias("end")
    )
    return spans_df.groupBy(*DOC_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("shared")
    )


def _runs(
    batches: Iterator[pa.RecordBatch], words: int, spacing: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows within each byte range. ``start`` and ``size`` describe each run's extent."""
    for batch in batches:
        ranges = unpack_ranges(batch)
        range_starts = ranges.origins + ranges.starts
        for chunk in iter_chunk_slices(ranges.sizes, CHUNK_BYTES):
            data = b" ".join(
                ranges.data[pos : pos + size]
                for pos, size in zip(range_starts[chunk], ranges.sizes[chunk])
            )
            offsets = sizes_to_offsets(ranges.sizes[chunk] + 1)
            normalized, starts, ends = _split_words(data)
            first_words = np.searchsorted(starts, offsets)
            windows = expand_ranges(
                first_words[:-1], np.maximum(np.diff(first_words) - words + 1, 0)
            )
            if not len(windows):
                continue
            word_offsets = sizes_to_offsets(ends - starts + 1)
            anchors = compute_anchors(
                compute_byte_ngrams(normalized + bytes(NGRAM_BYTES))[word_offsets],
                spacing,
            )[windows]
            run_boundaries = np.flatnonzero(np.diff(anchors, prepend=-1) != 0)
            run_starts = windows[run_boundaries]
            anchors = anchors[run_boundaries]
            run_ends = (
                run_starts + np.diff(run_boundaries, append=len(windows)) + (words - 1)
            )
            range_indices = positions_to_item_indices(run_starts, first_words)
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(ranges.rows[chunk][range_indices])
                        for name in DOC_KEY
                    },
                    "start": (
                        starts[run_starts]
                        - offsets[range_indices]
                        + ranges.starts[chunk][range_indices]
                    ).astype(np.int32),
                    "size": (ends[run_ends - 1] - starts[run_starts]).astype(np.int32),
                    "core": fingerprints(
                        normalized,
                        word_offsets[anchors],
                        word_offsets[anchors + (words - spacing + 1)],
                    ),
                    "extent": fingerprints(
                        normalized, word_offsets[run_starts], word_offsets[run_ends]
                    ),
                }
            )


def _split_words(data: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the text normalized to one space after each word, and the words' start and end offsets in ``data``."""
    codes = np.frombuffer(data.translate(_WHITESPACE_TO_SPACE) + b" ", np.uint8)
    is_space = codes == ord(" ")
    follows_space = np.roll(is_space, 1)
    boundaries = np.flatnonzero(is_space != follows_space)
    return (
        codes[~(is_space & follows_space)].tobytes(),
        boundaries[::2],
        boundaries[1::2],
    )
