"""Suffix selections, stored as rows of a document key, binary ``text`` and ``ranges`` of start positions."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, least, lit, sequence, struct, transform

from foliowatch.llm.common.documents import DOC_KEY

# Long texts are split into ranges of this size to bound the arrays allocated per range.
RANGE_SIZE = 1 << 16


def select_all_suffixes(texts_df: DataFrame, length: int) -> DataFrame:
    """Select every suffix of at least ``length`` bytes."""
    num_suffixes = F.length("text") - length + 1
    ranges = transform(
        sequence(lit(0), num_suffixes - 1, lit(RANGE_SIZE)),
        lambda start: struct(
            start.alias("start"),
            least(num_suffixes - start, lit(RANGE_SIZE)).alias("size"),
        ),
    )
    return texts_df.filter(num_suffixes > 0).withColumn("ranges", ranges)


def select_suffix_ranges(texts_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Select the suffixes specified by the document key, ``start`` and ``size`` columns of ``ranges_df``."""
    return texts_df.join(
        ranges_df.groupBy(*DOC_KEY).agg(
            collect_set(struct("start", "size")).alias("ranges")
        ),
        DOC_KEY,
    )


class SuffixRanges(NamedTuple):
    """A batch's flattened ranges. ``rows`` holds their row indices and ``origins`` their texts' offsets in ``data``."""

    data: memoryview
    rows: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


def unpack_ranges(batch: pa.RecordBatch) -> SuffixRanges:
    """Unpack a batch of selected suffixes into arrays without copying the text data."""
    texts = batch["text"].cast(pa.large_binary())
    ranges = batch["ranges"].flatten()
    rows = np.repeat(
        np.arange(len(batch)), pc.list_value_length(batch["ranges"]).to_numpy()
    )
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset + rows]
    return SuffixRanges(
        memoryview(texts.buffers()[2]),
        rows,
        offsets,
        *(field.to_numpy() for field in ranges.flatten()),
    )


def fingerprints(
    data: bytes | memoryview, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]`` slice."""
    slices = map(data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, slices), np.uint64, len(starts)
    ).view(np.int64)
