"""Helpers for running NumPy and Arrow functions as column expressions over bounded-size chunks."""

from __future__ import annotations

import ctypes
import itertools
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Small enough that a chunk's per-character arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 18


def as_text(column: Column | str) -> Column:
    """Convert a column to valid Unicode. Null becomes an empty string, and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def as_bytes(column: Column | str) -> Column:
    """Convert a string column to UTF-8 bytes, treating null as empty."""
    return coalesce(column, lit("")).cast("binary")


def map_chunks(
    function: Callable[[pa.Array], pa.Array],
    texts: Column,
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply a function that returns one value per text. A chunk exceeds ``chunk_bytes`` by at most one text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _with_memory_release(batches):
            for chunk_slice in iter_chunk_slices(
                pc.binary_length(batch).to_numpy(), chunk_bytes
            ):
                yield function(batch[chunk_slice])

    return arrow_udf(process_batches, return_type)(texts)


def iter_row_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the byte size of the ``text`` column."""
    for batch in _with_memory_release(batches):
        for chunk_slice in iter_chunk_slices(
            pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
        ):
            yield batch[chunk_slice]


def iter_chunk_slices(sizes: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Split a sequence of items into contiguous slices that each total about ``chunk_size``."""
    chunk_starts = np.flatnonzero(np.diff(np.cumsum(sizes) // chunk_size, prepend=-1))
    return itertools.starmap(
        slice, itertools.pairwise([*chunk_starts.tolist(), len(sizes)])
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, with the total size as the last element."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def positions_to_item_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item containing each position, given the item offsets."""
    return np.searchsorted(offsets, positions, side="right") - 1


def to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int | None = None, fill: int = 0
) -> np.ndarray:
    """Convert numeric lists to matrix rows padded with ``fill``. ``width`` defaults to the longest list's length."""
    sizes = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.full(
        (len(sizes), sizes.max(initial=0) if width is None else width),
        fill,
        values.dtype,
    )
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def _with_memory_release(batches: Iterator) -> Iterator:
    """Yield the batches, releasing unused memory to the OS at the start and end of the task.

    Spark reuses Python workers, whose allocators would otherwise retain their peak memory usage.
    """

    def release_memory() -> None:
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (
            malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            malloc_trim(0)

    release_memory()
    yield from batches
    release_memory()
