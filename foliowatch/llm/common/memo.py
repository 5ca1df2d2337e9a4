"""Per-task memoization, so expensive computations run once per distinct word rather than once per occurrence."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc

# About 30 MB. Frequent words tend to be cached first; words beyond this limit are recomputed.
MAX_CACHED_WORDS = 1_000_000


class WordCache:
    """Bounded cache of a function's result for each word."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], value_type: pa.DataType
    ) -> None:
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._values = pa.array([], value_type)

    def values_of(self, distinct_words: pa.Array) -> pa.Array:
        """Return the value for each of ``distinct_words``, computing only the cache misses."""
        words, values = self._words, self._values
        uncached_words = distinct_words.filter(
            pc.invert(pc.is_in(distinct_words, words))
        ).cast(pa.string())
        if len(uncached_words):
            words = pa.concat_arrays([words, uncached_words])
            values = pa.concat_arrays([values, self._compute(uncached_words)])
            self._words, self._values = (
                words[:MAX_CACHED_WORDS],
                values[:MAX_CACHED_WORDS],
            )
        return values.take(pc.index_in(distinct_words, words))


def as_strings(words: pa.Array) -> list[str]:
    """Convert an Arrow string array to a Python list. Ten times faster than ``to_pylist`` for short strings."""
    return words.to_numpy(zero_copy_only=False).tolist()
