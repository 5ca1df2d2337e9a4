"""Exact substring deduplication across a corpus using suffix sorting.

``doubling`` partially sorts suffixes to find those that share their first ``length`` bytes, and only those
matches determine what is removed. Sorting one row per byte would shuffle about 100 times the corpus size,
so ``sieve`` first prunes suffixes that cannot affect the result. Texts are shuffled once, into buckets by
document key, and all later results are joined to those buckets.

A passage of many short words may be under ``length`` bytes. ``shared`` finds such passages across
documents, and they are reported alongside the removed spans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from foliowatch.llm.common.batches import as_bytes
from foliowatch.llm.common.documents import DOC_KEY, join_results, to_keyed_rows
from foliowatch.llm.repeats.doubling import find_duplicate_suffixes
from foliowatch.llm.repeats.shared import shared_spans
from foliowatch.llm.repeats.sieve import select_candidate_suffixes
from foliowatch.scratch import materialize_bucketed, self_contained


def remove_duplicate_substrings(
    docs_df: DataFrame,
    length: int = 400,
    spacings: Sequence[int] = (160, 12),
    shared_words: int | None = None,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that occurs more than once, within or across documents.

    Adds ``spans``, the maximal removed ranges as structs of ``start`` and exclusive ``end`` UTF-8 byte offsets,
    and ``kept``, the remaining bytes; a span boundary may split a multi-byte character. All occurrences are
    removed, so duplicate rows end up empty. Occurrences may overlap but never cross document boundaries. Null
    texts are treated as empty, and texts under ``length`` bytes are unchanged. ``spacings`` affects only performance.

    If ``shared_words`` is set, also adds ``shared``: spans in the same format covering every sequence of that many
    consecutive words that also occurs in another document, whether or not it is removed. Words are split on
    ASCII whitespace, all of which is equivalent. Rows with the same id and text count as one document here.
    """
    if length < 1:
        raise ValueError("length must be positive")
    if shared_words is not None and shared_words < 1:
        raise ValueError("shared_words must be positive")
    bucketed_df = materialize_bucketed(to_keyed_rows(docs_df), DOC_KEY, "documents")
    texts_df = bucketed_df.select(*DOC_KEY, as_bytes("row.text").alias("text"))
    spans_df = _repeated_spans(texts_df, length, spacings)
    if shared_words is not None:
        spans_df = spans_df.join(shared_spans(texts_df, shared_words), DOC_KEY, "full")
    return (
        join_results(bucketed_df, spans_df)
        .withColumns(
            {
                name: coalesce(name, array())
                for name in spans_df.columns
                if name not in DOC_KEY
            }
        )
        .withColumn("kept", _remove_spans(as_bytes("text"), col("spans")))
    )


@self_contained
def _repeated_spans(
    texts: DataFrame, length: int, spacings: Sequence[int]
) -> DataFrame:
    duplicates_df = find_duplicate_suffixes(
        select_candidate_suffixes(texts, length, spacings), length
    )
    positions = col("positions")

    def find_boundaries(step: int) -> Column:
        return F.filter(
            positions,
            lambda pos, index: coalesce(
                F.abs(get(positions, index + step) - pos) > length, lit(True)
            ),
        )

    spans = zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: struct(first.alias("start"), (last + length).alias("end")),
    )
    positions_df = duplicates_df.groupBy(*DOC_KEY).agg(
        sort_array(collect_set("position")).alias("positions")
    )
    return positions_df.select(*DOC_KEY, spans.alias("spans"))


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(data))

    def concat_gaps(text: Column) -> Column:
        gaps = zip_with(
            starts,
            ends,
            lambda start, end: substring(text, start + 1, end - start).cast("string"),
        )
        return array_join(gaps, "").cast("binary")

    # Passing the bytes through a lambda evaluates them once, rather than once per gap.
    return transform(array(data), concat_gaps)[0]
