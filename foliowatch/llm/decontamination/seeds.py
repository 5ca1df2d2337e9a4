"""Select rare n-grams from benchmark items as seeds and find the training passages that contain them."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    log,
    posexplode,
    size,
    struct,
    xxhash64,
)

from foliowatch.llm.common.batches import (
    as_text,
    expand_ranges,
    map_chunks,
    sizes_to_offsets,
    positions_to_item_indices,
    iter_row_chunks,
)
from foliowatch.llm.common.bloom import BloomFilter
from foliowatch.llm.common.documents import DOC_KEY, build_key_columns
from foliowatch.llm.common.words import hash_ngrams, hash_words
from foliowatch.operators.joins import salted_join
from foliowatch.scratch import materialize

SEED_WORDS = 3
# Longer items are split into pieces of this many words, with 50% overlap.
PIECE_WORDS = 64
# A passage covers the seeds in one block of words, plus enough context to fit a piece with insertions.
BLOCK_WORDS, REACH_WORDS = 128, 96
# Minimum number of seeds per piece, even if none of its n-grams is rare.
MIN_SEEDS = 8


def split_benchmark_items(benchmark_df: DataFrame, min_words: int) -> DataFrame:
    """Split items into pieces, returning ``item_id``, hashed ``words`` and ``grams``, and the content hash ``piece``."""

    def split_texts(texts: pa.Array) -> pa.Array:
        words = hash_words(texts, normalize=True)
        hash_list_type = pa.list_(pa.int64())
        item_hashes = (
            words.hashes[start:end] for start, end in itertools.pairwise(words.offsets)
        )
        return pa.array(
            map(_split_into_pieces, item_hashes),
            pa.list_(pa.struct({"words": hash_list_type, "grams": hash_list_type})),
        )

    pieces = map_chunks(
        split_texts,
        as_text("text"),
        "array<struct<words: array<long>, grams: array<long>>>",
    )
    pieces_df = benchmark_df.select("item_id", inline(pieces)).filter(
        size("words") >= min_words
    )
    return pieces_df.withColumn("piece", xxhash64("words"))


def select_rare_seeds(
    pieces_df: DataFrame, docs_df: DataFrame, max_probability: float
) -> DataFrame:
    """Return (``seed``, ``piece``) pairs for the n-grams of deduplicated pieces that are unlikely to occur by chance.

    An n-gram's probability is estimated as the product of its words' relative frequencies in the corpus.
    Its observed count is not used, because that grows with every leak and would hide the most-leaked items.
    The number of pieces sharing an n-gram is also ignored: a copy of a shared passage matches all of them.

    The rarer of any two adjacent n-grams is also selected. This guarantees a seed in every four consecutive
    words, regardless of their frequency or position in the piece.
    """
    word_freqs_df = _compute_word_frequencies(
        docs_df,
        BloomFilter.of(pieces_df.select(explode("words").alias("word")), "word"),
    )
    ngram_words_df = pieces_df.select(
        "piece", "words", posexplode("grams").alias("at", "seed")
    ).select(
        "piece",
        "at",
        "seed",
        explode(F.slice("words", col("at") + 1, SEED_WORDS)).alias("word"),
    )
    ngrams_df = (
        salted_join(
            ngram_words_df, word_freqs_df, ["word"], spread_by=["piece"], how="left"
        )
        .groupBy("piece", "at", "seed")
        .agg(F.sum(coalesce("log_share", lit(-math.inf))).alias("log_chance"))
        .withColumn("log_chance", F.round("log_chance", 6))
    )
    piece_window = Window.partitionBy("piece")
    probability_key = struct("log_chance", "seed")
    adjacent_keys = (
        offset_fn(probability_key).over(piece_window.orderBy("at"))
        for offset_fn in (lag, lead)
    )
    is_seed = (
        (col("log_chance") <= math.log(max_probability))
        | (probability_key <= greatest(*adjacent_keys))
        | (dense_rank().over(piece_window.orderBy(probability_key)) <= MIN_SEEDS)
    )
    return (
        ngrams_df.withColumn("is_seed", is_seed)
        .filter("is_seed")
        .select("seed", "piece")
        .distinct()
    )


def find_candidate_passages(docs_df: DataFrame, seed_filter: BloomFilter) -> DataFrame:
    """Return the document key, ``words`` and ``seeds`` for each passage with a hit in ``seed_filter``."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches):
            words = hash_words(chunk["text"], normalize=True)
            ngram_hashes = hash_ngrams(words.hashes, SEED_WORDS)
            hits = seed_filter.find(ngram_hashes)
            hits = hits[
                positions_to_item_indices(hits, words.offsets)
                == positions_to_item_indices(hits + SEED_WORDS - 1, words.offsets)
            ]
            hit_doc_indices = positions_to_item_indices(hits, words.offsets)
            block_starts = hits - (hits - words.offsets[hit_doc_indices]) % BLOCK_WORDS
            seed_offsets = np.append(
                np.flatnonzero(np.diff(block_starts, prepend=-1)), len(hits)
            )
            doc_indices = hit_doc_indices[seed_offsets[:-1]]
            starts = np.maximum(
                hits[seed_offsets[:-1]] - REACH_WORDS, words.offsets[doc_indices]
            )
            sizes = (
                np.minimum(
                    hits[seed_offsets[1:] - 1] + REACH_WORDS,
                    words.offsets[doc_indices + 1],
                )
                - starts
            )
            yield pa.record_batch(
                {
                    **{name: chunk[name].take(doc_indices) for name in DOC_KEY},
                    "words": pa.ListArray.from_arrays(
                        sizes_to_offsets(sizes),
                        words.hashes[expand_ranges(starts, sizes)],
                    ),
                    "seeds": pa.ListArray.from_arrays(seed_offsets, ngram_hashes[hits]),
                }
            )

    texts_df = docs_df.select(*build_key_columns(), as_text("text").alias("text"))
    return texts_df.mapInArrow(
        scan_partition,
        "id_hash long, text_hash long, words array<long>, seeds array<long>",
    )


def _split_into_pieces(words: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    last_start = max(len(words) - PIECE_WORDS, 0)
    pieces = (
        words[start : start + PIECE_WORDS]
        for start in [*range(0, last_start, PIECE_WORDS // 2), last_start]
    )
    return [(piece, hash_ngrams(piece, SEED_WORDS)) for piece in pieces]


def _compute_word_frequencies(
    docs_df: DataFrame, word_filter: BloomFilter
) -> DataFrame:
    """Return the log relative frequency (``log_share``) of each ``word`` in the filter. Others are grouped as word 0."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches):
            hashes = hash_words(chunk["text"], normalize=True).hashes
            words, counts = np.unique(
                hashes[word_filter.find(hashes)], return_counts=True
            )
            yield pa.record_batch(
                {
                    "word": np.append(words, 0),
                    "uses": np.append(counts, len(hashes) - counts.sum()),
                }
            )

    partial_counts_df = docs_df.select(as_text("text").alias("text")).mapInArrow(
        count_words, "word long, uses long"
    )
    word_counts_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("uses").alias("uses")),
        "word-counts",
    )
    total_words = word_counts_df.agg(F.sum("uses")).first()[0] or 1
    return word_counts_df.select(
        "word", log(col("uses") / total_words).alias("log_share")
    )
