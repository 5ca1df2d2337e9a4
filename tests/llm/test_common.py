"""Tests for utilities shared across operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, greatest, lit, xxhash64

from foliowatch.llm.common.batches import (
    as_text,
    iter_chunk_slices,
    expand_ranges,
    to_padded_matrix,
)
from foliowatch.llm.common.bloom import BloomFilter
from foliowatch.llm.common.learning import sample_by_hash
from foliowatch.llm.common.words import hash_ngrams, hash_words


def test_chunks_cover_all_items_in_order():
    sizes = np.array([0, 4, 4, 50, 0, 1, 9, 9])
    assert (
        np.concatenate(
            [sizes[chunk] for chunk in iter_chunk_slices(sizes, 10)]
        ).tolist()
        == sizes.tolist()
    )
    assert all(sizes[chunk][1:].sum() < 10 for chunk in iter_chunk_slices(sizes, 10))
    assert list(iter_chunk_slices(sizes[:0], 10)) == []


def test_expands_ranges_and_pads_lists():
    assert expand_ranges(np.array([5, 0, 9]), np.array([2, 0, 1])).tolist() == [5, 6, 9]
    assert to_padded_matrix(pa.array([[7], [1, 2], [], [3]])[1:], fill=9).tolist() == [
        [1, 2],
        [9, 9],
        [3, 9],
    ]


def test_normalized_word_hashes_ignore_case_punctuation_and_position():
    words = hash_words(
        pa.array(["Él dijo:\u00a0“año”", "", "!!", "él DIJO año", "日本"]),
        normalize=True,
    )
    assert words.offsets.tolist() == [0, 3, 3, 3, 6, 8]
    assert words.hashes[:3].tolist() == words.hashes[3:6].tolist()
    assert len(set(words.hashes)) == 5


def test_raw_word_hashes_depend_on_case_and_punctuation():
    assert (
        len(set(hash_words(pa.array(["ab Ab ba!! ab!"]), normalize=False).hashes)) == 5
    )


def test_ngram_hashes_depend_on_order():
    ngrams = hash_ngrams(np.array([1, 2, 1, 2]), 2)
    assert ngrams[0] == ngrams[2] != ngrams[1]
    assert len(hash_ngrams(np.array([1]), 3)) == 0


def test_as_text_replaces_invalid_utf8(spark):
    assert (
        spark.range(1).select(as_text(lit(b"a\xff").cast("string"))).first()[0]
        == "a\ufffd"
    )


def test_bloom_filter_has_no_false_negatives_even_when_undersized(spark):
    hashes_df = spark.range(20_000).select("id", xxhash64("id").alias("hash"))
    probes = hashes_df.toArrow()["hash"].to_numpy()
    assert BloomFilter.of(hashes_df.filter("id < 500"), "hash").find(
        probes
    ).tolist() == list(range(500))
    assert set(
        BloomFilter.of(hashes_df.filter("id < 500"), "hash", max_slots=32).find(probes)
    ) > set(range(500))


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    def collect_sample(num_partitions, size):
        df = spark.range(0, 1000, 1, num_partitions).withColumn("draw", xxhash64("id"))
        return sample_by_hash(df, size, "draw").collect()

    assert collect_sample(1, 50) == collect_sample(7, 50)
    assert (len(collect_sample(3, 50)), len(collect_sample(3, 5000))) == (50, 1000)


def test_sampling_deduplicates_by_hash(spark):
    df = spark.range(1000).select(greatest(col("id") - 500, lit(0)).alias("draw"))
    assert [
        hash_value for (hash_value,) in sample_by_hash(df, 20, "draw").collect()
    ] == list(range(20))
