"""Extract articles from web pages using wrapper induction.

Pages are parsed map-side, so only their compressed text trees are shuffled. Each host's pages are split
into bounded-size groups called *cohorts*, and a separate wrapper is induced for each. Every page therefore
contributes to template inference, and even the largest host is distributed across the cluster.
"""

from __future__ import annotations

import functools
import itertools
import json
import math
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, count, floor, lit, pmod, xxhash64

from foliowatch.llm.common.batches import as_text, map_chunks
from foliowatch.llm.extraction.dom import parse, restore
from foliowatch.llm.extraction.wrapper import Wrapper
from foliowatch.llm.urls.rules import url_host
from foliowatch.operators.joins import MAX_HOT_KEYS


def extract_articles(pages: DataFrame, cohort_pages: int = 32) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and article ``text``, extracted from ``html`` without boilerplate.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by
    a blank line. Null or empty HTML yields empty text, and URLs without a host are grouped as one host.
    If a host has only one page, or only duplicates of it, extraction relies on the page's markup and text
    distribution. Duplicate rows are preserved, and other columns are ignored. A task holds fewer than
    ``2 * cohort_pages`` pages at a time.
    """
    host = url_host("url").alias("host")
    # Fewer than MAX_HOT_KEYS hosts can fill more than one bucket of this size, which bounds the broadcast.
    bucket_size = max(cohort_pages, math.ceil(pages.count() / MAX_HOT_KEYS))
    large_hosts_df = (
        pages.groupBy(host)
        .agg(floor(count("*") / bucket_size).alias("lots"))
        .filter("lots > 1")
    )
    tree = map_chunks(_serialize_trees, as_text("html"), "binary").alias("tree")
    partitioned_df = (
        pages.select(
            "page_id",
            "url",
            host,
            xxhash64("page_id", "url", "html").alias("draw"),
            tree,
        )
        .join(broadcast(large_hosts_df), "host", "left")
        .withColumn("lot", pmod("draw", coalesce("lots", lit(1))))
        .repartition("host", "lot")
        .sortWithinPartitions("host", "lot", "draw")
    )
    output_schema = pages.select(
        "page_id", "url", lit("").alias("text")
    ).schema.toNullable()
    return partitioned_df.mapInArrow(
        functools.partial(_extract_article_batches, cohort_pages=cohort_pages),
        output_schema,
    )


def _serialize_trees(htmls: pa.Array) -> pa.Array:
    compressor = zstandard.ZstdCompressor()
    trees = (
        json.dumps(parse(html), ensure_ascii=False, separators=(",", ":"))
        for html in htmls.to_pylist()
    )
    return pa.array([compressor.compress(tree.encode()) for tree in trees], pa.binary())


def _extract_article_batches(
    batches: Iterator[pa.RecordBatch], cohort_pages: int
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    schema = first_batch.select(["page_id", "url"]).schema.append(
        pa.field("text", pa.string())
    )
    decompressor = zstandard.ZstdDecompressor()
    rows = (
        row
        for batch in itertools.chain([first_batch], batches)
        for row in batch.to_pylist()
    )
    for _, bucket_rows in itertools.groupby(
        rows, key=lambda row: (row["host"], row["lot"])
    ):
        for cohort in _split_into_cohorts(bucket_rows, cohort_pages):
            wrapper = Wrapper(
                [
                    restore(json.loads(decompressor.decompress(row["tree"])))
                    for row in cohort
                ]
            )
            articles = [
                {**row, "text": wrapper.article(page_index)}
                for page_index, row in enumerate(cohort)
            ]
            yield pa.RecordBatch.from_pylist(articles, schema)


def _split_into_cohorts(
    bucket_rows: Iterator[dict], cohort_size: int
) -> Iterator[tuple[dict, ...]]:
    """Split a bucket into cohorts, merging any remainder into the last one to avoid an undersized cohort."""
    cohorts = itertools.batched(bucket_rows, cohort_size)
    current_cohort = next(cohorts)
    for next_cohort in cohorts:
        if len(next_cohort) == cohort_size:
            yield current_cohort
            current_cohort = ()
        current_cohort += next_cohort
    yield current_cohort
