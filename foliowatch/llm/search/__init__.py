"""Exact top-k search by inner product.

Rows are partitioned into shards and queries into blocks, both of bounded size. Each task searches one
shard's ball tree for one query block. Shards are searched in waves that grow by a factor of 16. Each wave
uses the kth best scores from all earlier shards as thresholds, so it prunes more and returns few hits.
Rows are partitioned by position, so duplicates are spread across shards like any other rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from foliowatch.llm.common.batches import to_padded_matrix
from foliowatch.llm.search.ball_tree import (
    LOWEST,
    BallTree,
    TopKResults,
    drop_excess_duplicates,
)
from foliowatch.scratch import IterationCheckpointer, materialize
from foliowatch.session import empty_dataframe, get_shuffle_partitions

WAVE_GROWTH = 16
# Maximum vector components per shard or block (32 MB). Higher dimensions mean fewer vectors per task.
MAX_COMPONENTS = 1 << 22
HIT_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embedding: Column | str, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null and non-finite components become null."""

    def quantize_component(x: Column) -> Column:
        return when(F.abs(x) < math.inf, floor(x.cast("double") * scale))

    return transform(embedding, quantize_component)


def top_inner_products(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = 65_536,
    block_queries: int = 65_536,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's top ``k`` rows.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``; other columns are ignored. Ties
    go to the smaller id, and a query never matches rows with its own id. Rows with a null id, vector or
    component are dropped. Shorter vectors are zero-padded, and scores that overflow 64 bits saturate.
    Duplicate rows are ranked separately; queries are deduplicated by id, keeping the greatest vector.
    ``shard_rows`` and ``block_queries`` limit the input size per task and only affect performance.
    """
    if k < 1:
        raise ValueError("k must be positive")
    unique_queries = (
        _filter_valid_vectors(queries)
        .groupBy(col("vec_id").alias("query_id"))
        .agg(F.max("vector").alias("vector"))
    )
    queries, num_blocks = _partition_vectors(
        unique_queries, "block", block_queries, min_parts=1
    )
    rows, num_shards = _partition_vectors(
        _filter_valid_vectors(rows),
        "shard",
        shard_rows,
        rows.sparkSession.sparkContext.defaultParallelism,
    )

    checkpointer = IterationCheckpointer(rows.sparkSession, "neighbours")
    top_hits = _get_top_k_hits(empty_dataframe(rows.sparkSession, HIT_SCHEMA), k)
    next_shard = 0
    while next_shard < num_shards:
        shard_ids = range(next_shard, min(num_shards, max(1, next_shard * WAVE_GROWTH)))
        thresholds = top_hits.filter(col("rank") == k).select(
            "query_id", col("score").alias("floor")
        )
        hits = _search_tiles(
            rows.filter(col("shard").between(shard_ids[0], shard_ids[-1])).withColumn(
                "block", _explode_range(range(num_blocks))
            ),
            queries.join(thresholds, "query_id", "left").withColumn(
                "shard", _explode_range(shard_ids)
            ),
            k,
        )
        top_hits = checkpointer.advance(
            _get_top_k_hits(top_hits.drop("rank").unionByName(hits), k)
        )
        next_shard = shard_ids.stop
    return top_hits


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_valid = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    return rows.filter(is_valid).select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )


def _partition_vectors(
    vectors: DataFrame, name: str, target_rows: int, min_parts: int
) -> tuple[DataFrame, int]:
    """Materialize the vectors and return them with a partition id in column ``name``, plus the partition count."""
    indexed = vectors.withColumns(
        {"serial": monotonically_increasing_id(), "width": size("vector")}
    )
    materialized = materialize(indexed, f"{name}s")
    row_count, max_dim = materialized.agg(count("*"), F.max("width")).first()
    rows_per_partition = max(1, min(target_rows, MAX_COMPONENTS // (max_dim or 1)))
    num_partitions = max(
        min(min_parts, row_count), math.ceil(row_count / rows_per_partition), 1
    )
    partition_id = pmod(xxhash64("serial"), lit(num_partitions)).cast("int")
    return (
        materialized.select(*vectors.columns, partition_id.alias(name)),
        num_partitions,
    )


def _explode_range(numbers: range) -> Column:
    return explode(sequence(lit(numbers[0]), lit(numbers[-1])))


def _get_top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_tiles(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return pa.table(
                {
                    name: pa.array([], pa.int64())
                    for name in ("query_id", "vec_id", "score")
                }
            )
        max_dim = max(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (shard, block)
        )
        query_ids = block["query_id"].to_numpy()
        top_k = TopKResults(block["floor"].fill_null(LOWEST).to_numpy(), k)
        tree = BallTree(
            *drop_excess_duplicates(
                shard["vec_id"].to_numpy(),
                to_padded_matrix(shard["vector"], max_dim),
                k,
            )
        )
        tree.search(query_ids, to_padded_matrix(block["vector"], max_dim), top_k)
        hit_indices = np.nonzero(~top_k.vacant)
        return pa.table(
            {
                "query_id": query_ids[hit_indices[0]],
                "vec_id": top_k.ids[hit_indices],
                "score": top_k.scores[hit_indices],
            }
        )

    # Tiles are small but compute-heavy, so stop Spark from coalescing partitions by size.
    tile_keys = ("shard", "block")
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    shards, blocks = (
        df.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
        for df in (rows, queries)
    )
    return shards.cogroup(blocks).applyInArrow(search_tile, HIT_SCHEMA)
