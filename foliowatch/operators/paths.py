"""Graph path algorithms. Every step is checkpointed, so executor loss recomputes only one step.

Edges are rows with non-null ``src`` and ``dst`` columns.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    xxhash64,
)

from foliowatch.operators.components import connected_components
from foliowatch.operators.joins import salted_join, with_group_aggregate
from foliowatch.operators.ranking import first_per_key
from foliowatch.scratch import IterationCheckpointer, materialize
from foliowatch.session import get_shuffle_partitions

# Target number of edges per partition. Affects performance only, not results.
EDGES_PER_PARTITION = 200_000
# ``found_in`` is the partition that improved the label in the last iteration, if any.
_LABEL_SCHEMA = "node string, source string, distance bigint, found_in bigint"


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, partition_size: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Find shortest paths from all ``node`` values in ``sources`` in an undirected graph with string node ids.

    Returns every reachable ``node`` with its ``distance`` in hops and the smallest ``source`` at that
    distance. Each edge partition propagates labels until it converges, and the best label per node is
    kept. This repeats for partitions that share an improved node, so the number of iterations depends
    on how often paths cross partitions, not on path length.
    """
    partitions = materialize(_partition_edges(edges, partition_size), "parts")
    members = materialize(
        partitions.select(
            "part", explode(array("src", "dst")).alias("node")
        ).distinct(),
        "members",
    )
    checkpointer = IterationCheckpointer(edges.sparkSession, "labels")
    no_partition = lit(-1).cast("long")
    seeds = sources.select(
        "node", col("node").alias("source"), lit(0).cast("long").alias("distance")
    ).distinct()
    labels = checkpointer.advance(seeds.withColumn("found_in", no_partition))
    while True:
        labelled = members.join(labels, "node")
        active_ids = materialize(
            labelled.filter(col("found_in") != col("part")).select("part").distinct(),
            "behind",
        )
        if active_ids.isEmpty():
            return labels.drop("found_in")
        edge_groups, label_groups = (
            df.join(active_ids, "part", "left_semi").groupBy("part")
            for df in (partitions, labelled)
        )
        improved = edge_groups.cogroup(label_groups).applyInArrow(
            _relax_edges, _LABEL_SCHEMA
        )
        candidates = improved.unionByName(
            labels.drop("found_in"), allowMissingColumns=True
        )
        labels = checkpointer.advance(
            first_per_key(candidates, ["node"], ["distance", "source"])
        )


def follow_pointers(pointers: DataFrame, sources: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``sources`` along ``pointers``, including the sources.

    Each node must have at most one outgoing pointer, with no cycles. Pointer jumping doubles the distance
    covered in each iteration, so a path of length n takes about log2(n) iterations. Unreached nodes
    with no remaining incoming pointer can't be on a path and are pruned.
    """
    checkpointer = IterationCheckpointer(pointers.sparkSession, "pointers")
    flagged = pointers.toDF("node", "next").join(
        sources.select("node", lit(True).alias("reached")), "node", "left"
    )
    nodes = checkpointer.advance(flagged.fillna({"reached": False}))
    while not nodes.filter(col("reached") & col("next").isNotNull()).isEmpty():
        jumps = nodes.filter(col("next").isNotNull())
        targets = jumps.groupBy(col("next").alias("node")).agg(
            bool_or("reached").alias("landed")
        )
        candidates = nodes.join(targets, "node", "full").select(
            "node",
            (col("reached") | col("landed")).alias("reached"),
            # Terminal nodes use their own id as the join key to avoid skew on null.
            coalesce("next", "node").alias("via"),
        )
        successors = jumps.select(col("node").alias("via"), "next")
        doubled = salted_join(
            candidates.filter(col("reached").isNotNull()),
            successors,
            ["via"],
            ["node"],
            how="left",
        )
        nodes = checkpointer.advance(doubled.drop("via"))
    return (
        nodes.filter("reached").select("node").union(sources.select("node")).distinct()
    )


def _partition_edges(edges: DataFrame, partition_size: int) -> DataFrame:
    """Assign each edge a partition id, ``part``. A component spans no more partitions than its size requires."""
    links = materialize(edges.filter(col("src") != col("dst")), "links")
    with_component = salted_join(
        links,
        connected_components(links).withColumnRenamed("node", "src"),
        ["src"],
        ["dst"],
    )
    with_size = with_group_aggregate(
        with_component, ["component"], ["src", "dst"], F.sum, lit(1), "size"
    )
    salt = pmod(xxhash64("src", "dst"), ceil(col("size") / partition_size))
    num_partitions = max(
        get_shuffle_partitions(edges.sparkSession), links.count() // partition_size
    )
    return with_size.select(
        "src",
        "dst",
        pmod(F.hash("component") + salt, lit(num_partitions)).alias("part"),
    )


def _relax_edges(edges: pa.Table, labels: pa.Table) -> pa.Table:
    """Relax one partition's edges and return the improved labels.

    Labels are encoded internally as single integers that sort by distance, then by source.
    """
    endpoints = pa.chunked_array([*edges["src"].chunks, *edges["dst"].chunks])
    nodes = pc.unique(endpoints)
    sources = pc.unique(labels["source"]).sort()
    endpoint_ids = pc.index_in(endpoints, nodes).to_numpy()
    adjacency = pa.ListArray.from_arrays(
        np.append(0, np.bincount(endpoint_ids).cumsum()),
        np.roll(endpoint_ids, len(edges))[endpoint_ids.argsort()],
    )
    frontier = pc.index_in(labels["node"], nodes).to_numpy()
    initial = np.full(len(nodes), np.iinfo(np.int64).max)
    initial[frontier] = (
        labels["distance"].to_numpy() * len(sources)
        + pc.index_in(labels["source"], sources).to_numpy()
    )
    best = initial.copy()
    while len(frontier):
        neighbours = adjacency.take(frontier)
        targets = neighbours.flatten().to_numpy()
        candidates = best[frontier][neighbours.value_parent_indices()] + len(sources)
        frontier = np.unique(targets[candidates < best[targets]])
        np.minimum.at(best, targets, candidates)
    improved = np.flatnonzero(best < initial)
    distances, source_ids = np.divmod(best[improved], len(sources))
    partition_ids = np.full(len(improved), edges["part"][0].as_py())
    return pa.table(
        [nodes.take(improved), sources.take(source_ids), distances, partition_ids],
        ["node", "source", "distance", "found_in"],
    )
