"""Connected components. Every step is checkpointed, so executor loss recomputes only one step.

Edges are rows with non-null ``src`` and ``dst`` columns.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    least,
    struct,
    when,
)

from foliowatch.operators.joins import salted_join, with_group_aggregate
from foliowatch.scratch import IterationCheckpointer, materialize

# A task contracts this many Arrow batches at a time: a million edges under Spark's default batch size.
BATCHES_PER_CONTRACTION = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, identified by its minimum node. Self-loops are ignored.

    Each task first contracts its own edges into stars. Only nodes shared by several stars can still
    merge components, so only their edges are iterated on. Other nodes inherit their star centre's component.
    """
    stars = materialize(_contract_within_partitions(edges), "stars")
    boundary_edges = materialize(
        stars.join(_find_shared_nodes(stars), "src", "left_semi"), "bridges"
    )
    if boundary_edges.isEmpty():
        return _get_star_members(stars).toDF("node", "component")
    merged = _get_star_members(_merge_stars(boundary_edges)).toDF("dst", "component")
    members = salted_join(
        _get_star_members(stars), merged, ["dst"], spread_by=["src"], how="left"
    )
    return (
        members.select("src", coalesce("component", "dst"))
        .toDF("node", "component")
        .distinct()
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse."""
    reverse_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(inline(array(struct("src", "dst"), reverse_edge)))


def find_min_reachable_nodes(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the minimum node reachable from each node. Each column of ``edges`` is a pair of 0-based node ids."""
    parents = np.arange(num_nodes)
    while (parents[edges[0]] != parents[edges[1]]).any():
        np.minimum.at(parents, parents[edges].max(axis=0), parents[edges].min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    return parents


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    """Contract each chunk of a partition's edges into stars, linking each node to its minimum reachable node."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in itertools.batched(batches, BATCHES_PER_CONTRACTION):
            endpoints = pa.chunked_array(
                [batch[col_name] for col_name in ("src", "dst") for batch in chunk]
            )
            nodes = pc.unique(endpoints).sort()
            roots = find_min_reachable_nodes(
                pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1), len(nodes)
            )
            leaves = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                {"src": nodes.take(leaves), "dst": nodes.take(roots[leaves])}
            )

    return edges.repartitionByRange("src", "dst").mapInArrow(
        contract_batches, edges.select("src", "dst").schema.toNullable()
    )


def _merge_stars(edges: DataFrame) -> DataFrame:
    """Contract each component into a single star.

    Alternating star contraction (Kiveris et al., "Connected Components in MapReduce and Beyond")
    never increases the edge count, and the number of iterations is logarithmic in component size.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession, "components")
    stars = checkpointer.advance(_contract_within_partitions(edges))
    while not _find_shared_nodes(stars).isEmpty():
        stars = checkpointer.advance(_large_star(stars))
        stars = checkpointer.advance(_small_star(stars))
    return stars


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregate(edges, ["src"], ["dst"], F.min, "dst", "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(symmetrize_edges(edges))
        .filter(col("dst") > col("src"))
        .select(col("dst").alias("src"), least("src", "least").alias("dst"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    new_src = when(col("dst") == col("least"), col("src")).otherwise(col("dst"))
    return (
        _with_min_neighbour(edges)
        .select(new_src.alias("src"), col("least").alias("dst"))
        .distinct()
    )


def _find_shared_nodes(stars: DataFrame) -> DataFrame:
    """Return the nodes that point to a star centre and have degree greater than one."""
    degrees = (
        symmetrize_edges(stars)
        .groupBy("src")
        .agg(
            count("*").alias("edges"),
            count_if(col("dst") < col("src")).alias("downward"),
        )
    )
    return degrees.filter("downward > 0 AND edges > 1").select("src")


def _get_star_members(stars: DataFrame) -> DataFrame:
    """Return the star edges plus a self-loop for each centre."""
    return stars.unionByName(stars.select(col("dst").alias("src"), "dst").distinct())
