"""Compute trust and distrust scores with personalised PageRank over the host link graph.

Good hosts rarely link to bad ones, so trust propagates along links (Gyöngyi et al., "Combating Web Spam
with TrustRank") and distrust in reverse (Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank").
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from foliowatch.llm.urls.rules import lower_ascii, url_host
from foliowatch.operators.joins import skew_join
from foliowatch.scratch import IterationCheckpointer, materialize, materialize_bucketed

TRUST, DISTRUST = "trust", "distrust"
NODE_KEYS = ["signal", "host"]
BUCKET_KEYS = [*NODE_KEYS, "lot"]
# Scores that are equal to this many decimal places are treated as tied.
SCORE_DECIMALS = 9
ANCHOR_TAG_PATTERN = r"(?i)<a\s[^<>]*+"
HREF_HOST_PATTERN = r"""(?i)\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s]+)"""
# Matches links whose rel attribute says the page does not endorse the target.
NOFOLLOW_PATTERN = r"""(?i)\srel\s*+=\s*+["']?[\w ]{0,80}\b(nofollow|ugc|sponsored)\b"""


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct host pairs where a page on ``src`` links to a different host ``dst``."""
    anchors = regexp_extract_all("html", lit(ANCHOR_TAG_PATTERN), 0)
    outbound_anchors = F.filter(
        anchors, lambda anchor: anchor.contains("//") & ~anchor.rlike(NOFOLLOW_PATTERN)
    )
    target_hosts = array_distinct(
        transform(
            outbound_anchors,
            lambda anchor: lower_ascii(regexp_extract(anchor, HREF_HOST_PATTERN, 1)),
        )
    )
    links = pages.select(
        url_host("url").alias("src"), explode(target_hosts).alias("dst")
    )
    return links.filter("src != dst AND src != '' AND dst != ''").distinct()


def propagate_trust_scores(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    lot_links: int = 1024,
    is_suspect: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Return ``host``, ``trust`` and ``distrust`` for the hosts reached from ``seeds`` (``host``, ``signal``).

    Each seed starts with a mass of 1, so scores don't shrink as the graph grows. In each iteration a host
    retains ``1 - damping`` of its incoming mass and splits the rest evenly among its neighbours; dangling
    nodes discard the rest. Both signals propagate in the same jobs until each one's residual, summed over all
    hosts, is at most ``tolerance``, however thinly it is spread. The iteration count is logarithmic in the
    number of seeds. Every iteration is checkpointed, so losing an executor costs one iteration.

    ``is_suspect`` is an optional predicate on trust and distrust. It must be monotonic: more trust must never
    make it true, nor more distrust false. If provided, iteration continues until the residual cannot change
    its result for any host, except for ties.

    Links are bucketed and written once, so each iteration shuffles only mass. High-degree hosts are salted
    across buckets in groups of about ``lot_links`` links, which only affects performance.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance positive"
        )
    directions = array(
        struct(
            lit(TRUST).alias("signal"),
            col("src").alias("host"),
            col("dst").alias("neighbour"),
        ),
        struct(
            lit(DISTRUST).alias("signal"),
            col("dst").alias("host"),
            col("src").alias("neighbour"),
        ),
    )
    edges = materialize(links.select(inline(directions)), "arcs")
    degrees = materialize(
        edges.groupBy(*NODE_KEYS).agg(count("*").alias("degree")), "degrees"
    )
    num_salts = ceil(col("degree") / lot_links)
    salted_edges = skew_join(edges, degrees, NODE_KEYS, "degree").withColumn(
        "lot", pmod(xxhash64("neighbour"), num_salts)
    )
    edges = materialize_bucketed(salted_edges.drop("degree"), BUCKET_KEYS, "lots")

    checkpointer = IterationCheckpointer(links.sparkSession, "propagation")
    initial_nodes = degrees.withColumn("reached", lit(0.0))
    nodes = checkpointer.advance(
        _accumulate_mass(
            initial_nodes,
            seeds.select(*NODE_KEYS).distinct().withColumn("mass", lit(1.0)),
        )
    )
    while not _has_converged(nodes, damping, tolerance, is_suspect):
        nodes = checkpointer.advance(
            _accumulate_mass(nodes, _distribute_mass(nodes, edges, num_salts, damping))
        )
    return _compute_trust_scores(nodes, damping)


def _has_converged(
    nodes: DataFrame,
    damping: float,
    tolerance: float,
    is_suspect: Callable[[Column, Column], Column] | None,
) -> bool:
    """Return whether iteration can stop. Scores only increase, and in total by at most the residual mass."""
    senders = nodes.dropna(subset=["degree"])
    residuals = senders.agg(
        *(damping * _sum_for_signal("mass", signal) for signal in (TRUST, DISTRUST))
    ).first()
    if max(residuals) > tolerance:
        return False
    if is_suspect is None or round(max(residuals), SCORE_DECIMALS) == 0:
        return True
    trust, distrust, (trust_residual, distrust_residual) = (
        col(TRUST),
        col(DISTRUST),
        residuals,
    )
    is_undecided = is_suspect(trust + trust_residual, distrust) != is_suspect(
        trust, distrust + distrust_residual
    )
    unreached_scores = nodes.sparkSession.range(1).select(
        lit(0.0).alias(TRUST), lit(0.0).alias(DISTRUST)
    )
    return (
        _compute_trust_scores(nodes, damping)
        .drop("host")
        .unionByName(unreached_scores)
        .filter(is_undecided)
        .isEmpty()
    )


def _compute_trust_scores(nodes: DataFrame, damping: float) -> DataFrame:
    """Return the current ``trust`` and ``distrust`` scores of each ``host`` that has received mass."""
    score_aggs = (
        ((1 - damping) * _sum_for_signal("reached", signal)).alias(signal)
        for signal in (TRUST, DISTRUST)
    )
    return nodes.filter("reached > 0").groupBy("host").agg(*score_aggs)


def _sum_for_signal(column: str, signal: str) -> Column:
    return zeroifnull(F.sum(when(col("signal") == signal, col(column))))


def _distribute_mass(
    nodes: DataFrame, edges: DataFrame, num_salts: Column, damping: float
) -> DataFrame:
    """Return the ``mass`` sent along each edge. Nodes are replicated once per salt to join the salted edges."""
    mass_per_edge = (damping * col("mass") / col("degree")).alias("mass")
    senders = nodes.dropna(subset=["degree", "mass"]).withColumn(
        "lot", explode(sequence(lit(0), num_salts - 1))
    )
    return edges.join(senders.select(*BUCKET_KEYS, mass_per_edge), BUCKET_KEYS).select(
        "signal", col("neighbour").alias("host"), "mass"
    )


def _accumulate_mass(nodes: DataFrame, contributions: DataFrame) -> DataFrame:
    """Return each node's ``degree``, newly received ``mass``, and cumulative received mass (``reached``)."""
    combined = nodes.drop("mass").unionByName(
        contributions.withColumn("reached", col("mass")), allowMissingColumns=True
    )
    return combined.groupBy(*NODE_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("degree", "mass", "reached"))
    )
