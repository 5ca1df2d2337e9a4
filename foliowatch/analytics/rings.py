"""Spam ring detection: find accounts connected by the hosts they link to in page titles.

The graph is bipartite, with edges only between hosts and accounts. A host posted by a million
accounts therefore produces a million edges rather than every pair of accounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count_if, explode, lit, substr

from foliowatch.functions.titles import title_hosts
from foliowatch.operators.components import connected_components
from foliowatch.operators.joins import narrow_to, salted_join
from foliowatch.operators.paths import find_nearest_sources

# Node ID prefixes. Accounts sort before hosts, so a ring's minimum node ID is always an account.
_ACCOUNT, _HOST = "account:", "host:"


def find_link_rings(events: DataFrame) -> DataFrame:
    """Return the ring ID (its minimum account name) and ring size for each account that posted a link."""
    nodes = connected_components(_build_host_account_edges(events))
    is_account = col("node").startswith(_ACCOUNT)
    ring_sizes = nodes.groupBy("component").agg(
        count_if(is_account).alias("ring_accounts"),
        count_if(~is_account).alias("ring_hosts"),
    )
    return salted_join(
        nodes.filter(is_account), ring_sizes, ["component"], spread_by=["node"]
    ).select(
        _extract_account_name("node").alias("user_name"),
        _extract_account_name("component").alias("ring_id"),
        "ring_accounts",
        "ring_hosts",
    )


def compute_ring_distances(events: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each account's distance, in shared-host hops, to the nearest account with a confirmed spam page."""
    spam_pages = reviews.filter("is_spam").select("page_id").distinct()
    page_authors = narrow_to(
        events.select("user_name", "page_id").dropna(), spam_pages, ["page_id"]
    )
    spam_authors = salted_join(
        page_authors.distinct(), spam_pages, ["page_id"], spread_by=["user_name"]
    )
    distances = find_nearest_sources(
        _build_host_account_edges(events),
        spam_authors.select(_make_node_id(_ACCOUNT, "user_name").alias("node")),
    )
    return distances.filter(col("node").startswith(_ACCOUNT)).select(
        _extract_account_name("node").alias("user_name"),
        (col("distance") / 2).cast("int").alias("hops"),
        _extract_account_name("source").alias("nearest_confirmed"),
    )


def _make_node_id(prefix: str, name_col: str) -> Column:
    return concat(lit(prefix), name_col)


def _extract_account_name(node_col: str) -> Column:
    return substr(node_col, lit(len(_ACCOUNT) + 1))


def _build_host_account_edges(events: DataFrame) -> DataFrame:
    """Build one edge from each host to each account that posted a link to it."""
    link_events = events.filter(
        col("user_name").isNotNull() & col("page_title").contains("://")
    )
    account_hosts = link_events.select(
        "user_name", explode(title_hosts("page_title")).alias("host")
    ).distinct()
    return account_hosts.select(
        _make_node_id(_HOST, "host").alias("src"),
        _make_node_id(_ACCOUNT, "user_name").alias("dst"),
    )
