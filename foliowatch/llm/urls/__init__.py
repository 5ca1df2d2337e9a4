"""Classify URLs by allow/block rules, falling back to host reputation in the link graph.

Uses only built-in Spark functions, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exists,
    split,
    when,
    zeroifnull,
)

from foliowatch.llm.urls.link_graph import (
    DISTRUST,
    SCORE_DECIMALS,
    TRUST,
    extract_host_links,
    propagate_trust_scores,
)
from foliowatch.llm.urls.rules import (
    ALLOW,
    BLOCK,
    Rule,
    match_longest_rule,
    url_host,
    url_path,
)
from foliowatch.operators.joins import skew_join
from foliowatch.scratch import materialize, self_contained

# Hostname keywords that indicate gambling, drug sales or pornography.
BLOCKED_WORDS = ("bets", "betting", "casino", "pills", "poker", "porn", "viagra", "xxx")


@dataclass(frozen=True)
class UrlPolicy:
    """Rules and thresholds for classifying URLs.

    A host is a distrust seed if its name contains one of ``blocked_words`` or the rules block most of its
    pages. Otherwise it is a trust seed if the rules allow most of them. A host is blocked if its distrust
    exceeds its trust and is at least ``min_distrust``; a seed's base score is 0.15.
    """

    rules: Sequence[Rule] = ()
    blocked_words: Sequence[str] = BLOCKED_WORDS
    min_distrust: float = 0.05

    def is_suspect(self, trust: Column, distrust: Column) -> Column:
        """Return whether a host with these scores is blocked when no rule matches."""
        return (distrust > trust) & (distrust >= self.min_distrust)


def classify_urls(
    pages: DataFrame, policy: UrlPolicy, seeds: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and its host's scores.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. The longest matching rule
    sets the verdict, falling back to the host's ``trust`` and ``distrust``; tied scores are allowed. ``seeds``
    may add any number of rows with ``host`` and ``signal`` ("trust" or "distrust"). A URL that is null or
    lacks ``://`` gets an empty host and path, is excluded from the graph and is allowed. Null HTML yields
    no links, and duplicate rows are preserved.
    """
    parsed_urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    with_rules = parsed_urls.withColumn(
        "fit", match_longest_rule(col("host"), col("path"), policy.rules)
    )
    is_suspect = policy.is_suspect(col(TRUST), col(DISTRUST))
    verdict = coalesce("fit.verdict", when(is_suspect, BLOCK).otherwise(ALLOW))
    scored = skew_join(
        with_rules,
        _host_scores(with_rules, extract_host_links(pages), policy, seeds),
        ["host"],
        "pages",
    )
    return scored.select(
        "page_id", "host", "path", "fit.rule", verdict.alias("verdict"), TRUST, DISTRUST
    )


@self_contained
def _host_scores(
    ruled: DataFrame, links: DataFrame, policy: UrlPolicy, given: DataFrame | None
) -> DataFrame:
    def has_majority(verdict: str) -> Column:
        return 2 * count_if(col("fit.verdict") == verdict) > count("*")

    has_blocked_word = exists(
        split("host", "[^a-z]+"), lambda word: word.isin(*policy.blocked_words)
    )
    signal = when(has_blocked_word | has_majority(BLOCK), DISTRUST).when(
        has_majority(ALLOW), TRUST
    )
    hosts = materialize(
        ruled.groupBy("host").agg(count("*").alias("pages"), signal.alias("signal")),
        "hosts",
    )
    seeds = hosts.select("host", "signal")
    seeds = (
        seeds if given is None else seeds.unionByName(given.select("host", "signal"))
    )
    scores = propagate_trust_scores(links, seeds.dropna(), is_suspect=policy.is_suspect)
    # Round so that floating-point summation order cannot break a tie.
    rounded_scores = (
        F.round(zeroifnull(name), SCORE_DECIMALS).alias(name)
        for name in (TRUST, DISTRUST)
    )
    return hosts.join(scores, "host", "left").select("host", "pages", *rounded_scores)
