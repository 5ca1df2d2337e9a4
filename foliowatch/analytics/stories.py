"""Cluster keywords into stories based on their co-occurrence in titles within a burst window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    substring_index,
    timestamp_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from foliowatch.analytics.keywords import BURST_SECONDS
from foliowatch.functions.clock import period_index
from foliowatch.functions.titles import is_keyword, tokenize_title
from foliowatch.operators.components import connected_components
from foliowatch.operators.joins import salted_join, with_group_aggregate
from foliowatch.operators.ranking import top_per_key
from foliowatch.scratch import materialize

# Two keywords are linked if they share at least MIN_SHARED_TITLES titles, and those make up
# at least 1 / LINK_SHARE_DENOMINATOR of each keyword's titles.
MIN_SHARED_TITLES = 5
LINK_SHARE_DENOMINATOR = 5
# Titles with more distinct words than this are treated as long. Affects performance only, not results.
LONG_TITLE_WORDS = 16
# Candidate pairs per keyword in each long title, and titles sampled per keyword to verify them.
# These also affect performance only.
TRIED_PARTNERS, WITNESS_TITLES = 2, 64


def cluster_story_keywords(
    events: DataFrame, long_title_words: int = LONG_TITLE_WORDS
) -> DataFrame:
    """Cluster each burst window's keywords into stories: the connected components of the keyword link graph.

    Only connectivity matters, so keywords in long titles are first merged into groups using a few
    seed links. Pair generation then skips pairs within the same group.
    """
    mentions = materialize(
        _extract_keyword_mentions(events, long_title_words), "mentions"
    )
    frequent_keywords = materialize(
        _find_frequent_keywords(mentions), "frequent-keywords"
    )
    canonical_keywords = frequent_keywords.filter(col("keyword") == col("twin")).drop(
        "twin"
    )
    seed_groups = materialize(
        connected_components(
            _build_edges(_find_seed_links(mentions, canonical_keywords))
        ),
        "keyword-groups",
    )
    grouped_keywords = canonical_keywords.join(
        seed_groups, _make_node_id("keyword") == col("node"), "left"
    ).select(
        *canonical_keywords.columns,
        coalesce("component", _make_node_id("keyword")).alias("group"),
    )
    links = _find_shared_title_links(mentions, grouped_keywords).union(
        frequent_keywords.select("window", "keyword", "twin")
    )
    stories = connected_components(_build_edges(links).union(seed_groups))
    members = with_group_aggregate(
        stories, ["component"], ["node"], F.sum, lit(1), "story_size"
    )
    return frequent_keywords.join(
        members, _make_node_id("keyword") == col("node")
    ).select(
        timestamp_seconds(col("window") * BURST_SECONDS).alias("window_start"),
        "keyword",
        "title_count",
        substring_index("component", " ", -1).alias("story_id"),
        "story_size",
    )


def _make_node_id(keyword_col: str) -> Column:
    return concat_ws(" ", "window", keyword_col)


def _build_edges(links: DataFrame) -> DataFrame:
    return (
        links.filter(col("first") != col("second"))
        .select(_make_node_id("first"), _make_node_id("second"))
        .toDF("src", "dst")
    )


def _meets_link_threshold(shared_count: Column, title_count: Column) -> Column:
    """Check whether ``shared_count`` is enough to link a keyword that appears in ``title_count`` titles."""
    return (shared_count >= MIN_SHARED_TITLES) & (
        LINK_SHARE_DENOMINATOR * shared_count >= title_count
    )


def _extract_keyword_mentions(events: DataFrame, long_title_words: int) -> DataFrame:
    """Return one row per distinct window, title and keyword, with the title's occurrence count in ``copies``."""
    return (
        events.filter(col("dt").isNotNull() & col("page_title").isNotNull())
        .groupBy(period_index("dt", BURST_SECONDS).alias("window"), "page_title")
        .agg(count("*").alias("copies"), F.min("arrival_seq").alias("title_no"))
        .withColumn("words", array_distinct(tokenize_title("page_title")))
        .withColumn("is_long", size("words") > long_title_words)
        .select(
            "window", "title_no", "copies", "is_long", explode("words").alias("keyword")
        )
        .filter(is_keyword(col("keyword")))
    )


def _find_frequent_keywords(mentions: DataFrame) -> DataFrame:
    """Return the keywords frequent enough to be linked, each with its canonical keyword in ``twin``.

    Keywords with identical title sets link to each other and have the same neighbours, so the
    lexicographically smallest can represent them all. This prevents a frequently reposted long
    title from generating a quadratic number of pairs.
    """
    fingerprint = struct(
        *(bit_xor(xxhash64(lit(salt), "title_no")) for salt in ("high", "low"))
    )
    return (
        mentions.groupBy("window", "keyword")
        .agg(
            F.sum("copies").alias("title_count"),
            F.sum(when(col("is_long"), col("copies")).otherwise(0)).alias("long_count"),
            fingerprint.alias("titles"),
        )
        .filter(col("title_count") >= MIN_SHARED_TITLES)
        .withColumn(
            "twin", F.min("keyword").over(Window.partitionBy("window", "titles"))
        )
        .drop("titles")
    )


def _find_seed_links(mentions: DataFrame, frequent_keywords: DataFrame) -> DataFrame:
    """Find a subset of the links by pairing keywords that are close in frequency order within a long title.

    A pair is kept only if the keywords' first ``WITNESS_TITLES`` long titles already meet the link
    threshold, so there are no false positives.
    """
    keys = ["window", "keyword"]
    eligible_keywords = frequent_keywords.filter(
        _meets_link_threshold(col("long_count"), col("title_count"))
    )
    sampled_mentions = top_per_key(
        mentions.filter("is_long"), keys, ["title_no"], WITNESS_TITLES
    )
    eligible_mentions = materialize(
        sampled_mentions.join(eligible_keywords, keys), "witnesses"
    )
    title_window = Window.partitionBy("window", "title_no").orderBy(
        "title_count", "keyword"
    )
    next_keywords = array(
        *(
            lead("keyword", offset + 1).over(title_window)
            for offset in range(TRIED_PARTNERS)
        )
    )
    candidate_pairs = eligible_mentions.withColumn("partners", next_keywords).select(
        "window",
        col("keyword").alias("first"),
        explode(array_compact("partners")).alias("second"),
    )
    keyword_titles = eligible_mentions.groupBy(*keys, "title_count").agg(
        collect_list(struct("title_no", "copies"))
    )
    shared_copies = array_intersect("first_titles", "second_titles")["copies"]
    shared_count = aggregate(
        shared_copies, lit(0).cast("long"), lambda acc, copies: acc + copies
    )
    pairs_with_titles = (
        candidate_pairs.distinct()
        .join(
            keyword_titles.toDF("window", "first", "first_count", "first_titles"),
            ["window", "first"],
        )
        .join(
            keyword_titles.toDF("window", "second", "second_count", "second_titles"),
            ["window", "second"],
        )
    )
    return materialize(
        pairs_with_titles.filter(
            _meets_link_threshold(shared_count, col("second_count"))
        ).select(candidate_pairs.columns),
        "likely-links",
    )


def _generate_cross_group_pairs(titles: DataFrame) -> DataFrame:
    """Count keyword pairs across each title's ``groups``, skipping those whose title counts differ too much to link."""

    def can_link(other: Column) -> Column:
        counts = col("one.title_count"), other["title_count"]
        return _meets_link_threshold(least(*counts), greatest(*counts))

    later_group_members = flatten(F.slice("groups", col("place") + 2, size("groups")))
    return (
        titles.select("*", posexplode("groups").alias("place", "own"))
        .select("window", "weight", "own", later_group_members.alias("later"))
        .select("window", "weight", "later", explode("own").alias("one"))
        .select(
            "window",
            "weight",
            "one",
            explode(F.filter("later", can_link)).alias("other"),
        )
        .groupBy(
            "window",
            least("one", "other").alias("first"),
            greatest("one", "other").alias("second"),
        )
        .agg(F.sum("weight").alias("shared"))
    )


def _find_shared_title_links(
    mentions: DataFrame, frequent_keywords: DataFrame
) -> DataFrame:
    """Link frequent keywords from different groups, pruning pairs that cannot meet the link threshold.

    Keywords whose title counts differ too much are never paired. A keyword that cannot meet the
    threshold on long titles alone must share a short title with each neighbour, so its long titles
    are excluded from pair generation and their count is recorded in ``spared``. A second pass counts
    those titles only for pairs where they could change the result.
    """
    deferred_count = when(
        ~_meets_link_threshold(col("long_count"), col("title_count")), col("long_count")
    )
    titles = (
        salted_join(
            mentions, frequent_keywords, ["window", "keyword"], spread_by=["title_no"]
        )
        .withColumn("spared", deferred_count)
        .filter(~col("is_long") | col("spared").isNull())
        .repartition("window", "title_no")
        .groupBy("window", "title_no", "copies", "group")
        .agg(
            sort_array(collect_list(struct("title_count", "keyword", "spared"))).alias(
                "members"
            )
        )
        .groupBy("window", "title_no", "copies")
        .agg(sort_array(collect_list("members")).alias("groups"))
        .filter(size("groups") > 1)
        .groupBy("window", "groups")
        .agg(F.sum("copies").alias("weight"))
    )
    pairs = _generate_cross_group_pairs(titles).select(
        "window",
        col("first.keyword").alias("first"),
        col("second.keyword").alias("second"),
        "second.title_count",
        "shared",
        zeroifnull(least("first.spared", "second.spared")).alias("uncounted"),
    )
    shared_count = col("shared")
    title_count = col("title_count")
    candidate_pairs = materialize(
        pairs.filter(
            _meets_link_threshold(shared_count + col("uncounted"), title_count)
        ),
        "keyword-pairs",
    )

    long_title_mentions = mentions.filter("is_long").select(
        "window", "title_no", "copies", "keyword"
    )
    unconfirmed_pairs = candidate_pairs.filter(
        ~_meets_link_threshold(shared_count, title_count)
    )
    second_pass_links = (
        salted_join(
            long_title_mentions.withColumnRenamed("keyword", "first"),
            unconfirmed_pairs,
            ["window", "first"],
            ["title_no"],
        )
        .join(
            long_title_mentions.withColumnRenamed("keyword", "second"),
            ["window", "title_no", "second"],
            "left_semi",
        )
        .groupBy(candidate_pairs.columns)
        .agg(F.sum("copies").alias("shared_long"))
        .filter(_meets_link_threshold(shared_count + col("shared_long"), title_count))
    )
    link_cols = ["window", "first", "second"]
    return (
        candidate_pairs.filter(_meets_link_threshold(shared_count, title_count))
        .select(link_cols)
        .union(second_pass_links.select(link_cols))
    )
