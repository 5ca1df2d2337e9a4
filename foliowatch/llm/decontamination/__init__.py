"""Detect benchmark items in training documents, including edited or reordered copies.

Passages are joined to items on rare trigram seeds, and each candidate pair is scored by local alignment.
Matching ignores case, punctuation and whitespace. The corpus is scanned twice, and only passages containing
a seed are shuffled. Only a bounded-size Bloom filter is broadcast, never the benchmark itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from foliowatch.llm.common.bloom import BloomFilter
from foliowatch.llm.common.documents import DOC_KEY, join_results, to_keyed_rows
from foliowatch.llm.decontamination.alignment import MATCH, alignment_score
from foliowatch.llm.decontamination.seeds import (
    split_benchmark_items,
    select_rare_seeds,
    find_candidate_passages,
)
from foliowatch.operators.joins import salted_join
from foliowatch.scratch import materialize, self_contained


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for classifying a passage as a copy of a benchmark item.

    An alignment scores 1 per matching word, with a penalty of 0.5 per substitution, insertion or deletion
    and per reordered segment of at least four words. The score must reach ``share`` times the item's word
    count, clamped between ``min_words`` and ``enough_words``, so items shorter than ``min_words`` never match.
    A seed is rare if its probability of starting at any given word is at most ``max_seed_chance``.
    """

    share: float = 0.5
    min_words: int = 8
    enough_words: int = 13
    max_seed_chance: float = 1e-8


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add a ``leaks`` array with a (``similarity``, ``item_id``) struct per matched item, most similar first.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``similarity`` is 1 for a verbatim copy of the
    item, or of a 64-word piece of a longer item. Items with identical text are reported separately, and rows
    sharing an id (including null) count as one item. Null and empty texts on either side never match.
    """
    leaks = sort_array(collect_list(struct("similarity", "item_id")), asc=False)
    leaks_df = (
        _copied_items(docs, benchmark, rule).groupBy(*DOC_KEY).agg(leaks.alias("leaks"))
    )
    return join_results(to_keyed_rows(docs), leaks_df).withColumn(
        "leaks", coalesce("leaks", array())
    )


def drop_leaking_documents(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the documents that ``flag_leaks`` would flag and return the remaining rows unchanged."""
    return (
        to_keyed_rows(docs)
        .join(_copied_items(docs, benchmark, rule), DOC_KEY, "left_anti")
        .select("row.*")
    )


@self_contained
def _copied_items(docs: DataFrame, benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    items_df = materialize(split_benchmark_items(benchmark, rule.min_words), "items")
    pieces_df = items_df.select("piece", "words", "grams").distinct()
    seeds_df = materialize(
        select_rare_seeds(pieces_df, docs, rule.max_seed_chance), "seeds"
    )
    candidates_df = find_candidate_passages(docs, BloomFilter.of(seeds_df, "seed"))
    passages_df = materialize(
        candidates_df.withColumn("passage", monotonically_increasing_id()), "passages"
    )

    seed_hits_df = passages_df.select("passage", explode("seeds").alias("seed"))
    pairs_df = (
        salted_join(seed_hits_df, seeds_df, ["seed"], spread_by=["passage"])
        .select("passage", "piece")
        .distinct()
    )
    piece_words_df = pieces_df.select("piece", col("words").alias("piece_words"))
    alignments_df = (
        salted_join(pairs_df, piece_words_df, ["piece"], spread_by=["passage"])
        .join(passages_df, "passage")
        .select(
            *DOC_KEY,
            "piece",
            size("piece_words").alias("size"),
            alignment_score("piece_words", "words").alias("score"),
        )
    )

    score_in_words = col("score") / MATCH
    threshold = greatest(
        lit(rule.min_words), least(lit(rule.enough_words), rule.share * col("size"))
    )
    matches_df = materialize(alignments_df, "alignments").filter(
        score_in_words >= threshold
    )
    return (
        salted_join(
            matches_df,
            items_df.select("piece", "item_id").distinct(),
            ["piece"],
            spread_by=DOC_KEY,
        )
        .groupBy(*DOC_KEY, "item_id")
        .agg(F.max(score_in_words / col("size")).alias("similarity"))
    )
