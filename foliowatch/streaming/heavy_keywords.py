"""Heavy-hitter keyword tracking with a fixed-size frequency summary.

Uses a Misra-Gries summary, merged as described in Agarwal et al., "Mergeable Summaries".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, inline, lit, struct

from foliowatch.analytics.keywords import explode_keywords
from foliowatch.session import cached
from foliowatch.sinks.batch_log import BatchStateStore
from foliowatch.streaming.runner import StreamRunner
from foliowatch.workspace import Workspace

# The error of each count is less than total_words / NUM_COUNTERS.
NUM_COUNTERS = 4000
# A keyword is a heavy hitter if its count is at least total_words / HEAVY_HITTER_DENOMINATOR.
HEAVY_HITTER_DENOMINATOR = 1000


def keyword_summary(workspace: Workspace) -> BatchStateStore:
    """Return the state store for the single-row summary. Counters underestimate by at most ``undercount``."""
    schema = "total_words bigint, undercount bigint, counters array<struct<keyword:string,count:bigint>>"
    return BatchStateStore(
        workspace.spark, workspace.table_path("keyword_summary"), schema
    )


def start_keyword_summary(
    runner: StreamRunner, deliveries: DataFrame, counters: int = NUM_COUNTERS
) -> None:
    """Start a query that merges each micro-batch into the summary.

    Exact keyword counts for the batch are aggregated across the cluster and added to the counters. The
    count at rank ``counters + 1`` is then subtracted from every counter, and only positive ones are kept.
    """
    state_store = keyword_summary(runner.workspace)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        summary_df = state_store.load(before_batch=batch_id)
        total_words, undercount = summary_df.select(
            "total_words", "undercount"
        ).first() or (0, 0)
        counts_df = (
            batch_df.select("keyword", lit(1).alias("count"), lit(1).alias("new"))
            .unionByName(
                summary_df.select(inline("counters")), allowMissingColumns=True
            )
            .groupBy("keyword")
            .agg(F.sum("count").alias("count"), count("new").alias("new"))
        )
        with cached(counts_df):
            batch_word_count = counts_df.agg(F.sum("new")).first()[0] or 0
            (decrement,) = counts_df.select("count").orderBy(desc("count")).offset(
                counters
            ).first() or (0,)
            pruned_df = counts_df.select(
                "keyword", (col("count") - decrement).alias("count")
            ).filter(col("count") > 0)
            updated_df = pruned_df.agg(
                lit(total_words + batch_word_count).cast("long").alias("total_words"),
                lit(undercount + decrement).cast("long").alias("undercount"),
                collect_list(struct("keyword", "count")).alias("counters"),
            )
            state_store.save(updated_df, batch_id)

    runner.to_writer(
        "keyword_summary",
        explode_keywords(deliveries.select("page_title")),
        merge_batch,
    )


def read_heavy_keywords(
    workspace: Workspace, one_in: int = HEAVY_HITTER_DENOMINATOR
) -> DataFrame:
    """Read heavy-hitter candidates with an upper bound on each count. There are no false negatives."""
    counters_df = (
        keyword_summary(workspace)
        .load()
        .select("total_words", "undercount", inline("counters"))
    )
    estimate = col("count") + col("undercount")
    return counters_df.filter(estimate * one_in >= col("total_words")).select(
        "keyword", estimate.alias("estimated_occurrences"), "total_words"
    )
