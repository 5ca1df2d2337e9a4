"""Approximate distinct author counts over long ranges, computed from hourly HLL sketches instead of raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    grouping,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    when,
    zeroifnull,
)

from foliowatch.functions.clock import (
    HOUR,
    floor_time,
    period_index,
    shift_time,
    utc_date,
)
from foliowatch.functions.sketches import distinct_sketch


def build_hourly_sketches(events: DataFrame) -> DataFrame:
    """Compute an exact ``pages`` count and a mergeable ``authors`` sketch per UTC hour and domain."""
    # Pre-aggregate by author so the pass over all events uses Spark's fast hash aggregation.
    return (
        events.filter(col("domain").isNotNull())
        .groupBy(floor_time("dt", HOUR).alias("hour"), "domain", "user_name")
        .count()
        .groupBy("hour", "domain")
        .agg(
            F.sum("count").alias("pages"), distinct_sketch("user_name").alias("authors")
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up hourly sketches into daily and all-time page counts and distinct author estimates per domain."""
    daily_sketches = sketches.groupBy(
        "domain", utc_date("hour").alias("event_day")
    ).agg(F.sum("pages").alias("pages"), hll_union_agg("authors").alias("authors"))
    return (
        daily_sketches.groupingSets(
            [["domain", "event_day"], ["domain"]], "domain", "event_day"
        )
        .agg(
            when(grouping("event_day") == 0, "day").otherwise("all").alias("grain"),
            F.sum("pages").alias("pages_created"),
            hll_sketch_estimate(hll_union_agg("authors")).alias("unique_authors"),
        )
        .select("grain", "domain", "event_day", "pages_created", "unique_authors")
    )


def compute_rolling_totals(sketches: DataFrame, hours: int) -> DataFrame:
    """Compute ``pages_<hours>h`` and ``authors_<hours>h`` over the rolling window ending with each input hour.

    Sketches can't be subtracted, and recomputing every window costs ``hours`` merges per row.
    Instead, time is split into blocks of that length. Each window is a prefix (head) of its own
    block plus a suffix (tail) of the previous block, and both are cumulative unions. Each row is
    duplicated and shifted forward one block to build the suffixes.
    """
    expanded_sketches = sketches.withColumn(
        "is_tail", explode(lit([False, True]))
    ).withColumn("hour", shift_time("hour", col("is_tail").cast("int") * hours * HOUR))
    block_window = Window.partitionBy("domain", "block")
    head_window = block_window.orderBy("hour")
    tail_window = block_window.orderBy(desc("hour"), "is_tail")
    is_tail = col("is_tail")
    rolling_pages = F.sum(when(~is_tail, col("pages"))).over(head_window) + zeroifnull(
        F.sum(when(is_tail, col("pages"))).over(tail_window)
    )
    author_sketch = hll_union(
        hll_union_agg(when(~is_tail, col("authors"))).over(head_window),
        hll_union_agg(when(is_tail, col("authors"))).over(tail_window),
    )
    totals = {
        f"pages_{hours}h": rolling_pages,
        f"authors_{hours}h": hll_sketch_estimate(author_sketch),
    }
    return (
        expanded_sketches.withColumn("block", period_index("hour", hours * HOUR))
        .withColumns(totals)
        .filter(~is_tail)
        .select("hour", "domain", *totals)
    )
