"""Reports on historical events by hour, day and domain."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    grouping_id,
    inline,
    lit,
    map_from_entries,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    zeroifnull,
)

from foliowatch.functions.clock import HOUR, floor_time, hour_start, utc_date, utc_hour
from foliowatch.functions.ratios import bot_human_ratio
from foliowatch.operators.ranking import top_per_key

REPORT_HOURS = 6
TOP_AUTHORS = 10


def get_completed_hour_range(
    run_time: datetime, hours: int = REPORT_HOURS
) -> tuple[datetime, datetime]:
    """Return the start and end of the last ``hours`` complete UTC hours before ``run_time``."""
    end = hour_start(run_time)
    return end - timedelta(hours=hours), end


def rank_authors(author_counts: DataFrame, limit: int = TOP_AUTHORS) -> DataFrame:
    """Rank (account, bot flag) groups by ``page_count`` per hour and domain, and keep the top ``limit``."""
    sort_order = [desc("page_count"), "user_name", asc_nulls_first("user_is_bot")]
    return top_per_key(author_counts, ["hour", "domain"], sort_order, limit)


def hourly_report(events: DataFrame, top_authors: int = TOP_AUTHORS) -> DataFrame:
    """Report page and author counts, the bot-to-human ratio and the top authors per UTC hour and domain.

    Events are shuffled once, pre-aggregated by author. Both the totals and the ranking derive from
    those counts, which also gives an exact distinct author count at no extra cost.
    """
    is_bot = col("user_is_bot")
    bot_flag_by_column = {"bots": True, "humans": False, "unflagged": None}
    authors = (
        events.filter(col("domain").isNotNull())
        .groupBy(floor_time("dt", HOUR).alias("hour"), "domain", "user_name")
        .agg(
            *(
                count_if(is_bot.eqNullSafe(value)).alias(name)
                for name, value in bot_flag_by_column.items()
            )
        )
    )
    totals = authors.groupBy("hour", "domain").agg(
        F.sum(col("bots") + col("humans") + col("unflagged")).alias("pages_created"),
        count("user_name").alias("unique_authors"),
        bot_human_ratio(F.sum("bots"), F.sum("humans")).alias("bot_human_ratio"),
    )

    count_structs = [
        struct(
            lit(value).cast("boolean").alias("user_is_bot"),
            col(name).alias("page_count"),
        )
        for name, value in bot_flag_by_column.items()
    ]
    author_counts = authors.select(
        "hour", "domain", "user_name", inline(array(*count_structs))
    )
    author = struct(
        col("user_name").alias("name"),
        col("page_count").alias("pages"),
        is_bot.alias("is_bot"),
    )
    sorted_authors = sort_array(collect_list(struct("rank_no", author.alias("author"))))
    top_author_lists = (
        rank_authors(author_counts.filter(col("page_count") > 0), top_authors)
        .groupBy("hour", "domain")
        .agg(sorted_authors["author"].alias("top_authors"))
    )
    return totals.join(top_author_lists, ["hour", "domain"])


def build_daily_rollup(events: DataFrame) -> DataFrame:
    """Report pages, exact distinct authors and the bot-to-human ratio by day and domain, with subtotals and a total."""
    is_bot = col("user_is_bot")
    author_counts = (
        events.filter(col("domain").isNotNull())
        .groupBy(utc_date("dt").alias("event_day"), "domain", "user_name")
        .agg(
            count("*").alias("pages"),
            count_if(is_bot).alias("bots"),
            count_if(~is_bot).alias("humans"),
        )
    )
    grains = lit(["day_domain", "day", "domain", "total"])
    return (
        author_counts.cube("event_day", "domain")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            F.sum("pages").alias("pages_created"),
            count_distinct("user_name").alias("unique_authors"),
            bot_human_ratio(F.sum("bots"), F.sum("humans")).alias("bot_human_ratio"),
        )
        .select(
            "grain",
            "event_day",
            "domain",
            "pages_created",
            "unique_authors",
            "bot_human_ratio",
        )
    )


def build_hour_of_day_profile(events: DataFrame) -> DataFrame:
    """Count each domain's human and bot pages for all 24 UTC hours of the day and flag the peak human hour."""
    is_bot = col("user_is_bot")
    counts = (
        events.filter(col("domain").isNotNull())
        .groupBy("domain", utc_hour("dt").alias("hour_of_day"))
        .agg(
            struct(
                count_if(~is_bot).alias("humans"), count_if(is_bot).alias("bots")
            ).alias("pages")
        )
    )
    counts_by_hour = counts.groupBy("domain").agg(
        map_from_entries(collect_list(struct("hour_of_day", "pages"))).alias("by_hour")
    )
    page_counts = try_element_at("by_hour", "hour_of_day")
    all_hours = counts_by_hour.withColumn(
        "hour_of_day", explode(sequence(lit(0), lit(23)))
    ).select(
        "domain",
        "hour_of_day",
        zeroifnull(page_counts["humans"]).alias("human_pages"),
        zeroifnull(page_counts["bots"]).alias("bot_pages"),
    )
    domain_window = Window.partitionBy("domain")
    is_busiest_hour = (
        row_number().over(domain_window.orderBy(desc("human_pages"), "hour_of_day"))
        == 1
    )
    return all_hours.select(
        "*",
        try_divide("human_pages", F.sum("human_pages").over(domain_window)).alias(
            "human_share"
        ),
        (is_busiest_hour & (col("human_pages") > 0)).alias("is_peak"),
    )
