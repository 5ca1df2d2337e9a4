"""Editor analytics: activity profiles, gaps between pages, domain overlap and cohort retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    getbit,
    inline,
    lit,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from foliowatch.functions.clock import utc_date, utc_hour
from foliowatch.operators.cooccurrence import count_cooccurrences
from foliowatch.operators.scans import MAX, with_previous_value, with_running_aggregate

MIN_PROFILE_PAGES = 5


def build_editor_profiles(
    events: DataFrame, min_pages: int = MIN_PROFILE_PAGES
) -> DataFrame:
    """Profile accounts with at least ``min_pages`` pages: mean gap, domain count, active UTC hours and top domain.

    No per-account sort is needed, because consecutive gaps sum to the last timestamp minus the first.
    All metrics derive from aggregates per account and domain, so even the busiest bot shuffles few rows.
    """
    epoch_seconds = unix_seconds("dt")
    domain_stats = events.groupBy("user_name", "domain").agg(
        count("*").alias("pages"),
        F.min(epoch_seconds).alias("first"),
        F.max(epoch_seconds).alias("last"),
        bit_or(call_function("shiftleft", lit(1), utc_hour("dt"))).alias("hour_bits"),
    )
    top_domain = F.min(struct(-col("pages"), col("domain").isNull(), "domain"))
    profiles = domain_stats.groupBy("user_name").agg(
        F.sum("pages").alias("total_pages"),
        try_divide(F.max("last") - F.min("first"), F.sum("pages") - 1).alias(
            "avg_gap_seconds"
        ),
        count("domain").alias("unique_domains"),
        bit_or("hour_bits").alias("activity_hours"),
        top_domain["domain"].alias("specialization"),
    )
    active_hours = F.filter(
        sequence(lit(0), lit(23)), lambda hour: getbit("activity_hours", hour) == 1
    )
    return profiles.filter(col("total_pages") >= min_pages).withColumn(
        "activity_hours", active_hours
    )


def compute_page_gaps(events: DataFrame) -> DataFrame:
    """Return each stored page with the timestamp of the account's previous page and the gap in whole seconds."""
    with_previous = with_running_aggregate(
        events.select("user_name", "dt", "page_id"),
        ["user_name"],
        ["dt"],
        MAX,
        "dt",
        "previous_dt",
    )
    return with_previous.withColumn(
        "gap_seconds", unix_seconds("dt") - unix_seconds("previous_dt")
    )


def build_gap_histogram(events: DataFrame) -> DataFrame:
    """Build a per-account histogram of ``gap_seconds`` between consecutive pages, with frequencies in ``gaps``.

    Timestamps are truncated to seconds, so only an account's distinct seconds need sorting. Its gaps
    sum to its active time span, so there are at most sqrt(2 * span) distinct gap lengths.
    """
    counts_per_second = events.groupBy(
        "user_name", unix_seconds("dt").alias("second")
    ).agg(count("*").alias("pages"))
    with_previous = with_previous_value(
        counts_per_second, ["user_name"], "second", "second", "previous"
    )
    gap_from_previous = struct(
        (col("second") - col("previous")).alias("gap_seconds"), lit(1).alias("gaps")
    )
    same_second_gaps = struct(
        lit(0).alias("gap_seconds"), (col("pages") - 1).alias("gaps")
    )
    return (
        with_previous.select(
            "user_name", inline(array(gap_from_previous, same_second_gaps))
        )
        .filter(col("gap_seconds").isNotNull() & (col("gaps") > 0))
        .groupBy("user_name", "gap_seconds")
        .agg(F.sum("gaps").alias("gaps"))
    )


def compute_gap_stats(
    events: DataFrame, min_pages: int = MIN_PROFILE_PAGES
) -> DataFrame:
    """Compute the min, max, exact median, 90th percentile and standard deviation of each account's gaps."""
    gap = col("gap_seconds")
    frequency = col("gaps")
    account_window = Window.partitionBy("user_name")
    cumulative_histogram = build_gap_histogram(events).withColumns(
        {
            "gap_count": F.sum(frequency).over(account_window),
            "total_seconds": F.sum(gap * frequency).over(account_window),
            "gaps_up_to": F.sum(frequency).over(account_window.orderBy(gap)),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(100 * col("gaps_up_to") >= percent * col("gap_count"), gap))

    deviation = gap - col("total_seconds") / col("gap_count")
    return (
        cumulative_histogram.filter(col("gap_count") >= min_pages - 1)
        .groupBy("user_name", "gap_count")
        .agg(
            F.min(gap).alias("min_gap_seconds"),
            percentile(50).alias("median_gap_seconds"),
            percentile(90).alias("p90_gap_seconds"),
            F.max(gap).alias("max_gap_seconds"),
            sqrt(F.sum(frequency * deviation * deviation) / col("gap_count")).alias(
                "stddev_gap_seconds"
            ),
        )
    )


def compute_domain_overlap(events: DataFrame) -> DataFrame:
    """Compute the shared human editor count and Jaccard similarity for each overlapping pair of domains.

    Each editor is aggregated to a set of domains, bounded in size by the number of sites, and
    editors with the same set are counted together. This avoids a self-join on editors.
    """
    human_events = events.filter(~col("user_is_bot") & col("domain").isNotNull())
    editor_domains = human_events.select("user_name", "domain").distinct()
    editor_counts = editor_domains.groupBy("domain").count()
    domain_sets = editor_domains.groupBy("user_name").agg(
        sort_array(collect_list("domain")).alias("members"), lit(1).alias("weight")
    )
    union_size = col("editors_a") + col("editors_b") - col("shared_editors")
    return (
        count_cooccurrences(domain_sets)
        .toDF("domain_a", "domain_b", "shared_editors")
        .join(editor_counts.toDF("domain_a", "editors_a"), "domain_a")
        .join(editor_counts.toDF("domain_b", "editors_b"), "domain_b")
        .select("domain_a", "domain_b", "editors_a", "editors_b", "shared_editors")
        .withColumn("jaccard", col("shared_editors") / union_size)
    )


def retention(events: DataFrame) -> DataFrame:
    """Compute daily retention of human editors through the end of the history, with cohorts by first UTC day seen."""
    editor_days = (
        events.filter(~col("user_is_bot"))
        .select("user_name", utc_date("dt").alias("day"))
        .distinct()
    )
    cohort_activity = (
        editor_days.withColumn(
            "cohort_day", F.min("day").over(Window.partitionBy("user_name"))
        )
        .groupBy("cohort_day", datediff("day", "cohort_day").alias("days_later"))
        .agg(count("*").alias("active_editors"))
    )
    last_day = cohort_activity.select(
        F.max(date_add("cohort_day", "days_later"))
    ).scalar()
    cohort_spine = (
        cohort_activity.groupBy("cohort_day")
        .agg(F.max("active_editors").alias("cohort_size"))
        .withColumn("days_followed", datediff(last_day, "cohort_day"))
        .withColumn("days_later", explode(sequence(lit(0), "days_followed")))
    )
    active_editors = zeroifnull("active_editors")
    return cohort_spine.join(
        cohort_activity, ["cohort_day", "days_later"], "left"
    ).select(
        "cohort_day",
        "days_later",
        "cohort_size",
        active_editors.alias("active_editors"),
        (active_editors / col("cohort_size")).alias("retention"),
    )
