"""Pipeline health metrics: invalid events, late data and delivery outages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    percentile_approx,
    sequence,
    struct,
    zeroifnull,
)

from foliowatch.functions.clock import (
    HOUR,
    MINUTE,
    floor_time,
    period_index,
    seconds_between,
    shift_time,
)
from foliowatch.operators.joins import narrow_to, salted_join
from foliowatch.operators.scans import MAX, with_previous_value, with_running_aggregate
from foliowatch.scratch import materialize
from foliowatch.sources.feed import classify_feed_events

# Allowed lateness values used by the streaming jobs.
ALLOWED_LATENESS_MINUTES = (1, 2, 10, 60)
MAX_DELIVERY_GAP_SECONDS = 5 * MINUTE
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def summarize_feed_quality(feed: DataFrame) -> DataFrame:
    """Count feed events by UTC hour received and outcome, with each outcome's share of the hour."""
    counts = (
        classify_feed_events(feed)
        .groupBy(floor_time("received_at", HOUR).alias("hour"), "outcome")
        .agg(count("*").alias("event_count"))
    )
    hour_total = F.sum("event_count").over(Window.partitionBy("hour"))
    return counts.withColumn("hour_share", col("event_count") / hour_total)


def count_late_deliveries(
    deliveries: DataFrame, lateness_minutes: Sequence[int] = ALLOWED_LATENESS_MINUTES
) -> DataFrame:
    """Count late rows per domain and allowed lateness, relative to the maximum event time of earlier arrivals."""
    timestamped = deliveries.filter(col("dt").isNotNull()).select(
        "arrival_seq", "domain", "dt"
    )
    with_max_event_time = with_running_aggregate(
        timestamped, [], ["arrival_seq"], MAX, "dt", "newest"
    )
    lateness_aggs = [
        struct(
            lit(minutes).alias("allowance_minutes"),
            count("*").alias("total_rows"),
            count_if(col("newest") > shift_time("dt", minutes * MINUTE)).alias(
                "late_rows"
            ),
        )
        for minutes in lateness_minutes
    ]
    return (
        with_max_event_time.groupBy("domain")
        .agg(array(*lateness_aggs).alias("late"))
        .select("domain", inline("late"))
        .withColumn("late_share", col("late_rows") / col("total_rows"))
    )


def estimate_delay_quantiles(deliveries: DataFrame) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of each domain's delivery delay in seconds."""
    delay = seconds_between("dt", "arrived_at")
    percentiles = (50, 95, 99)
    quantiles = percentile_approx(
        delay, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        deliveries.filter(col("dt").isNotNull())
        .groupBy("domain")
        .agg(
            count("*").alias("row_count"),
            *(
                quantiles[i].alias(f"p{percentile}_delay")
                for i, percentile in enumerate(percentiles)
            ),
            F.max(delay).alias("max_delay"),
        )
    )


def detect_outages(
    deliveries: DataFrame, max_gap_seconds: int = MAX_DELIVERY_GAP_SECONDS
) -> DataFrame:
    """Find delivery outages and count the events that occurred during each one but arrived after it.

    Time is bucketed into periods of ``max_gap_seconds``. A longer gap can't fit inside one period, so
    the first and last arrival per period are enough to find every outage. At most two outages overlap
    a period, so each event joins to at most two rows.
    """

    def to_period(time_col: str) -> Column:
        return period_index(time_col, max_gap_seconds)

    arrival_bounds = deliveries.groupBy(to_period("arrived_at").alias("period")).agg(
        F.min("arrived_at").alias("silent_until"),
        F.max("arrived_at").alias("last_arrival"),
    )
    outages = materialize(
        with_previous_value(arrival_bounds, [], "period", "last_arrival", "silent_from")
        .filter(col("silent_until") > shift_time("silent_from", max_gap_seconds))
        .select("silent_from", "silent_until"),
        "silences",
    )
    outage_periods = outages.withColumn(
        "period", explode(sequence(to_period("silent_from"), to_period("silent_until")))
    )
    events = deliveries.select(
        "arrival_seq", "arrived_at", "dt", to_period("dt").alias("period")
    )
    delayed_counts = (
        salted_join(
            narrow_to(events, outage_periods, ["period"]),
            outage_periods,
            ["period"],
            spread_by=["arrival_seq"],
        )
        .filter("silent_from < dt AND dt < silent_until AND arrived_at >= silent_until")
        .groupBy("silent_from")
        .count()
    )
    return outages.join(delayed_counts, "silent_from", "left").select(
        "silent_from",
        "silent_until",
        seconds_between("silent_from", "silent_until").alias("silent_seconds"),
        zeroifnull("count").alias("held_rows"),
    )


def count_delivery_outcomes(
    deliveries: DataFrame, quarantined: DataFrame, bot_metrics: DataFrame
) -> DataFrame:
    """Count each minute's deliveries by outcome: quarantined for their timestamp, accepted, or otherwise late."""
    minute = floor_time("dt", MINUTE).alias("window_start")
    count_cols = ("all_rows", "held_rows", "accepted_rows", "bot_count", "human_count")
    return (
        bot_metrics.unionByName(
            deliveries.select(minute, lit(1).alias("all_rows")),
            allowMissingColumns=True,
        )
        .unionByName(
            quarantined.select(minute, lit(1).alias("held_rows")),
            allowMissingColumns=True,
        )
        .filter(col("window_start").isNotNull())
        .groupBy("window_start")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in count_cols))
        .withColumn(
            "late_rows", col("all_rows") - col("held_rows") - col("accepted_rows")
        )
        .select(
            "window_start",
            "held_rows",
            "late_rows",
            "accepted_rows",
            "bot_count",
            "human_count",
        )
    )
