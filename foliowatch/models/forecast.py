"""Forecast hourly human-created pages per domain as the current level times daily seasonality."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    zeroifnull,
)

from foliowatch.functions.clock import (
    HOUR,
    floor_time,
    hour_start,
    period_index,
    shift_time,
    time_span,
)
from foliowatch.scratch import materialize

HOURS_PER_DAY = 24
# Exponential decay for a domain's level: the weight of each day relative to the following day.
DAILY_DECAY = 0.5
# Smoothing kernel for daily seasonality, keyed by hour offset.
NEIGHBOUR_WEIGHTS = {-2: 1 / 9, -1: 2 / 9, 0: 3 / 9, 1: 2 / 9, 2: 1 / 9}


def hourly_human_pages(events: DataFrame) -> DataFrame:
    """Count human ``pages`` and ``authors`` per domain and UTC hour."""
    return (
        events.filter(~col("user_is_bot") & col("domain").isNotNull())
        .groupBy(floor_time("dt", HOUR).alias("hour"), "domain")
        .agg(count("*").alias("pages"), count_distinct("user_name").alias("authors"))
    )


def forecast_day(counts: DataFrame, start: datetime) -> DataFrame:
    """Forecast the 24 hours from the hour ``start`` for every domain with hourly counts before it.

    The level is an exponentially weighted mean. Seasonality is estimated from author counts rather
    than page counts, so one user's bulk upload isn't mistaken for a daily peak. It is smoothed over
    neighbouring hours, and add-one smoothing flattens it for domains with little history.
    """
    training = counts.filter(col("hour") < start)
    days, hours = divmod(
        (start - time_span(training, "hour")[0]) // timedelta(hours=1), HOURS_PER_DAY
    )
    oldest_weight = DAILY_DECAY**days
    weighted_hours = (
        HOURS_PER_DAY * (1 - oldest_weight) / (1 - DAILY_DECAY) + hours * oldest_weight
    )

    hours_ahead = period_index("hour", HOUR) - period_index(lit(start), HOUR)
    decay_weight = F.pow(DAILY_DECAY, floor((-1 - hours_ahead) / HOURS_PER_DAY))
    domain_stats = (
        training.groupBy(
            "domain", pmod(hours_ahead, lit(HOURS_PER_DAY)).cast("int").alias("step")
        )
        .agg(
            F.sum(decay_weight * col("pages")).alias("pages"),
            F.sum("authors").alias("authors"),
        )
        .groupBy("domain")
        .agg(
            (F.sum("pages") / weighted_hours).alias("level"),
            F.sum("authors").alias("authors"),
            map_from_entries(collect_list(struct("step", "authors"))).alias("by_step"),
        )
    )
    smoothed_authors = sum(
        weight
        * zeroifnull(
            try_element_at("by_step", pmod(col("step") + offset, lit(HOURS_PER_DAY)))
        )
        for offset, weight in NEIGHBOUR_WEIGHTS.items()
    )
    seasonality = (
        HOURS_PER_DAY * (smoothed_authors + 1) / (col("authors") + HOURS_PER_DAY)
    )
    return domain_stats.withColumn(
        "step", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1)))
    ).select(
        shift_time(lit(start), col("step") * HOUR).alias("hour"),
        "domain",
        (col("level") * seasonality).alias("forecast_pages"),
    )


def backtest_last_day(events: DataFrame, run_time: datetime) -> DataFrame:
    """Return forecasts and actuals for the 24 complete hours before ``run_time``, training on earlier hours."""
    counts = materialize(hourly_human_pages(events), "hourly-human-pages")
    forecast = forecast_day(
        counts, hour_start(run_time) - timedelta(hours=HOURS_PER_DAY)
    )
    return forecast.join(counts, ["hour", "domain"], "left").select(
        "hour", "domain", zeroifnull("pages").alias("actual_pages"), "forecast_pages"
    )
