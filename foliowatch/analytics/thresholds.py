"""Backtest the alert rules on historical events with alternative thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, zeroifnull

from foliowatch.analytics.bots import FLOOD_MINUTES, compute_bot_metrics_per_minute
from foliowatch.analytics.spam import BURST_MINUTES
from foliowatch.operators.panes import sliding_counts


def sweep_thresholds(
    events: DataFrame,
    bot_percent_thresholds: Sequence[float] = (0.8, 20, 50, 80),
    bot_page_thresholds: Sequence[int] = (25, 50, 100, 200),
    human_page_thresholds: Sequence[int] = (5, 10, 20, 40),
) -> DataFrame:
    """Count alerts and flagged accounts per rule and threshold. Each rule's windows are computed once."""
    bot_share_outcomes = [
        _build_outcome_struct(
            "bot_share", threshold, count_if(col("bot_activity") > threshold), lit(None)
        )
        for threshold in bot_percent_thresholds
    ]
    is_bot = col("user_is_bot")
    return (
        _aggregate_outcomes_to_rows(
            compute_bot_metrics_per_minute(events), bot_share_outcomes
        )
        .union(
            _sweep_accounts(
                "bot_flood", events.filter(is_bot), FLOOD_MINUTES, bot_page_thresholds
            )
        )
        .union(
            _sweep_accounts(
                "human_burst",
                events.filter(~is_bot),
                BURST_MINUTES,
                human_page_thresholds,
            )
        )
    )


def _sweep_accounts(
    rule_name: str, events: DataFrame, window_minutes: int, thresholds: Sequence[int]
) -> DataFrame:
    account_alerts = (
        sliding_counts(events, ["user_name"], window_minutes)
        .filter(col("pages") > min(thresholds))
        .groupBy("user_name")
        .agg(
            array(
                *(count_if(col("pages") > threshold) for threshold in thresholds)
            ).alias("alerts")
        )
    )
    alert_counts = col("alerts")
    outcomes = [
        _build_outcome_struct(
            rule_name,
            threshold,
            zeroifnull(F.sum(alert_counts[index])),
            count_if(alert_counts[index] > 0),
        )
        for index, threshold in enumerate(thresholds)
    ]
    return _aggregate_outcomes_to_rows(account_alerts, outcomes)


def _build_outcome_struct(
    rule_name: str, threshold: float, alert_count: Column, account_count: Column
) -> Column:
    return struct(
        lit(rule_name).alias("rule_name"),
        lit(float(threshold)).alias("threshold"),
        alert_count.alias("alert_count"),
        account_count.cast("long").alias("account_count"),
    )


def _aggregate_outcomes_to_rows(df: DataFrame, outcomes: Sequence[Column]) -> DataFrame:
    return df.agg(array(*outcomes).alias("outcomes")).select(inline("outcomes"))
