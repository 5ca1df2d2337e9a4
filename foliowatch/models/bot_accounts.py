"""Bot scoring for accounts, trained on the behaviour of flagged bots."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    length,
    lit,
    log,
    log1p,
    sqrt,
    try_divide,
    unix_seconds,
)

from foliowatch.analytics.editors import MIN_PROFILE_PAGES
from foliowatch.functions.clock import MINUTE, period_index
from foliowatch.models.scoring import train_classifier, with_score

# Page creation rate is measured per account and domain in tumbling windows of this length.
ACTIVITY_WINDOW_SECONDS = 5 * MINUTE
# Each threshold yields a feature: the fraction of an account's pages in windows with at most this mean gap.
GAP_THRESHOLDS_SECONDS = (1, 3, 10, 30, 100)
REGULARIZATION = 0.003


def build_account_features(events: DataFrame) -> DataFrame:
    """Build timing, domain and title ``features`` for each account with enough pages.

    Account names and bot flags are excluded from the features; the flags only determine the ``label``.
    All features are aggregated from activity windows, which avoids sorting an account's pages.
    """
    total_pages = F.sum("pages")

    def weighted_mean(value: Column) -> Column:
        return F.sum(col("pages") * value) / total_pages

    mean_log_length = F.sum("log_length") / total_pages
    features = [
        log(total_pages),
        log1p(count_distinct("domain")),
        mean_log_length,
        sqrt(
            greatest(
                F.sum("log_length_squared") / total_pages - mean_log_length**2, lit(0)
            )
        ),
        F.sum("with_digit") / total_pages,
        F.sum("with_prefix") / total_pages,
        weighted_mean(log("pages")),
        weighted_mean(log1p("gap")),
        *(
            weighted_mean((col("gap") <= threshold).cast("int"))
            for threshold in GAP_THRESHOLDS_SECONDS
        ),
    ]
    return (
        _aggregate_activity_windows(events)
        .groupBy("user_name")
        .agg(
            total_pages.alias("page_count"),
            (F.sum("bot_surplus") > 0).alias("label"),
            array_to_vector(array(*features)).alias("features"),
        )
        .filter(col("page_count") >= MIN_PROFILE_PAGES)
    )


def score_accounts(history: DataFrame, live_events: DataFrame) -> DataFrame:
    """Train on historical accounts and compute a ``bot_score`` for the accounts in ``live_events``."""
    model = train_classifier(build_account_features(history), REGULARIZATION)
    scored = with_score(model, build_account_features(live_events), "bot_score")
    return scored.select(
        "user_name", "page_count", col("label").alias("flagged_bot"), "bot_score"
    )


def _aggregate_activity_windows(events: DataFrame) -> DataFrame:
    title = coalesce("page_title", lit(""))
    is_bot = col("user_is_bot")
    epoch_seconds = unix_seconds("dt")
    log_length = log1p(length(title))
    mean_gap = try_divide(F.max(epoch_seconds) - F.min(epoch_seconds), count("*") - 1)
    return (
        events.dropna(subset=["user_name", "dt"])
        .groupBy("user_name", "domain", period_index("dt", ACTIVITY_WINDOW_SECONDS))
        .agg(
            count("*").alias("pages"),
            (count_if(is_bot) - count_if(~is_bot)).alias("bot_surplus"),
            coalesce(mean_gap, lit(ACTIVITY_WINDOW_SECONDS)).alias("gap"),
            F.sum(log_length).alias("log_length"),
            F.sum(log_length * log_length).alias("log_length_squared"),
            count_if(title.rlike(r"\d")).alias("with_digit"),
            count_if(title.contains(":")).alias("with_prefix"),
        )
    )
