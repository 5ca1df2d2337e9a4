"""Audits of alert volume and provisional alert reliability."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    concat,
    count_if,
    create_map,
    explode,
    inline,
    lead,
    lit,
    row_number,
    struct,
    transform,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from foliowatch.analytics import bots, keywords, spam, spikes
from foliowatch.functions.clock import HOUR, floor_time, shift_time
from foliowatch.functions.ratios import bot_percent
from foliowatch.functions.titles import is_keyword, tokenize_title
from foliowatch.operators.joins import salted_join
from foliowatch.operators.panes import aggregate_sliding_windows
from foliowatch.operators.ranges import forward_asof_join
from foliowatch.operators.windows import compute_check_watermarks, next_check_time
from foliowatch.scratch import materialize
from foliowatch.streaming.alerts import (
    ALERT_SETTINGS,
    AlertSettings,
    AlertStream,
    all_alerts,
)
from foliowatch.streaming.ingest import read_deliveries
from foliowatch.streaming.provisional import read_provisional_alerts
from foliowatch.workspace import Workspace

_NEVER = 2**62


def compute_hourly_alert_volume(
    deliveries: DataFrame, settings: AlertSettings = ALERT_SETTINGS
) -> DataFrame:
    """Count the alerts triggered by a deliveries table, by UTC hour of the window start or page event time.

    The table is scanned twice: once for the per-minute counts shared by four rules, and once for titles.
    """
    thresholds = settings.thresholds
    is_bot = col("user_is_bot")
    pages = col("pages")
    minute_counts = materialize(spam.account_minutes(deliveries), "account-minutes")
    percent = bot_percent(
        *(F.sum(when(condition, pages).otherwise(0)) for condition in (is_bot, ~is_bot))
    )
    high_bot_shares = (
        minute_counts.groupBy("dt")
        .agg(percent.alias("percent"))
        .filter(col("percent") > thresholds.max_bot_percent)
    )
    flood_windows = aggregate_sliding_windows(
        minute_counts.filter(is_bot), ["user_name"], bots.FLOOD_MINUTES
    ).filter(pages > thresholds.max_flood_pages)
    window_starts = {
        "activity_spike_alerts": spikes.find_spike_windows(
            minute_counts, thresholds.min_spike_ratio
        ).select("window.start"),
        "bot_share_alerts": high_bot_shares.select("dt"),
        "bot_flood_alerts": flood_windows.select("window.start"),
        "spam_high_alerts": spam.high_severity_alerts(
            minute_counts, thresholds.max_human_pages
        ).select("window_start"),
    }
    windowed_alerts = (
        starts_df.select("*", lit(name), lit(1))
        for name, starts_df in window_starts.items()
    )
    topic_by_alert = create_map(
        *(lit(value) for alert in all_alerts() for value in (alert.name, alert.topic))
    )
    return (
        reduce(
            DataFrame.union, windowed_alerts, _count_title_alerts(deliveries, settings)
        )
        .groupBy(
            floor_time("start", HOUR).alias("hour"),
            "alert_name",
            topic_by_alert[col("alert_name")].alias("topic"),
        )
        .agg(F.sum("alerts").alias("alert_count"))
    )


def count_alerts_per_interval(
    workspace: Workspace, alerts: Sequence[AlertStream], check_seconds: int
) -> DataFrame:
    """Count published alerts, and those repeating an earlier alert's key, per arrival interval and alert kind."""
    arrivals = read_deliveries(workspace).withColumn(
        "batch_start", floor_time("arrived_at", check_seconds)
    )

    def read_issued_alerts(alert: AlertStream) -> DataFrame:
        if alert.rule:
            batch_start = shift_time("alert_time", -check_seconds)
            issued_df = read_provisional_alerts(workspace, alert).withColumn(
                "batch_start", batch_start
            )
            window_spec = Window.partitionBy("window_start", *alert.rule.keys).orderBy(
                "alert_time"
            )
            is_repeat = row_number().over(window_spec) > 1
        else:
            issued_df = arrivals.join(alert.read(workspace), "arrival_seq", "left_semi")
            is_repeat = lit(False)
        return issued_df.select("batch_start", lit(alert.kind), is_repeat)

    alert_kinds = explode(lit([alert.kind for alert in alerts])).alias("alert_kind")
    batches = arrivals.select("batch_start").distinct()
    placeholders = batches.select(
        "*", alert_kinds, lit(None).cast("boolean").alias("is_repeat")
    )
    return (
        reduce(DataFrame.union, map(read_issued_alerts, alerts), placeholders)
        .groupBy("batch_start", "alert_kind")
        .agg(
            F.count("is_repeat").alias("issued_alerts"),
            count_if("is_repeat").alias("repeated_alerts"),
        )
    )


def measure_provisional_reliability(
    deliveries: DataFrame, alerts: Sequence[AlertStream]
) -> DataFrame:
    """For each windowed alert, compute the keys issued, the keys confirmed at window close, and their mean lead time.

    A window closes at the first check whose max event time reaches the window end plus the allowed
    lateness, or at the last check if none does.
    """
    windowed_alerts = [alert for alert in alerts if alert.rule]
    timestamped_df = deliveries.filter(col("dt").isNotNull())
    deliveries_by_interval = {
        alert.check_seconds: timestamped_df.withColumn(
            "check", next_check_time(alert.check_seconds)
        )
        for alert in windowed_alerts
    }
    watermark_dfs = (
        compute_check_watermarks(df).withColumn("interval", lit(seconds))
        for seconds, df in deliveries_by_interval.items()
    )
    watermarks = materialize(reduce(DataFrame.union, watermark_dfs), "clocks")

    check_time = unix_seconds("check")
    close_times = watermarks.select(
        "interval", unix_seconds("seen").alias("position"), check_time.alias("mark")
    ).union(watermarks.groupBy("interval").agg(lit(_NEVER), F.max(check_time)))
    outcomes = reduce(
        DataFrame.union,
        (
            _count_alert_outcomes(
                deliveries_by_interval[alert.check_seconds], watermarks, alert
            )
            for alert in windowed_alerts
        ),
    )
    outcomes_with_close_time = forward_asof_join(
        materialize(outcomes, "outcomes"), close_times, ["interval"]
    )

    alert_kinds = explode(lit([alert.kind for alert in windowed_alerts])).alias(
        "alert_kind"
    )
    issued_count = F.sum("issued")
    confirmed_count = F.sum("confirmed")
    total_lead_seconds = F.sum(col("confirmed") * (col("mark") - col("first_held")))
    return (
        outcomes_with_close_time.unionByName(
            deliveries.sparkSession.range(1).select(alert_kinds),
            allowMissingColumns=True,
        )
        .groupBy("alert_kind")
        .agg(
            zeroifnull(issued_count).alias("provisional_alerts"),
            zeroifnull(confirmed_count).alias("confirmed_alerts"),
            try_divide(confirmed_count, issued_count).alias("confirmed_share"),
            try_divide(total_lead_seconds, confirmed_count).alias("mean_lead_seconds"),
        )
    )


def _count_alert_outcomes(
    deliveries: DataFrame, watermarks: DataFrame, alert: AlertStream
) -> DataFrame:
    """Count issued and confirmed keys by first trigger time (``first_held``) and closing event time (``position``)."""
    rule = alert.rule
    alert_watermarks = watermarks.filter(col("interval") == alert.check_seconds)
    panes = salted_join(
        materialize(rule.panes(deliveries, "check"), "panes"),
        alert_watermarks,
        ["check"],
        ["pane", *rule.keys],
    )
    is_last = (
        lead("check")
        .over(Window.partitionBy("window", *rule.keys).orderBy("check"))
        .isNull()
    )
    windows = rule.running_windows(panes, alert.lateness_seconds).withColumn(
        "is_last", is_last
    )
    return (
        rule.alerts(windows, ["check", "is_last"])
        .groupBy("window_end", *rule.keys)
        .agg(
            unix_seconds(F.min("check")).alias("first_held"),
            bool_or("is_last").alias("stands"),
        )
        .groupBy(
            (unix_seconds("window_end") + alert.lateness_seconds).alias("position"),
            "first_held",
        )
        .agg(F.count("*").alias("issued"), count_if("stands").alias("confirmed"))
        .withColumns(
            {"alert_kind": lit(alert.kind), "interval": lit(alert.check_seconds)}
        )
    )


def _count_title_alerts(deliveries: DataFrame, settings: AlertSettings) -> DataFrame:
    """Count the ``alerts`` from the three title-based rules per burst window ``start``."""

    def build_signal(alert_name: str, word: Column) -> Column:
        return struct(lit(alert_name).alias("alert_name"), word.alias("word"))

    title = col("page_title")
    null_word = lit(None).cast("string")
    keyword_rules = settings.keywords
    spam_predicates = {
        "spam_low_alerts": settings.titles.odd_length(title),
        "spam_medium_alerts": settings.titles.advertises(title),
    }
    signals = concat(
        array_compact(
            array(
                *(
                    when(predicate, build_signal(name, null_word))
                    for name, predicate in spam_predicates.items()
                )
            )
        ),
        transform(
            tokenize_title(title),
            lambda word: build_signal("keyword_burst_alerts", word),
        ),
    )
    is_spam_signal = col("word").isNull()
    count = col("count")
    return (
        deliveries.select(
            floor_time("dt", keywords.BURST_SECONDS).alias("start"), inline(signals)
        )
        .filter(
            is_spam_signal
            | col("start").isNotNull()
            & is_keyword(
                col("word"), keyword_rules.stop_words, keyword_rules.min_word_length
            )
        )
        .groupBy("start", "alert_name", "word")
        .count()
        .filter(is_spam_signal | (count >= settings.thresholds.min_keyword_occurrences))
        .select(
            "start",
            "alert_name",
            when(is_spam_signal, count).otherwise(1).alias("alerts"),
        )
    )
