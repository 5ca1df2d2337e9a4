"""Detection logic and output topics for the seven alert streams."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from foliowatch.analytics import bots, keywords, spam, spikes
from foliowatch.functions.clock import MINUTE
from foliowatch.functions.titles import (
    KEYWORD_RULES,
    TITLE_RULES,
    KeywordRules,
    TitleRules,
)
from foliowatch.operators.windows import WindowRule
from foliowatch.schemas import EVENT_SCHEMA
from foliowatch.sinks.topics import decode_alerts, encode_alerts
from foliowatch.streaming.runner import StreamRunner, restore_event_times
from foliowatch.streaming.sliding import Transform, start_sliding_window_query
from foliowatch.streaming.tumbling import start_tumbling_window_query
from foliowatch.workspace import Workspace

NEWS_TOPIC = "breaking-news-alerts"
BOT_TOPIC = "bot-alerts"
SPAM_TOPIC = "spam-alerts"

_WINDOW_SCHEMA = "window_start timestamp, window_end timestamp"
_FLAGGED_EVENT_SCHEMA = f"arrival_seq bigint, {EVENT_SCHEMA}, severity string"


@dataclass(frozen=True)
class Thresholds:
    """Thresholds that trigger the windowed alerts."""

    min_spike_ratio: float = spikes.MIN_SPIKE_RATIO
    min_keyword_occurrences: int = keywords.MIN_BURST_OCCURRENCES
    max_bot_percent: float = bots.MAX_BOT_PERCENT
    max_flood_pages: int = bots.MAX_FLOOD_PAGES
    max_human_pages: int = spam.MAX_HUMAN_PAGES


@dataclass(frozen=True)
class AllowedLateness:
    """Allowed lateness, in minutes, for each windowed alert."""

    spike_lateness: int = 60
    keyword_lateness: int = 10
    bot_share_lateness: int = 1
    flood_lateness: int = 10
    spam_lateness: int = 2


@dataclass(frozen=True)
class AlertSettings:
    """Configuration for the seven alerts."""

    thresholds: Thresholds = Thresholds()
    allowances: AllowedLateness = AllowedLateness()
    titles: TitleRules = TITLE_RULES
    keywords: KeywordRules = KEYWORD_RULES


ALERT_SETTINGS = AlertSettings()


@dataclass(frozen=True)
class AlertStream:
    """An alert type, published as JSON messages with the schema given by ``columns``.

    ``detect`` runs on deliveries. An alert with a ``rule`` is windowed and accepts late data for
    ``lateness_minutes``. It is published once, when its window closes, and its provisional form is evaluated
    every ``check_seconds``. If ``conclude`` is set, ``detect`` pre-aggregates by minute and ``conclude`` rolls
    the results up into sliding windows. If ``detect`` requires a batch DataFrame, the stream uses ``rule`` instead.
    """

    name: str
    topic: str
    columns: str
    detect: Transform
    rule: WindowRule | None = None
    lateness_minutes: int = 0
    check_seconds: int = MINUTE
    conclude: Transform | None = None
    needs_table: bool = False

    @property
    def kind(self) -> str:
        """The alert's short name."""
        return self.name.removesuffix("_alerts")

    @property
    def lateness_seconds(self) -> int:
        """The allowed lateness in seconds."""
        return self.lateness_minutes * MINUTE

    def publish(self, runner: StreamRunner, alerts: DataFrame, batch_id: int) -> None:
        """Publish one micro-batch of alerts to their topic."""
        output_df = (
            alerts.withColumn("alert_time", current_timestamp())
            if self.topic == NEWS_TOPIC
            else alerts
        )
        runner.topics.publish(encode_alerts(output_df), self.topic, self.name, batch_id)

    def start(
        self, runner: StreamRunner, deliveries: DataFrame, at_once: bool = False
    ) -> None:
        """Start publishing this alert. Set ``at_once`` only if this is a fresh backlog run for the alert."""
        publish = partial(self.publish, runner)
        if not self.rule:
            runner.to_writer(self.name, self.detect(deliveries), publish)
        elif self.needs_table:
            start_tumbling_window_query(
                runner, self.name, deliveries, self.rule, self.lateness_seconds, publish
            )
        else:
            events = runner.with_closing_windows(
                self.name, deliveries, f"{self.lateness_minutes} minutes"
            )
            if self.conclude:
                window_minutes = self.rule.window_seconds // MINUTE
                start_sliding_window_query(
                    runner,
                    self.name,
                    events,
                    window_minutes,
                    self.detect,
                    self.conclude,
                    publish,
                    at_once,
                )
            else:
                runner.to_writer(
                    self.name,
                    restore_event_times(
                        self.detect(events), "window_start", "window_end"
                    ),
                    publish,
                )

    def find(self, deliveries: DataFrame) -> DataFrame:
        """Compute the same alerts in batch mode from a static DataFrame of deliveries."""
        detected_df = self.detect(deliveries)
        return self.conclude(detected_df) if self.conclude else detected_df

    def read_messages(self, workspace: Workspace) -> DataFrame:
        """Read the published alerts as typed rows, each with its JSON ``message``."""
        return decode_alerts(workspace.topics.read(self.topic, self.name), self.columns)

    def read(self, workspace: Workspace) -> DataFrame:
        """Read the published alerts as typed rows."""
        return self.read_messages(workspace).drop("message")


def activity_spike(min_ratio: float = spikes.MIN_SPIKE_RATIO) -> AlertStream:
    """Build the alert for a domain whose peak five-minute count reaches ``min_ratio`` times its mean over an hour."""
    return AlertStream(
        "activity_spike_alerts",
        NEWS_TOPIC,
        f"{_WINDOW_SCHEMA}, alert_type string, domain string, pages_last_5min bigint, avg_pages_per_5min double, "
        "spike_ratio double, sample_pages array<string>",
        partial(spikes.activity_spikes, min_ratio=min_ratio),
        spikes.build_spike_rule(min_ratio),
        AllowedLateness.spike_lateness,
    )


def keyword_burst(
    min_occurrences: int = keywords.MIN_BURST_OCCURRENCES,
    words: KeywordRules = KEYWORD_RULES,
) -> AlertStream:
    """Build the alert for a title keyword that occurs at least ``min_occurrences`` times in ten minutes."""
    return AlertStream(
        "keyword_burst_alerts",
        NEWS_TOPIC,
        f"{_WINDOW_SCHEMA}, alert_type string, keyword string, occurrences bigint, domains array<string>, "
        "sample_pages array<string>",
        partial(keywords.keyword_bursts, min_occurrences=min_occurrences, words=words),
        keywords.build_keyword_burst_rule(min_occurrences, words),
        AllowedLateness.keyword_lateness,
        needs_table=True,
    )


def bot_share(max_percent: float = bots.MAX_BOT_PERCENT) -> AlertStream:
    """Build the alert for a minute in which the share of bot-created pages exceeds ``max_percent``."""
    return AlertStream(
        "bot_share_alerts",
        BOT_TOPIC,
        f"{_WINDOW_SCHEMA}, bot_count bigint, human_count bigint, bot_activity double, bot_activity_percentage string",
        partial(bots.bot_share_alerts, max_percent=max_percent),
        bots.build_bot_share_rule(max_percent),
        AllowedLateness.bot_share_lateness,
        check_seconds=10,
    )


def bot_flood(max_pages: int = bots.MAX_FLOOD_PAGES) -> AlertStream:
    """Build the alert for a bot that creates more than ``max_pages`` pages in ten minutes."""
    return AlertStream(
        "bot_flood_alerts",
        BOT_TOPIC,
        f"{_WINDOW_SCHEMA}, user_name string, bot_pages bigint",
        partial(bots.bot_floods, max_pages=max_pages),
        bots.build_bot_flood_rule(max_pages),
        AllowedLateness.flood_lateness,
    )


def spam_low(rules: TitleRules = TITLE_RULES) -> AlertStream:
    """Build the low-severity spam alert for very short or very long titles."""
    return AlertStream(
        "spam_low_alerts",
        SPAM_TOPIC,
        _FLAGGED_EVENT_SCHEMA,
        partial(spam.low_severity_alerts, rules=rules),
    )


def spam_medium(rules: TitleRules = TITLE_RULES) -> AlertStream:
    """Build the medium-severity spam alert for titles containing a URL, a phone-like number or many digits."""
    detect = partial(spam.medium_severity_alerts, rules=rules)
    return AlertStream("spam_medium_alerts", SPAM_TOPIC, _FLAGGED_EVENT_SCHEMA, detect)


def spam_high(max_pages: int = spam.MAX_HUMAN_PAGES) -> AlertStream:
    """Build the alert for a human exceeding ``max_pages``, or a new account posting to several domains, in five minutes."""
    return AlertStream(
        "spam_high_alerts",
        SPAM_TOPIC,
        f"{_WINDOW_SCHEMA}, user_name string, user_is_bot boolean, total_pages_created bigint, "
        "unique_domains_count bigint, user_edit_count int, severity string",
        spam.account_minutes,
        spam.build_high_severity_rule(max_pages),
        AllowedLateness.spam_lateness,
        conclude=partial(spam.high_severity_alerts, max_pages=max_pages),
    )


def all_alerts(settings: AlertSettings = ALERT_SETTINGS) -> list[AlertStream]:
    """Return the seven alerts of the live application."""
    thresholds = settings.thresholds
    lateness = settings.allowances
    burst_alert = keyword_burst(thresholds.min_keyword_occurrences, settings.keywords)
    return [
        replace(
            activity_spike(thresholds.min_spike_ratio),
            lateness_minutes=lateness.spike_lateness,
        ),
        replace(burst_alert, lateness_minutes=lateness.keyword_lateness),
        replace(
            bot_share(thresholds.max_bot_percent),
            lateness_minutes=lateness.bot_share_lateness,
        ),
        replace(
            bot_flood(thresholds.max_flood_pages),
            lateness_minutes=lateness.flood_lateness,
        ),
        spam_low(settings.titles),
        spam_medium(settings.titles),
        replace(
            spam_high(thresholds.max_human_pages),
            lateness_minutes=lateness.spam_lateness,
        ),
    ]
