"""CLI subcommand and option definitions."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable
from dataclasses import asdict
from datetime import UTC, datetime

from foliowatch.analytics.hourly import REPORT_HOURS
from foliowatch.cli import commands
from foliowatch.functions.clock import as_utc
from foliowatch.jobs.reports import EVENT_TABLES
from foliowatch.plans import all_queries
from foliowatch.schemas import SERVED_TABLES
from foliowatch.serving import reads
from foliowatch.streaming.alerts import ALERT_SETTINGS
from foliowatch.streaming.application import AlertTiming
from foliowatch.streaming.ingest import MAX_CLOCK_SKEW_SECONDS
from foliowatch.streaming.runner import RunMode


def build_parser() -> ArgumentParser:
    """Build the argument parser. The selected command's handler is stored in ``args.run``."""
    parser = ArgumentParser(
        prog="foliowatch",
        description="Analytics of page-creation events on Apache Spark.",
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> None:
        subparser = subcommands.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)

    add_command(
        "ingest",
        commands.ingest,
        _add_workspace_options,
        _add_stream_options,
        _add_ingest_options,
    )
    add_command(
        "live",
        commands.live,
        _add_workspace_options,
        _add_store_options,
        _add_stream_options,
        _add_topic_options,
        _add_live_options,
    )
    add_command(
        "screen",
        commands.screen,
        _add_workspace_options,
        _add_stream_options,
        _add_topic_options,
    )
    add_command(
        "reports",
        commands.reports,
        _add_workspace_options,
        _add_store_options,
        _add_event_options,
        _add_report_options,
    )
    add_command(
        "backfill",
        commands.backfill,
        _add_workspace_options,
        _add_store_options,
        _add_event_options,
        _add_backfill_options,
    )
    add_command(
        "refresh",
        commands.refresh,
        _add_workspace_options,
        _add_store_options,
        _add_event_options,
        _add_refresh_options,
    )
    add_command(
        "export",
        commands.export,
        _add_workspace_options,
        _add_store_options,
        _add_event_options,
        _add_export_options,
    )
    add_command(
        "takedown",
        commands.takedown,
        _add_workspace_options,
        _add_store_options,
        _add_takedown_options,
    )
    add_command(
        "compact", commands.compact, _add_workspace_options, _add_compact_options
    )
    add_command(
        "read",
        commands.read,
        _add_workspace_options,
        _add_output_options,
        _add_read_options,
    )
    add_command("query", commands.query, _add_output_options, _add_query_options)
    return parser


def iso_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no time zone."""
    return as_utc(datetime.fromisoformat(text))


def key_value(text: str) -> tuple[str, str]:
    """Parse a ``key=value`` argument."""
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _add_key_value_option(parser: ArgumentParser, flag: str, help_text: str) -> None:
    parser.add_argument(
        flag,
        type=key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _add_workspace_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--workspace",
        required=True,
        help="folder of the deployment's tables, topics and progress",
    )


def _add_store_options(parser: ArgumentParser) -> None:
    help_text = "Spark connector of a table store that gets all upserts, and from which batch jobs read page_events"
    parser.add_argument("--store", metavar="CONNECTOR", help=help_text)
    _add_key_value_option(
        parser,
        "--store-option",
        "option of that connector; {table} stands for the table's name",
    )


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--mode", choices=[mode.value for mode in RunMode], default=RunMode.LIVE.value
    )
    parser.add_argument(
        "--interval",
        default="10 seconds",
        help="time between the micro-batches of a live run",
    )
    parser.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="keep the topics in Kafka instead of the workspace",
    )
    _add_key_value_option(
        parser,
        "--source-option",
        "option of the input stream, such as maxFilesPerTrigger=100",
    )


def _add_ingest_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--feed", required=True, help="folder in which captures of the raw feed appear"
    )
    parser.add_argument("--format", default="parquet", help="their file format")


def _add_topic_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--messages",
        metavar="FOLDER",
        help="read Parquet messages instead of the new-pages topic",
    )
    source_group.add_argument(
        "--message-lines",
        metavar="FOLDER",
        help="read JSON lines instead of the new-pages topic",
    )


def _add_live_options(parser: ArgumentParser) -> None:
    max_lead_help = "hold events dated further ahead of their arrival back from the windows; default: %(default)s"
    parser.add_argument(
        "--max-lead-seconds",
        type=int,
        default=MAX_CLOCK_SKEW_SECONDS,
        metavar="N",
        help=max_lead_help,
    )
    alerts_help = "publish windowed alerts as they grow, as their windows close, or both; default: both, final in a backlog"
    parser.add_argument(
        "--alerts",
        choices=[name.lower() for name in AlertTiming.__members__],
        help=alerts_help,
    )
    for settings in vars(ALERT_SETTINGS).values():
        group = parser.add_argument_group(settings.__doc__.splitlines()[0].rstrip("."))
        for name, default in asdict(settings).items():
            kwargs = (
                {"nargs": "*"}
                if isinstance(default, tuple)
                else {"type": type(default)}
            )
            flag = f"--{name.replace('_', '-')}"
            group.add_argument(
                flag,
                default=default,
                metavar="VALUE",
                help="default: %(default)s",
                **kwargs,
            )
    outputs_group = parser.add_argument_group("further outputs")
    outputs_group.add_argument(
        "--reviews",
        metavar="FOLDER",
        help="match link alerts with the verdicts that appear here",
    )
    outputs_group.add_argument(
        "--history",
        metavar="TABLE",
        help="report accounts that are new to a domain of this history",
    )
    outputs_group.add_argument(
        "--also", nargs="+", default=[], choices=commands.OPTIONAL_JOBS
    )


def _add_event_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--events", help="Parquet table of stored events to read instead of page_events"
    )
    help_text = "usual: one event per account and instant; lossless: one per page id"
    parser.add_argument(
        "--event-key", choices=EVENT_TABLES, default="usual", help=help_text
    )


def _add_takedown_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--reviews", required=True, help="Parquet table of moderators' verdicts"
    )


def _add_report_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run-time", type=iso_time, default=datetime.now(UTC), help="default: now"
    )
    parser.add_argument(
        "--hours", type=int, default=REPORT_HOURS, help="finished hours to report on"
    )


def _add_backfill_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--start", type=iso_time, help="a time in the first hour; default: the oldest"
    )
    parser.add_argument(
        "--end",
        type=iso_time,
        required=True,
        help="a time in the first hour to leave alone",
    )


def _add_refresh_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--deliveries",
        required=True,
        help="Parquet table of the new and late deliveries",
    )


def _add_export_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--to", required=True, help="folder that gets a subfolder per day"
    )


def _add_compact_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "tables", nargs="+", choices=[layout.name for layout in SERVED_TABLES]
    )


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="new folder to write the rows to as Parquet, instead of printing them",
    )


def _add_read_options(parser: ArgumentParser) -> None:
    now_option = {"--now": {"type": iso_time, "default": datetime.now(UTC)}}
    int_kwargs = {"type": int}
    time_kwargs = {"type": iso_time}
    endpoints = {
        "domains": (reads.active_domains, now_option),
        "user-pages": (reads.pages_by_user, {"user_name": {}, "--limit": int_kwargs}),
        "page": (reads.page_by_id, {"page_id": {}}),
        "domain-pages": (
            reads.pages_by_domain,
            {
                "domain": {},
                "--since": time_kwargs,
                "--until": time_kwargs,
                "--limit": int_kwargs,
                **now_option,
            },
        ),
        "hourly-report": (
            reads.hourly_reports,
            {"domain": {}, "--hours": int_kwargs, **now_option},
        ),
        "editor-patterns": (reads.editor_patterns, {"--min-pages": int_kwargs}),
    }
    subparsers = parser.add_subparsers(required=True, metavar="endpoint")
    for name, (handler, options) in endpoints.items():
        endpoint_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        parameters = [
            endpoint_parser.add_argument(flag, **kwargs).dest
            for flag, kwargs in options.items()
        ]
        endpoint_parser.set_defaults(read=handler, parameters=parameters)


def _add_query_options(parser: ArgumentParser) -> None:
    queries = all_queries()
    parser.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {query.__doc__}" for name, query in queries.items()
    )
    parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    parser.add_argument("--data", required=True, help="folder of the input tables")
