"""Queries that build responses to the logged serving requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foliowatch.analytics.editors import build_editor_profiles
from foliowatch.analytics.hourly import hourly_report
from foliowatch.analytics.languages import compute_hour_start_activity
from foliowatch.analytics.stored_pages import get_distinct_keys, get_latest_records
from foliowatch.functions.clock import in_time_range
from foliowatch.jobs.catch_up import build_serving_tables
from foliowatch.operators.joins import narrow_to
from foliowatch.schemas import PAGES_BY_DOMAIN, PAGES_BY_ID
from foliowatch.serving import answers
from foliowatch.serving.requests import validate_requests, filter_valid_requests
from foliowatch.serving.responses import build_responses
from foliowatch.sources.tables import read_table, stream_table
from foliowatch.workspace import Workspace


def validate_read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request against its endpoint's parameter rules and report the first error."""
    return validate_requests(read_table(spark, data_dir, "read_requests")).select(
        "request_id", "endpoint", "verdict"
    )


def serve_active_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all requests for the list of active domains from the per-minute metrics."""
    metrics = compute_hour_start_activity(read_table(spark, data_dir, "page_creations"))
    return answers.get_active_domains(
        read_table(spark, data_dir, "read_requests"), metrics
    )


def serve_pages_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all requests for an account's latest pages."""
    events = read_table(spark, data_dir, "page_events")
    return answers.get_pages_by_user(
        read_table(spark, data_dir, "read_requests"), events
    )


def serve_page_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all requests for page details by event id."""
    requests, deliveries = (
        read_table(spark, data_dir, table)
        for table in ("read_requests", "page_creations")
    )
    requested_pages = narrow_to(
        deliveries, answers.get_requested_page_ids(requests), PAGES_BY_ID.keys
    )
    return answers.get_page_by_id(
        requests, get_latest_records(requested_pages, PAGES_BY_ID)
    )


def serve_pages_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all requests for a domain's latest pages within a time range."""
    pages = get_latest_records(
        read_table(spark, data_dir, "page_creations"), PAGES_BY_DOMAIN
    )
    return answers.pages_by_domain(read_table(spark, data_dir, "read_requests"), pages)


def serve_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all requests for a domain's hourly reports over the most recent complete hours."""
    requests, events = (
        read_table(spark, data_dir, table) for table in ("read_requests", "page_events")
    )
    valid_requests = filter_valid_requests(requests, "hourly_report")
    matching_events = narrow_to(
        events.filter(
            in_time_range("dt", *answers.get_report_time_range(valid_requests))
        ),
        valid_requests,
        ["domain"],
    )
    return answers.get_hourly_reports(requests, hourly_report(matching_events))


def serve_editor_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve editor profile requests, once per distinct requested page threshold."""
    profiles = build_editor_profiles(read_table(spark, data_dir, "page_events"))
    return answers.editor_patterns(
        read_table(spark, data_dir, "read_requests"), profiles
    )


def serve_response_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result count and found or not-found status for each valid list request."""
    events = read_table(spark, data_dir, "page_events")
    pages = get_distinct_keys(
        read_table(spark, data_dir, "page_creations"), PAGES_BY_DOMAIN
    )
    return answers.get_response_counts(
        read_table(spark, data_dir, "read_requests"), events, pages
    )


def stream_to_answers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream, build the reports, and serve all six request types from the resulting tables."""
    workspace = Workspace.scratch(spark)
    history, requests = (
        read_table(spark, data_dir, table) for table in ("page_events", "read_requests")
    )
    build_serving_tables(
        workspace, history, stream_table(spark, data_dir, "page_creations")
    )
    return build_responses(workspace, requests)
