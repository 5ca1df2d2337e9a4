"""Batch queries that serve a DataFrame of requests. Invalid requests produce no rows.

Requests are skewed toward popular users, pages and domains, so they are matched to the tables
with salted joins, and no request is joined to more rows than the maximum limit allows.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    sequence,
    struct,
    unix_micros,
    when,
)

from foliowatch.analytics.editors import MIN_PROFILE_PAGES
from foliowatch.functions.clock import (
    HOUR,
    floor_time,
    hour_start,
    period_index,
    shift_time,
    time_span,
)
from foliowatch.operators.joins import narrow_to, disable_broadcast, salted_join
from foliowatch.operators.ranges import count_in_ranges, first_in_ranges
from foliowatch.operators.ranking import top_per_key
from foliowatch.serving.requests import HOURS_BACK, ROW_LIMIT, filter_valid_requests

FOUND, NOT_FOUND = 200, 404
_NO_UPPER_BOUND = 2**63 - 1


def get_active_domains(requests: DataFrame, language_activity: DataFrame) -> DataFrame:
    """Return domain metrics for the first minute of the previous hour, or of the current hour if there are none."""
    first_minutes = language_activity.filter(
        col("window_start") == floor_time("window_start", HOUR)
    )
    metrics_by_hour = (
        first_minutes.withColumn(
            "hour", explode(array("window_start", shift_time("window_start", HOUR)))
        )
        .withColumn("preferred", F.min("window_start").over(Window.partitionBy("hour")))
        .filter(col("window_start") == col("preferred"))
    )
    valid_requests = filter_valid_requests(requests, "domains").select(
        "request_id", floor_time("requested_at", HOUR).alias("hour")
    )
    return _join_requests(valid_requests, metrics_by_hour, "hour").select(
        "request_id", *language_activity.columns
    )


def get_pages_by_user(requests: DataFrame, page_events: DataFrame) -> DataFrame:
    """Return the latest pages for each requested user, numbered from 1.

    Limits are rounded up to power-of-two buckets, and a user's top pages are replicated per bucket.
    Each request joins only to its own bucket, which has fewer than twice the requested rows.
    """

    def size_bucket(row_count: Column | str) -> Column:
        return ceil(log2(row_count))

    valid_requests = filter_valid_requests(requests, "user_pages").select(
        "request_id", "user_name", "row_limit"
    )
    pages = narrow_to(page_events, valid_requests, ["user_name"])
    latest_pages = top_per_key(
        pages, ["user_name"], [desc("dt")], ROW_LIMIT.greatest, rank="row_no"
    )
    bucketed_pages = latest_pages.withColumn(
        "size",
        explode(sequence(size_bucket("row_no"), size_bucket(lit(ROW_LIMIT.greatest)))),
    )
    return (
        _join_requests(
            valid_requests.withColumn("size", size_bucket("row_limit")),
            bucketed_pages,
            "user_name",
            "size",
        )
        .filter(col("row_no") <= col("row_limit"))
        .select(
            "request_id",
            "row_no",
            "page_id",
            "page_title",
            "domain",
            "dt",
            "user_is_bot",
        )
    )


def get_requested_page_ids(requests: DataFrame) -> DataFrame:
    """Return the ``page_id`` of each valid page request, lowercased to match the stored IDs."""
    return filter_valid_requests(requests, "page").select(
        "request_id", lower("page_id").alias("page_id")
    )


def get_page_by_id(requests: DataFrame, pages_by_id: DataFrame) -> DataFrame:
    """Return the page for each requested ID. Requested IDs are case-insensitive."""
    return _join_requests(
        get_requested_page_ids(requests), pages_by_id, "page_id"
    ).select(
        "request_id",
        "page_id",
        "page_title",
        "domain",
        "user_name",
        "user_is_bot",
        "dt",
    )


def pages_by_domain(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the latest pages for each requested domain and time range, numbered from 1."""
    output_cols = ["page_id", "page_title", "user_name", "user_is_bot", "dt"]
    positioned_pages = pages.select(
        "domain", (-unix_micros("dt")).alias("position"), *output_cols
    )
    ranges = filter_valid_requests(requests, "domain_pages").select(
        "request_id",
        "domain",
        (-unix_micros("to_ts")).alias("low"),
        (-unix_micros("from_ts")).alias("high"),
        col("row_limit").alias("at_most"),
    )
    return first_in_ranges(positioned_pages, ranges, ["domain"], ["page_id"]).select(
        "request_id", "row_no", *output_cols
    )


def get_report_time_range(requests: DataFrame) -> tuple[datetime, datetime]:
    """Return the start and end of the time range covering every hourly report the requests could need."""
    min_ts, max_ts = time_span(requests, "requested_at")
    return hour_start(min_ts) - timedelta(hours=HOURS_BACK.greatest), hour_start(max_ts)


def get_hourly_reports(requests: DataFrame, hourly_activity: DataFrame) -> DataFrame:
    """Return each requested domain's reports for the ``hours_back`` completed hours before the request.

    Reports are collected into one small array per distinct set of parameters, then joined back to the requests.
    """
    query_keys = ["domain", "this_hour", "hours_back"]
    valid_requests = filter_valid_requests(requests, "hourly_report").withColumn(
        "this_hour", floor_time("requested_at", HOUR)
    )
    requested_hours = (
        valid_requests.select(query_keys)
        .distinct()
        .withColumn("back", explode(sequence(lit(1), "hours_back")))
        .withColumn("hour", shift_time("this_hour", -HOUR * col("back")))
    )
    reports_by_query = (
        disable_broadcast(requested_hours)
        .join(hourly_activity, ["hour", "domain"])
        .groupBy(query_keys)
        .agg(collect_list(struct(hourly_activity.columns)).alias("reports"))
    )
    joined = _join_requests(
        disable_broadcast(valid_requests.select("request_id", *query_keys)),
        reports_by_query,
        *query_keys,
    )
    return joined.select("request_id", inline("reports"))


def editor_patterns(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the profiles with at least ``min_pages`` pages for each distinct requested threshold.

    Thresholds are grouped into power-of-two buckets. Each profile joins only to buckets up to its own,
    so only thresholds in that last bucket can filter it out.
    """

    def log2_bucket(page_count: Column | str) -> Column:
        return floor(log2(greatest(page_count, lit(MIN_PROFILE_PAGES))))

    thresholds = (
        filter_valid_requests(requests, "editor_patterns")
        .select("min_pages")
        .distinct()
    )
    candidate_buckets = sequence(log2_bucket(lit(1)), log2_bucket("total_pages"))
    candidates = salted_join(
        profiles.withColumn("magnitude", explode(candidate_buckets)),
        thresholds.withColumn("magnitude", log2_bucket("min_pages")),
        ["magnitude"],
        spread_by=["user_name"],
    )
    return candidates.filter(col("total_pages") >= col("min_pages")).select(
        "min_pages", *profiles.columns
    )


def get_response_counts(
    requests: DataFrame, page_events: DataFrame, domain_pages: DataFrame
) -> DataFrame:
    """Compute ``result_count`` and ``status`` for each valid list request without fetching its results.

    Each endpoint is modeled as a range count over weighted points: all of a user's pages, a domain's
    pages by timestamp, a domain's reports by hour, and all profiles by page count.
    """
    empty_subject, zero_position = lit(""), lit(0)
    user_counts = page_events.groupBy("user_name").agg(count("*").alias("pages"))
    timestamp_counts = domain_pages.groupBy("domain", unix_micros("dt")).count()
    report_hours = (
        page_events.select("domain", period_index("dt", HOUR).alias("hour"))
        .dropna()
        .distinct()
    )
    profile_histogram = (
        user_counts.filter(col("pages") >= MIN_PROFILE_PAGES).groupBy("pages").count()
    )
    points = (
        user_counts.select(lit("user_pages"), "user_name", zero_position, "pages")
        .union(timestamp_counts.select(lit("domain_pages"), "*"))
        .union(report_hours.select(lit("hourly_report"), "*", lit(1)))
        .union(profile_histogram.select(lit("editor_patterns"), empty_subject, "*"))
        .toDF("endpoint", "subject", "position", "weight")
    )

    hour = period_index("requested_at", HOUR)
    limit = col("row_limit")
    no_limit = lit(None)
    range_specs = {
        "user_pages": (col("user_name"), zero_position, zero_position, limit),
        "domain_pages": (
            col("domain"),
            unix_micros("from_ts"),
            unix_micros("to_ts"),
            limit,
        ),
        "hourly_report": (col("domain"), hour - col("hours_back"), hour - 1, no_limit),
        "editor_patterns": (
            empty_subject,
            col("min_pages"),
            lit(_NO_UPPER_BOUND),
            no_limit,
        ),
    }
    range_schema = "struct<subject:string, low:bigint, high:bigint, at_most:bigint>"
    range_col = coalesce(
        *(
            when(col("endpoint") == name, struct(*fields).cast(range_schema))
            for name, fields in range_specs.items()
        )
    )
    ranges = filter_valid_requests(requests, *range_specs).select(
        "request_id", "endpoint", inline(array(range_col))
    )
    result_count = least("points_inside", "at_most")
    return count_in_ranges(points, ranges, ["endpoint", "subject"]).select(
        "request_id",
        "endpoint",
        when(result_count > 0, FOUND).otherwise(NOT_FOUND).alias("status"),
        result_count.alias("result_count"),
    )


def _join_requests(
    requests: DataFrame, lookup_df: DataFrame, *join_keys: str
) -> DataFrame:
    return salted_join(requests, lookup_df, join_keys, spread_by=["request_id"])
