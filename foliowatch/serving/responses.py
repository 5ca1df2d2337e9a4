"""Build one response per request for all six endpoints from a workspace's tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from foliowatch import schemas
from foliowatch.operators.joins import salted_join
from foliowatch.scratch import materialize_partitioned
from foliowatch.serving import answers
from foliowatch.serving.requests import ENDPOINTS, filter_valid_requests
from foliowatch.workspace import Workspace


def build_responses(workspace: Workspace, requests: DataFrame) -> DataFrame:
    """Return ``status``, ``result_count``, ``page_ids`` and ``pages_covered`` for each valid request.

    An empty result has status 200 for the ``domains`` endpoint and 404 for all others.
    """

    def read_table(layout: schemas.TableLayout) -> DataFrame:
        return workspace.table(layout).read()

    # Each endpoint scans its requests several times, so partition by endpoint to prune the rest.
    requests = materialize_partitioned(
        filter_valid_requests(requests, *ENDPOINTS).drop("verdict"),
        "endpoint",
        "requests",
    )
    summaries = (
        _aggregate_page_lists(
            answers.get_pages_by_user(requests, read_table(schemas.PAGE_EVENTS))
        ),
        _aggregate_page_lists(
            answers.get_page_by_id(
                requests, read_table(schemas.PAGES_BY_ID)
            ).withColumn("row_no", lit(1))
        ),
        _aggregate_page_lists(
            answers.pages_by_domain(requests, read_table(schemas.PAGES_BY_DOMAIN))
        ),
        _aggregate_totals(
            answers.get_active_domains(requests, read_table(schemas.LANGUAGE_ACTIVITY)),
            "new_page_count",
        ),
        _aggregate_totals(
            answers.get_hourly_reports(requests, read_table(schemas.HOURLY_ACTIVITY)),
            "pages_created",
        ),
        _aggregate_profile_totals(requests, read_table(schemas.EDITOR_PATTERNS)),
    )
    results = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
    is_found = col("result_count").isNotNull() | (col("endpoint") == "domains")
    return requests.join(results, "request_id", "left").select(
        "request_id",
        "endpoint",
        when(is_found, answers.FOUND).otherwise(answers.NOT_FOUND).alias("status"),
        zeroifnull("result_count").alias("result_count"),
        coalesce("page_ids", array()).alias("page_ids"),
        zeroifnull("pages_covered").alias("pages_covered"),
    )


def _aggregate_page_lists(df: DataFrame) -> DataFrame:
    page_ids = sort_array(collect_list(struct("row_no", "page_id")))["page_id"]
    count = F.count("*")
    return df.groupBy("request_id").agg(
        count.alias("result_count"),
        page_ids.alias("page_ids"),
        count.alias("pages_covered"),
    )


def _aggregate_totals(
    df: DataFrame, page_count_col: str, by: str = "request_id"
) -> DataFrame:
    return df.groupBy(by).agg(
        F.count("*").alias("result_count"), F.sum(page_count_col).alias("pages_covered")
    )


def _aggregate_profile_totals(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    totals = _aggregate_totals(
        answers.editor_patterns(requests, profiles), "total_pages", by="min_pages"
    )
    valid_requests = filter_valid_requests(requests, "editor_patterns").select(
        "request_id", "min_pages"
    )
    return salted_join(
        valid_requests, totals, ["min_pages"], spread_by=["request_id"]
    ).drop("min_pages")
