"""Deduplicate and upsert deliveries for the keyed page tables, and audit those tables for data loss."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    size,
    struct,
    when,
)

from foliowatch.functions.clock import time_span
from foliowatch.operators.frequent_keys import (
    build_frequent_key_filter,
    flag_frequent_keys,
)
from foliowatch.operators.ranking import first_per_key
from foliowatch.operators.scans import with_row_number
from foliowatch.schemas import PAGE_EVENTS, PAGES_BY_DOMAIN, TableLayout
from foliowatch.scratch import materialize
from foliowatch.sources.messages import arrival_order_columns

COMPARED_COLUMNS = ("domain", "page_id", "page_title", "user_is_bot")


def get_latest_records(deliveries: DataFrame, layout: TableLayout) -> DataFrame:
    """Return the latest delivery for each table key. Deliveries with a null key column are dropped."""
    latest_first = [desc(name) for name in arrival_order_columns(deliveries)]
    return first_per_key(
        deliveries.dropna(subset=layout.keys), layout.keys, latest_first
    )


def get_latest_records_per_table(
    deliveries: DataFrame, layouts: Sequence[TableLayout]
) -> list[DataFrame]:
    """Compute ``get_latest_records`` for each table, shuffling only deliveries whose key may be duplicated.

    After one counting scan per key set, a shared scan selects the duplicate candidates for all tables.
    Each table then reads the remaining rows once.
    """
    # A composite key repeats only if every subset of its columns does, so reuse counts when it includes another table's key.
    filter_keys = [
        min(
            (other.keys for other in layouts if set(other.keys) <= set(layout.keys)),
            key=len,
        )
        for layout in layouts
    ]
    flag_cols = {keys: f"_contested_{index}" for index, keys in enumerate(filter_keys)}
    bloom_filters = {
        keys: build_frequent_key_filter(deliveries.dropna(subset=keys), keys, 2)
        for keys in flag_cols
    }

    def flag_duplicate_candidates(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        return flag_frequent_keys(
            df, keys, 2, flag_cols[keys], bloom=bloom_filters[keys]
        )

    candidate_conditions = (
        reduce(and_, map(isnotnull, keys), col(flag_col))
        for keys, flag_col in flag_cols.items()
    )
    candidates = reduce(flag_duplicate_candidates, flag_cols, deliveries).filter(
        reduce(or_, candidate_conditions)
    )
    if len(layouts) > 1:
        candidates = materialize(candidates, "contested")

    def deduplicate(layout: TableLayout, keys: tuple[str, ...]) -> DataFrame:
        table_candidates = candidates.filter(flag_cols[keys]).select(deliveries.columns)
        unique_rows = flag_duplicate_candidates(
            deliveries.dropna(subset=layout.keys), keys
        ).filter(~col(flag_cols[keys]))
        return get_latest_records(table_candidates, layout).unionByName(
            unique_rows.select(deliveries.columns)
        )

    return list(map(deduplicate, layouts, filter_keys))


def get_distinct_keys(deliveries: DataFrame, layout: TableLayout) -> DataFrame:
    """Return the distinct non-null table keys in ``deliveries``, which is cheaper than deduplicating full rows."""
    return deliveries.select(*layout.keys).dropna().distinct()


def merge_events(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert deduplicated ``updates`` into the stored events, returning the columns of ``updates``.

    Only stored rows within the time range of the updates can be replaced; all others skip the join.
    """
    in_update_range = col("dt").between(*time_span(updates, "dt"))
    unmatched = stored.filter(in_update_range).join(
        updates, list(PAGE_EVENTS.keys), "left_anti"
    )
    return (
        stored.filter(~in_update_range)
        .unionByName(unmatched)
        .select(updates.columns)
        .union(updates)
    )


def build_change_set(stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Classify each incoming key as ``insert``, ``update`` or ``unchanged`` relative to the stored events."""
    keys = list(PAGE_EVENTS.keys)
    incoming = (
        deliveries.dropna(subset=keys)
        .groupBy(keys)
        .agg(
            count("*").alias("deliveries"),
            F.max(struct("arrival_seq", *COMPARED_COLUMNS)).alias("new"),
        )
    )
    existing = stored.filter(col("dt").between(*time_span(deliveries, "dt"))).select(
        *keys, struct(*COMPARED_COLUMNS).alias("old")
    )
    old, new = col("old"), col("new")
    differences = [
        when(old.isNotNull() & ~old[name].eqNullSafe(new[name]), name)
        for name in COMPARED_COLUMNS
    ]
    change_kind = (
        when(old.isNull(), "insert")
        .when(size("changed_columns") > 0, "update")
        .otherwise("unchanged")
    )
    return (
        incoming.join(existing, keys, "left")
        .withColumn("changed_columns", array_compact(array(*differences)))
        .select(
            *keys,
            change_kind.alias("change_kind"),
            "changed_columns",
            "deliveries",
            new["arrival_seq"].alias("winning_seq"),
        )
    )


def find_key_collisions(deliveries: DataFrame) -> DataFrame:
    """Find the accounts that lose pages because only one row per account and timestamp is stored."""
    pages = deliveries.dropna(subset=PAGE_EVENTS.keys)
    latest_per_key = pages.groupBy("user_name", "dt").agg(
        max_by("page_id", "arrival_seq").alias("page_id"),
        (F.min("page_id") != F.max("page_id")).alias("collides"),
    )
    # ``collides`` is non-null only for rows from ``latest_per_key``, which represent the stored records.
    page_status = (
        latest_per_key.unionByName(pages, allowMissingColumns=True)
        .groupBy("user_name", "page_id")
        .agg(
            (count("collides") > 0).alias("stored"),
            count_if("collides").alias("collisions"),
        )
    )
    account_totals = page_status.groupBy("user_name").agg(
        count("page_id").alias("pages_seen"),
        count(when(col("stored"), col("page_id"))).alias("pages_stored"),
        F.sum("collisions").alias("colliding_instants"),
    )
    pages_lost = col("pages_seen") - col("pages_stored")
    return account_totals.filter(pages_lost > 0).select(
        "user_name",
        "pages_seen",
        "pages_stored",
        pages_lost.alias("pages_lost"),
        (pages_lost / col("pages_seen")).alias("lost_share"),
        "colliding_instants",
    )


def reconcile_page_tables(
    by_id: DataFrame, by_user: DataFrame, by_domain: DataFrame
) -> DataFrame:
    """Return the pages in ``by_id`` that are missing or duplicated in ``by_user`` or ``by_domain``."""
    row_counts = (
        by_id.select("page_id", lit("id").alias("table"))
        .union(by_user.select("page_id", lit("user")))
        .union(by_domain.select("page_id", lit("domain")))
        .groupBy("page_id")
        .agg(
            *(
                count_if(col("table") == key).alias(f"rows_by_{key}")
                for key in ("id", "user", "domain")
            )
        )
    )
    is_missing = least("rows_by_user", "rows_by_domain") == 0
    is_duplicated = greatest("rows_by_user", "rows_by_domain") > 1
    problem = (
        when(is_missing & is_duplicated, "both")
        .when(is_missing, "missing")
        .otherwise("doubled")
    )
    return row_counts.filter(
        (col("rows_by_id") > 0) & (is_missing | is_duplicated)
    ).select("page_id", "rows_by_user", "rows_by_domain", problem.alias("problem"))


def build_domain_history(events: DataFrame) -> DataFrame:
    """Deduplicate stored events by domain, time and id, and number each domain's pages newest first for pagination."""
    pages = first_per_key(
        events.dropna(subset=PAGES_BY_DOMAIN.keys), PAGES_BY_DOMAIN.keys, ["user_name"]
    )
    numbered = with_row_number(pages, ["domain"], [desc("dt"), "page_id"])
    return numbered.select(
        *PAGES_BY_DOMAIN.keys, "row_no", "page_title", "user_name", "user_is_bot"
    )
