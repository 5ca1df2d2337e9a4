"""Deletion of confirmed spam from the page tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit

from foliowatch.operators.joins import narrow_to, salted_join
from foliowatch.schemas import PAGE_TABLES, TAKEDOWNS, TableLayout
from foliowatch.scratch import materialize, materialize_partitioned
from foliowatch.workspace import Workspace


def take_down_spam(workspace: Workspace, reviews: DataFrame) -> None:
    """Delete and log every stored row whose page is marked as spam by any review.

    Rows are logged before they are deleted, and both writes are upserts. This makes the job
    idempotent, even if it crashes between the two writes.
    """
    spam_page_ids = materialize(
        reviews.filter("is_spam").select("page_id").dropna().distinct(), "spam-pages"
    )
    tables = {layout.name: workspace.table(layout) for layout in PAGE_TABLES}
    tagged_dfs = (
        table.read(versions=True).withColumn("table_name", lit(name))
        for name, table in tables.items()
    )
    stored_df = reduce(DataFrame.unionByName, tagged_dfs)
    candidates = narrow_to(stored_df, spam_page_ids, ["page_id"])
    if candidates is not stored_df:
        # A salted join scans its input twice. Materializing pays off for filtered candidates, but not for full tables.
        candidates = materialize_partitioned(candidates, "table_name", "suspects")

    def find_spam_rows(layout: TableLayout) -> DataFrame:
        table_candidates = candidates.filter(col("table_name") == layout.name)
        return materialize(
            salted_join(
                table_candidates, spam_page_ids, ["page_id"], spread_by=layout.keys
            ),
            "doomed",
        )

    rows_to_delete = {layout.name: find_spam_rows(layout) for layout in PAGE_TABLES}
    workspace.table(TAKEDOWNS).upsert(reduce(DataFrame.union, rows_to_delete.values()))
    for name, table in tables.items():
        table.upsert(table.clustered(rows_to_delete[name]), remove=lit(True))


def build_takedown_report(workspace: Workspace) -> DataFrame:
    """Return the log of deleted rows, joined with each table's remaining row count."""
    count_dfs = (
        workspace.table(layout).read().select(lit(layout.name), count("*"))
        for layout in PAGE_TABLES
    )
    remaining_counts = reduce(DataFrame.union, count_dfs).toDF(
        "table_name", "rows_left"
    )
    return (
        workspace.table(TAKEDOWNS)
        .read()
        .join(broadcast(remaining_counts), "table_name")
    )
