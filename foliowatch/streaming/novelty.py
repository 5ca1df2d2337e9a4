"""Streams that emit only the first occurrence of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, struct, when, zeroifnull

from foliowatch.operators.joins import narrow_to
from foliowatch.operators.ranking import first_per_key
from foliowatch.schemas import INPUT_SCHEMAS
from foliowatch.scratch import materialize
from foliowatch.sinks.batch_log import BatchLog
from foliowatch.sources.messages import arrival_order_columns
from foliowatch.streaming.runner import StreamRunner
from foliowatch.workspace import Workspace


def deduplicate_deliveries(deliveries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the earliest delivery for each key. The stream must be written in update mode.

    ``dropDuplicates`` would keep an arbitrary row from a key's first micro-batch and shuffle all
    duplicates of a hot key to one task. A running minimum is exact and is partially aggregated before
    the shuffle. It is emitted only while the key has appeared in a single batch. Batches are identified
    by their timestamp, which is stable across replays.
    """
    value_columns = [
        name for name in deliveries.columns if name not in (*keys, "arrival_seq")
    ]
    return (
        deliveries.withColumn("batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(
            F.min(struct("arrival_seq", *value_columns)).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select(*keys, "first.*")
        .select(deliveries.columns)
    )


def unique_deliveries(workspace: Workspace) -> BatchLog:
    """Return the log of deduplicated deliveries."""
    return workspace.log("unique_deliveries", INPUT_SCHEMAS["page_creations"])


def start_redelivery_filter(runner: StreamRunner, deliveries: DataFrame) -> None:
    """Log the first delivery of each page id, however late its duplicates arrive, and all rows with a null id.

    The state store tracks only ids. It flags those that are new in a batch, and the full rows come from the batch.
    """
    log = unique_deliveries(runner.workspace)
    has_id = col("page_id").isNotNull()

    def append_unique_rows(batch_df: DataFrame, batch_id: int) -> None:
        delivery_rows = batch_df.filter(col("is_new").isNull())
        earliest_rows = first_per_key(
            delivery_rows.filter(has_id),
            ["page_id"],
            arrival_order_columns(delivery_rows),
        )
        deduplicated = delivery_rows.filter(~has_id).unionByName(
            earliest_rows.join(batch_df.filter("is_new"), "page_id", "left_semi")
        )
        log.append(deduplicated.drop("is_new"), batch_id)

    new_ids = deduplicate_deliveries(
        deliveries.filter(has_id).select("page_id", "arrival_seq"), ["page_id"]
    )
    combined = deliveries.unionByName(
        new_ids.withColumn("is_new", lit(True)), allowMissingColumns=True
    )
    runner.to_merger("unique_deliveries", combined, append_unique_rows, "update")


def newcomer_notices(workspace: Workspace) -> BatchLog:
    """Return the log of accounts' first pages on a domain."""
    schema = (
        "user_name string, domain string, kind string, history_pages bigint, arrival_seq bigint, "
        "page_id string, dt timestamp"
    )
    return workspace.log("newcomer_notices", schema)


def start_newcomer_notices(
    runner: StreamRunner, deliveries: DataFrame, history: DataFrame
) -> None:
    """Log each account's first page on a domain where it has no pages in ``history``.

    The history is aggregated once into counts per account and domain. Only pairs that appear in the
    stream for the first time are looked up in these counts.
    """
    key_columns = ["user_name", "domain"]
    history_counts = materialize(history.groupBy(key_columns).count(), "known-pairs")
    log = newcomer_notices(runner.workspace)

    def append_notices(batch_df: DataFrame, batch_id: int) -> None:
        user_history = narrow_to(history_counts, batch_df, ["user_name"])
        user_totals = user_history.groupBy("user_name").agg(
            F.sum("count").alias("history_pages")
        )
        newcomers = batch_df.join(user_history, key_columns, "left_anti").join(
            user_totals, "user_name", "left"
        )
        kind = when(col("history_pages").isNull(), "new_account").otherwise(
            "new_domain"
        )
        log.append(
            newcomers.withColumns(
                {"kind": kind, "history_pages": zeroifnull("history_pages")}
            ),
            batch_id,
        )

    keyed_deliveries = deliveries.dropna(subset=key_columns).select(
        *key_columns, "arrival_seq", "page_id", "dt"
    )
    runner.to_merger(
        "newcomer_notices",
        deduplicate_deliveries(keyed_deliveries, key_columns),
        append_notices,
        "update",
    )
