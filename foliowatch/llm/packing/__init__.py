"""Pack documents into training sequences with little padding, without splitting any that fit in one sequence."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from foliowatch.llm.packing.bin_slack import place_items
from foliowatch.scratch import materialize

PLACEMENT_COLUMNS = ("sequence_id", "offset")


def pack_pieces(
    pieces_df: DataFrame, capacity: int, group_pieces: int = 32_768
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length``, filling sequences contiguously from 0.

    Rows are hash-partitioned into groups of about ``group_pieces``, each of which reflects the overall length
    distribution and is packed independently. Rows are identified by position, so duplicates are placed separately.
    Both columns are null if the length is null, below 1 or above ``capacity``. Other columns pass through.
    """
    row_id = monotonically_increasing_id().alias("serial")
    indexed_df = materialize(
        pieces_df.drop(*PLACEMENT_COLUMNS).select(
            struct("*").alias("row"), "length", row_id
        ),
        "pieces",
    )
    num_groups = max(1, math.ceil(indexed_df.count() / group_pieces))

    def pack_group(group: pa.Table) -> pa.Table:
        # Sort so that task retries produce the same result.
        group = group.sort_by("serial")
        lengths = group["length"].fill_null(0).to_numpy()
        is_valid = (lengths >= 1) & (lengths <= capacity)
        bins, offsets = np.zeros((2, len(group)), np.int64)
        bins[is_valid], offsets[is_valid] = place_items(lengths[is_valid], capacity)
        sequence_ids = (group["group"][0].as_py() << 32) + bins
        return pa.table(
            [
                group["row"],
                pa.array(sequence_ids, mask=~is_valid),
                pa.array(offsets, mask=~is_valid),
            ],
            ["row", *PLACEMENT_COLUMNS],
        )

    output_schema = indexed_df.select(
        "row", *(col("serial").alias(name) for name in PLACEMENT_COLUMNS)
    ).schema
    bucketed_df = indexed_df.withColumn(
        "group", pmod(xxhash64("serial"), lit(num_groups))
    )
    return (
        bucketed_df.groupBy("group")
        .applyInArrow(pack_group, output_schema)
        .select("row.*", *PLACEMENT_COLUMNS)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each sequence's ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces for attention masks."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences_df = (
        packed_df.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts)
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return sequences_df.select(
        "sequence_id",
        ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
