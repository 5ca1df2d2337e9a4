"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Each text is read once and reduced to 8 bytes. Fingerprints are deduplicated before any pairs are
compared, so exact duplicates add nothing to the search cost.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, count

from foliowatch.llm.common.documents import DOC_KEY, build_key_columns, to_keyed_rows
from foliowatch.llm.simhash.fingerprints import simhash
from foliowatch.llm.simhash.pivots import find_near_duplicate_edges
from foliowatch.operators.components import connected_components
from foliowatch.operators.joins import skew_join, with_group_aggregate
from foliowatch.operators.ranking import first_per_key
from foliowatch.scratch import materialize, self_contained


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: words per shingle, and the maximum Hamming distance between near duplicates.

    ``cell_rows`` limits the rows per pivot table and only affects performance.
    """

    shingle_words: int = 3
    max_distance: int = 3
    cell_rows: int = 1024


def group_near_duplicates(
    docs: DataFrame, nearness: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its connected component's minimum id).

    Null texts and texts without words get fingerprint 0 and are matched as usual. Rows with a null id are
    matched too; ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    """
    return _grouped(docs, nearness).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, nearness: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group, choosing the smallest id (nulls last)."""
    representatives = first_per_key(
        _grouped(docs, nearness), ["component"], [asc_nulls_last("doc_id"), "text_hash"]
    )
    matched_rows = to_keyed_rows(docs).join(representatives, DOC_KEY, "left_semi")
    return first_per_key(matched_rows, DOC_KEY, DOC_KEY).select("row.*")


@self_contained
def _grouped(docs: DataFrame, nearness: SimHashConfig) -> DataFrame:
    fingerprint = simhash("text", nearness.shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(
        docs.select("doc_id", *build_key_columns(), fingerprint), "fingerprints"
    )
    unique_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("least_id"), count("*").alias("copies")
        ),
        "distinct",
    )
    edges = materialize(
        find_near_duplicate_edges(
            unique_fingerprints, nearness.max_distance, nearness.cell_rows
        ),
        "links",
    )
    components = materialize(
        connected_components(edges)
        .toDF("fingerprint", "component")
        .join(unique_fingerprints, "fingerprint"),
        "linked",
    )
    labelled_components = with_group_aggregate(
        components, ["component"], ["fingerprint"], F.min, "least_id", "component_id"
    )
    groups = unique_fingerprints.join(
        labelled_components.drop("least_id", "copies"), "fingerprint", "left"
    ).select(
        "fingerprint",
        "copies",
        coalesce("component", "fingerprint").alias("component"),
        coalesce("component_id", "least_id").alias("component_id"),
    )
    return skew_join(
        doc_fingerprints, materialize(groups, "groups"), ["fingerprint"], "copies"
    ).drop("copies")
