"""Join keys for matching results back to their documents, even when ids are null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

DOC_KEY = ["id_hash", "text_hash"]


def build_key_columns() -> list[Column]:
    """Build the non-null ``DOC_KEY`` columns. Rows with the same id and text share a key."""
    return [xxhash64("doc_id").alias("id_hash"), xxhash64("text").alias("text_hash")]


def to_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Return the key columns and a ``row`` struct of all input columns, nested to avoid name collisions with results."""
    return docs_df.select(*build_key_columns(), struct("*").alias("row"))


def join_results(keyed_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join ``results_df``, which must have at most one row per key, and flatten the ``row`` struct."""
    result_cols = [name for name in results_df.columns if name not in DOC_KEY]
    doc_cols = [
        col("row")[name].alias(name)
        for name in keyed_df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return keyed_df.join(results_df, DOC_KEY, "left").select(*doc_cols, *result_cols)
